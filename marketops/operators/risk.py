"""Per-symbol performance and risk figures.

All of them are ``groupBy(symbol)`` aggregates over the per-bar columns of
:mod:`marketops.operators.series`; Spark computes them as partial aggregates
on the map side and a final merge after one shuffle, so a large symbol costs
no more than its share of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketops.functions.columns import DAYS_PER_YEAR, TRADING_DAYS_PER_YEAR, safe_div
from marketops.operators.series import KEY, TIME, with_daily_returns, with_drawdown

RISK_FREE_RATE = 0.02
SQRT_YEAR = math.sqrt(TRADING_DAYS_PER_YEAR)


def price_stats(series: DataFrame) -> DataFrame:
    """Count, min, max, mean, exact median and sample deviation of non-NULL closes."""
    return series.groupBy(KEY).agg(
        F.count("close").alias("n"), F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        F.avg("close").alias("mean_close"), F.median("close").alias("median_close"),
        F.stddev_samp("close").alias("stddev_close"))


def approx_price_stats(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of close (rank error about n / accuracy).

    ``percentile_approx`` keeps a fixed-size quantile summary per symbol and
    merges summaries across partitions, so memory does not grow with the series.
    """
    q = F.percentile_approx("close", [0.05, 0.5, 0.95], accuracy)
    return (series.groupBy(KEY).agg(F.count("close").alias("n"), q.alias("_q"))
            .select(KEY, "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def annual_returns(returns: DataFrame) -> DataFrame:
    """Compounded percent return per symbol and calendar year, and its bar count.

    A year's first return is measured against the previous year's last bar;
    a year without any return gives 0.
    """
    growth = F.coalesce(F.product(F.lit(1.0) + F.col("daily_return")), F.lit(1.0))
    return (returns.groupBy(KEY, F.year(TIME).cast("int").alias("year"))
            .agg(((growth - 1) * 100).alias("annual_return_pct"), F.count("*").alias("bars"))
            .withColumn("positive", F.col("annual_return_pct") > 0)
            .select(KEY, "year", "annual_return_pct", "positive", "bars"))


def annual_return_summary(annual: DataFrame) -> DataFrame:
    """Plain mean of the annual returns, and the best and worst year (earliest wins ties)."""
    r, y = F.col("annual_return_pct"), F.col("year")
    return annual.groupBy(KEY).agg(
        F.avg(r).alias("mean_annual_return_pct"),
        F.max_by(y, F.struct(r, -y)).alias("best_year"), F.max(r).alias("best_return_pct"),
        F.min_by(y, F.struct(r, y)).alias("worst_year"), F.min(r).alias("worst_return_pct"))


def growth_kpis(series: DataFrame) -> DataFrame:
    """Total return and compound annual growth from the first to the last non-NULL close."""
    has_close = F.col("close").isNotNull()
    ts_if = F.when(has_close, F.col(TIME))
    agg = series.groupBy(KEY).agg(
        F.min_by("close", ts_if).alias("first_close"), F.max_by("close", ts_if).alias("last_close"),
        F.min(ts_if).alias("_t0"), F.max(ts_if).alias("_t1"))
    years = F.datediff("_t1", "_t0") / F.lit(DAYS_PER_YEAR)
    first, last = F.col("first_close"), F.col("last_close")
    cagr = F.when((F.col("years") > 0) & (first > 0) & (last > 0),
                  (F.pow(last / first, F.lit(1.0) / F.col("years")) - 1) * 100)
    return (agg.withColumn("years", years)
            .withColumn("total_return_pct", safe_div(last - first, first) * 100)
            .withColumn("cagr_pct", cagr)
            .select(KEY, "first_close", "last_close", "total_return_pct", "years", "cagr_pct"))


def volatility(returns: DataFrame) -> DataFrame:
    """Sample deviation of daily percent returns, and that times the square root of 252."""
    return (returns.groupBy(KEY).agg(F.stddev_samp("daily_return_pct").alias("daily_volatility_pct"))
            .withColumn("annual_volatility_pct", F.col("daily_volatility_pct") * F.lit(SQRT_YEAR)))


def max_drawdown(series: DataFrame) -> DataFrame:
    """Deepest drawdown and the first day it is reached."""
    if "drawdown_pct" not in series.columns:
        series = with_drawdown(series)
    dd = F.col("drawdown_pct")
    return series.groupBy(KEY).agg(
        F.min(dd).alias("max_drawdown_pct"),
        F.min_by(TIME, F.when(dd.isNotNull(), F.struct(dd, F.col(TIME)))).alias("max_drawdown_date"))


def sharpe_daily(returns: DataFrame, rf: float = RISK_FREE_RATE) -> DataFrame:
    """Mean over sample deviation of daily excess returns ``r - rf / 252``; not annualized."""
    e = F.col("daily_return") - F.lit(rf / TRADING_DAYS_PER_YEAR)
    return (returns.groupBy(KEY).agg(F.avg(e).alias("_m"), F.stddev_samp(e).alias("_s"))
            .select(KEY, safe_div(F.col("_m"), F.col("_s")).alias("sharpe_daily")))


def sharpe_annual(returns: DataFrame, rf: float = RISK_FREE_RATE) -> DataFrame:
    """``(mean percent return x 252 - 100 rf) / annual volatility``."""
    r = F.col("daily_return_pct")
    return (returns.groupBy(KEY).agg(F.avg(r).alias("_m"), F.stddev_samp(r).alias("_s"))
            .select(KEY, safe_div(F.col("_m") * TRADING_DAYS_PER_YEAR - rf * 100,
                                  F.col("_s") * F.lit(SQRT_YEAR)).alias("sharpe_annual")))


def return_risk_ratio(growth: DataFrame, vol: DataFrame) -> DataFrame:
    """Compound annual growth divided by annualized volatility."""
    return (growth.select(KEY, "cagr_pct").join(vol.select(KEY, "annual_volatility_pct"), KEY, "full")
            .select(KEY, safe_div(F.col("cagr_pct"), F.col("annual_volatility_pct")).alias("return_risk_ratio")))


def series_means(features: DataFrame) -> DataFrame:
    """Mean 30-bar volatility and mean daily percent return, skipping NULLs."""
    return features.groupBy(KEY).agg(F.avg("volatility_30_pct").alias("mean_volatility_30_pct"),
                                     F.avg("daily_return_pct").alias("mean_daily_return_pct"))


def return_histogram(returns: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width histogram of daily percent returns per symbol, empty bins included.

    The bounds are window aggregates over the symbol partition the returns are
    already in, and a symbol's counts are gathered as a map of at most ``bins``
    entries to fill in the empty bins, so the bars are read once and not joined.
    """
    x = F.col("daily_return_pct")
    whole = Window.partitionBy(KEY)
    lo, hi = F.min(x).over(whole), F.max(x).over(whole)
    bounded = (returns.where(x.isNotNull())
               .withColumn("_lo0", lo).withColumn("_hi0", hi)
               .withColumn("_lo", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5)
                           .otherwise(F.col("_lo0")))
               .withColumn("_hi", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5)
                           .otherwise(F.col("_hi0")))
               .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins))
    binned = bounded.withColumn(
        "bin", F.least(F.lit(bins), F.floor((x - F.col("_lo")) / F.col("_w")).cast("int") + 1).cast("int"))
    counts = binned.groupBy(KEY, "bin").agg(F.count("*").alias("count"), F.first("_lo").alias("_lo"), F.first("_w").alias("_w"))
    grid = (counts.groupBy(KEY).agg(F.first("_lo").alias("_lo"), F.first("_w").alias("_w"),
                                    F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("_counts"))
            .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .withColumn("count", F.try_element_at("_counts", F.col("bin"))))
    return (grid
            .select(KEY, F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def returns_of(series: DataFrame) -> DataFrame:
    """Series with daily returns, unless they are already there."""
    return series if "daily_return" in series.columns else with_daily_returns(series)


#: Returns that differ by less than this, in decimals, count as equal when asking whether they vary.
RETURN_DECIMALS = 12


def market_exposure(returns: DataFrame) -> DataFrame:
    """Beta and correlation of each symbol's daily returns with the mean return of all symbols.

    The market has one row for each day; every symbol, itself included, counts the same.
    """
    market = returns.groupBy(TIME).agg(F.avg("daily_return").alias("market"))
    own = F.col("daily_return")
    both = returns.select(KEY, TIME, "daily_return").join(market, TIME)
    market_then = F.when(own.isNotNull(), F.col("market"))

    def varies(c):
        return F.round(F.max(c) - F.min(c), RETURN_DECIMALS) > 0

    return both.groupBy(KEY).agg(
        F.count(own).alias("days"),
        F.when(varies(market_then), F.covar_pop(own, market_then) / F.var_pop(market_then)).alias("beta"),
        F.when(varies(market_then) & varies(own), F.corr(own, market_then)).alias("correlation"))
