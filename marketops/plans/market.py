"""Market series jobs over the ``bars`` table of a data folder.

Each job reads the bars with their declared schema, makes them distinct on
(symbol, ts) and adds per-bar columns with windows partitioned by symbol.
Per-symbol figures are aggregates over those columns.  Jobs that combine
several figures join per-symbol aggregates on ``symbol``; all of them come
out of one hash partitioning by symbol, so those joins add no exchange.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketops.functions.columns import calendar_parts, daily_range_pct, format_kpi
from marketops.operators import indicators as ind
from marketops.operators import risk
from marketops.operators import scoring
from marketops.operators import series as ser
from marketops.operators import trades
from marketops.operators.blocks import with_blocked_indicators
from marketops.plans.operations import Lake
from marketops.sources.readers import load_bars as load_bar_range
from marketops.sources.readers import read_table
from marketops.sources.schemas import BAR_COLUMNS

KEY, TIME = ser.KEY, ser.TIME


def bars_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars")


def series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bars of the data folder, NaN prices as NULL."""
    return ser.series_input(bars_table(spark, data_dir))


# ---------------------------------------------------------------- per-bar columns

def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple daily return against the previous bar's close, as fraction and percent."""
    df = ser.with_daily_returns(series_table(spark, data_dir))
    return df.select(KEY, TIME, "close", "daily_return", "daily_return_pct")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily log return against the previous bar's close."""
    return ser.with_log_returns(series_table(spark, data_dir)).select(KEY, TIME, "close", "log_return")


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded percent return since each symbol's first bar."""
    df = ser.with_cumulative_returns(series_table(spark, data_dir))
    return df.select(KEY, TIME, "close", "cumulative_return_pct")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20-, 50- and 200-bar simple moving averages of close."""
    df = ser.with_moving_averages(series_table(spark, data_dir), (20, 50, 200))
    return df.select(KEY, TIME, "close", "sma20", "sma50", "sma200")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30- and 90-bar sample deviation of daily percent returns."""
    df = ser.with_rolling_volatility(series_table(spark, data_dir), (30, 90))
    return df.select(KEY, TIME, "volatility_30_pct", "volatility_90_pct")


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak close and the percent distance below it."""
    df = ser.with_drawdown(series_table(spark, data_dir))
    return df.select(KEY, TIME, "close", "running_peak", "drawdown_pct")


def bollinger_bands(spark: SparkSession, data_dir: str, n: int = 20, k: float = 2.0) -> DataFrame:
    """20-bar mean of close plus and minus two population deviations."""
    df = ser.with_bollinger(series_table(spark, data_dir), n, k)
    return df.select(KEY, TIME, "close", "middle", "upper", "lower")


def crossover_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.with_crossover(ser.with_moving_averages(series_table(spark, data_dir), (50, 200)))


def sma_crossover_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar: 1 on a golden cross of the 50- over the 200-bar average, -1 on a death cross, else 0."""
    return crossover_frame(spark, data_dir).select(KEY, TIME, "sma50", "sma200", "signal")


def sma_cross_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars where a symbol's 50-bar average crosses its 200-bar average."""
    df = crossover_frame(spark, data_dir).where(F.col("signal") != 0)
    return df.select(KEY, TIME, "signal", "close", "sma50", "sma200")


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bar columns of the performance study, all from one window pass per symbol."""
    df = series_table(spark, data_dir)
    df = ser.with_log_returns(ser.with_cumulative_returns(ser.with_daily_returns(df)))
    df = ser.with_rolling_volatility(df, (30, 90))
    df = ser.with_moving_averages(df, (20, 50, 200))
    df = ser.with_drawdown(df)
    return df.select(KEY, TIME, "close", "daily_return_pct", "log_return", "cumulative_return_pct",
                     *calendar_parts(TIME), "volatility_30_pct", "volatility_90_pct",
                     daily_range_pct().alias("daily_range_pct"), "sma20", "sma50", "sma200", "drawdown_pct")


def rebase_prices(spark: SparkSession, data_dir: str, final: float = 380.0) -> DataFrame:
    """Closes scaled so that each symbol's latest close equals ``final``."""
    return ser.rebase_prices(series_table(spark, data_dir), final).select(KEY, TIME, "close", "rebased_close")


STRESS_START = date(2020, 2, 20)
STRESS_END = date(2020, 3, 23)


def stress_scenario_prices(spark: SparkSession, data_dir: str, start: date | str = STRESS_START,
                           end: date | str = STRESS_END, delta: float = -0.03) -> DataFrame:
    """Closes repriced after adding ``delta`` to every daily log return in [start, end]."""
    df = ser.stress_prices(series_table(spark, data_dir), start, end, delta)
    return df.select(KEY, TIME, "close", "log_return", "shocked_return", "stressed_close")


# ------------------------------------------------------------- selections of bars

def load_bars(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
              start: date | str = date(2015, 1, 1), end: date | str = date(2020, 1, 1)) -> DataFrame:
    """Bars of the chosen symbols (every symbol when ``symbols`` is None) with start <= ts < end."""
    bars = bars_table(spark, data_dir)
    if symbols is None:
        selected = (bars.where((F.col(TIME) >= F.lit(start).cast("date")) & (F.col(TIME) < F.lit(end).cast("date")))
                    .dropDuplicates([KEY, TIME]))
    else:
        selected = load_bar_range(bars, symbols, start, end)
    return selected.select(*BAR_COLUMNS)


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent bar, as delivered."""
    return ser.latest_bars(bars_table(spark, data_dir)).select(*BAR_COLUMNS)


def series_head_tail(spark: SparkSession, data_dir: str, n: int = 5, end: str = "first") -> DataFrame:
    """The first (or last) ``n`` bars of every symbol's series."""
    df = ser.head_tail(bars_table(spark, data_dir), n, end)
    return df.select(KEY, TIME, "position", *[c for c in BAR_COLUMNS if c not in (KEY, TIME)])


def series_head_tail_last(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The last ``n`` bars of every symbol's series."""
    return series_head_tail(spark, data_dir, n, "last")


def missing_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays inside each symbol's span that have no bar."""
    return ser.missing_weekdays(bars_table(spark, data_dir)).select(KEY, TIME, "weekday")


def future_business_days(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The next ``n`` weekdays after each symbol's last bar."""
    return ser.future_business_days(bars_table(spark, data_dir), n)


# ---------------------------------------------------------------- data quality

def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last trading day, bar count and years covered per symbol."""
    return ser.series_coverage(bars_table(spark, data_dir))


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, bars delivered and bars repeating a day already delivered."""
    return ser.duplicate_bar_keys(bars_table(spark, data_dir))


def ohlc_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with high below low or close outside the high-low range."""
    df = ser.ohlc_violations(bars_table(spark, data_dir))
    return df.select(KEY, TIME, "open", "high", "low", "close", "high_below_low", "close_above_high",
                     "close_below_low")


def repair_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with high and low made consistent with open and close."""
    return ser.repair_ohlc(bars_table(spark, data_dir))


# ------------------------------------------------------------------ indicators

def indicator_frame(series: DataFrame) -> DataFrame:
    """Moving averages, Bollinger bands, recursive indicators and votes in one per-symbol pass."""
    df = ser.with_moving_averages(series, (50, 200))
    df = ser.with_bollinger(df)
    df = ser.with_daily_returns(df)
    df = ind.with_recursive_indicators(df)
    return scoring.with_signal_strength(df)


def ema(spark: SparkSession, data_dir: str, alpha: float = 0.1, min_periods: int = 1) -> DataFrame:
    """Exponential moving average of close with smoothing ``alpha``, seeded with the first close."""
    df = series_table(spark, data_dir).select(KEY, TIME, "high", "low", "close")
    df = ind.with_recursive_indicators(df, ema_alpha=alpha, ema_min_periods=min_periods)
    return df.select(KEY, TIME, "ema")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-bar RSI of close with Wilder smoothing."""
    df = ind.with_recursive_indicators(series_table(spark, data_dir).select(KEY, TIME, "high", "low", "close"))
    return df.select(KEY, TIME, "close", "rsi")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, 9-span signal line and histogram."""
    df = ind.with_recursive_indicators(series_table(spark, data_dir).select(KEY, TIME, "high", "low", "close"))
    return df.select(KEY, TIME, "macd", "macd_signal", "macd_hist")


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range and fourteen-bar average true range with Wilder smoothing."""
    df = ind.with_recursive_indicators(series_table(spark, data_dir).select(KEY, TIME, "high", "low", "close"))
    return df.select(KEY, TIME, "tr", "atr")


def rsi_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose RSI is below 30 (oversold) or above 70 (overbought)."""
    df = ind.with_recursive_indicators(series_table(spark, data_dir).select(KEY, TIME, "high", "low", "close"))
    df = df.withColumn("zone", scoring.rsi_zone()).where(F.col("zone").isNotNull())
    return df.select(KEY, TIME, "close", "rsi", "zone")


def signal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar buy votes, sell votes and their difference."""
    df = indicator_frame(series_table(spark, data_dir))
    return df.select(KEY, TIME, "buy_votes", "sell_votes", "strength")


def signal_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation from the signal strength of each symbol's latest bar."""
    latest = ser.latest_of(indicator_frame(series_table(spark, data_dir)), [TIME, "strength"])
    return latest.select(KEY, TIME, "strength",
                         scoring.strength_recommendation("strength").alias("recommendation"))


LATEST_INDICATORS = [TIME, "close", "rsi", "macd", "macd_signal", "sma50", "sma200", "atr", "strength"]


def indicator_snapshot(series: DataFrame) -> DataFrame:
    """Latest indicators, daily Sharpe ratio and recommendation per symbol.

    The latest values and the Sharpe ratio come from one aggregate over the
    indicator frame, so the recursive-indicator pass runs once.
    """
    frame = indicator_frame(series)
    cols = [c for c in LATEST_INDICATORS if c != KEY]
    e = F.col("daily_return") - F.lit(risk.RISK_FREE_RATE / 252)
    snap = frame.groupBy(KEY).agg(F.max_by(F.struct(*cols), TIME).alias("_b"), F.avg(e).alias("_m"),
                                  F.stddev_samp(e).alias("_s"))
    return snap.select(KEY, *[F.col(f"_b.{c}").alias(c) for c in cols],
                       F.try_divide(F.col("_m"), F.col("_s")).alias("sharpe_daily"),
                       scoring.strength_recommendation(F.col("_b.strength")).alias("recommendation"))


def indicator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol latest indicators, daily Sharpe ratio and signal recommendation."""
    snap = indicator_snapshot(series_table(spark, data_dir))
    return snap.select(KEY, TIME, "close", "rsi", "macd", "macd_signal", "sma50", "sma200", "atr",
                       "sharpe_daily", "recommendation")


def latest_trend(series: DataFrame) -> DataFrame:
    latest = ser.latest_of(ser.with_moving_averages(series, (50, 200)), [TIME, "close", "sma50", "sma200"])
    return scoring.with_trend_regime(scoring.with_position_vs_sma(latest))


def position_vs_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent distance of each symbol's latest close from its 50- and 200-bar averages."""
    df = latest_trend(series_table(spark, data_dir))
    return df.select(KEY, TIME, "close", "sma50", "sma200", "position_vs_sma50_pct", "position_vs_sma200_pct")


def trend_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend regime and trading signal of each symbol's latest bar."""
    df = latest_trend(series_table(spark, data_dir))
    return df.select(KEY, TIME, "close", "sma50", "sma200", "trend", "signal")


# ----------------------------------------------------------- per-symbol figures

def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean, exact median and sample deviation of close per symbol."""
    return risk.price_stats(series_table(spark, data_dir))


def approx_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of close per symbol."""
    return risk.approx_price_stats(series_table(spark, data_dir))


def returns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.with_daily_returns(series_table(spark, data_dir))


def annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded return per symbol and calendar year."""
    return risk.annual_returns(returns_table(spark, data_dir))


def annual_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean annual return and the best and worst year per symbol."""
    return risk.annual_return_summary(risk.annual_returns(returns_table(spark, data_dir)))


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Histogram of daily percent returns per symbol in equal-width bins."""
    return risk.return_histogram(returns_table(spark, data_dir), bins)


def series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 30-bar volatility and mean daily percent return per symbol."""
    df = ser.with_rolling_volatility(series_table(spark, data_dir), (30,))
    return risk.series_means(df)


def growth_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total return and compound annual growth per symbol."""
    return risk.growth_kpis(series_table(spark, data_dir))


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and annualized volatility of daily percent returns per symbol."""
    return risk.volatility(returns_table(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest drawdown and the first day it was reached, per symbol."""
    return risk.max_drawdown(series_table(spark, data_dir))


def sharpe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Sharpe ratio of simple returns over a 2% yearly risk-free rate."""
    return risk.sharpe_daily(returns_table(spark, data_dir))


def sharpe_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized Sharpe ratio of percent returns over a 2% risk-free rate."""
    return risk.sharpe_annual(returns_table(spark, data_dir))


def return_risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound annual growth divided by annualized volatility."""
    figures = performance_figures(series_table(spark, data_dir))
    return figures.select(KEY, "return_risk_ratio")


def market_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each symbol's daily returns follow those of all symbols together."""
    return risk.market_exposure(returns_table(spark, data_dir))


# ------------------------------------------------------------- minute bars

def minutes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "minute_bars")


def daily_bars_from_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars built from the one-minute bars, ready for every daily job."""
    return ser.daily_bars_from_minutes(minutes_table(spark, data_dir))


def intraday_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade that the indicator votes on one-minute bars would have made, with its return."""
    series = ser.series_input(minutes_table(spark, data_dir))
    return trades.signal_trades(scoring.with_signal_strength(with_blocked_indicators(series)))


# ------------------------------------------------------- performance report

def keyed_series(bars: DataFrame) -> DataFrame:
    """Distinct bars (NaN prices as NULL) with ``_copies``, the number of rows given for the key."""
    prices = ("open", "high", "low", "close", "adj_close")
    firsts = [F.first(c).alias(c) for c in bars.columns if c not in (KEY, TIME)]
    keyed = bars.groupBy(KEY, TIME).agg(*firsts, F.count("*").alias("_copies"))
    return keyed.select(KEY, TIME, *[F.when(~F.isnan(c), F.col(c)).alias(c) if c in prices else F.col(c)
                                     for c in bars.columns if c not in (KEY, TIME)], "_copies")


def performance_figures(series: DataFrame) -> DataFrame:
    """All per-symbol figures of the performance study in one wide row per symbol.

    One window pass adds returns, drawdown and the two moving averages.  A
    first aggregate per (symbol, year) reduces the bars to yearly partials:
    compounded growth, first and last close, count, mean and squared
    deviations of the returns, deepest drawdown, the last bar, and (when the
    input carries ``_copies``) quality counts.  A second aggregate merges the
    partials per symbol (deviations from sums of squares), so the
    whole report is one scan, one window stage and two small aggregates.
    """
    df = ser.with_daily_returns(series)
    df = ser.with_drawdown(df)
    df = ser.with_moving_averages(df, (50, 200))
    ts_if = F.when(F.col("close").isNotNull(), F.col(TIME))
    rp, dd = F.col("daily_return_pct"), F.col("drawdown_pct")
    quality = []
    if "_copies" in df.columns:
        nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in ("open", "high", "low", "close", "volume"))
        bad = ((F.col("high") < F.col("low")) | (F.col("close") > F.col("high")) | (F.col("close") < F.col("low")))
        quality = [F.sum(nulls).alias("_nulls"), F.sum(F.col("_copies") - 1).alias("_repeats"),
                   F.count_if(F.coalesce(bad, F.lit(False))).alias("_bad")]
    growth = F.coalesce(F.product(F.lit(1.0) + F.col("daily_return")), F.lit(1.0))
    yearly = df.groupBy(KEY, F.year(TIME).cast("int").alias("year")).agg(
        ((growth - 1) * 100).alias("annual_return_pct"),
        F.min_by("close", ts_if).alias("_y_first"), F.min(ts_if).alias("_y_t0"),
        F.max_by("close", ts_if).alias("_y_last"), F.max(ts_if).alias("_y_t1"),
        F.count(rp).alias("_n"), F.avg(rp).alias("_mean"), (F.var_pop(rp) * F.count(rp)).alias("_m2"),
        F.min(dd).alias("_y_dd"), F.min_by(TIME, F.when(dd.isNotNull(), F.struct(dd, F.col(TIME)))).alias("_y_dd_ts"),
        F.max_by(F.struct("close", "sma50", "sma200"), TIME).alias("_y_bar"), *quality)
    r, y = F.col("annual_return_pct"), F.col("year")
    n, mean = F.col("_n"), F.col("_mean")
    per_symbol = yearly.groupBy(KEY).agg(
        F.min_by("_y_first", "_y_t0").alias("first_close"), F.max_by("_y_last", "_y_t1").alias("last_close"),
        F.min("_y_t0").alias("_t0"), F.max("_y_t1").alias("_t1"),
        F.sum(n).alias("_N"), F.sum(n * mean).alias("_S"), F.sum(F.col("_m2") + n * mean * mean).alias("_Q"),
        F.min("_y_dd").alias("max_drawdown_pct"),
        F.min_by("_y_dd_ts", F.when(F.col("_y_dd").isNotNull(), F.struct("_y_dd", "_y_dd_ts")))
        .alias("max_drawdown_date"),
        F.max_by("_y_bar", "year").alias("_last"),
        F.avg(r).alias("mean_annual_return_pct"),
        F.max_by(y, F.struct(r, -y)).alias("best_year"), F.max(r).alias("best_return_pct"),
        F.min_by(y, F.struct(r, y)).alias("worst_year"), F.min(r).alias("worst_return_pct"),
        *([F.sum("_nulls").cast("long").alias("null_values"), F.sum("_repeats").cast("long").alias("repeated_bars"),
           F.sum("_bad").cast("long").alias("ohlc_violations")] if quality else []))
    N = F.col("_N")
    mean_rp = F.when(N > 0, F.col("_S") / N)
    var_rp = F.when(N > 1, F.greatest(F.col("_Q") - N * mean_rp * mean_rp, F.lit(0.0)) / (N - 1))
    years = F.datediff("_t1", "_t0") / F.lit(365.25)
    first, last = F.col("first_close"), F.col("last_close")
    per_symbol = (per_symbol
                  .withColumn("years", years)
                  .withColumn("total_return_pct", F.try_divide(last - first, first) * 100)
                  .withColumn("cagr_pct", F.when((F.col("years") > 0) & (first > 0) & (last > 0),
                                                 (F.pow(last / first, 1.0 / F.col("years")) - 1) * 100))
                  .withColumn("daily_volatility_pct", F.sqrt(var_rp))
                  .withColumn("annual_volatility_pct", F.col("daily_volatility_pct") * F.lit(risk.SQRT_YEAR))
                  .withColumn("sharpe", F.try_divide(mean_rp * 252 - risk.RISK_FREE_RATE * 100,
                                                     F.col("annual_volatility_pct")))
                  .withColumn("sharpe_daily", F.try_divide(mean_rp / 100 - F.lit(risk.RISK_FREE_RATE / 252),
                                                           F.col("daily_volatility_pct") / 100))
                  .withColumn("return_risk_ratio", F.try_divide(F.col("cagr_pct"), F.col("annual_volatility_pct")))
                  .withColumns({"close": F.col("_last.close"), "sma50": F.col("_last.sma50"),
                                "sma200": F.col("_last.sma200")}))
    per_symbol = scoring.with_trend_regime(scoring.with_position_vs_sma(per_symbol))
    per_symbol = per_symbol.withColumnRenamed("signal", "technical_signal")
    per_symbol = scoring.with_composite_score(per_symbol, signal="technical_signal")
    return scoring.with_investment_recommendation(per_symbol)


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted score per symbol: 40% performance, 30% risk, 30% technical."""
    figures = performance_figures(series_table(spark, data_dir))
    return figures.select(KEY, "performance", "risk", "technical", "score")


def investment_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per symbol from the composite score, with confidence and justification."""
    figures = performance_figures(series_table(spark, data_dir))
    return figures.select(KEY, "score", "recommendation", "confidence", "justification")


REPORT_COLUMNS = [KEY, "total_return_pct", "cagr_pct", "mean_annual_return_pct", "best_year", "best_return_pct",
                  "worst_year", "worst_return_pct", "annual_volatility_pct", "max_drawdown_pct",
                  "max_drawdown_date", "sharpe", "return_risk_ratio", "position_vs_sma50_pct",
                  "position_vs_sma200_pct", "trend", "technical_signal", "score", "recommendation",
                  "confidence"]


REPORTS = "marketops_reports"


def performance_report(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Per-symbol performance and risk report with quality counts, score and verdict.

    The details behind it are stored as tables: ``series_features`` (per-bar
    columns), ``annual_returns`` and ``kpi_scorecard``.
    """
    lake = lake or Lake(spark, REPORTS)
    figures = performance_figures(keyed_series(bars_table(spark, data_dir)))
    lake.save(figures.select([c for c in figures.columns if not c.startswith("_")]), "performance_figures")
    figures = lake.table("performance_figures")
    lake.save(series_features(spark, data_dir), "series_features", order_by=(KEY, TIME))
    lake.save(annual_returns(spark, data_dir), "annual_returns")
    lake.save(scoring.kpi_scorecard(figures), "kpi_scorecard")
    return figures.select(*REPORT_COLUMNS, "null_values", "repeated_bars", "ohlc_violations")


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen rated key figures per symbol, in a fixed order."""
    return scoring.kpi_scorecard(performance_figures(series_table(spark, data_dir)))


def kpi_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard's values as text for display."""
    text = (F.when(F.col("position").isin(4, 5), format_kpi("value", "percent_year", "year"))
            .when(F.col("position").isin(8, 9), format_kpi("value"))
            .when(F.col("position").isin(10, 11), format_kpi("value", "signed_percent"))
            .when(F.col("position") >= 12, F.col("detail")).otherwise(format_kpi("value", "percent")))
    return kpi_scorecard(spark, data_dir).select(KEY, "position", "kpi", text.alias("display"))


# ------------------------------------------------------------- stored series

def upsert_bars(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the bar table into an empty stored series table in out-of-order batches.

    The later half of the table's date span is merged first and the earlier
    half second (late bars), then the later half again, which must change
    nothing.  Returns the stored table: one row per distinct (symbol, ts).
    """
    from marketops.session import scratch_path
    from marketops.sources.bar_store import BarStore

    bars = bars_table(spark, data_dir)
    span = bars.agg(F.min(TIME).alias("lo"), F.max(TIME).alias("hi")).first()
    store = BarStore(spark, root or scratch_path(spark, "bar-store"))
    if span["lo"] is None:
        return store.read()
    middle = span["lo"] + (span["hi"] - span["lo"]) / 2
    later, earlier = bars.where(F.col(TIME) > F.lit(middle)), bars.where(F.col(TIME) <= F.lit(middle))
    for batch in (later, earlier, later):
        store.merge(batch)
    return store.read()


# ------------------------------------------ result SQL statements (DuckDB)
# Plain SQL statements of what the jobs above return, over the raw ``bars``
# table, used by the tests as an independent second computation.

_DISTINCT = "b AS (SELECT DISTINCT * FROM bars)"
_RETURNS = (_DISTINCT + ", p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM b), "
            "r AS (SELECT *, CASE WHEN prev <> 0 THEN close / prev - 1 END AS daily_return FROM p)")

DAILY_RETURNS_SQL = f"""
WITH {_RETURNS}
SELECT symbol, ts, close, daily_return, daily_return * 100 AS daily_return_pct FROM r
"""

LOG_RETURNS_SQL = f"""
WITH {_RETURNS}
SELECT symbol, ts, close, CASE WHEN prev <> 0 AND close / prev > 0 THEN ln(close / prev) END AS log_return
FROM r
"""

CUMULATIVE_RETURNS_SQL = f"""
WITH {_RETURNS}
SELECT symbol, ts, close,
       CASE WHEN daily_return IS NOT NULL THEN
         (product(1 + daily_return) OVER (PARTITION BY symbol ORDER BY ts
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) * 100 END AS cumulative_return_pct
FROM r
"""


def _sma(n: int, col: str = "close") -> str:
    frame = f"OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({col}) {frame} = {n} THEN avg({col}) {frame} END"


def _stddev(n: int, col: str, fn: str) -> str:
    frame = f"OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({col}) {frame} = {n} THEN {fn}({col}) {frame} END"


MOVING_AVERAGES_SQL = f"""
WITH {_DISTINCT}
SELECT symbol, ts, close, {_sma(20)} AS sma20, {_sma(50)} AS sma50, {_sma(200)} AS sma200 FROM b
"""

ROLLING_VOLATILITY_SQL = f"""
WITH {_RETURNS}, q AS (SELECT *, daily_return * 100 AS daily_return_pct FROM r)
SELECT symbol, ts, {_stddev(30, 'daily_return_pct', 'stddev_samp')} AS volatility_30_pct,
       {_stddev(90, 'daily_return_pct', 'stddev_samp')} AS volatility_90_pct FROM q
"""

DRAWDOWN_SQL = f"""
WITH {_DISTINCT}, m AS (
  SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY ts
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak FROM b)
SELECT symbol, ts, close, running_peak,
       CASE WHEN running_peak <> 0 THEN (close - running_peak) / running_peak * 100 END AS drawdown_pct FROM m
"""

BOLLINGER_BANDS_SQL = f"""
WITH {_DISTINCT}, m AS (SELECT *, {_sma(20)} AS middle, {_stddev(20, 'close', 'stddev_pop')} AS sd FROM b)
SELECT symbol, ts, close, middle, middle + 2 * sd AS upper, middle - 2 * sd AS lower FROM m
"""

_CROSS = (_DISTINCT + f", s AS (SELECT *, {_sma(50)} AS sma50, {_sma(200)} AS sma200 FROM b), "
          "d AS (SELECT *, round(sma50 - sma200, 9) AS d FROM s), "
          "l AS (SELECT *, lag(d) OVER (PARTITION BY symbol ORDER BY ts) AS prev_d FROM d), "
          "x AS (SELECT *, CASE WHEN d > 0 AND prev_d <= 0 THEN 1 WHEN d < 0 AND prev_d >= 0 THEN -1 "
          "ELSE 0 END::INTEGER AS signal FROM l)")

SMA_CROSSOVER_FLAGS_SQL = f"WITH {_CROSS} SELECT symbol, ts, sma50, sma200, signal FROM x"

SMA_CROSS_EVENTS_SQL = f"WITH {_CROSS} SELECT symbol, ts, signal, close, sma50, sma200 FROM x WHERE signal <> 0"

REBASE_PRICES_SQL = f"""
WITH {_DISTINCT}, l AS (
  SELECT symbol, arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS last_close FROM b GROUP BY symbol)
SELECT symbol, ts, close, CASE WHEN last_close <> 0 THEN close * (380.0 / last_close) END AS rebased_close
FROM b JOIN l USING (symbol)
"""

STRESS_SCENARIO_PRICES_SQL = f"""
WITH {_RETURNS},
lr AS (SELECT *, CASE WHEN prev <> 0 AND close / prev > 0 THEN ln(close / prev) END AS log_return FROM r),
sh AS (SELECT *, CASE WHEN ts BETWEEN DATE '2020-02-20' AND DATE '2020-03-23' THEN log_return - 0.03
                      ELSE log_return END AS shocked_return FROM lr),
c AS (SELECT *, first_value(close IGNORE NULLS) OVER w AS base,
             coalesce(sum(shocked_return) OVER w, 0) AS level
      FROM sh WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT symbol, ts, close, log_return, shocked_return,
       CASE WHEN close IS NOT NULL THEN base * exp(level) END AS stressed_close FROM c
"""

LOAD_BARS_SQL = """
SELECT DISTINCT * FROM bars WHERE ts >= DATE '2015-01-01' AND ts < DATE '2020-01-01'
"""

LATEST_BARS_SQL = f"""
WITH {_DISTINCT}, r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM b)
SELECT symbol, ts, open, high, low, close, volume, adj_close FROM r WHERE rn = 1
"""

SERIES_HEAD_TAIL_SQL = f"""
WITH {_DISTINCT}, r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts)::INTEGER AS position FROM b)
SELECT symbol, ts, position, open, high, low, close, volume, adj_close FROM r WHERE position <= 5
"""

FUTURE_BUSINESS_DAYS_SQL = """
WITH l AS (SELECT symbol, max(ts) AS last_ts FROM bars GROUP BY symbol),
d AS (SELECT symbol, CAST(g.day AS DATE) AS ts
      FROM l, LATERAL (SELECT unnest(generate_series(last_ts + INTERVAL 1 DAY, last_ts + INTERVAL 60 DAY,
                                                     INTERVAL 1 DAY)) AS day) g
      WHERE isodow(g.day) <= 5),
n AS (SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts)::INTEGER AS step FROM d)
SELECT symbol, step, ts FROM n WHERE step <= 30
"""

SERIES_COVERAGE_SQL = """
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS bars,
       (max(ts) - min(ts)) / 365.25 AS years
FROM bars GROUP BY symbol
"""

DUPLICATE_BAR_KEYS_SQL = """
SELECT symbol, count(*) AS bars, count(*) - count(DISTINCT ts) AS duplicate_keys FROM bars GROUP BY symbol
"""

OHLC_VIOLATIONS_SQL = f"""
WITH {_DISTINCT}, f AS (
  SELECT symbol, ts, open, high, low, close, coalesce(high < low, false) AS high_below_low,
         coalesce(close > high, false) AS close_above_high, coalesce(close < low, false) AS close_below_low
  FROM b)
SELECT * FROM f WHERE high_below_low OR close_above_high OR close_below_low
"""

REPAIR_OHLC_SQL = f"""
WITH {_DISTINCT}
SELECT symbol, ts, open,
       CASE WHEN open IS NULL AND high IS NULL AND close IS NULL THEN NULL
            ELSE greatest(coalesce(open, -1e308), coalesce(high, -1e308), coalesce(close, -1e308)) END AS high,
       CASE WHEN open IS NULL AND low IS NULL AND close IS NULL THEN NULL
            ELSE least(coalesce(open, 1e308), coalesce(low, 1e308), coalesce(close, 1e308)) END AS low,
       close, volume, adj_close
FROM b
"""

PRICE_STATS_SQL = f"""
WITH {_DISTINCT}
SELECT symbol, count(close) AS n, min(close) AS min_close, max(close) AS max_close, avg(close) AS mean_close,
       median(close) AS median_close, stddev_samp(close) AS stddev_close
FROM b GROUP BY symbol
"""

ANNUAL_RETURNS_SQL = f"""
WITH {_RETURNS}
SELECT symbol, year(ts)::INTEGER AS year,
       (coalesce(product(1 + daily_return), 1) - 1) * 100 AS annual_return_pct,
       (coalesce(product(1 + daily_return), 1) - 1) * 100 > 0 AS positive, count(*) AS bars
FROM r GROUP BY symbol, year(ts)
"""

ANNUAL_RETURN_SUMMARY_SQL = f"""
WITH a AS ({ANNUAL_RETURNS_SQL}),
best AS (SELECT symbol, year, annual_return_pct,
                row_number() OVER (PARTITION BY symbol ORDER BY annual_return_pct DESC, year) AS rb,
                row_number() OVER (PARTITION BY symbol ORDER BY annual_return_pct, year) AS rw FROM a)
SELECT symbol, avg(annual_return_pct) AS mean_annual_return_pct,
       max(year) FILTER (WHERE rb = 1) AS best_year, max(annual_return_pct) AS best_return_pct,
       max(year) FILTER (WHERE rw = 1) AS worst_year, min(annual_return_pct) AS worst_return_pct
FROM best GROUP BY symbol
"""

GROWTH_KPIS_SQL = f"""
WITH {_DISTINCT}, g AS (
  SELECT symbol, arg_min(close, ts) FILTER (WHERE close IS NOT NULL) AS first_close,
         arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS last_close,
         (max(ts) FILTER (WHERE close IS NOT NULL) - min(ts) FILTER (WHERE close IS NOT NULL)) / 365.25 AS years
  FROM b GROUP BY symbol)
SELECT symbol, first_close, last_close,
       CASE WHEN first_close <> 0 THEN (last_close - first_close) / first_close * 100 END AS total_return_pct,
       years,
       CASE WHEN years > 0 AND first_close > 0 AND last_close > 0
            THEN (pow(last_close / first_close, 1 / years) - 1) * 100 END AS cagr_pct
FROM g
"""

VOLATILITY_SQL = f"""
WITH {_RETURNS}
SELECT symbol, stddev_samp(daily_return * 100) AS daily_volatility_pct,
       stddev_samp(daily_return * 100) * sqrt(252) AS annual_volatility_pct
FROM r GROUP BY symbol
"""

MAX_DRAWDOWN_SQL = f"""
WITH d AS ({DRAWDOWN_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY drawdown_pct, ts) AS rn
      FROM d WHERE drawdown_pct IS NOT NULL)
SELECT s.symbol, min(o.drawdown_pct) AS max_drawdown_pct, max(o.ts) FILTER (WHERE o.rn = 1) AS max_drawdown_date
FROM (SELECT DISTINCT symbol FROM bars) s LEFT JOIN o USING (symbol) GROUP BY s.symbol
"""

SHARPE_DAILY_SQL = f"""
WITH {_RETURNS}, s AS (SELECT symbol, avg(daily_return - 0.02 / 252) AS m, stddev_samp(daily_return - 0.02 / 252) AS sd
                       FROM r GROUP BY symbol)
SELECT symbol, CASE WHEN sd <> 0 THEN m / sd END AS sharpe_daily FROM s
"""

SHARPE_ANNUAL_SQL = f"""
WITH {_RETURNS}, s AS (SELECT symbol, avg(daily_return * 100) AS m, stddev_samp(daily_return * 100) AS sd
                       FROM r GROUP BY symbol)
SELECT symbol, CASE WHEN sd <> 0 THEN (m * 252 - 2) / (sd * sqrt(252)) END AS sharpe_annual FROM s
"""

RETURN_RISK_RATIO_SQL = f"""
WITH g AS ({GROWTH_KPIS_SQL}), v AS ({VOLATILITY_SQL})
SELECT symbol, CASE WHEN annual_volatility_pct <> 0 THEN cagr_pct / annual_volatility_pct END AS return_risk_ratio
FROM g JOIN v USING (symbol)
"""

SERIES_MEANS_SQL = f"""
WITH {_RETURNS}, q AS (SELECT *, daily_return * 100 AS daily_return_pct FROM r),
v AS (SELECT *, {_stddev(30, 'daily_return_pct', 'stddev_samp')} AS vol30 FROM q)
SELECT symbol, avg(vol30) AS mean_volatility_30_pct, avg(daily_return_pct) AS mean_daily_return_pct
FROM v GROUP BY symbol
"""

RETURN_HISTOGRAM_SQL = f"""
WITH {_RETURNS}, q AS (SELECT symbol, daily_return * 100 AS x FROM r WHERE daily_return IS NOT NULL),
e0 AS (SELECT symbol, min(x) AS lo0, max(x) AS hi0 FROM q GROUP BY symbol),
e AS (SELECT symbol, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM e0),
w AS (SELECT symbol, lo, (hi - lo) / 100 AS w FROM e),
c AS (SELECT q.symbol, least(100, CAST(floor((x - lo) / w) AS INTEGER) + 1) AS bin, count(*) AS cnt
      FROM q JOIN w USING (symbol) GROUP BY ALL),
g AS (SELECT symbol, lo, w, unnest(range(1, 101)) AS bin FROM w)
SELECT g.symbol, g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c ON g.symbol = c.symbol AND g.bin = c.bin
"""

_LATEST_SMA = (_DISTINCT + f", s AS (SELECT *, {_sma(50)} AS sma50, {_sma(200)} AS sma200, "
               "row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM b), "
               "l AS (SELECT symbol, ts, close, sma50, sma200 FROM s WHERE rn = 1)")

POSITION_VS_SMA_SQL = f"""
WITH {_LATEST_SMA}
SELECT symbol, ts, close, sma50, sma200,
       CASE WHEN sma50 <> 0 THEN (close - sma50) / sma50 * 100 END AS position_vs_sma50_pct,
       CASE WHEN sma200 <> 0 THEN (close - sma200) / sma200 * 100 END AS position_vs_sma200_pct
FROM l
"""

TREND_REGIME_SQL = f"""
WITH {_LATEST_SMA},
t AS (SELECT *, CASE WHEN round(close - sma50, 9) > 0 AND round(sma50 - sma200, 9) > 0 THEN 'strong_up'
                     WHEN round(close - sma50, 9) > 0 THEN 'moderate_up'
                     WHEN round(close - sma50, 9) < 0 AND round(sma50 - sma200, 9) < 0 THEN 'strong_down'
                     ELSE 'mixed' END AS trend FROM l)
SELECT symbol, ts, close, sma50, sma200, trend,
       CASE WHEN trend IN ('strong_up', 'moderate_up') THEN 'buy' WHEN trend = 'strong_down' THEN 'sell'
            ELSE 'wait' END AS signal
FROM t
"""

UPSERT_BARS_SQL = "SELECT DISTINCT * FROM bars"

SERIES_HEAD_TAIL_LAST_SQL = f"""
WITH {_DISTINCT}, r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)::INTEGER AS position FROM b)
SELECT symbol, ts, position, open, high, low, close, volume, adj_close FROM r WHERE position <= 10
"""

MISSING_WEEKDAYS_SQL = """
WITH s AS (SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM bars GROUP BY symbol),
c AS (SELECT symbol, CAST(unnest(generate_series(first_ts, last_ts, INTERVAL 1 DAY)) AS DATE) AS ts FROM s)
SELECT symbol, ts, dayname(ts) AS weekday FROM c
WHERE isodow(ts) <= 5 AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = c.symbol AND b.ts = c.ts)
"""

# Recursive indicators as recursive CTEs: the running value of each symbol is
# carried from one row number to the next.

_NUMBERED = ("b AS (SELECT DISTINCT symbol, ts, high, low, close FROM bars), "
             "n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM b)")

# EMA over non-NULL closes (alpha 0.1, at least 1 value), NULL on NULL closes.
EMA_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT symbol, ts, close FROM bars),
v AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k
      FROM b WHERE close IS NOT NULL),
e(symbol, k, y) AS (
  SELECT symbol, k, close FROM v WHERE k = 1
  UNION ALL
  SELECT v.symbol, v.k, 0.9 * e.y + 0.1 * v.close FROM e JOIN v ON v.symbol = e.symbol AND v.k = e.k + 1)
SELECT b.symbol, b.ts, e.y AS ema
FROM b LEFT JOIN v ON v.symbol = b.symbol AND v.ts = b.ts LEFT JOIN e ON e.symbol = v.symbol AND e.k = v.k
"""

RSI_SQL = f"""
WITH RECURSIVE {_NUMBERED},
g AS (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS change FROM n),
x AS (SELECT symbol, ts, close, rn, coalesce(greatest(change, 0), 0) AS gain,
             coalesce(greatest(-change, 0), 0) AS loss FROM g),
s(symbol, rn, ag, al) AS (
  SELECT symbol, rn, gain, loss FROM x WHERE rn = 1
  UNION ALL
  SELECT x.symbol, x.rn, (13 * s.ag + x.gain) / 14, (13 * s.al + x.loss) / 14
  FROM s JOIN x ON x.symbol = s.symbol AND x.rn = s.rn + 1)
SELECT x.symbol, x.ts, x.close,
       CASE WHEN x.rn < 14 THEN NULL WHEN s.al = 0 THEN 100.0 ELSE 100 - 100 / (1 + s.ag / s.al) END AS rsi
FROM x JOIN s ON s.symbol = x.symbol AND s.rn = x.rn
"""

RSI_EXTREMES_SQL = f"""
WITH r AS ({RSI_SQL})
SELECT symbol, ts, close, rsi, CASE WHEN rsi < 30 THEN 'oversold' ELSE 'overbought' END AS zone
FROM r WHERE rsi < 30 OR rsi > 70
"""

ATR_SQL = f"""
WITH RECURSIVE {_NUMBERED},
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM n),
t AS (SELECT symbol, ts, rn,
             CASE WHEN high IS NULL AND low IS NULL AND prev IS NULL THEN NULL
                  ELSE greatest(coalesce(high - low, -1e308), coalesce(abs(high - prev), -1e308),
                                coalesce(abs(low - prev), -1e308)) END AS tr0 FROM p),
tt AS (SELECT symbol, ts, CASE WHEN tr0 = -1e308 THEN NULL ELSE tr0 END AS tr FROM t),
v AS (SELECT symbol, ts, tr, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k FROM tt WHERE tr IS NOT NULL),
seed AS (SELECT symbol, avg(tr) AS a FROM v WHERE k <= 14 GROUP BY symbol HAVING count(*) = 14),
a(symbol, k, atr) AS (
  SELECT symbol, 14, a FROM seed
  UNION ALL
  SELECT v.symbol, v.k, (13 * a.atr + v.tr) / 14 FROM a JOIN v ON v.symbol = a.symbol AND v.k = a.k + 1)
SELECT tt.symbol, tt.ts, tt.tr, a.atr
FROM tt LEFT JOIN v ON v.symbol = tt.symbol AND v.ts = tt.ts LEFT JOIN a ON a.symbol = v.symbol AND a.k = v.k
"""

MACD_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT symbol, ts, close FROM bars),
v AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k
      FROM b WHERE close IS NOT NULL),
e(symbol, k, f, s) AS (
  SELECT symbol, k, close, close FROM v WHERE k = 1
  UNION ALL
  SELECT v.symbol, v.k, (1 - 2 / 13) * e.f + (2 / 13) * v.close, (1 - 2 / 27) * e.s + (2 / 27) * v.close
  FROM e JOIN v ON v.symbol = e.symbol AND v.k = e.k + 1),
m AS (SELECT symbol, k, f - s AS macd FROM e WHERE k >= 26),
g(symbol, k, sig) AS (
  SELECT symbol, k, macd FROM m WHERE k = 26
  UNION ALL
  SELECT m.symbol, m.k, (1 - 2 / 10) * g.sig + (2 / 10) * m.macd FROM g JOIN m ON m.symbol = g.symbol AND m.k = g.k + 1)
SELECT b.symbol, b.ts, m.macd, CASE WHEN g.k >= 34 THEN g.sig END AS macd_signal,
       m.macd - CASE WHEN g.k >= 34 THEN g.sig END AS macd_hist
FROM b LEFT JOIN v ON v.symbol = b.symbol AND v.ts = b.ts
LEFT JOIN m ON m.symbol = v.symbol AND m.k = v.k LEFT JOIN g ON g.symbol = v.symbol AND g.k = v.k
"""

SIGNAL_STRENGTH_SQL = f"""
WITH s AS ({MOVING_AVERAGES_SQL}), bb AS ({BOLLINGER_BANDS_SQL}), r AS ({RSI_SQL}), m AS ({MACD_SQL}),
j AS (SELECT s.symbol, s.ts, s.close, s.sma50, s.sma200, bb.lower, bb.upper, r.rsi, m.macd, m.macd_signal
      FROM s JOIN bb USING (symbol, ts) JOIN r USING (symbol, ts) JOIN m USING (symbol, ts)),
v AS (SELECT symbol, ts,
        (coalesce(round(sma50 - sma200, 9) > 0, false)::INTEGER + coalesce(round(rsi - 30, 9) < 0, false)::INTEGER
         + coalesce(round(macd - macd_signal, 9) > 0, false)::INTEGER
         + coalesce(round(close - lower, 9) < 0, false)::INTEGER) AS buy_votes,
        (coalesce(round(sma50 - sma200, 9) < 0, false)::INTEGER + coalesce(round(rsi - 70, 9) > 0, false)::INTEGER
         + coalesce(round(macd - macd_signal, 9) < 0, false)::INTEGER
         + coalesce(round(close - upper, 9) > 0, false)::INTEGER) AS sell_votes,
        close, rsi, macd, macd_signal, sma50, sma200
      FROM j)
SELECT symbol, ts, buy_votes, sell_votes, buy_votes - sell_votes AS strength FROM v
"""


def _recommendation(expr: str) -> str:
    return (f"CASE WHEN {expr} >= 3 THEN 'strong_buy' WHEN {expr} >= 1 THEN 'moderate_buy' "
            f"WHEN {expr} <= -3 THEN 'strong_sell' WHEN {expr} <= -1 THEN 'moderate_sell' ELSE 'wait' END")


SIGNAL_RECOMMENDATION_SQL = f"""
WITH v AS ({SIGNAL_STRENGTH_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS back FROM v)
SELECT symbol, ts, strength, {_recommendation('strength')} AS recommendation FROM l WHERE back = 1
"""

INDICATOR_SUMMARY_SQL = f"""
WITH s AS ({MOVING_AVERAGES_SQL}), r AS ({RSI_SQL}), m AS ({MACD_SQL}), a AS ({ATR_SQL}),
v AS ({SIGNAL_STRENGTH_SQL}), sh AS ({SHARPE_DAILY_SQL}),
j AS (SELECT s.symbol, s.ts, s.close, r.rsi, m.macd, m.macd_signal, s.sma50, s.sma200, a.atr, v.strength,
             row_number() OVER (PARTITION BY s.symbol ORDER BY s.ts DESC) AS back
      FROM s JOIN r USING (symbol, ts) JOIN m USING (symbol, ts) JOIN a USING (symbol, ts) JOIN v USING (symbol, ts))
SELECT j.symbol, j.ts, j.close, j.rsi, j.macd, j.macd_signal, j.sma50, j.sma200, j.atr, sh.sharpe_daily,
       {_recommendation('j.strength')} AS recommendation
FROM j JOIN sh USING (symbol) WHERE j.back = 1
"""

_FIGURES = f"""
g AS ({GROWTH_KPIS_SQL}), vol AS ({VOLATILITY_SQL}), t AS ({TREND_REGIME_SQL}), p AS ({POSITION_VS_SMA_SQL}),
sa AS ({SHARPE_ANNUAL_SQL}), md AS ({MAX_DRAWDOWN_SQL}), ar AS ({ANNUAL_RETURN_SUMMARY_SQL}),
c AS (SELECT g.symbol, g.total_return_pct, g.cagr_pct, vol.annual_volatility_pct, t.trend, t.signal,
             p.position_vs_sma50_pct, p.position_vs_sma200_pct, sa.sharpe_annual, md.max_drawdown_pct,
             md.max_drawdown_date, ar.mean_annual_return_pct, ar.best_year, ar.best_return_pct, ar.worst_year,
             ar.worst_return_pct,
             CASE WHEN vol.annual_volatility_pct <> 0 THEN g.cagr_pct / vol.annual_volatility_pct END
               AS return_risk_ratio,
             least(10, g.cagr_pct / 2) AS performance, greatest(0, 10 - vol.annual_volatility_pct / 3) AS risk,
             CASE WHEN t.signal = 'buy' THEN 8.0 ELSE 3.0 END AS technical
      FROM g JOIN vol USING (symbol) JOIN t USING (symbol) JOIN p USING (symbol) JOIN sa USING (symbol)
      JOIN md USING (symbol) JOIN ar USING (symbol)),
f AS (SELECT *, 0.4 * performance + 0.3 * risk + 0.3 * technical AS score FROM c)
"""

COMPOSITE_SCORE_SQL = f"WITH {_FIGURES} SELECT symbol, performance, risk, technical, score FROM f"

PERFORMANCE_REPORT_SQL = f"""
WITH {_FIGURES},
q AS (SELECT symbol,
        sum((open IS NULL)::INTEGER + (high IS NULL)::INTEGER + (low IS NULL)::INTEGER + (close IS NULL)::INTEGER
            + (volume IS NULL)::INTEGER) AS null_values,
        count(*) FILTER (WHERE coalesce(high < low, false) OR coalesce(close > high, false)
                         OR coalesce(close < low, false)) AS ohlc_violations
      FROM (SELECT DISTINCT * FROM bars) GROUP BY symbol),
rp AS (SELECT symbol, count(*) - count(DISTINCT ts) AS repeated_bars FROM bars GROUP BY symbol)
SELECT f.symbol, total_return_pct, cagr_pct, mean_annual_return_pct, best_year, best_return_pct, worst_year,
       worst_return_pct, annual_volatility_pct, max_drawdown_pct, max_drawdown_date, sharpe_annual AS sharpe,
       return_risk_ratio, position_vs_sma50_pct, position_vs_sma200_pct, trend, signal AS technical_signal, score,
       CASE WHEN score >= 7 THEN 'strong_buy' WHEN score >= 5 THEN 'moderate_buy' ELSE 'wait' END AS recommendation,
       CASE WHEN score >= 7 THEN 'high' WHEN score >= 5 THEN 'moderate' ELSE 'low' END AS confidence,
       null_values, repeated_bars, ohlc_violations
FROM f JOIN q USING (symbol) JOIN rp USING (symbol)
"""

KPI_SCORECARD_SQL = f"""
WITH {_FIGURES}
SELECT symbol, 1 AS position, 'total_return' AS kpi, total_return_pct AS value, NULL::INTEGER AS year,
       NULL::VARCHAR AS detail, CASE WHEN total_return_pct > 500 THEN 'excellent' ELSE 'good' END AS rating FROM f
UNION ALL SELECT symbol, 2, 'cagr', cagr_pct, NULL, NULL,
       CASE WHEN cagr_pct > 15 THEN 'excellent' ELSE 'good' END FROM f
UNION ALL SELECT symbol, 3, 'mean_annual_return', mean_annual_return_pct, NULL, NULL,
       CASE WHEN mean_annual_return_pct > 10 THEN 'positive' ELSE 'moderate' END FROM f
UNION ALL SELECT symbol, 4, 'best_year', best_return_pct, best_year, NULL,
       CASE WHEN best_return_pct IS NOT NULL THEN 'very_strong' ELSE 'n/a' END FROM f
UNION ALL SELECT symbol, 5, 'worst_year', worst_return_pct, worst_year, NULL,
       CASE WHEN worst_return_pct < -20 THEN 'warning' ELSE 'acceptable' END FROM f
UNION ALL SELECT symbol, 6, 'annual_volatility', annual_volatility_pct, NULL, NULL,
       CASE WHEN annual_volatility_pct < 30 THEN 'moderate' ELSE 'high' END FROM f
UNION ALL SELECT symbol, 7, 'max_drawdown', max_drawdown_pct, NULL, NULL,
       CASE WHEN max_drawdown_pct < -30 THEN 'large' ELSE 'acceptable' END FROM f
UNION ALL SELECT symbol, 8, 'sharpe', sharpe_annual, NULL, NULL,
       CASE WHEN sharpe_annual > 0.5 THEN 'good' ELSE 'weak' END FROM f
UNION ALL SELECT symbol, 9, 'return_risk', return_risk_ratio, NULL, NULL,
       CASE WHEN return_risk_ratio > 0.5 THEN 'excellent' ELSE 'moderate' END FROM f
UNION ALL SELECT symbol, 10, 'position_vs_sma50', position_vs_sma50_pct, NULL, NULL,
       CASE WHEN position_vs_sma50_pct > 0 THEN 'above' ELSE 'below' END FROM f
UNION ALL SELECT symbol, 11, 'position_vs_sma200', position_vs_sma200_pct, NULL, NULL,
       CASE WHEN position_vs_sma200_pct > 0 THEN 'above' ELSE 'below' END FROM f
UNION ALL SELECT symbol, 12, 'trend', NULL, NULL, trend,
       CASE WHEN trend IN ('strong_up', 'moderate_up') THEN 'green' ELSE 'red' END FROM f
UNION ALL SELECT symbol, 13, 'technical_signal', NULL, NULL, signal,
       CASE WHEN signal = 'buy' THEN 'positive' ELSE 'negative' END FROM f
"""

SERIES_FEATURES_SQL = f"""
WITH d AS ({DAILY_RETURNS_SQL}), l AS ({LOG_RETURNS_SQL}), c AS ({CUMULATIVE_RETURNS_SQL}),
v AS ({ROLLING_VOLATILITY_SQL}), s AS ({MOVING_AVERAGES_SQL}), dd AS ({DRAWDOWN_SQL}),
b AS (SELECT DISTINCT symbol, ts, high, low, close FROM bars)
SELECT b.symbol, b.ts, b.close, d.daily_return_pct, l.log_return, c.cumulative_return_pct,
       year(b.ts)::INTEGER AS year, month(b.ts)::INTEGER AS month, quarter(b.ts)::INTEGER AS quarter,
       v.volatility_30_pct, v.volatility_90_pct,
       CASE WHEN b.close <> 0 THEN (b.high - b.low) / b.close * 100 END AS daily_range_pct,
       s.sma20, s.sma50, s.sma200, dd.drawdown_pct
FROM b JOIN d USING (symbol, ts) JOIN l USING (symbol, ts) JOIN c USING (symbol, ts) JOIN v USING (symbol, ts)
JOIN s USING (symbol, ts) JOIN dd USING (symbol, ts)
"""

MARKET_EXPOSURE_SQL = f"""
WITH r AS (SELECT symbol, ts, daily_return AS r FROM ({DAILY_RETURNS_SQL})),
m AS (SELECT symbol, r, CASE WHEN r IS NOT NULL THEN avg(r) OVER (PARTITION BY ts) END AS m FROM r)
SELECT symbol, count(r) AS days, CASE WHEN max(m) - min(m) > 1e-12 THEN covar_pop(r, m) / var_pop(m) END AS beta,
       CASE WHEN max(m) - min(m) > 1e-12 AND max(r) - min(r) > 1e-12 THEN corr(r, m) END AS correlation
FROM m GROUP BY symbol
"""

DAILY_BARS_FROM_MINUTES_SQL = """
WITH b AS (SELECT DISTINCT * FROM minute_bars)
SELECT symbol, ts::DATE AS day, arg_min(open, ts) FILTER (open IS NOT NULL), max(high), min(low),
       arg_max(close, ts) FILTER (close IS NOT NULL), sum(volume), NULL FROM b GROUP BY 1, 2
"""
