"""Rule-based votes, regimes, scores and verdicts.

Every rule chain takes the first matching branch, and a comparison with a
missing value is false.  Differences are rounded (see
:data:`marketops.functions.columns.COMPARE_DECIMALS`) before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketops.functions.columns import flag, gt, lt, safe_div
from marketops.operators.series import KEY

RSI_OVERSOLD = 30.0
RSI_OVERBOUGHT = 70.0


def with_signal_strength(df: DataFrame) -> DataFrame:
    """Buy and sell votes of four indicators and their difference.

    Buy: sma50 > sma200, rsi < 30, macd > signal, close < lower band.
    Sell: sma50 < sma200, rsi > 70, macd < signal, close > upper band.
    """
    buy = (flag(gt("sma50", "sma200")) + flag(lt("rsi", RSI_OVERSOLD))
           + flag(gt("macd", "macd_signal")) + flag(lt("close", "lower")))
    sell = (flag(lt("sma50", "sma200")) + flag(gt("rsi", RSI_OVERBOUGHT))
            + flag(lt("macd", "macd_signal")) + flag(gt("close", "upper")))
    return (df.withColumn("buy_votes", buy.cast("int")).withColumn("sell_votes", sell.cast("int"))
            .withColumn("strength", (F.col("buy_votes") - F.col("sell_votes")).cast("int")))


def strength_recommendation(strength: str | Column = "strength") -> Column:
    s = F.col(strength) if isinstance(strength, str) else strength
    return (F.when(s >= 3, "strong_buy").when(s >= 1, "moderate_buy").when(s <= -3, "strong_sell")
            .when(s <= -1, "moderate_sell").otherwise("wait"))


def rsi_zone(rsi: str | Column = "rsi") -> Column:
    r = F.col(rsi) if isinstance(rsi, str) else rsi
    return F.when(r < RSI_OVERSOLD, "oversold").when(r > RSI_OVERBOUGHT, "overbought")


def with_position_vs_sma(df: DataFrame) -> DataFrame:
    """Percent distance of close from its 50- and 200-bar averages."""
    return df.withColumns({
        "position_vs_sma50_pct": safe_div(F.col("close") - F.col("sma50"), F.col("sma50")) * 100,
        "position_vs_sma200_pct": safe_div(F.col("close") - F.col("sma200"), F.col("sma200")) * 100,
    })


def with_trend_regime(df: DataFrame) -> DataFrame:
    """Trend regime of close against the two averages, and its trading signal."""
    up_fast, up_slow = gt("close", "sma50"), gt("sma50", "sma200")
    down_fast, down_slow = lt("close", "sma50"), lt("sma50", "sma200")
    trend = (F.when(up_fast & up_slow, "strong_up").when(up_fast, "moderate_up")
             .when(down_fast & down_slow, "strong_down").otherwise("mixed"))
    df = df.withColumn("trend", trend)
    signal = (F.when(F.col("trend").isin("strong_up", "moderate_up"), "buy")
              .when(F.col("trend") == "strong_down", "sell").otherwise("wait"))
    return df.withColumn("signal", signal)


def with_composite_score(df: DataFrame, cagr: str = "cagr_pct", vol: str = "annual_volatility_pct",
                         signal: str = "signal") -> DataFrame:
    """40% performance, 30% risk, 30% technical; NULL when growth or volatility is missing.

    performance = min(10, CAGR / 2) with no lower bound; risk = max(0, 10 -
    volatility / 3); technical = 8 on a buy signal, else 3.
    """
    c, v = F.col(cagr), F.col(vol)
    performance = F.when(c.isNotNull(), F.least(F.lit(10.0), c / 2))
    risk = F.when(v.isNotNull(), F.greatest(F.lit(0.0), 10 - v / 3))
    technical = F.when(F.col(signal) == "buy", F.lit(8.0)).otherwise(F.lit(3.0))
    df = df.withColumns({"performance": performance, "risk": risk, "technical": technical})
    return df.withColumn("score", 0.4 * F.col("performance") + 0.3 * F.col("risk") + 0.3 * F.col("technical"))


def with_investment_recommendation(df: DataFrame) -> DataFrame:
    """Verdict and confidence from the composite score, with a justification quoting the inputs."""
    s = F.col("score")
    df = df.withColumns({
        "recommendation": F.when(s >= 7, "strong_buy").when(s >= 5, "moderate_buy").otherwise("wait"),
        "confidence": F.when(s >= 7, "high").when(s >= 5, "moderate").otherwise("low"),
    })

    def figure(c: str) -> Column:
        return F.coalesce(F.format_number(F.col(c), 2), F.lit("n/a"))

    justification = F.concat(
        F.lit("CAGR "), figure("cagr_pct"), F.lit("% a year, annual volatility "),
        figure("annual_volatility_pct"), F.lit("%, trend "), F.coalesce(F.col("trend"), F.lit("unknown")))
    return df.withColumn("justification", justification)


# The thirteen scorecard rows: position, kpi, value column, test, rating if true, rating if false.
SCORECARD = [
    (1, "total_return", "total_return_pct", (">", 500.0), "excellent", "good"),
    (2, "cagr", "cagr_pct", (">", 15.0), "excellent", "good"),
    (3, "mean_annual_return", "mean_annual_return_pct", (">", 10.0), "positive", "moderate"),
    (4, "best_year", "best_return_pct", ("notnull", None), "very_strong", "n/a"),
    (5, "worst_year", "worst_return_pct", ("<", -20.0), "warning", "acceptable"),
    (6, "annual_volatility", "annual_volatility_pct", ("<", 30.0), "moderate", "high"),
    (7, "max_drawdown", "max_drawdown_pct", ("<", -30.0), "large", "acceptable"),
    (8, "sharpe", "sharpe", (">", 0.5), "good", "weak"),
    (9, "return_risk", "return_risk_ratio", (">", 0.5), "excellent", "moderate"),
    (10, "position_vs_sma50", "position_vs_sma50_pct", (">", 0.0), "above", "below"),
    (11, "position_vs_sma200", "position_vs_sma200_pct", (">", 0.0), "above", "below"),
]


def _rating(value: Column, test: tuple, yes: str, no: str) -> Column:
    op, bound = test
    if op == "notnull":
        cond = value.isNotNull()
    elif op == ">":
        cond = value > bound
    else:
        cond = value < bound
    return F.when(cond, yes).otherwise(no)


def kpi_scorecard(report: DataFrame) -> DataFrame:
    """Thirteen rated rows per symbol from a wide performance report.

    The rows are built as an array of structs and exploded in place
    (``inline``), so the scorecard is a projection of the report with no
    shuffle.
    """
    rows = []
    for position, kpi, column, test, yes, no in SCORECARD:
        value = F.col(column).cast("double")
        year = (F.col("best_year") if position == 4 else F.col("worst_year") if position == 5
                else F.lit(None)).cast("int")
        rows.append(F.struct(F.lit(position).alias("position"), F.lit(kpi).alias("kpi"),
                             value.alias("value"), year.alias("year"),
                             F.lit(None).cast("string").alias("detail"),
                             _rating(value, test, yes, no).alias("rating")))
    rows.append(F.struct(F.lit(12).alias("position"), F.lit("trend").alias("kpi"),
                         F.lit(None).cast("double").alias("value"), F.lit(None).cast("int").alias("year"),
                         F.col("trend").alias("detail"),
                         F.when(F.col("trend").isin("strong_up", "moderate_up"), "green").otherwise("red")
                         .alias("rating")))
    rows.append(F.struct(F.lit(13).alias("position"), F.lit("technical_signal").alias("kpi"),
                         F.lit(None).cast("double").alias("value"), F.lit(None).cast("int").alias("year"),
                         F.col("technical_signal").alias("detail"),
                         F.when(F.col("technical_signal") == "buy", "positive").otherwise("negative")
                         .alias("rating")))
    return report.select(KEY, F.inline(F.array(*rows))).select(
        KEY, F.col("position").cast("int").alias("position"), "kpi", "value", "year", "detail", "rating")
