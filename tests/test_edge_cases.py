"""Hand-made series and rows with expected values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketops.operators import cleaning, indicators, quality, risk, scoring
from marketops.operators import series as ser
from marketops.sources.schemas import BARS

D0 = dt.date(2024, 1, 1)


def bars(spark, closes, symbol="AAA", highs=None, lows=None, opens=None):
    def num(x):
        return None if x is None else float(x)

    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c
        lo = lows[i] if lows else c
        o = opens[i] if opens else c
        rows.append((symbol, D0 + dt.timedelta(days=i), num(o), num(h), num(lo), num(c), 100, None))
    return spark.createDataFrame(rows, BARS)


def column(df, name):
    return [r[name] for r in df.orderBy("symbol", "ts").select(name).collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, abs=tol)


def test_daily_and_cumulative_returns(spark):
    df = ser.with_cumulative_returns(ser.series_input(bars(spark, [100, 110, 99, 99, 121])))
    approx(column(df, "daily_return_pct"), [None, 10, -10, 0, 22.222222])
    approx(column(df, "cumulative_return_pct"), [None, 10, -1, -1, 21])


def test_null_close_breaks_two_returns_without_filling(spark):
    df = ser.with_daily_returns(ser.series_input(bars(spark, [100, None, 110, 121])))
    approx(column(df, "daily_return"), [None, None, None, 0.1])


def test_previous_close_of_zero_gives_null(spark):
    df = ser.with_log_returns(ser.with_daily_returns(ser.series_input(bars(spark, [0.0, 5.0, 10.0]))))
    approx(column(df, "daily_return"), [None, None, 1.0])
    approx(column(df, "log_return"), [None, None, 0.693147])


def test_moving_average_needs_a_full_window(spark):
    df = ser.with_moving_averages(ser.series_input(bars(spark, [100, 110, 99, 99, 121])), (3,))
    approx(column(df, "sma3"), [None, None, 103, 102.666667, 106.333333])


def test_repeated_bars_count_once(spark):
    base = bars(spark, [100, 110, 99, 99, 121])
    df = ser.with_moving_averages(ser.series_input(base.unionByName(base.limit(2))), (3,))
    approx(column(df, "sma3"), [None, None, 103, 102.666667, 106.333333])


def test_drawdown_and_first_day_of_the_deepest_point(spark):
    s = ser.series_input(bars(spark, [100, 110, 99, 99, 121]))
    approx(column(ser.with_drawdown(s), "drawdown_pct"), [0, 0, -10, -10, 0])
    row = risk.max_drawdown(s).first()
    assert row["max_drawdown_pct"] == pytest.approx(-10)
    assert row["max_drawdown_date"] == D0 + dt.timedelta(days=2)


def test_crossover_signals(spark):
    df = ser.with_crossover(ser.series_input(bars(spark, [3, 2, 1, 2, 3, 2, 1])), fast=2, slow=3)
    assert column(df, "signal") == [0, 0, 0, 0, 1, 0, -1]


def test_ema_is_seeded_with_the_first_close():
    import numpy as np
    assert list(indicators.ewm_values(np.array([1.0, 2.0, 3.0]), 0.5)) == [1.0, 1.5, 2.25]
    out = indicators.ewm_values(np.array([1.0, np.nan, 3.0]), 0.5, min_periods=2)
    assert np.isnan(out[0]) and np.isnan(out[1]) and out[2] == 2.0


def test_rsi_with_wilder_smoothing():
    import numpy as np
    out = indicators.rsi_values(np.array([10.0, 11.0, 10.0, 12.0]), 2)
    assert np.isnan(out[0])
    assert list(np.round(out[1:], 6)) == [100.0, 33.333333, 81.818182]


def test_atr_seeded_with_the_mean_true_range(spark):
    df = bars(spark, [10, 12, 9], highs=[11, 13, 12], lows=[9, 11, 8])
    out = indicators.with_recursive_indicators(ser.series_input(df), atr_n=2)
    approx(column(out, "tr"), [2, 3, 4])
    approx(column(out, "atr"), [None, 2.5, 3.25])


def test_indicators_keep_other_columns_and_null_closes(spark):
    df = bars(spark, [float(x) for x in range(1, 40)] + [None] + [40.0])
    out = indicators.with_recursive_indicators(ser.series_input(df), ema_alpha=1.0)
    rows = out.orderBy("ts").collect()
    assert rows[-2]["ema"] is None and rows[-2]["macd"] is None
    assert rows[-1]["ema"] == 40.0
    assert rows[0]["rsi"] is None and rows[13]["rsi"] == 100.0
    assert rows[24]["macd"] is None and rows[25]["macd"] is not None
    assert rows[32]["macd_signal"] is None and rows[33]["macd_signal"] is not None
    assert set(out.columns) >= set(BARS.fieldNames())


def test_histogram_keeps_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([("A", D0, float(x)) for x in range(5)],
                               "symbol string, ts date, daily_return_pct double")
    hist = risk.return_histogram(df, bins=2).orderBy("bin").collect()
    assert [r["count"] for r in hist] == [2, 3]


def test_single_bar_and_constant_close_give_null_ratios(spark):
    single = ser.series_input(bars(spark, [100.0]))
    assert risk.growth_kpis(single).first()["cagr_pct"] is None
    assert risk.sharpe_daily(ser.with_daily_returns(single)).first()["sharpe_daily"] is None
    flat = ser.with_daily_returns(ser.series_input(bars(spark, [5.0] * 10)))
    assert risk.sharpe_daily(flat).first()["sharpe_daily"] is None
    assert risk.sharpe_annual(flat).first()["sharpe_annual"] is None


def test_annual_returns_compound_to_the_total_return(spark):
    closes = [100 + (i % 7) * 3 - i * 0.1 for i in range(800)]
    s = ser.with_daily_returns(ser.series_input(bars(spark, closes)))
    annual = risk.annual_returns(s).collect()
    growth = 1.0
    for r in annual:
        growth *= 1 + r["annual_return_pct"] / 100
    total = risk.growth_kpis(s).first()["total_return_pct"]
    assert (growth - 1) * 100 == pytest.approx(total, rel=1e-9)


def test_network_rules_split_rows(spark):
    rows = [(1, "a", "b", -1, 5, 5, "open"), (2, "a", "b", 0, 5, 5, "open"), (3, "a", "b", 65535, 5, 5, "open"),
            (4, "a", "b", 65536, 5, 5, "open"), (5, "a", "b", None, 5, 5, "open"),
            (6, "a", "b", 70000, -1, 5, "open"), (7, "a", "b", 80, 5, -1, "open")]
    from marketops.sources.schemas import NETWORK_LOGS
    df = spark.createDataFrame(rows, NETWORK_LOGS)
    kept = sorted(r["log_id"] for r in cleaning.keep_valid(df, cleaning.network_keep()).collect())
    tagged = sorted((r["rule"], r["log_id"]) for r in cleaning.tag_rejects(df, cleaning.network_rules()).collect())
    nowhere = [r["log_id"] for r in cleaning.unclassified(df, cleaning.network_keep(),
                                                          cleaning.network_rules()).collect()]
    assert kept == [2, 3, 7]
    assert tagged == [("bytes", 6), ("port", 1), ("port", 4), ("port", 6)]
    assert nowhere == [5]


def test_zero_amount_kept_and_nan_amount_nowhere(spark):
    from marketops.sources.schemas import TRANSACTIONS
    rows = [(1, 0.0, "PayPal", "01/04/2027 00:00:00"), (2, -3.0, "PayPal", "02/04/2027 00:00:00"),
            (3, float("nan"), "PayPal", None), (4, None, "PayPal", None)]
    tx = cleaning.clean_transactions(spark.createDataFrame(rows, TRANSACTIONS))
    kept = tx.where(cleaning.transaction_keep()).collect()
    assert [r["transaction_id"] for r in kept] == [1]
    assert kept[0]["date"] == dt.datetime(2027, 4, 1)
    rejected = tx.where(cleaning.transaction_rules()["amount"]).collect()
    assert [r["transaction_id"] for r in rejected] == [2]


def test_unparseable_time_fails_the_job(spark):
    from marketops.sources.schemas import APP_LOGS
    df = spark.createDataFrame([(1, 1, "login", "success", "2026-01-05 10:00:00"),
                                (2, 1, "login", "success", "05/01/2026 10:00")], APP_LOGS)
    with pytest.raises(Exception):
        cleaning.clean_app_logs(df).collect()


def test_ohlc_repair_and_violations(spark):
    df = bars(spark, [9.0], highs=[11.0], lows=[10.0], opens=[12.0])
    flagged = ser.ohlc_violations(df).first()
    assert flagged["close_below_low"] and not flagged["high_below_low"]
    fixed = ser.repair_ohlc(df).first()
    assert (fixed["high"], fixed["low"]) == (12.0, 9.0)


def test_duplicate_rows_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 2)], "a int, b int")
    assert quality.duplicate_rows({"t": df}).first()["duplicates"] == 1


def test_votes_with_missing_indicators(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None, None, None)],
                               "sma50 double, sma200 double, rsi double, macd double, macd_signal double, "
                               "close double, lower double, upper double")
    r = scoring.with_signal_strength(df).first()
    assert (r["buy_votes"], r["sell_votes"], r["strength"]) == (0, 0, 0)


def test_recommendation_thresholds(spark):
    df = spark.createDataFrame([(3,), (1,), (0,), (-1,), (-3,)], "strength int")
    got = [r[0] for r in df.select(scoring.strength_recommendation("strength")).collect()]
    assert got == ["strong_buy", "moderate_buy", "wait", "moderate_sell", "strong_sell"]


def test_trend_regimes(spark):
    df = spark.createDataFrame([(3.0, 2.0, 1.0), (3.0, 2.0, 4.0), (1.0, 2.0, 3.0), (1.0, 3.0, 2.0)],
                               "close double, sma50 double, sma200 double")
    got = [(r["trend"], r["signal"]) for r in scoring.with_trend_regime(df).collect()]
    assert got == [("strong_up", "buy"), ("moderate_up", "buy"), ("strong_down", "sell"), ("mixed", "wait")]


def test_composite_score_and_verdict(spark):
    df = spark.createDataFrame([(20.0, 15.0, "buy"), (10.0, 12.0, "buy"), (-10.0, 45.0, "sell"),
                                (None, 10.0, "buy")],
                               "cagr_pct double, annual_volatility_pct double, signal string")
    rows = scoring.with_investment_recommendation(scoring.with_composite_score(df).withColumn(
        "trend", F.lit("mixed"))).collect()
    approx([r["score"] for r in rows], [7.9, 6.2, -1.1, None])
    assert [r["recommendation"] for r in rows] == ["strong_buy", "moderate_buy", "wait", "wait"]
    assert [r["confidence"] for r in rows] == ["high", "moderate", "low", "low"]


def test_future_weekdays_skip_the_weekend(spark):
    for anchor in (dt.date(2024, 1, 5), dt.date(2024, 1, 6)):
        df = spark.createDataFrame([("A", anchor, 1.0)], "symbol string, ts date, close double")
        got = [r["ts"] for r in ser.future_business_days(df, 2).orderBy("step").collect()]
        assert got == [dt.date(2024, 1, 8), dt.date(2024, 1, 9)]


def test_symbols_do_not_affect_each_other(spark):
    a = bars(spark, [100, 101, 103, 102, 104, 108], symbol="A")
    b = bars(spark, [50, 40, 45, 60, 30, 20], symbol="B")
    alone = column(ser.with_moving_averages(ser.series_input(a), (3,)), "sma3")
    together = ser.with_moving_averages(ser.series_input(a.unionByName(b)), (3,))
    assert column(together.where("symbol = 'A'"), "sma3") == alone


def test_changing_a_later_bar_keeps_earlier_values(spark):
    base = [100.0 + i for i in range(30)]
    changed = base[:-1] + [1.0]
    one = indicators.with_recursive_indicators(ser.series_input(bars(spark, base)))
    two = indicators.with_recursive_indicators(ser.series_input(bars(spark, changed)))
    assert column(one, "rsi")[:-1] == column(two, "rsi")[:-1]
    assert column(one, "macd")[:-1] == column(two, "macd")[:-1]


def test_forecast_feature_updates():
    import numpy as np

    from marketops.operators.forecast import next_features
    current = np.array([[1.0, 2, 3, 4, 5, 6, 7]])
    assert list(next_features(current, np.ones((1, 200)), np.array([9.0]), "rotate")[0]) == [2, 3, 4, 5, 6, 7, 9]
    closes = np.arange(1.0, 201.0)[None, :]
    rebuilt = next_features(current, closes, np.array([500.0]))[0]
    window = list(range(2, 201)) + [500]
    assert list(rebuilt[:5]) == [500, 500, 500, 500, 5]
    assert rebuilt[5] == pytest.approx(sum(window[-50:]) / 50)
    assert rebuilt[6] == pytest.approx(sum(window) / 200)


def test_kpi_display_text(spark):
    from marketops.functions.columns import format_kpi
    df = spark.createDataFrame([(12.345, 2019, dt.date(2020, 3, 1)), (None, None, None)],
                               "v double, y int, d date")
    rows = df.select(format_kpi("v", "signed_percent").alias("a"), format_kpi("v", "percent_year", "y").alias("b"),
                     format_kpi("d", "date").alias("c")).collect()
    assert tuple(rows[0]) == ("+12.35%", "12.35% (2019)", "2020-03-01")
    assert tuple(rows[1]) == (None, None, None)


def test_results_ignore_row_order_and_partitioning(spark):
    import os

    from marketops.operators import indicators as ind
    from tests.conftest import data_dir
    raw = spark.read.parquet(os.path.join(data_dir("sf0.01"), "bars.parquet"))
    shuffled = raw.repartition(7).orderBy(F.rand(11))

    def result(df):
        s = ind.with_recursive_indicators(ser.with_moving_averages(ser.series_input(df), (50, 200)))
        return sorted(tuple(r) for r in s.select("symbol", "ts", "sma50", "sma200", "rsi", "macd", "atr").collect())

    assert result(raw) == result(shuffled)


def test_heatmap_fills_missing_pairs_with_zero(spark):
    from marketops.operators import traffic
    rows = spark.createDataFrame([("a", 1)] * 5 + [("a", 2)] * 3 + [("b", 1)] * 2, "src_ip string, port bigint")
    cells = sorted(tuple(r) for r in traffic.traffic_heatmap(rows, k=15).collect())
    assert cells == [("a", 1, 5), ("a", 2, 3), ("b", 1, 2), ("b", 2, 0)]
    top = sorted(tuple(r) for r in traffic.heatmap_top_keys(rows, k=1).collect())
    assert top == [("port", "1", 7, 1), ("src_ip", "a", 8, 1)]
    matrix = traffic.traffic_heatmap_matrix(rows, k=15).collect()
    assert [tuple(r) for r in matrix] == [("a", 5, 3), ("b", 2, 0)]
