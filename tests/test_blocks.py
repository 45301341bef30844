"""Indicators in blocks equal those of one pass, and trades equal a plain loop; all prices are made up."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketops.operators import blocks, indicators, series
from marketops.operators.trades import signal_trades

COLUMNS = ["sma50", "sma200", "middle", "upper", "lower", "tr", "atr", "rsi", "macd", "macd_signal", "macd_hist"]


def minute_bars(seed, lengths):
    draw, rows = random.Random(seed), []
    for symbol, n in lengths.items():
        price = 100.0
        for i in range(n):
            price = max(1.0, price + draw.gauss(0, 1))
            bar = [price + draw.random(), price - draw.random(), round(price, 2)]
            bar = [None if draw.random() < 0.04 else v for v in bar]
            rows.append((symbol, datetime(2023, 1, 2) + timedelta(minutes=i * 7), *bar))
    return rows


def test_blocks_equal_one_pass(spark):
    rows = minute_bars(4, {"LONG": 1500, "SHORT": 9, "MIDDLE": 260, "FLAT": 0})
    rows += [("FLAT", datetime(2023, 1, 2) + timedelta(hours=i), 5.0, 5.0, 5.0) for i in range(300)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, high double, low double, close double")
    whole = indicators.with_recursive_indicators(series.with_bollinger(series.with_moving_averages(bars, (50, 200))))
    want = {(r.symbol, r.ts): r for r in whole.collect()}
    # Blocks of a day, and blocks so short that averages start several blocks after the first.
    for block in (None, F.floor(F.unix_timestamp(F.col("ts").cast("timestamp")) / 1800)):
        found = blocks.with_blocked_indicators(bars, block).collect()
        assert len(found) == len(want)
        for r in found:
            for c in COLUMNS:
                a, b = r[c], want[r.symbol, r.ts][c]
                b = None if b is not None and math.isnan(b) else b
                assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)), (r.symbol, r.ts, c, a, b)
    assert blocks.with_blocked_indicators(bars.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_trades_equal_a_plain_loop(spark, seed):
    draw, rows = random.Random(seed), []
    for symbol in "AB":
        rows += [(symbol, datetime(2023, 1, 2) + timedelta(hours=i), draw.choice([None, -1.0, 0.0, float("nan"), 1.5, 2.0, 3.0]),
                  draw.choice([-3, -1, 0, 1, 4])) for i in range(150)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double, strength int").repartition(4)

    def loop(rows):
        trades = []
        for symbol in "AB":
            held, n = None, 0
            for _, ts, close, strength in (r for r in rows if r[0] == symbol):
                if close is None or not close > 0:
                    continue
                if held is None and strength >= 1:
                    held, n = (ts, close), n + 1
                elif held and strength <= -1:
                    trades.append((symbol, n, *held, ts, close, (close / held[1] - 1) * 100))
                    held = None
            if held:
                trades.append((symbol, n, *held, None, None, None))
        return trades

    found = sorted(tuple(r) for r in signal_trades(bars).collect())
    assert found == loop(rows)
    early = [r for r in rows if r[1] < datetime(2023, 1, 5)]
    closed = {t for t in loop(early) if t[4]}
    assert closed <= set(found)
