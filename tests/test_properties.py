"""Random short series (NULL closes, zero closes, repeated bars) against plain definitions."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketops.operators import series as ser
from marketops.sources.schemas import BARS

D0 = dt.date(2020, 1, 1)

closes = st.lists(st.one_of(st.none(), st.just(0.0), st.floats(min_value=1, max_value=500, allow_nan=False)),
                  min_size=1, max_size=40)


def frame(spark, values, repeats):
    rows = [("S", D0 + dt.timedelta(days=i), v, v, v, v, 1, None) for i, v in enumerate(values)]
    rows += [rows[i % len(rows)] for i in repeats]
    return spark.createDataFrame(rows, BARS)


def sma_def(values, n):
    out = []
    for i in range(len(values)):
        w = values[max(0, i - n + 1): i + 1]
        out.append(sum(w) / n if len(w) == n and all(x is not None for x in w) else None)
    return out


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=closes, repeats=st.lists(st.integers(min_value=0, max_value=39), max_size=5))
def test_series_columns_follow_their_definitions(spark, values, repeats):
    df = ser.series_input(frame(spark, values, repeats))
    df = ser.with_drawdown(ser.with_daily_returns(df))
    df = ser.with_crossover(ser.with_moving_averages(df, (2, 3, 35)), fast=2, slow=3)
    rows = df.orderBy("ts").collect()
    assert len(rows) == len(values)
    sma3, sma35, sma2 = sma_def(values, 3), sma_def(values, 35), sma_def(values, 2)
    peak = None
    prev_d = None
    for i, r in enumerate(rows):
        prev = values[i - 1] if i else None
        c = values[i]
        ret = c / prev - 1 if c is not None and prev not in (None, 0.0) else None
        assert same(r["daily_return"], ret)
        if c is not None:
            peak = c if peak is None else max(peak, c)
        dd = (c - peak) / peak * 100 if c is not None and peak not in (None, 0.0) else None
        assert same(r["running_peak"], peak) and same(r["drawdown_pct"], dd)
        assert same(r["sma3"], sma3[i]) and same(r["sma35"], sma35[i])
        d = round(sma2[i] - sma3[i], 9) if sma2[i] is not None and sma3[i] is not None else None
        sig = 0
        if d is not None and prev_d is not None:
            sig = 1 if d > 0 and prev_d <= 0 else -1 if d < 0 and prev_d >= 0 else 0
        assert r["signal"] == sig
        prev_d = d


def test_long_averages_hold_only_the_bars_of_their_window(spark):
    values = [100 + 7 * math.sin(i) for i in range(260)]
    values[3], values[25] = None, 1e12  # neither may show once it has left the window
    rows = ser.with_averages_by_parts(ser.series_input(frame(spark, values, []))).orderBy("ts").collect()
    for n in (20, 50, 200):
        assert all(same(r[f"sma{n}"], x) for r, x in zip(rows, sma_def(values, n), strict=True))
