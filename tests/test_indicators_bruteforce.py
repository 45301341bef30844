"""Recursive indicators and votes against plain Python loops written from their definitions."""

import math
import os

import pyarrow.parquet as pq
import pytest

from marketops.plans import market
from tests.conftest import data_dir

SCALE = "sf0.01"


def series_by_symbol(scale=SCALE):
    """Distinct bars per symbol in ts order, as lists of dicts."""
    table = pq.read_table(os.path.join(data_dir(scale), "bars.parquet")).to_pylist()
    seen, out = set(), {}
    for r in table:
        k = (r["symbol"], r["ts"])
        if k in seen:
            continue
        seen.add(k)
        out.setdefault(r["symbol"], []).append(r)
    for rows in out.values():
        rows.sort(key=lambda r: r["ts"])
    return out


def ema_loop(values, alpha, min_periods=1):
    out, y, seen = [], None, 0
    for v in values:
        if v is None:
            out.append(None)
            continue
        seen += 1
        y = v if y is None else (1 - alpha) * y + alpha * v
        out.append(y if seen >= min_periods else None)
    return out


def rsi_loop(closes, n=14):
    out, ag, al = [], None, None
    for i, c in enumerate(closes):
        prev = closes[i - 1] if i else None
        change = c - prev if c is not None and prev is not None else None
        g = max(change, 0.0) if change is not None else 0.0
        lo = max(-change, 0.0) if change is not None else 0.0
        ag = g if ag is None else (ag * (n - 1) + g) / n
        al = lo if al is None else (al * (n - 1) + lo) / n
        if i < n - 1:
            out.append(None)
        else:
            out.append(100.0 if al == 0 else 100 - 100 / (1 + ag / al))
    return out


def macd_loop(closes):
    e12 = ema_loop(closes, 2 / 13)
    e26 = ema_loop(closes, 2 / 27)
    line, count = [], 0
    for c, a, b in zip(closes, e12, e26):
        if c is None:
            line.append(None)
            continue
        count += 1
        line.append(a - b if count >= 26 else None)
    signal = ema_loop(line, 2 / 10, min_periods=9)
    return line, signal


def atr_loop(rows, n=14):
    out, atr, trs = [], None, []
    prev_close = None
    for i, r in enumerate(rows):
        terms = []
        if r["high"] is not None and r["low"] is not None:
            terms.append(r["high"] - r["low"])
        if i and prev_close is not None:
            if r["high"] is not None:
                terms.append(abs(r["high"] - prev_close))
            if r["low"] is not None:
                terms.append(abs(r["low"] - prev_close))
        tr = max(terms) if terms else None
        prev_close = r["close"]
        if tr is None:
            out.append(None)
            continue
        trs.append(tr)
        if len(trs) == n:
            atr = sum(trs) / n
        elif len(trs) > n:
            atr = (atr * (n - 1) + tr) / n
        out.append(atr if len(trs) >= n else None)
    return out


def check(expected, got, key):
    for k, e in expected.items():
        g = got[k]
        if e is None:
            assert g is None, (key, k, g)
        else:
            assert g is not None and math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-9), (key, k, e, g)


@pytest.fixture(scope="module")
def series():
    return series_by_symbol()


def test_ema_matches_loop(spark, series):
    got = {(r["symbol"], r["ts"]): r["ema"] for r in market.ema(spark, data_dir(SCALE), 0.1, 3).collect()}
    exp = {}
    for s, rows in series.items():
        for r, v in zip(rows, ema_loop([r["close"] for r in rows], 0.1, 3)):
            exp[(s, r["ts"])] = v
    check(exp, got, "ema")


def test_rsi_matches_loop(spark, series):
    got = {(r["symbol"], r["ts"]): r["rsi"] for r in market.rsi(spark, data_dir(SCALE)).collect()}
    exp = {}
    for s, rows in series.items():
        for r, v in zip(rows, rsi_loop([r["close"] for r in rows])):
            exp[(s, r["ts"])] = v
    check(exp, got, "rsi")
    assert all(v is None or 0 <= v <= 100 for v in got.values())


def test_macd_matches_loop(spark, series):
    got = {(r["symbol"], r["ts"]): r for r in market.macd(spark, data_dir(SCALE)).collect()}
    exp_line, exp_sig = {}, {}
    for s, rows in series.items():
        line, sig = macd_loop([r["close"] for r in rows])
        for r, a, b in zip(rows, line, sig):
            exp_line[(s, r["ts"])], exp_sig[(s, r["ts"])] = a, b
    check(exp_line, {k: v["macd"] for k, v in got.items()}, "macd")
    check(exp_sig, {k: v["macd_signal"] for k, v in got.items()}, "macd_signal")


def test_atr_matches_loop(spark, series):
    got = {(r["symbol"], r["ts"]): r["atr"] for r in market.atr(spark, data_dir(SCALE)).collect()}
    exp = {}
    for s, rows in series.items():
        for r, v in zip(rows, atr_loop(rows)):
            exp[(s, r["ts"])] = v
    check(exp, got, "atr")


def test_votes_match_their_definition(spark):
    folder = data_dir(SCALE)
    key = ("symbol", "ts")
    votes = {tuple(r[k] for k in key): r for r in market.signal_strength(spark, folder).collect()}
    sma = {tuple(r[k] for k in key): r for r in market.moving_averages(spark, folder).collect()}
    bands = {tuple(r[k] for k in key): r for r in market.bollinger_bands(spark, folder).collect()}
    rsi = {tuple(r[k] for k in key): r["rsi"] for r in market.rsi(spark, folder).collect()}
    macd = {tuple(r[k] for k in key): r for r in market.macd(spark, folder).collect()}

    def cmp(a, b, op):
        if a is None or b is None:
            return False
        d = round(a - b, 9)
        return d > 0 if op == ">" else d < 0

    for k, v in votes.items():
        s, b, m, r = sma[k], bands[k], macd[k], rsi[k]
        buy = sum([cmp(s["sma50"], s["sma200"], ">"), cmp(r, 30.0, "<"), cmp(m["macd"], m["macd_signal"], ">"),
                   cmp(b["close"], b["lower"], "<")])
        sell = sum([cmp(s["sma50"], s["sma200"], "<"), cmp(r, 70.0, ">"), cmp(m["macd"], m["macd_signal"], "<"),
                    cmp(b["close"], b["upper"], ">")])
        assert (v["buy_votes"], v["sell_votes"], v["strength"]) == (buy, sell, buy - sell), k
