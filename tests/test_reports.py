"""Reports and scores equal the composition of the figures they are defined from."""

import math

import pytest

from marketops.plans import market
from tests.conftest import data_dir
from tests.helpers import duck

SCALE = "sf0.1"


def by_symbol(rows, *cols):
    return {r[0]: dict(zip(cols, r[1:])) for r in rows}


@pytest.fixture(scope="module")
def figures():
    folder = data_dir(SCALE)
    out = {}
    for sql, cols in [(market.GROWTH_KPIS_SQL, ("first_close", "last_close", "total_return_pct", "years", "cagr_pct")),
                      (market.VOLATILITY_SQL, ("daily_volatility_pct", "annual_volatility_pct")),
                      (market.SHARPE_ANNUAL_SQL, ("sharpe_annual",)),
                      (market.MAX_DRAWDOWN_SQL, ("max_drawdown_pct", "max_drawdown_date")),
                      (market.ANNUAL_RETURN_SUMMARY_SQL, ("mean_annual_return_pct", "best_year", "best_return_pct",
                                                          "worst_year", "worst_return_pct")),
                      (market.POSITION_VS_SMA_SQL, ("ts", "close", "sma50", "sma200", "position_vs_sma50_pct",
                                                    "position_vs_sma200_pct")),
                      (market.TREND_REGIME_SQL, ("ts2", "close2", "s50", "s200", "trend", "signal"))]:
        for sym, vals in by_symbol(duck(sql, folder), *cols).items():
            out.setdefault(sym, {}).update(vals)
    return out


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def expected_score(f):
    c, v = f["cagr_pct"], f["annual_volatility_pct"]
    perf = None if c is None else min(10.0, c / 2)
    risk = None if v is None else max(0.0, 10 - v / 3)
    tech = 8.0 if f["signal"] == "buy" else 3.0
    score = None if perf is None or risk is None else 0.4 * perf + 0.3 * risk + 0.3 * tech
    return perf, risk, tech, score


def test_composite_score_and_verdict(spark, figures):
    scores = {r["symbol"]: r for r in market.composite_score(spark, data_dir(SCALE)).collect()}
    verdicts = {r["symbol"]: r for r in market.investment_recommendation(spark, data_dir(SCALE)).collect()}
    assert scores.keys() == figures.keys()
    for sym, f in figures.items():
        perf, risk, tech, score = expected_score(f)
        got = scores[sym]
        assert same(got["performance"], perf) and same(got["risk"], risk) and same(got["technical"], tech)
        assert same(got["score"], score)
        rec = "wait" if score is None or score < 5 else "moderate_buy" if score < 7 else "strong_buy"
        assert verdicts[sym]["recommendation"] == rec
        assert verdicts[sym]["justification"]


def test_performance_report_columns(spark, figures):
    report = {r["symbol"]: r.asDict() for r in market.performance_report(spark, data_dir(SCALE)).collect()}
    assert report.keys() == figures.keys()
    for sym, f in figures.items():
        r = report[sym]
        for col in ("total_return_pct", "cagr_pct", "mean_annual_return_pct", "best_year", "best_return_pct",
                    "worst_year", "worst_return_pct", "annual_volatility_pct", "max_drawdown_pct",
                    "max_drawdown_date", "position_vs_sma50_pct", "position_vs_sma200_pct", "trend"):
            assert same(r[col], f[col]), (sym, col, r[col], f[col])
        assert same(r["sharpe"], f["sharpe_annual"])
        assert r["technical_signal"] == f["signal"]
        rr = None if f["cagr_pct"] is None or not f["annual_volatility_pct"] else \
            f["cagr_pct"] / f["annual_volatility_pct"]
        assert same(r["return_risk_ratio"], rr)
        assert r["repeated_bars"] >= 0 and r["null_values"] >= 0 and r["ohlc_violations"] >= 0


def test_scorecard_has_thirteen_rated_rows(spark, figures):
    card = market.kpi_scorecard(spark, data_dir(SCALE)).collect()
    per = {}
    for r in card:
        per.setdefault(r["symbol"], []).append(r)
    assert per.keys() == figures.keys()
    for sym, rows in per.items():
        rows.sort(key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, 14))
        f = figures[sym]
        total = rows[0]
        assert total["kpi"] == "total_return"
        assert total["rating"] == ("excellent" if (f["total_return_pct"] or 0) > 500 else "good")
        vol = rows[5]
        assert vol["rating"] == ("moderate" if f["annual_volatility_pct"] is not None
                                 and f["annual_volatility_pct"] < 30 else "high")
        assert rows[3]["year"] == f["best_year"] and rows[4]["year"] == f["worst_year"]
        assert rows[11]["detail"] == f["trend"] and rows[11]["value"] is None
        assert rows[12]["rating"] == ("positive" if f["signal"] == "buy" else "negative")


def test_sharpe_law(spark):
    daily = {r["symbol"]: r["sharpe_daily"] for r in market.sharpe_daily(spark, data_dir(SCALE)).collect()}
    annual = {r["symbol"]: r["sharpe_annual"] for r in market.sharpe_annual(spark, data_dir(SCALE)).collect()}
    for s, d in daily.items():
        if d is not None:
            assert math.isclose(annual[s], d * math.sqrt(252), rel_tol=1e-9)


def test_approximate_percentiles_within_rank_error(spark):
    import os

    import pyarrow.parquet as pq
    rows = pq.read_table(os.path.join(data_dir(SCALE), "bars.parquet")).to_pylist()
    closes, seen = {}, set()
    for r in rows:
        if (r["symbol"], r["ts"]) in seen:
            continue
        seen.add((r["symbol"], r["ts"]))
        if r["close"] is not None:
            closes.setdefault(r["symbol"], []).append(r["close"])
    for r in market.approx_price_stats(spark, data_dir(SCALE)).collect():
        values = sorted(closes.get(r["symbol"], []))
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
        assert r["p05"] <= r["p50"] <= r["p95"]


def test_performance_report_stores_its_details(spark):
    import tempfile

    from marketops.plans.operations import Lake
    lake = Lake(spark, "reports_test", tempfile.mkdtemp(prefix="lake-"))
    folder = data_dir("sf0.001")
    report = market.performance_report(spark, folder, lake)
    assert lake.table("kpi_scorecard").count() == 13 * report.count()
    for name, job in (("series_features", market.series_features), ("annual_returns", market.annual_returns)):
        assert lake.table(name).count() == job(spark, folder).count()
