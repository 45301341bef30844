"""Comparison helpers: DuckDB over the raw tables, and tolerant row-set equality."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("network_logs", "app_logs", "client_accounts", "transactions", "bars", "network_times", "minute_bars")


def duck(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def rows_equal(left: list[tuple], right: list[tuple], digits: int = 6) -> tuple[bool, str]:
    """Multiset equality after rounding floats; returns (ok, first differences)."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in left)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{len(left)} vs {len(right)} rows; only left {only_a}; only right {only_b}"


def close_rows(left: list[tuple], right: list[tuple], key_len: int, rel: float = 1e-9) -> tuple[bool, str]:
    """Keyed comparison with a relative float tolerance (for results whose last digit may differ)."""
    if len(left) != len(right):
        return False, f"{len(left)} vs {len(right)} rows"
    a = {r[:key_len]: r[key_len:] for r in left}
    b = {r[:key_len]: r[key_len:] for r in right}
    if a.keys() != b.keys():
        return False, f"keys differ: {list(a.keys() - b.keys())[:3]} / {list(b.keys() - a.keys())[:3]}"
    for k, va in a.items():
        for x, y in zip(va, b[k]):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{k}: {va} vs {b[k]}"
                elif not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{k}: {va} vs {b[k]}"
            elif _norm(x, 9) != _norm(y, 9):
                return False, f"{k}: {va} vs {b[k]}"
    return True, ""
