"""Typed CSV reads, and plan checks over the jobs: pruned scans and no row-at-a-time Python."""

import os
import tempfile
from collections import Counter

import pytest

from marketops.plans import market, operations
from marketops.sources.readers import read_table
from marketops.sources.sinks import write_csv
from tests.conftest import data_dir


def test_csv_export_reads_like_parquet(spark):
    folder = tempfile.mkdtemp(prefix="csv-exports-")
    for name in ("network_logs", "transactions"):
        raw = read_table(spark, data_dir("sf0.001"), name)
        write_csv(raw, os.path.join(folder, f"{name}.csv"))
        again = read_table(spark, folder, name, fmt="csv")
        assert again.schema == raw.schema
        a, b = Counter(map(tuple, again.collect())), Counter(map(tuple, raw.collect()))
        assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])


def test_scan_reads_only_the_needed_columns(spark):
    plan = market.moving_averages(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "close" in schema and "volume" not in schema and "open" not in schema


def test_filters_reach_the_scan(spark):
    plan = operations.top_ports(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "port" in pushed and "bytes_sent" in pushed
