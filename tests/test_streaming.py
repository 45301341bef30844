"""Streams fed file by file, stopped and restarted, end with the batch result."""

import os
import tempfile
from collections import Counter

from marketops.plans import market, operations
from marketops.sources.readers import read_table
from marketops.streaming import jobs
from tests.conftest import data_dir

SCALE = "sf0.01"


def land_in_pieces(spark, name, pieces):
    """Copy a table into a landing folder as numbered files, in stored (arrival) order."""
    import pyarrow.parquet as pq
    landing = tempfile.mkdtemp(prefix=f"landing-{name}-")
    table = pq.read_table(os.path.join(data_dir(SCALE), f"{name}.parquet"))
    step = table.num_rows // pieces + 1
    for i in range(pieces):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"part-{i:03d}.parquet"))
    return landing


def same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def run_twice(spark, start, landing, out):
    """Process the first files, stop, then restart from the checkpoint and finish."""
    start(spark, landing, out, max_files_per_trigger=1, until_done=False).stop()
    start(spark, landing, out, max_files_per_trigger=2)


def test_network_ingest_restart_neither_loses_nor_doubles(spark):
    landing = land_in_pieces(spark, "network_logs", 4)
    out = tempfile.mkdtemp(prefix="stream-net-")
    run_twice(spark, jobs.network_ingest_stream, landing, out)
    clean = operations.clean_network(spark, data_dir(SCALE))
    assert same(jobs.network_ingest_result(spark, out), clean)
    raw = read_table(spark, data_dir(SCALE), "network_logs")
    assert same(jobs.network_ingest_result(spark, out, "archive_ports"), raw.where("port < 0 OR port > 65535"))
    assert same(jobs.network_ingest_result(spark, out, "archive_bytes"), raw.where("bytes_sent < 0"))


def test_hourly_traffic_counts_late_rows(spark):
    landing = land_in_pieces(spark, "app_logs", 3)
    out = tempfile.mkdtemp(prefix="stream-hourly-")
    run_twice(spark, jobs.hourly_traffic_stream, landing, out)
    assert same(jobs.hourly_traffic_result(spark, out), operations.hourly_traffic(spark, data_dir(SCALE)))


def test_payment_summary_stream(spark):
    landing = land_in_pieces(spark, "transactions", 3)
    out = tempfile.mkdtemp(prefix="stream-pay-")
    run_twice(spark, jobs.payment_summary_stream, landing, out)
    assert same(jobs.payment_summary_result(spark, out), operations.payment_summary(spark, data_dir(SCALE)))


def test_top_source_ips_stream(spark):
    landing = land_in_pieces(spark, "network_logs", 4)
    out = tempfile.mkdtemp(prefix="stream-top-")
    run_twice(spark, jobs.top_source_ips_stream, landing, out)
    assert same(jobs.top_source_ips_result(spark, out), operations.top_source_ips(spark, data_dir(SCALE)))


def test_bar_signals_revised_by_late_bars(spark):
    landing = land_in_pieces(spark, "bars", 4)
    out = tempfile.mkdtemp(prefix="stream-bars-")
    run_twice(spark, jobs.bar_signals_stream, landing, out)
    assert same(jobs.bar_signals_result(spark, out), market.sma_crossover_flags(spark, data_dir(SCALE)))


def test_bar_store_merge_is_idempotent(spark):
    from marketops.sources.bar_store import BarStore
    bars = read_table(spark, data_dir(SCALE), "bars")
    store = BarStore(spark, tempfile.mkdtemp(prefix="store-"), buckets=4)
    late, early = bars.where("ts >= DATE '2020-01-01'"), bars.where("ts < DATE '2020-01-01'")
    store.merge(late)
    store.merge(early)
    first = store.read()
    assert same(first, bars.dropDuplicates(["symbol", "ts"]))
    store.merge(late)
    assert same(store.read(), bars.dropDuplicates(["symbol", "ts"]))


def test_running_query_picks_up_files_as_they_land(spark):
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(data_dir(SCALE), "app_logs.parquet"))
    half = table.num_rows // 2
    landing = tempfile.mkdtemp(prefix="landing-live-")
    out = tempfile.mkdtemp(prefix="stream-live-")
    pq.write_table(table.slice(0, half), os.path.join(landing, "part-000.parquet"))
    query = jobs.hourly_traffic_stream(spark, landing, out, until_done=False, available_now=False)
    try:
        query.processAllAvailable()
        first = sum(r["nb_connexions"] for r in jobs.hourly_traffic_result(spark, out).collect())
        assert first == half
        pq.write_table(table.slice(half), os.path.join(landing, "part-001.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert same(jobs.hourly_traffic_result(spark, out), operations.hourly_traffic(spark, data_dir(SCALE)))


def test_a_stop_while_signals_are_written_loses_nothing(spark):
    """A merge of signals that broke off leaves a folder without its end mark, which readers and later merges pass over."""
    source, out = os.path.join(data_dir("sf0.001"), "bars.parquet"), tempfile.mkdtemp(prefix="signals-")
    jobs.bar_signals_stream(spark, source, out)
    before = jobs.bar_signals_result(spark, out)
    broken = f"{out}/signals/merge={999:012d}/part=0"
    os.makedirs(broken)
    assert same(jobs.bar_signals_result(spark, out), before)
    jobs.bar_signals_stream(spark, source, out)
    assert same(jobs.bar_signals_result(spark, out), market.sma_crossover_flags(spark, data_dir("sf0.001")))
