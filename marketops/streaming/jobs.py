"""Streaming versions of the ingest, traffic, payment, top-address and bar-signal jobs.

Each ``*_stream`` function starts a streaming query from a source folder into
an output root.  By default it drains the input present and stops; with
``until_done=False, available_now=False`` it keeps running on new files.  Each
result reader returns what the query has committed so far.  The ``(spark, data_dir)`` functions at the end
stream one table file of a data folder into a fresh output root of the
session's checkpoint folder and return the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from marketops.functions.columns import hour_bucket
from marketops.operators import cleaning
from marketops.operators import series as ser
from marketops.session import checkpoint_root, scratch_path
from marketops.sources import fs
from marketops.sources.bar_store import BarStore
from marketops.sources.readers import table_path
from marketops.sources.schemas import APP_LOGS, BARS, NETWORK_LOGS, TRANSACTIONS
from marketops.streaming.common import BatchFolders, Versions, read_stream, run, start


# ------------------------------------------------------------ network ingest

def network_ingest_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
        until_done: bool = True, available_now: bool = True):
    """Append valid network rows to ``out/network_log`` and rejects to ``out/archive_ports|bytes``."""
    rules = cleaning.network_rules()
    clean, ports, nbytes = (BatchFolders(spark, f"{out}/{n}") for n in ("network_log", "archive_ports",
                                                                         "archive_bytes"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Three sinks read the same micro-batch: keep it for the three writes only.
        batch = batch.persist()
        try:
            clean.write(cleaning.keep_valid(batch, cleaning.network_keep()), batch_id)
            ports.write(cleaning.reject_set(batch, rules["port"]), batch_id)
            nbytes.write(cleaning.reject_set(batch, rules["bytes"]), batch_id)
        finally:
            batch.unpersist()

    stream = read_stream(spark, source, NETWORK_LOGS, max_files_per_trigger)
    return run(start(stream, handle, f"{out}/_checkpoint", available_now=available_now), until_done)


def network_ingest_result(spark: SparkSession, out: str, table: str = "network_log") -> DataFrame:
    return BatchFolders(spark, f"{out}/{table}").read(NETWORK_LOGS)


# --------------------------------------------------------- hourly traffic

HOURLY = StructType([StructField("heure", StringType()), StructField("nb_connexions", LongType())])


def hourly_traffic_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
        until_done: bool = True, available_now: bool = True):
    """Running log rows per calendar hour; late rows count in their own hour.

    No watermark is set, so no hour is ever finalized early: the state holds
    one count per hour seen, which grows with the time span, not the rows.
    """
    logs = cleaning.clean_app_logs(read_stream(spark, source, APP_LOGS, max_files_per_trigger))
    counts = logs.groupBy(hour_bucket("timestamp").alias("heure")).agg(F.count("*").alias("nb_connexions"))
    versions = Versions(spark, f"{out}/result")
    return run(start(counts, lambda df, i: versions.write(df, i), f"{out}/_checkpoint", "complete",
                     available_now=available_now), until_done)


def hourly_traffic_result(spark: SparkSession, out: str) -> DataFrame:
    return Versions(spark, f"{out}/result").current(HOURLY)


# -------------------------------------------------------- payment summary

PAYMENTS = StructType([StructField("payment_mode", StringType()), StructField("nb", LongType()),
                       StructField("total", DoubleType())])


def payment_summary_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
        until_done: bool = True, available_now: bool = True):
    """Running count and total per payment mode over non-negative payments."""
    tx = read_stream(spark, source, TRANSACTIONS, max_files_per_trigger).where(cleaning.transaction_keep())
    sums = tx.groupBy(F.col("pmntMode").alias("payment_mode")).agg(
        F.count("*").alias("nb"), F.sum("amount").alias("_total"))
    versions = Versions(spark, f"{out}/result")

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions.write(batch.select("payment_mode", "nb", F.round("_total", 2).alias("total")),
                       batch_id)

    return run(start(sums, handle, f"{out}/_checkpoint", "complete", available_now=available_now), until_done)


def payment_summary_result(spark: SparkSession, out: str) -> DataFrame:
    return Versions(spark, f"{out}/result").current(PAYMENTS)


# ------------------------------------------------------ top source addresses

TOP_IPS = StructType([StructField("src_ip", StringType()), StructField("nb", LongType())])


def top_source_ips_stream(spark: SparkSession, source: str, out: str, k: int = 10,
                          max_files_per_trigger: int | None = None,
        until_done: bool = True, available_now: bool = True):
    """The ``k`` busiest source addresses of valid traffic, kept current per micro-batch.

    The query runs in update mode, so a batch sees only the addresses whose
    count changed, with their new totals.  Counts never decrease, so the new
    top k is the top k of the previous top k and the changed addresses: an
    address that did not change cannot overtake one that only grew.  Each
    batch therefore sorts at most k plus the changed addresses, never the
    whole state.
    """
    net = read_stream(spark, source, NETWORK_LOGS, max_files_per_trigger).where(cleaning.network_keep())
    counts = net.groupBy("src_ip").agg(F.count("*").alias("nb"))
    versions = Versions(spark, f"{out}/result")

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = versions.latest_before(batch_id, TOP_IPS)
        candidates = batch.select("src_ip", "nb")
        if prev is not None:
            candidates = prev.join(candidates.select("src_ip"), "src_ip", "left_anti").unionByName(candidates)
        top = candidates.orderBy(F.col("nb").desc(), F.col("src_ip").asc()).limit(k)
        versions.write(top, batch_id)

    return run(start(counts, handle, f"{out}/_checkpoint", "update", available_now=available_now), until_done)


def top_source_ips_result(spark: SparkSession, out: str) -> DataFrame:
    return Versions(spark, f"{out}/result").current(TOP_IPS)


# ------------------------------------------------------------- bar signals

SIGNALS = StructType([StructField("symbol", StringType()), StructField("ts", DateType()),
                      StructField("sma50", DoubleType()), StructField("sma200", DoubleType()),
                      StructField("signal", IntegerType())])


def bar_signals_stream(spark: SparkSession, source: str, out: str, buckets: int = 16,
                       max_files_per_trigger: int | None = None,
        until_done: bool = True, available_now: bool = True):
    """Moving averages and crossover signals kept exact while bars arrive, late ones included.

    Each micro-batch is merged into a bar store keyed by (symbol, ts).  Only
    the symbols present in the batch are recomputed, from their stored series,
    and merged into a second store of the signals.  A late bar therefore
    revises every later value of its symbol, and a repeated bar changes
    nothing.  Both merges count only once they are finished, so after a stop the
    repeated batch finds all stored rows in place.
    """
    store = BarStore(spark, f"{out}/bars", buckets)
    signals = BarStore(spark, f"{out}/signals", buckets, SIGNALS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = store.merge(batch)
        if touched:
            bars = store.read_parts(touched).join(batch.select("symbol").distinct(), "symbol", "left_semi").drop("part")
            signals.merge(ser.with_crossover(ser.with_moving_averages(ser.series_input(bars), (50, 200))))

    stream = read_stream(spark, source, BARS, max_files_per_trigger)
    return run(start(stream, handle, f"{out}/_checkpoint", available_now=available_now), until_done)


def bar_signals_result(spark: SparkSession, out: str) -> DataFrame:
    return BarStore(spark, f"{out}/signals", schema=SIGNALS).read()


# ------------------------------------------------- jobs over a data folder

def _fresh(spark: SparkSession, purpose: str) -> str:
    checkpoint_root(spark)
    return scratch_path(spark, purpose)


def stream_network_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the network export into the clean table and reject sets; return the clean table."""
    out = _fresh(spark, "stream-network-ingest")
    network_ingest_stream(spark, table_path(data_dir, "network_logs"), out)
    return network_ingest_result(spark, out)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the application log into hourly counts; return the final counts."""
    out = _fresh(spark, "stream-hourly-traffic")
    hourly_traffic_stream(spark, table_path(data_dir, "app_logs"), out)
    return hourly_traffic_result(spark, out)


def stream_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment export into per-mode totals; return the final totals."""
    out = _fresh(spark, "stream-payment-summary")
    payment_summary_stream(spark, table_path(data_dir, "transactions"), out)
    return payment_summary_result(spark, out)


def stream_top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the network export into the ten busiest valid source addresses."""
    out = _fresh(spark, "stream-top-source-ips")
    top_source_ips_stream(spark, table_path(data_dir, "network_logs"), out)
    return top_source_ips_result(spark, out)


def stream_bar_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bar table into exact moving averages and crossover signals."""
    out = _fresh(spark, "stream-bar-signals")
    bar_signals_stream(spark, table_path(data_dir, "bars"), out)
    return bar_signals_result(spark, out)
