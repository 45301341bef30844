"""Edge values that once gave wrong results or stopped a job."""

import datetime as dt
import os
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from marketops.operators import series as ser
from marketops.operators import quality, traffic
from marketops.plans import market, operations
from marketops.sources.bar_store import BarStore
from marketops.sources.schemas import BARS, TRANSACTIONS


def bars(spark, closes, symbol="A"):
    day = dt.date(2020, 1, 1)
    rows = [(symbol, day + dt.timedelta(i), c, c, c, c, 1, None) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BARS)


def test_long_windows_forget_an_outlier(spark):
    closes = [100.0 + i % 7 for i in range(260)]
    closes[5] = 1e12
    rows = (bars(spark, closes).withColumn("m", ser.trailing_mean("close", 200)).withColumn("s", ser.trailing_stddev_samp("close", 90))
            .orderBy("ts").collect())
    assert rows[-1].m == pytest.approx(sum(closes[-200:]) / 200, rel=1e-12)
    assert rows[-1].s == pytest.approx(statistics.stdev(closes[-90:]), rel=1e-9)


def test_a_very_large_payment_is_summed(spark):
    tx = spark.createDataFrame([("x", 2e16), ("x", 1.0), ("y", 0.5)], "payment_mode string, amount double")
    assert [tuple(r) for r in traffic.payment_summary(tx).collect()] == [("x", 2, 2e16 + 1.0), ("y", 1, 0.5)]


def test_an_unreadable_date_fails_the_payments_even_without_an_amount(spark):
    folder = tempfile.mkdtemp(prefix="payments-")
    spark.createDataFrame([(1, None, "PayPal", "garbage")], TRANSACTIONS).write.parquet(f"{folder}/transactions.parquet")
    with pytest.raises(Exception, match="unparseable timestamp"):
        operations.ingest_transactions(spark, folder, operations.Lake(spark, "bad_dates")).count()


def test_a_missing_source_column_is_named(spark):
    folder = tempfile.mkdtemp(prefix="renamed-")
    spark.createDataFrame([(1, 1.0)], "tX_ID long, amount double").write.parquet(f"{folder}/transactions.parquet")
    with pytest.raises(ValueError, match="pmntMode, date"):
        operations.ingest_transactions(spark, folder, operations.Lake(spark, "renamed"))


def test_an_unfinished_merge_changes_nothing(spark):
    store = BarStore(spark, tempfile.mkdtemp(prefix="store-"), buckets=2)
    store.merge(bars(spark, [1.0, 2.0]))
    # a merge that stopped before it was finished: rows, but no _SUCCESS file
    (bars(spark, [9.0]).withColumn("part", F.lit(0)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy("part").parquet(f"{store.root}/merge=000000000099"))
    assert sorted(r.close for r in store.read().collect()) == [1.0, 2.0]
    store.merge(bars(spark, [5.0]))
    assert sorted(r.close for r in store.read().collect()) == [2.0, 5.0]


def test_reject_counts_and_stored_tables(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    counts = {r.reject_set: r.rows for r in operations.reject_counts(spark, small).collect()}
    by_rule = {r.rule: r["count"] for r in operations.network_rejects(spark, small).groupBy("rule").count().collect()}
    assert sorted(counts) == ["archive_bytes", "archive_montants", "archive_ports"]
    assert counts["archive_ports"] + counts["archive_bytes"] == sum(by_rule.values())
    assert counts["archive_montants"] == operations.transaction_rejects(spark, small).count()
    names = {r.name for r in operations.list_tables(spark, small).collect()}
    assert {"logs", "kpi_paiements", "source_profile"} <= names and "vue_top_ip" not in names


def test_scorecard_text(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    shown = {(r.symbol, r.position): r.display for r in market.kpi_display(spark, small).collect()}
    for r in market.kpi_scorecard(spark, small).where("position in (4, 10)").collect():
        expected = None if r.value is None else f"{r.value:.2f}% ({r.year})" if r.position == 4 else f"{r.value:+.2f}%"
        assert shown[r.symbol, r.position] == expected


def test_rows_are_dealt_evenly_before_they_are_compared(spark):
    copies = spark.range(8_000, numPartitions=1).select(F.lit("same").alias("text"), (F.col("id") % 2).alias("n"))
    counted = quality.duplicate_rows({"t": copies})
    assert [tuple(r) for r in counted.collect()] == [("t", 8_000, 2, 7_998)]
    assert quality.profile_tables({"t": copies}).first().duplicate_rows == 7_998
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [len(part) for part in quality.dealt(copies).rdd.glom().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 8_000 and max(sizes) < 2 * 8_000 / len(sizes) and len(sizes) > 1


def test_rows_are_compared_in_parts_that_follow_their_number(spark, monkeypatch):
    monkeypatch.setattr(quality, "PART_ROWS", 500)
    rows = spark.range(20_000).select((F.col("id") % 16_000).alias("n"), F.when(F.col("id") % 2 == 0, 0.0).otherwise(-0.0).alias("zero"))
    counted = quality.counted_rows(rows)  # 40 parts, not merged however small they are
    sizes = [len(part) for part in counted.rdd.glom().collect()]
    assert len(sizes) == 40 and sum(sizes) == 16_000 and max(sizes) < 800
    both = rows.unionByName(rows.withColumn("zero", -F.col("zero")))
    assert quality.duplicate_rows({"t": both}).first()[1:] == (40_000, 16_000, 24_000)
    none = quality.profile_tables({"t": rows.where("n < 0")}).collect()
    assert [(r.column, r.rows, r.nulls, r.duplicate_rows) for r in none] == [("n", 0, 0, 0), ("zero", 0, 0, 0)]
