"""The datalake job stores the same objects twice, reject sets keep their header when empty."""

import os
import tempfile

from pyspark.sql import functions as F

from marketops.plans import operations
from marketops.sources.sinks import write_csv
from tests.conftest import data_dir


def test_datalake_build_twice_gives_the_same_objects(spark):
    lake = operations.Lake(spark, database="lake_twice", root=tempfile.mkdtemp(prefix="lake-"))
    first = sorted(tuple(r) for r in operations.datalake_build(spark, data_dir("sf0.001"), lake).collect())
    second = sorted(tuple(r) for r in operations.datalake_build(spark, data_dir("sf0.001"), lake).collect())
    assert first == second
    objects = {r[0]: (r[1], r[2]) for r in first}
    assert set(objects) == {"logs", "network_log", "client", "transactions", "archive_ports", "archive_bytes",
                            "archive_montants", "vue_top_users", "vue_top_ip", "vue_trafic_heure",
                            "kpi_top_users", "kpi_trafic_heure", "kpi_top_ip", "kpi_top_ports", "kpi_paiements",
                            "heatmap_cells", "source_profile", "source_ranges", "source_domains"}
    raw_logs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "app_logs.parquet")).count()
    assert objects["logs"] == ("table", raw_logs)
    assert objects["vue_trafic_heure"][1] == objects["kpi_trafic_heure"][1]
    assert objects["kpi_top_users"][1] == 10


def test_stored_tables_are_laid_out_by_key(spark):
    lake = operations.Lake(spark, database="lake_layout", root=tempfile.mkdtemp(prefix="lake-"))
    operations.ingest_app_logs(spark, data_dir("sf0.001"), lake)
    operations.ingest_transactions(spark, data_dir("sf0.001"), lake)
    # Each file of the log holds a range of users that starts where the one before it ends.
    files = lake.table("logs").where("user_id IS NOT NULL").groupBy(F.input_file_name()).agg(
        F.min("user_id").alias("low"), F.max("user_id").alias("high")).orderBy("low", "high").collect()
    assert all(a.high <= b.low for a, b in zip(files, files[1:]))
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {lake.name('transactions')}").collect()]
    assert parts and all(p.startswith("day=") for p in parts)


def test_empty_reject_set_keeps_its_header(spark):
    from marketops.sources.schemas import NETWORK_LOGS
    path = os.path.join(tempfile.mkdtemp(prefix="rejects-"), "archive_ports")
    write_csv(spark.createDataFrame([], NETWORK_LOGS), path)
    lines = []
    for name in os.listdir(path):
        if name.endswith(".csv"):
            with open(os.path.join(path, name)) as fh:
                lines += fh.read().splitlines()
    assert lines[0].split(",") == NETWORK_LOGS.fieldNames()


def test_views_are_kept_when_they_exist(spark):
    lake = operations.Lake(spark, database="lake_views", root=tempfile.mkdtemp(prefix="lake-"))
    operations.datalake_build(spark, data_dir("sf0.001"), lake)
    names = {t.name for t in spark.catalog.listTables("lake_views") if t.tableType == "VIEW"}
    assert {"vue_top_users", "vue_top_ip", "vue_trafic_heure"} <= names
    from marketops.sources.sinks import list_tables
    assert "vue_top_ip" not in list_tables(spark, "lake_views")


def test_reject_counts_are_stored_next_to_the_archives(spark):
    lake = operations.Lake(spark, database="lake_counts", root=tempfile.mkdtemp(prefix="lake-"))
    operations.ingest_network_logs(spark, data_dir("sf0.001"), lake)
    counted = operations.reject_counts(spark, data_dir("sf0.001")).where("reject_set <> 'archive_montants'")
    like = spark.createDataFrame([], "reject_set string, rows long")
    assert sorted(lake.read_rejects("reject_counts", like).collect()) == sorted(counted.collect())
