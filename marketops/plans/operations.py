"""Operational export jobs: profiling, cleaning with quarantine, stored tables, views and KPIs.

Stored objects are Parquet tables in the session catalog.  Each lives at an
explicit location below the warehouse (``<warehouse>/<database>/<name>``), so
a rerun overwrites it in place; reject sets are CSV folders with a header in
``<warehouse>/<database>/archives``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketops.operators import cleaning, quality, sessions, traffic
from marketops.session import scratch_path, warehouse_path
from marketops.sources import fs
from marketops.sources.readers import read_csv, read_table
from marketops.sources.sinks import list_tables as stored_tables
from marketops.sources.sinks import qualified, write_csv

DATABASE = "marketops_lake"
EXPORTS = ("network_logs", "app_logs", "client_accounts", "transactions")
RAW_TABLES = ("network_logs", "app_logs", "client_accounts", "transactions", "bars")


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ----------------------------------------------------------------- profiling

def raw_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: _raw(spark, data_dir, n) for n in names}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, column types, missing values and repeated rows of each raw table."""
    return quality.profile_tables(raw_tables(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of each raw table, zeros included."""
    return quality.null_counts(raw_tables(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column, per raw table."""
    return quality.duplicate_rows(raw_tables(spark, data_dir))


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest port, byte counts and payment amount."""
    net = quality.value_ranges(_raw(spark, data_dir, "network_logs"), "network_logs",
                               ["port", "bytes_sent", "bytes_received"])
    tx = quality.value_ranges(_raw(spark, data_dir, "transactions"), "transactions", ["amount"])
    return net.unionByName(tx)


CATEGORICAL = {"app_logs": ["event", "status"], "network_logs": ["status"],
               "client_accounts": ["country"], "transactions": ["pmntMode"]}


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains of the categorical text columns of the raw exports."""
    frames = [quality.distinct_values(_raw(spark, data_dir, t), t, cols) for t, cols in CATEGORICAL.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ cleaning

def clean_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_valid(_raw(spark, data_dir, "network_logs"), cleaning.network_keep())


def clean_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_app_logs(_raw(spark, data_dir, "app_logs"))


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed payments with parsed dates and a non-negative amount."""
    tx = cleaning.clean_transactions(_raw(spark, data_dir, "transactions"))
    return cleaning.keep_valid(tx, cleaning.transaction_keep())


def network_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined network rows, one per broken rule, tagged with the rule."""
    return cleaning.tag_rejects(_raw(spark, data_dir, "network_logs"), cleaning.network_rules())


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with a negative amount, renamed and with parsed dates."""
    tx = cleaning.clean_transactions(_raw(spark, data_dir, "transactions"))
    return cleaning.reject_set(tx, cleaning.transaction_rules()["amount"])


def unclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept nowhere because a tested value is missing."""
    net = cleaning.unclassified(_raw(spark, data_dir, "network_logs"), cleaning.network_keep(),
                                cleaning.network_rules())
    tx = cleaning.unclassified(_raw(spark, data_dir, "transactions"), cleaning.transaction_keep(),
                               cleaning.transaction_rules())
    return (net.select(F.lit("network_logs").alias("source"), F.col("log_id").alias("row_id"))
            .unionByName(tx.select(F.lit("transactions").alias("source"), F.col("tX_ID").alias("row_id"))))


# ------------------------------------------------------------------ summaries

def user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per user, busiest first, without limit."""
    return traffic.count_by(_raw(spark, data_dir, "app_logs"), "user_id", "nb_connexions")


def source_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid network rows per source address, busiest first, without limit."""
    return traffic.count_by(clean_network(spark, data_dir), "src_ip", "nb")


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per calendar hour."""
    return traffic.hourly_traffic(clean_app_logs(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most log rows."""
    return traffic.top_k(_raw(spark, data_dir, "app_logs"), "user_id", 10, "nb_connexions")


def top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten source addresses with the most valid network rows."""
    return traffic.top_k(clean_network(spark, data_dir), "src_ip", 10, "nb")


def top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten destination ports with the most valid network rows."""
    return traffic.top_k(clean_network(spark, data_dir), "port", 10, "nb")


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rounded total per payment mode over non-negative payments."""
    tx = _raw(spark, data_dir, "transactions").where(cleaning.transaction_keep())
    return traffic.payment_summary(tx, "pmntMode")


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment mode's share of the total non-negative amount."""
    tx = _raw(spark, data_dir, "transactions").where(cleaning.transaction_keep())
    return traffic.payment_share(tx, "pmntMode")


def ip_port_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid network rows per (source address, port)."""
    return traffic.pair_counts(clean_network(spark, data_dir))


def heatmap_top_keys(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The fifteen busiest source addresses and ports, the heatmap axes."""
    return traffic.heatmap_top_keys(clean_network(spark, data_dir), k=k)


def traffic_heatmap(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Heatmap cells in long form between the top addresses and ports."""
    return traffic.traffic_heatmap(clean_network(spark, data_dir), k=k)


def traffic_heatmap_matrix(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The heatmap as a matrix, one column per top port."""
    return traffic.traffic_heatmap_matrix(clean_network(spark, data_dir), k=k)


# ------------------------------------------------------------ stored objects

class Lake:
    """Where the clean tables, reject sets, views and KPI tables of one database live."""

    def __init__(self, spark: SparkSession, database: str = DATABASE, root: str | None = None):
        self.spark = spark
        self.database = database
        self.root = root or warehouse_path(spark, database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def name(self, table: str) -> str:
        return qualified(self.database, table)

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def archive(self, name: str) -> str:
        return f"{self.root}/archives/{name}"

    def save(self, df: DataFrame, table: str, order_by: tuple[str, ...] = (),
             day_of: str | None = None) -> str:
        """Overwrite ``table``: in files that follow each other by ``order_by``, or partitioned by the day of ``day_of``.

        Ordered files hold a range of the keys each, so a lookup skips most of
        them, their number follows the size of the table, and a busy key whose
        rows a second column tells apart is spread over several.  Days are
        rebalanced first, so each gets few files and no task a busy day whole.
        """
        if day_of:
            df = df.withColumn("day", F.to_date(F.col(day_of)))
            writer = df.hint("rebalance", "day").write.partitionBy("day")
        elif order_by:
            writer = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).write
        else:
            writer = df.write
        full = self.name(table)
        (writer.mode("overwrite").format("parquet").option("path", self.location(table))
         .saveAsTable(full))
        return full

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def write_rejects(self, df: DataFrame, name: str) -> str:
        return write_csv(df, self.archive(name))

    def read_rejects(self, name: str, like: DataFrame) -> DataFrame:
        return read_csv(self.spark, self.archive(name), like.schema)

    def view(self, name: str, sql: str) -> str:
        full = self.name(name)
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {full} AS {sql}")
        return full


def ingest_network_logs(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Typed read of the network export; clean rows to ``network_log``, rejects to two archives.

    The rejects, a small share of the export, are tagged and stored in one
    pass; both archives and the archive ``reject_counts`` are written from them.
    """
    lake = lake or Lake(spark)
    raw = _raw(spark, data_dir, "network_logs")
    lake.save(cleaning.keep_valid(raw, cleaning.network_keep()), "network_log", order_by=("log_id",))
    staged = scratch_path(spark, "network-rejects")
    cleaning.tag_rejects(raw, cleaning.network_rules()).write.parquet(staged)
    rejects = spark.read.parquet(staged)
    archives = {"archive_ports": "port", "archive_bytes": "bytes"}
    for archive, rule in archives.items():
        lake.write_rejects(rejects.where(F.col("rule") == rule).drop("rule"), archive)
    counts = rejects.agg(*[F.count_if(F.col("rule") == rule).alias(archive) for archive, rule in archives.items()])
    lake.write_rejects(counts.unpivot([], list(archives), "reject_set", "rows"), "reject_counts")
    fs.delete_dir(spark, staged)
    return lake.table("network_log")


def ingest_app_logs(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Typed read of the application log with parsed times, stored as ``logs`` in order of user."""
    lake = lake or Lake(spark)
    lake.save(clean_app_logs(spark, data_dir), "logs", order_by=("user_id", "log_id"))
    return lake.table("logs")


def ingest_transactions(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Renamed payments with day-first dates; negatives to ``archive_montants``, the rest by day."""
    lake = lake or Lake(spark)
    tx = cleaning.clean_transactions(_raw(spark, data_dir, "transactions"))
    lake.write_rejects(cleaning.reject_set(tx, cleaning.transaction_rules()["amount"]), "archive_montants")
    lake.save(cleaning.keep_valid(tx, cleaning.once_parsed("date", cleaning.transaction_keep())), "transactions", day_of="date")
    return lake.table("transactions").select("transaction_id", "amount", "payment_mode", "date")


def ingest_client_accounts(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Client list with ``user_age``, stored as ``client`` in order of client id."""
    lake = lake or Lake(spark)
    lake.save(cleaning.clean_client_accounts(_raw(spark, data_dir, "client_accounts")), "client",
              order_by=("client_id",))
    return lake.table("client")


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in each reject set of the network and payment exports."""
    network = cleaning.network_rules()
    counts = [(_raw(spark, data_dir, "network_logs"), {"archive_ports": network["port"], "archive_bytes": network["bytes"]}),
              (_raw(spark, data_dir, "transactions"), {"archive_montants": cleaning.transaction_rules()["amount"]})]
    parts = [cleaning.reject_counts(df, rules).unpivot([], list(rules), "reject_set", "rows") for df, rules in counts]
    return parts[0].union(parts[1])


REPORT_TABLES = ("heatmap_cells", "source_profile", "source_ranges", "source_domains")
KPI_TABLES = ("kpi_top_users", "kpi_trafic_heure", "kpi_top_ip", "kpi_top_ports", "kpi_paiements")


def write_kpi_tables(lake: Lake, logs: DataFrame, network_log: DataFrame, payments: DataFrame) -> list[str]:
    """Overwrite the five KPI tables from the clean tables."""
    lake.save(traffic.top_k(logs, "user_id", 10, "nb_connexions"), "kpi_top_users")
    lake.save(traffic.hourly_traffic(logs), "kpi_trafic_heure")
    lake.save(traffic.top_k(network_log, "src_ip", 10, "nb"), "kpi_top_ip")
    lake.save(traffic.top_k(network_log, "port", 10, "nb"), "kpi_top_ports")
    lake.save(traffic.payment_summary(payments), "kpi_paiements")
    return list(KPI_TABLES)


def object_counts(objects: list[tuple[str, ...]], frames: list[DataFrame], names: tuple[str, ...]) -> DataFrame:
    """One row per stored object with its row count, as a single union of count aggregates.

    The counts are evaluated lazily in one job, which scans the stored
    objects side by side.
    """
    parts = [df.agg(F.count("*").alias("rows")).select(*[F.lit(v).alias(n) for n, v in zip(names, labels)], "rows")
             for labels, df in zip(objects, frames)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_tables(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Recompute and overwrite the five KPI tables; one row per table with its row count."""
    lake = lake or Lake(spark)
    write_kpi_tables(lake, clean_app_logs(spark, data_dir), clean_network(spark, data_dir),
                     cleaning.keep_valid(cleaning.clean_transactions(_raw(spark, data_dir, "transactions")),
                                         cleaning.transaction_keep()))
    return object_counts([(t,) for t in KPI_TABLES], [lake.table(t) for t in KPI_TABLES], ("kpi_table",))


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the tables that a build of the data lake stores; views are left out."""
    lake = Lake(spark)
    datalake_build(spark, data_dir, lake)
    names = stored_tables(spark, lake.database)
    return spark.createDataFrame([(n.lower(),) for n in names], "name string")


VIEWS = {
    "vue_top_users": "SELECT user_id, COUNT(*) AS nb_connexions FROM {logs} GROUP BY user_id",
    "vue_top_ip": "SELECT src_ip, COUNT(*) AS nb FROM {network_log} GROUP BY src_ip",
    "vue_trafic_heure": ("SELECT date_format(timestamp, 'yyyy-MM-dd HH') AS heure, COUNT(*) AS nb_connexions "
                         "FROM {logs} GROUP BY 1"),
}


def datalake_build(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Ingest the four exports, quarantine bad rows, store tables, views and KPI tables.

    Also stores the source profile (``source_profile``, ``source_ranges``,
    ``source_domains``) and the heatmap cells (``heatmap_cells``) next to them.
    Returns one row per table, reject set, view, KPI table and report table with its row count.
    The exports may be Parquet or CSV files.
    """
    lake = lake or Lake(spark)
    lake.save(quality.profile_tables(raw_tables(spark, data_dir, EXPORTS)), "source_profile")
    lake.save(value_ranges(spark, data_dir), "source_ranges")
    lake.save(distinct_values(spark, data_dir), "source_domains")
    logs = ingest_app_logs(spark, data_dir, lake)
    network_log = ingest_network_logs(spark, data_dir, lake)
    client = ingest_client_accounts(spark, data_dir, lake)
    transactions = ingest_transactions(spark, data_dir, lake)
    names = {"logs": lake.name("logs"), "network_log": lake.name("network_log")}
    for view, sql in VIEWS.items():
        lake.view(view, sql.format(**names))
    write_kpi_tables(lake, logs, network_log, transactions)
    lake.save(traffic.traffic_heatmap(network_log), "heatmap_cells")
    net_like = _raw(spark, data_dir, "network_logs")
    objects = [("logs", "table", logs), ("network_log", "table", network_log), ("client", "table", client),
               ("transactions", "table", transactions),
               ("archive_ports", "reject", lake.read_rejects("archive_ports", net_like)),
               ("archive_bytes", "reject", lake.read_rejects("archive_bytes", net_like)),
               ("archive_montants", "reject", lake.read_rejects("archive_montants", transactions))]
    objects += [(v, "view", spark.table(lake.name(v))) for v in VIEWS]
    objects += [(t, "kpi", lake.table(t)) for t in KPI_TABLES]
    objects += [(t, "report", lake.table(t)) for t in REPORT_TABLES]
    return object_counts([(name, kind) for name, kind, _ in objects], [df for _, _, df in objects],
                         ("object", "kind"))


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What arrived in the exports: type, rows, missing and distinct values of every column."""
    return quality.column_contents(raw_tables(spark, data_dir, EXPORTS))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every user in the application log, with length, lines and failures."""
    return sessions.user_sessions(clean_app_logs(spark, data_dir))


def network_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid network lines and bytes sent per calendar hour of the lines' own event times."""
    return traffic.timed_traffic(clean_network(spark, data_dir), _raw(spark, data_dir, "network_times"))


# ------------------------------------------ result SQL statements (DuckDB)
# Plain SQL statements of what the jobs above return, over the raw exports,
# used by the tests as an independent second computation.

_CLEAN_NET = "c AS (SELECT * FROM network_logs WHERE port BETWEEN 0 AND 65535 AND bytes_sent >= 0)"
_CLEAN_TX = "t AS (SELECT * FROM transactions WHERE amount >= 0 AND NOT isnan(amount))"

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL{nan}) AS nulls FROM {t}"
    for t, cols in [("network_logs", ["log_id", "src_ip", "dst_ip", "port", "bytes_sent", "bytes_received",
                                      "status"]),
                    ("app_logs", ["log_id", "user_id", "event", "status", "timestamp"]),
                    ("client_accounts", ["client_id", "age", "country"]),
                    ("transactions", ["tX_ID", "amount", "pmntMode", "date"]),
                    ("bars", ["symbol", "ts", "open", "high", "low", "close", "volume", "adj_close"])]
    for c in cols
    for nan in [f" OR isnan({c})" if c in ("amount", "open", "high", "low", "close", "adj_close") else ""])

DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicates"
    for t in RAW_TABLES)

VALUE_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value "
    f"FROM {t} WHERE NOT isnan({c}::DOUBLE)"
    for t, c in [("network_logs", "port"), ("network_logs", "bytes_sent"), ("network_logs", "bytes_received"),
                 ("transactions", "amount")])

DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS \"table\", '{c}' AS \"column\", {c} AS value FROM {t}"
    for t, cols in CATEGORICAL.items() for c in cols)

NETWORK_REJECTS_SQL = """
SELECT 'port' AS rule, * FROM network_logs WHERE port < 0 OR port > 65535
UNION ALL
SELECT 'bytes' AS rule, * FROM network_logs WHERE bytes_sent < 0
"""

TRANSACTION_REJECTS_SQL = """
SELECT tX_ID AS transaction_id, amount, pmntMode AS payment_mode,
       strptime(date, '%d/%m/%Y %H:%M:%S') AS date
FROM transactions WHERE amount < 0
"""

UNCLASSIFIED_ROWS_SQL = """
SELECT 'network_logs' AS source, log_id AS row_id FROM network_logs
WHERE NOT coalesce(port BETWEEN 0 AND 65535 AND bytes_sent >= 0, false)
  AND NOT coalesce(port < 0 OR port > 65535, false) AND NOT coalesce(bytes_sent < 0, false)
UNION ALL
SELECT 'transactions' AS source, tX_ID AS row_id FROM transactions WHERE amount IS NULL OR isnan(amount)
"""

USER_ACTIVITY_COUNTS_SQL = "SELECT user_id, count(*) AS nb_connexions FROM app_logs GROUP BY user_id"

SOURCE_IP_COUNTS_SQL = f"WITH {_CLEAN_NET} SELECT src_ip, count(*) AS nb FROM c GROUP BY src_ip"

HOURLY_TRAFFIC_SQL = """
SELECT strftime(strptime("timestamp", '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H') AS heure, count(*) AS nb_connexions
FROM app_logs GROUP BY 1
"""

TOP_USERS_SQL = """
SELECT user_id, count(*) AS nb_connexions FROM app_logs GROUP BY user_id
ORDER BY nb_connexions DESC, user_id ASC NULLS FIRST LIMIT 10
"""

TOP_SOURCE_IPS_SQL = f"""
WITH {_CLEAN_NET} SELECT src_ip, count(*) AS nb FROM c GROUP BY src_ip ORDER BY nb DESC, src_ip LIMIT 10
"""

TOP_PORTS_SQL = f"""
WITH {_CLEAN_NET} SELECT port, count(*) AS nb FROM c GROUP BY port ORDER BY nb DESC, port LIMIT 10
"""

PAYMENT_SUMMARY_SQL = f"""
WITH {_CLEAN_TX}
SELECT pmntMode AS payment_mode, count(*) AS nb, round(sum(amount::DECIMAL(24, 8)), 2)::DOUBLE AS total
FROM t GROUP BY pmntMode
"""

PAYMENT_SHARE_SQL = f"""
WITH {_CLEAN_TX}, m AS (SELECT pmntMode AS payment_mode, sum(amount) AS total FROM t GROUP BY pmntMode)
SELECT payment_mode, total, CASE WHEN sum(total) OVER () <> 0 THEN total / sum(total) OVER () END AS share FROM m
"""

IP_PORT_PAIR_COUNTS_SQL = f"WITH {_CLEAN_NET} SELECT src_ip, port, count(*) AS nb FROM c GROUP BY src_ip, port"

_TOP_KEYS = (_CLEAN_NET + ", "
             "ti AS (SELECT src_ip, count(*) AS nb FROM c GROUP BY src_ip ORDER BY nb DESC, src_ip LIMIT 15), "
             "tp AS (SELECT port, count(*) AS nb FROM c GROUP BY port ORDER BY nb DESC, port LIMIT 15)")

HEATMAP_TOP_KEYS_SQL = f"""
WITH {_TOP_KEYS}
SELECT 'src_ip' AS axis, src_ip AS key, nb, row_number() OVER (ORDER BY nb DESC, src_ip)::INTEGER AS rank FROM ti
UNION ALL
SELECT 'port' AS axis, CAST(port AS VARCHAR) AS key, nb, row_number() OVER (ORDER BY nb DESC, port)::INTEGER AS rank
FROM tp
"""

TRAFFIC_HEATMAP_SQL = f"""
WITH {_TOP_KEYS},
kept AS (SELECT src_ip, port, count(*) AS nb FROM c
         WHERE src_ip IN (SELECT src_ip FROM ti) AND port IN (SELECT port FROM tp) GROUP BY src_ip, port),
r AS (SELECT DISTINCT src_ip FROM kept), k AS (SELECT DISTINCT port FROM kept)
SELECT r.src_ip, k.port, coalesce(kept.nb, 0) AS nb
FROM r CROSS JOIN k LEFT JOIN kept ON kept.src_ip = r.src_ip AND kept.port = k.port
"""

INGEST_NETWORK_LOGS_SQL = "SELECT * FROM network_logs WHERE port BETWEEN 0 AND 65535 AND bytes_sent >= 0"

INGEST_APP_LOGS_SQL = """
SELECT log_id, user_id, event, status, strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp" FROM app_logs
"""

INGEST_TRANSACTIONS_SQL = """
SELECT tX_ID AS transaction_id, amount, pmntMode AS payment_mode, strptime(date, '%d/%m/%Y %H:%M:%S') AS date
FROM transactions WHERE amount >= 0 AND NOT isnan(amount)
"""

INGEST_CLIENT_ACCOUNTS_SQL = "SELECT client_id, age AS user_age, country FROM client_accounts"

_SPARK_TYPE = ("CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' "
               "WHEN 'DATE' THEN 'date' ELSE lower(data_type) END")

TABLE_PROFILE_SQL = f"""
WITH cols AS (
  SELECT table_name AS "table", column_name AS "column", ordinal_position::INTEGER AS position,
         {_SPARK_TYPE} AS type
  FROM information_schema.columns WHERE table_name IN {RAW_TABLES}),
shape AS (SELECT "table", count(*)::INTEGER AS columns FROM cols GROUP BY "table"),
nulls AS ({NULL_COUNTS_SQL}),
dups AS ({DUPLICATE_ROWS_SQL})
SELECT c."table", c."column", c.position, c.type, d.rows, s.columns, n.nulls, d.duplicates AS duplicate_rows
FROM cols c JOIN shape s USING ("table") JOIN nulls n USING ("table", "column") JOIN dups d USING ("table")
"""

KPI_TABLES_SQL = f"""
SELECT 'kpi_top_users' AS kpi_table, count(*) AS rows FROM ({TOP_USERS_SQL})
UNION ALL SELECT 'kpi_trafic_heure', count(*) FROM ({HOURLY_TRAFFIC_SQL})
UNION ALL SELECT 'kpi_top_ip', count(*) FROM ({TOP_SOURCE_IPS_SQL})
UNION ALL SELECT 'kpi_top_ports', count(*) FROM ({TOP_PORTS_SQL})
UNION ALL SELECT 'kpi_paiements', count(*) FROM ({PAYMENT_SUMMARY_SQL})
"""

DATALAKE_BUILD_SQL = f"""
SELECT 'logs' AS object, 'table' AS kind, count(*) AS rows FROM app_logs
UNION ALL SELECT 'network_log', 'table', count(*) FROM ({INGEST_NETWORK_LOGS_SQL})
UNION ALL SELECT 'client', 'table', count(*) FROM client_accounts
UNION ALL SELECT 'transactions', 'table', count(*) FROM ({INGEST_TRANSACTIONS_SQL})
UNION ALL SELECT 'archive_ports', 'reject', count(*) FROM network_logs WHERE port < 0 OR port > 65535
UNION ALL SELECT 'archive_bytes', 'reject', count(*) FROM network_logs WHERE bytes_sent < 0
UNION ALL SELECT 'archive_montants', 'reject', count(*) FROM transactions WHERE amount < 0
UNION ALL SELECT 'vue_top_users', 'view', count(*) FROM ({USER_ACTIVITY_COUNTS_SQL})
UNION ALL SELECT 'vue_top_ip', 'view', count(*) FROM ({SOURCE_IP_COUNTS_SQL})
UNION ALL SELECT 'vue_trafic_heure', 'view', count(*) FROM ({HOURLY_TRAFFIC_SQL})
UNION ALL SELECT 'kpi_top_users', 'kpi', count(*) FROM ({TOP_USERS_SQL})
UNION ALL SELECT 'kpi_trafic_heure', 'kpi', count(*) FROM ({HOURLY_TRAFFIC_SQL})
UNION ALL SELECT 'kpi_top_ip', 'kpi', count(*) FROM ({TOP_SOURCE_IPS_SQL})
UNION ALL SELECT 'kpi_top_ports', 'kpi', count(*) FROM ({TOP_PORTS_SQL})
UNION ALL SELECT 'kpi_paiements', 'kpi', count(*) FROM ({PAYMENT_SUMMARY_SQL})
UNION ALL SELECT 'heatmap_cells', 'report', count(*) FROM ({TRAFFIC_HEATMAP_SQL})
UNION ALL SELECT 'source_profile', 'report', count(*) FROM ({TABLE_PROFILE_SQL}) WHERE "table" <> 'bars'
UNION ALL SELECT 'source_ranges', 'report', count(*) FROM ({VALUE_RANGES_SQL})
UNION ALL SELECT 'source_domains', 'report', count(*) FROM ({DISTINCT_VALUES_SQL})
"""

USER_SESSIONS_SQL = """
WITH lines AS (SELECT DISTINCT log_id, user_id, strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS t, status FROM app_logs
               WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
marked AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE, true) AS starts FROM lines),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM
             (SELECT user_id, t, status, starts FROM marked ORDER BY user_id, t, starts DESC))
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events, count(*) FILTER (status = 'failure') AS failures
FROM (SELECT user_id, t, status, max(session) OVER (PARTITION BY user_id, t) AS session FROM numbered) GROUP BY user_id, session
"""

NETWORK_HOURLY_TRAFFIC_SQL = """
SELECT strftime(seen_at, '%Y-%m-%d %H') AS heure, count(*) AS nb, sum(bytes_sent) AS bytes_sent
FROM network_logs LEFT JOIN network_times USING (log_id)
WHERE port BETWEEN 0 AND 65535 AND bytes_sent >= 0 GROUP BY 1
"""
