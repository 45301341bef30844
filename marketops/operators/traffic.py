"""Traffic, top-k, payment and heatmap summaries of the clean operational tables.

Counts are ``groupBy`` aggregates, computed as partial counts on the map side,
so a hot key (a gateway sending a tenth of all lines) is reduced to one row per
task before the shuffle.  Top-k results sort only the aggregated keys and keep
the first k (``TakeOrderedAndProject``); ties at the cut go to the smaller key.
The heatmap restricts pairs to the chosen top keys with ``IN`` filters of at
most k values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketops.functions.columns import hour_bucket


def count_by(df: DataFrame, key: str, name: str = "nb") -> DataFrame:
    """Rows per key (NULL is one group), busiest first, ties by ascending key."""
    return (df.groupBy(key).agg(F.count("*").alias(name))
            .orderBy(F.col(name).desc(), F.col(key).asc_nulls_first()))


def top_k(df: DataFrame, key: str, k: int = 10, name: str = "nb") -> DataFrame:
    """The ``k`` keys with the most rows; ties at the cut go to the smaller key, NULL first."""
    return (df.groupBy(key).agg(F.count("*").alias(name))
            .orderBy(F.col(name).desc(), F.col(key).asc_nulls_first()).limit(k))


def hourly_traffic(logs: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Rows per calendar hour (``yyyy-MM-dd HH``); NULL times form one NULL hour."""
    return (logs.groupBy(hour_bucket(ts).alias("heure")).agg(F.count("*").alias("nb_connexions"))
            .orderBy(F.col("heure").asc_nulls_first()))


def timed_traffic(clean_net: DataFrame, times: DataFrame) -> DataFrame:
    """Lines and bytes sent per hour of ``seen_at``; lines without a time form one NULL hour.

    Both tables grow with the traffic and ``log_id`` is spread evenly, so they
    are joined by it in many tasks; hours are counted partially before the next shuffle.
    """
    timed = clean_net.select("log_id", "bytes_sent").join(times.select("log_id", "seen_at"), "log_id", "left")
    return (timed.groupBy(hour_bucket("seen_at").alias("heure"))
            .agg(F.count("*").alias("nb"), F.sum(F.col("bytes_sent").cast("decimal(20,0)")).cast("decimal(38,0)").alias("bytes_sent")))


def payment_summary(clean_tx: DataFrame, mode: str = "payment_mode") -> DataFrame:
    """Count and total per payment mode, the total rounded to cents, half away from zero.

    Amounts are summed as doubles, so no amount is too large for the total.
    """
    total = F.round(F.sum("amount"), 2)
    return (clean_tx.groupBy(F.col(mode).alias("payment_mode"))
            .agg(F.count("*").alias("nb"), total.alias("total"))
            .orderBy(F.col("nb").desc(), F.col("payment_mode").asc_nulls_first()))


def payment_share(clean_tx: DataFrame, mode: str = "payment_mode") -> DataFrame:
    """Each mode's unrounded total and its share of the grand total.

    The grand total is one row, joined to every mode.
    """
    per_mode = clean_tx.groupBy(F.col(mode).alias("payment_mode")).agg(F.sum("amount").alias("total"))
    grand = per_mode.agg(F.sum("total").alias("grand"))
    return per_mode.join(F.broadcast(grand)).select("payment_mode", "total", F.try_divide("total", "grand").alias("share"))


def pair_counts(clean_net: DataFrame, a: str = "src_ip", b: str = "port") -> DataFrame:
    """Rows per (a, b) pair that occurs."""
    return clean_net.groupBy(a, b).agg(F.count("*").alias("nb"))


def ranked_keys(rows: DataFrame, key: str, k: int = 15) -> DataFrame:
    """The ``k`` keys with the most rows, ranked 1 to k, ties to the smaller key."""
    top = rows.groupBy(key).agg(F.count("*").alias("nb")).orderBy(F.col("nb").desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("nb").desc(), F.col(key).asc()))
    return top.withColumn("rank", rank.cast("int"))


def heatmap_top_keys(clean_net: DataFrame, row: str = "src_ip", col: str = "port", k: int = 15) -> DataFrame:
    """The top ``k`` keys of both heatmap axes as (axis, key text, nb, rank)."""
    frames = [ranked_keys(clean_net, axis, k).select(F.lit(axis).alias("axis"),
                                                     F.col(axis).cast("string").alias("key"), "nb", "rank")
              for axis in (row, col)]
    return frames[0].unionByName(frames[1])


def heatmap_kept_pairs(clean_net: DataFrame, row: str = "src_ip", col: str = "port", k: int = 15) -> DataFrame:
    """Counts of the pairs whose row key and column key are both among the top ``k`` of their axis.

    At most k values of each axis reach the driver.  They are applied as ``IN``
    filters, which Spark pushes down to the scan, so only kept pairs are counted.
    """
    rows, cols = ([r[0] for r in ranked_keys(clean_net, key, k).select(key).collect()] for key in (row, col))
    return pair_counts(clean_net.where(F.col(row).isin(rows) & F.col(col).isin(cols)), row, col)


def traffic_heatmap(clean_net: DataFrame, row: str = "src_ip", col: str = "port", k: int = 15) -> DataFrame:
    """Heatmap cells in long form: every (row key, column key) with a kept pair, 0 when absent.

    The kept pairs are at most k x k rows, so the column keys are gathered
    with a window over all of them and each row key is expanded against them.
    """
    kept = heatmap_kept_pairs(clean_net, row, col, k)
    everything = Window.partitionBy()
    grid = (kept.withColumn("_cols", F.array_sort(F.collect_set(col).over(everything)))
            .groupBy(row).agg(F.first("_cols").alias("_cols"),
                              F.map_from_entries(F.collect_list(F.struct(col, "nb"))).alias("_nb")))
    return grid.select(row, F.explode("_cols").alias(col), "_nb").select(
        row, col, F.coalesce(F.try_element_at("_nb", F.col(col)), F.lit(0)).cast("long").alias("nb"))


def traffic_heatmap_matrix(clean_net: DataFrame, row: str = "src_ip", col: str = "port", k: int = 15) -> DataFrame:
    """The heatmap as a matrix: one row per row key, one column per column key, zero-filled."""
    kept = heatmap_kept_pairs(clean_net, row, col, k)
    columns = sorted(r[0] for r in kept.select(col).distinct().collect())
    matrix = kept.groupBy(row).pivot(col, columns).agg(F.sum("nb"))
    return matrix.na.fill(0).orderBy(row)
