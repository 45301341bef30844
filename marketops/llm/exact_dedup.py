"""Exact deduplication of texts by a tree merge of digest runs.

Every input partition is one run: its distinct text digests, each with the
smallest document id and the number of rows.  Runs are then merged in rounds;
each round joins ``FAN_IN`` neighbouring runs into one and keeps, per digest,
the smallest identifier and the summed count.  A digest is therefore reduced
by at most ``FAN_IN`` at a time, and a text that a third of all rows share
reaches no task as more than one row per run.

Defined results for odd rows: a null text counts as empty; rows that repeat a
``doc_id`` with the same text are one document and stay or go together; a row
without ``doc_id`` stays only if no row with the same text has one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketops.session import checkpoint_root

#: Runs merged into one in each round.
FAN_IN = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """The text with every run of ASCII white space turned into one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256 and text_bytes (length of the normalised text) of every row."""
    normal = docs.select("doc_id", normalised_text(F.col("text")).alias("normal"))
    return normal.select("doc_id", F.sha2("normal", 256).alias("text_sha256"),
                         F.octet_length("normal").cast("long").alias("text_bytes"))


def merge_runs(digests: DataFrame, runs: int) -> DataFrame:
    """Merge the runs (one per partition) round by round: text_sha256, keep_id and group_size.

    Equal digests with different text lengths cannot be equal texts; such a
    collision stops the job instead of dropping a document.
    """
    merged = digests.select("text_sha256", "text_bytes", F.spark_partition_id().alias("run"),
                            F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    for _ in range(max(1, math.ceil(math.log(max(runs, 2), FAN_IN)))):
        merged = (merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
                  .groupBy("run", "text_sha256")
                  .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                       F.min("text_bytes").alias("text_bytes"), F.max("text_bytes").alias("longest")))
        merged = merged.withColumn("text_bytes", F.when(F.col("text_bytes") == F.col("longest"), F.col("text_bytes"))
                                   .otherwise(F.raise_error(F.lit("two different texts share a digest")))).drop("longest")
    return merged.select("text_sha256", "keep_id", "group_size", "text_bytes")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the smallest ``doc_id`` among the rows with an equal text.
    """
    checkpoint_root(docs.sparkSession)
    digests = text_digests(docs).checkpoint()
    copied = merge_runs(digests, digests.rdd.getNumPartitions()).where(F.col("group_size") > 1)
    found = digests.join(copied.drop("text_bytes"), "text_sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose text an earlier document has."""
    dropped = exact_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])
