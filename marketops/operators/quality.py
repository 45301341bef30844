"""Profiling and data-quality reports over any DataFrame.

The profile of a table, its row count, NULL (and NaN) counts per column and
number of distinct whole rows, comes from its distinct rows and how often each
occurs (:func:`counted_rows`).  A task keeps the rows that it tells apart in
memory, so they are compared in parts whose number follows the row count.
The per-column rows are then produced by exploding an array of structs, with
no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

PROFILE_SCHEMA = ("table string, column string, position int, type string, rows bigint, columns int, "
                  "nulls bigint, duplicate_rows bigint")
#: Most rows, on average, that one task tells apart.
PART_ROWS = 250_000
#: Most parts; up to this number Spark writes the rows of an exchange out at once instead of keeping them for a sort.
MOST_PARTS = 200
PLACE, COPIES = "_place", "_copies"


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def dealt(df: DataFrame, by: Column | None = None) -> DataFrame:
    """The same rows with their ``_place``, in partitions whose number follows the row count, not the files.

    The rows are spread evenly, or, with ``by``, so that rows with the same value of it meet.  The number of
    partitions is given, since Spark would otherwise merge them by their compressed size, which says little about
    how many rows a task has to tell apart in memory.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, min(-(-df.count() // PART_ROWS), MOST_PARTS))
    return df.withColumn(PLACE, F.monotonically_increasing_id() if by is None else by).repartition(parts, PLACE)


def counted_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of a table (NULL equals NULL), each with the number of its copies as ``_copies``."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return dealt(df, F.xxhash64(*cols)).groupBy(PLACE, *cols).agg(F.count("*").alias(COPIES)).drop(PLACE)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position, SQL type, table shape, NULL count and repeated whole rows."""
    cols = df.columns
    copies = F.col(COPIES)
    aggs = [F.coalesce(F.sum(copies), F.lit(0)).alias("_rows"), F.count("*").alias("_distinct")]
    aggs += [F.coalesce(F.sum(F.when(_missing(df, c), copies)), F.lit(0)).alias(f"_n{i}") for i, c in enumerate(cols)]
    stats = counted_rows(df).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                     F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                     F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(cols)]
    return stats.select(F.lit(name).alias("table"), "_rows", "_distinct", F.inline(F.array(*rows))).select(
        "table", "column", F.col("position").cast("int"), "type", F.col("_rows").alias("rows"),
        F.lit(len(cols)).cast("int").alias("columns"), F.col("nulls").cast("long"),
        (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`profile_table` for several tables, stacked."""
    return reduce(DataFrame.unionByName, [profile_table(name, df) for name, df in tables.items()])


def column_contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: position, type, rows, missing values (NaN included) and exact distinct values."""
    frames = []
    for name, df in tables.items():
        stats = df.agg(F.count("*").alias("rows"), *[
            F.struct(F.count_if(_missing(df, c)).alias("nulls"),
                     F.count_distinct(F.when(~_missing(df, c), F.col(f"`{c}`"))).alias("distinct_values")).alias(f"_{i}")
            for i, c in enumerate(df.columns)])
        rows = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                         F.lit(df.schema[c].dataType.simpleString()).alias("type"), F.col("rows"),
                         F.col(f"_{i}.nulls").alias("nulls"), F.col(f"_{i}.distinct_values").alias("distinct_values"))
                for i, c in enumerate(df.columns)]
        frames.append(stats.select(F.lit(name).alias("table"), F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, frames)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per column of each table, zeros included."""
    frames = []
    for name, df in tables.items():  # nothing is compared here, so the rows stay where they are read
        stats = df.agg(*[F.count_if(_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        rows = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
        frames.append(stats.select(F.lit(name).alias("table"), F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, frames)


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct whole rows and repeats per table (NULL equals NULL); removes nothing."""
    frames = []
    for name, df in tables.items():
        frames.append(counted_rows(df).agg(F.coalesce(F.sum(COPIES), F.lit(0)).alias("rows"),
                                           F.count("*").alias("distinct_rows"))
                      .select(F.lit(name).alias("table"), "rows", "distinct_rows",
                              (F.col("rows") - F.col("distinct_rows")).alias("duplicates")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def value_ranges(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Smallest and largest value of each column as double, ignoring NULL and NaN."""
    cols = list(columns)

    def clean(c: str) -> Column:
        v = F.col(f"`{c}`").cast("double")
        return F.when(~F.isnan(v), v)

    stats = df.agg(*[F.min(clean(c)).alias(f"_lo{i}") for i, c in enumerate(cols)],
                   *[F.max(clean(c)).alias(f"_hi{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"_lo{i}").alias("min_value"),
                     F.col(f"_hi{i}").alias("max_value")) for i, c in enumerate(cols)]
    return stats.select(F.lit(table).alias("table"), F.inline(F.array(*rows)))


def distinct_values(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """One row per distinct value of each column (NULL included), compared as exact text."""
    cols = list(columns)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value"))
                      for c in cols])
    return df.select(F.lit(table).alias("table"), F.inline(pairs)).distinct()
