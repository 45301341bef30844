"""Typed reads of the raw inputs.

Every read declares its schema, so a file whose types drift fails at the scan
instead of deep inside a job, and Catalyst can prune columns and push filters
into the Parquet reader.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketops.sources import fs
from marketops.sources.schemas import SCHEMAS

#: Text keeps its blanks, and a quote inside quoted text is doubled.
CSV_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What the reader puts in place of an empty field; no text is equal to it, so that empty text stays apart.
NO_VALUE = "\x00no value\x00"


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a data folder (one file or folder per table)."""
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (comma-separated exports with a header);
    without it, a folder that has ``<name>.csv`` and no ``<name>.parquet`` is read as CSV.
    """
    schema = SCHEMAS.get(name)
    if fmt is None:
        as_csv = fs.exists(spark, table_path(data_dir, name, "csv")) and not fs.exists(spark, table_path(data_dir, name))
        fmt = "csv" if as_csv else "parquet"
    if fmt == "csv":
        return read_csv(spark, table_path(data_dir, name, "csv"), schema)
    found = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return found
    require_columns(name, schema, found.columns)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def require_columns(name: str, schema: StructType, found: list[str]) -> None:
    missing = [c for c in schema.fieldNames() if c not in found]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             null_tokens: Iterable[str] = ()) -> DataFrame:
    """Read comma-separated text with a header; columns are matched by their name in it.

    With ``schema`` the types are declared: its columns are returned in its
    order, others are left out, and a missing one is an error.  Without it the
    types are inferred.  Quoted text may hold commas, line breaks and doubled
    quotes.  An empty field is NULL and ``""`` is empty text.  ``null_tokens`` lists text
    that should also read as NULL in string columns, e.g. ``("NA", "null")``.

    A value that does not fit its type fails the job, as does a folder whose
    files order their columns differently.  Since line breaks may be text, each
    file is read by one task: deliver large exports in several files.
    """
    text = spark.read.options(**CSV_FORMAT, header=True, multiLine=True, mode="FAILFAST", nullValue=NO_VALUE)
    if schema is None:
        df = text.option("inferSchema", True).csv(path)
    else:
        header = text.csv(path).columns
        require_columns(os.path.basename(path), schema, header)
        types = {f.name: f for f in schema.fields}
        in_file = StructType([types.get(c, StructField(c, StringType())) for c in header])
        df = text.schema(in_file).option("enforceSchema", False).csv(path).select(*[F.col(f"`{c}`") for c in schema.fieldNames()])
    tokens = list(null_tokens)
    if not tokens:
        return df
    return df.select([
        F.when(~F.col(f"`{f.name}`").isin(tokens), F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def load_bars(bars: DataFrame, symbols: Iterable[str], start: date | str, end: date | str) -> DataFrame:
    """Daily bars of ``symbols`` with ``start <= ts < end``, one row per (symbol, ts).

    The symbol list and the date range are plain predicates, so both reach the
    Parquet scan as pushed filters (row-group skipping on ``ts`` and ``symbol``).
    """
    wanted = list(symbols)
    if not wanted:
        return bars.limit(0)
    return (bars.where(F.col("symbol").isin(wanted)
                       & (F.col("ts") >= F.lit(start).cast("date"))
                       & (F.col("ts") < F.lit(end).cast("date")))
            .dropDuplicates(["symbol", "ts"]))
