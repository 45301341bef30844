"""Writing reject sets as CSV and naming stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketops.sources.readers import CSV_FORMAT


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite a CSV folder with a header line; an empty frame still gets its header.

    Text is written exactly, blanks, quotes and line breaks included; NULL is
    an empty field and empty text is ``""``.
    """
    df.write.mode("overwrite").options(**CSV_FORMAT, header=True).csv(path)
    return path


def qualified(database: str | None, name: str) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Names of the stored tables of a database, leaving out views and temporary objects."""
    tables = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    return sorted(t.name for t in tables if t.tableType != "VIEW" and not t.isTemporary)
