"""A stored table keyed by (symbol, ts), such as daily bars, maintained by idempotent merges.

Rows are kept in hash buckets of the symbol.  Every merge writes the buckets
that its batch touches to a new folder and leaves the older ones alone; a
bucket's current rows are in the newest finished merge that has it.  A merge
that stops half-way therefore changes nothing, and merging the same batch
twice leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketops.sources import fs
from marketops.sources.schemas import BARS

KEY_COLUMNS = ["symbol", "ts"]


def bucket_of(symbol_col, buckets: int):
    """Hash bucket of a symbol, the part of the store that holds its bars."""
    return F.pmod(F.xxhash64(symbol_col), F.lit(buckets)).cast("int")


class BarStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, schema: StructType = BARS):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.schema = schema
        self._written: list[str] = []

    def _merges(self) -> list[str]:
        """Folders of the finished merges, oldest first."""
        found = sorted(d for d in fs.child_dirs(self.spark, self.root) if d.startswith("merge="))
        return [d for d in found if fs.exists(self.spark, f"{self.root}/{d}/_SUCCESS")]

    def _current(self) -> dict[int, str]:
        """Where the current rows of each bucket are."""
        return {int(part[5:]): f"{self.root}/{merge}/{part}" for merge in self._merges()
                for part in fs.child_dirs(self.spark, f"{self.root}/{merge}") if part.startswith("part=")}

    def _read(self, paths: list[str]) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        return rows.withColumn("part", bucket_of(F.col("symbol"), self.buckets))

    def read(self) -> DataFrame:
        """The stored rows, one per (symbol, ts)."""
        return self._read(list(self._current().values())).select(*self.schema.fieldNames())

    def read_parts(self, parts: list[int]) -> DataFrame:
        """Stored rows of the given buckets, with their bucket column."""
        return self._read([path for part, path in self._current().items() if part in parts])

    def merge(self, batch: DataFrame) -> list[int]:
        """Insert new keys and replace stored rows of keys the batch holds; returns the buckets touched."""
        incoming = (batch.select(*self.schema.fieldNames()).dropDuplicates(KEY_COLUMNS)
                    .withColumn("part", bucket_of(F.col("symbol"), self.buckets)))
        # At most `buckets` values, so collecting them is bounded.
        touched = sorted(r[0] for r in incoming.select("part").distinct().collect())
        if not touched:
            return []
        kept = self.read_parts(touched).join(incoming.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
        merges = fs.child_dirs(self.spark, self.root)
        name = f"merge={max([int(d[6:]) for d in merges if d.startswith('merge=')], default=0) + 1:012d}"
        (kept.select(*self.schema.fieldNames(), "part").unionByName(incoming).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{self.root}/{name}"))
        self._written.append(name)
        self._drop_replaced()
        return touched

    def _drop_replaced(self) -> None:
        """Remove merges written by this object whose buckets have all been written again, but for the last one before now."""
        used = {path.split("/")[-2] for path in self._current().values()}
        for name in [n for n in self._written[:-2] if n not in used]:
            fs.delete_dir(self.spark, f"{self.root}/{name}")
            self._written.remove(name)

