"""Source, sink and run helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketops.sources import fs


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder (or a single table file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(fs.stream_path(spark, path))


def run(query: StreamingQuery, until_done: bool = True) -> StreamingQuery:
    """Process all input available now and stop, or return the running query."""
    if until_done:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``handler`` on every micro-batch; ``available_now`` drains the input present at start,
    otherwise the query keeps polling the source every ten seconds."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(handler).start()


class Versions:
    """A result kept as one folder per micro-batch (``v=<batch id>``); the newest is current.

    A replayed batch rewrites its own version, and readers of the current
    version never see a half-written result.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark = spark
        self.root = root
        self.keep = keep
        self._written: list[int] = []

    def ids(self) -> list[int]:
        """Finished versions, oldest first; one that is still being written has no ``_SUCCESS`` file yet."""
        found = [d for d in fs.child_dirs(self.spark, self.root) if d.startswith("v=")]
        return sorted(int(d[2:]) for d in found if fs.exists(self.spark, f"{self.root}/{d}/_SUCCESS"))

    def path(self, batch_id: int) -> str:
        return f"{self.root}/v={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``, then drop the older versions this run wrote beyond ``keep``."""
        df.write.mode("overwrite").parquet(self.path(batch_id))
        if batch_id not in self._written:
            self._written.append(batch_id)
        newest = sorted(self._written)
        for old in newest[:-self.keep]:
            fs.delete_dir(self.spark, self.path(old))
            self._written.remove(old)

    def latest_before(self, batch_id: int, schema: StructType) -> DataFrame | None:
        earlier = [i for i in self.ids() if i < batch_id]
        if not earlier:
            return None
        return self.spark.read.schema(schema).parquet(self.path(earlier[-1]))

    def current(self, schema: StructType) -> DataFrame:
        ids = self.ids()
        if not ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(ids[-1]))


class BatchFolders:
    """An append-only table kept as one folder per micro-batch (``batch_id=<id>``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def read(self, schema: StructType) -> DataFrame:
        if not fs.child_dirs(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root).select(*schema.fieldNames())
