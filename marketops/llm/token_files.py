"""Token id files: the corpus as one stream of ids in doc_id order, coded in segments.

The files are Parquet, so that any store Spark writes to can hold them and a
lost executor's part is written again.  A row is a segment: whole documents
with some two million ids, coded in independent, checksummed blocks
(:mod:`marketops.llm.id_coder`).  Rows also hold the documents' ids and lengths
and their place in the stream of their part; adding the sizes of the parts
before it, one number for each, gives the place in the whole stream.

Defined results for odd rows: a null text counts as empty and has the end id
only; rows without ``doc_id`` come first, and rows that repeat one stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketops.llm.bpe import read_text
from marketops.llm.id_coder import decode_ids, encode_ids
from marketops.llm.word_bpe import FieldIds

#: Appended to every document.
END_ID = 2
#: A segment ends with the document that brings it to this many ids.
SEGMENT_IDS = 1 << 21


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every text with the word-based tokenizer and write the ids in ascending order of doc_id."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_text(spark, tokenizer_file))
    id_type = docs.schema["doc_id"].dataType
    columns = ["part", "start", "doc_ids", "lengths", "blocks", "checksums"]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, part, start = FieldIds(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids = [], [], bytearray()

        def segment() -> pa.RecordBatch:
            blocks, checksums = encode_ids(np.frombuffer(bytes(ids), "<u4").astype(np.int64))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([doc_ids], pa.list_(kind)),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([blocks], pa.list_(pa.binary())),
                 pa.array([checksums], pa.list_(pa.int64()))], columns)

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                before = len(ids)
                ids += fields.encode(text.as_py()) + END_ID.to_bytes(4, "little")
                doc_ids.append(doc_id.as_py())
                lengths.append((len(ids) - before) // 4)
                if len(ids) >= 4 * SEGMENT_IDS:
                    yield segment()
                    start += len(ids) // 4
                    doc_ids, lengths, ids = [], [], bytearray()
        if doc_ids:
            yield segment()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, f"part int, start long, doc_ids array<{id_type.simpleString()}>, lengths array<long>, "
                           "blocks array<binary>, checksums array<long>").write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (binary, little-endian 32-bit) of every document."""
    files = spark.read.parquet(path)
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    # One row for each written part, however many ids it holds.
    parts = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, start, doc_ids, lengths, blocks, checksums = (batch.column(c)[row].as_py() for c in range(6))
                ids = decode_ids(blocks, checksums, sum(lengths)).astype("<u4")
                ends = np.cumsum(lengths)
                kind = batch.schema.field(2).type.value_type
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(doc_ids), pa.int32()), pa.array(doc_ids, kind),
                     pa.array(start + ends - lengths, pa.int64()),
                     pa.array([ids[end - n:end].tobytes() for end, n in zip(ends, lengths)], pa.binary())],
                    ["part", "doc_id", "start", "ids"])

    return (files.select("part", "start", "doc_ids", "lengths", "blocks", "checksums")
            .mapInArrow(documents, f"part int, doc_id {id_type}, start long, ids binary").join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))


def stored_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> DataFrame:
    """Write the token files to ``path`` and report from them: doc_id, start, n_tokens and ids_crc32."""
    write_token_files(docs, tokenizer_file, path)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
