"""Byte-level BPE encoding and decoding of whole texts with a lexicon of the corpus' frequent words.

A text is cut where white space follows another character.  No token crosses
such a cut, so each piece (white space and the word after it) has the same ids
wherever it stands.  The frequent pieces are compiled into a transducer
(:mod:`marketops.llm.lexicon`) that workers map into memory; all other pieces
are merged exactly, by the tokenizer's own merge ranks.

Defined results for odd rows: a null text counts as empty and has no ids; the
text of a special token inside a text becomes that token, as the tokenizers
library has it.
"""

from __future__ import annotations

import json
import os
import re
import struct
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketops.llm.lexicon import Lexicon, compile_lexicon
from marketops.session import scratch_path

#: The characters that the tokenizer's split pattern counts as white space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Most words that the lexicon takes, and the characters of text after which a worker hands on its counts, to bound its memory.
LEXICON_WORDS, COUNTED_CHARACTERS = 50_000, 1 << 24
#: Pieces that a worker remembers before it starts over.
REMEMBERED_PIECES = 200_000
#: Documents that a worker encodes before it hands them on.
ENCODED_AT_ONCE = 100


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, mapped back to the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, from the driver's disk or from any store that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


class Merger:
    """Exact ids of any piece of text, and the bytes of any id, from a tokenizer's JSON description."""

    def __init__(self, description: str) -> None:
        self.whole = Tokenizer.from_str(description)
        self.whole.no_padding()
        self.whole.no_truncation()
        spec, alphabet = json.loads(description), byte_alphabet()
        self.special = [t["content"] for t in spec["added_tokens"]]
        added = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in added}
        self.bytes_of = {i: token for token, i in ranks.items()} | added
        self.plain = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, piece: str) -> list[int]:
        if any(s in piece for s in self.special):
            return self.whole.encode(piece, add_special_tokens=False).ids
        return self.plain.encode_ordinary(piece)


def frequent_pieces(docs: DataFrame, cut: Callable[[str], list] = PIECES.findall) -> list[bytes]:
    """The most frequent pieces, as ``cut`` makes them, by exact counts over all documents: at most ``LEXICON_WORDS``, none seen only once.

    Pieces of nearly the same count are taken together or not at all, so that a
    short table of levels tells where to cut and only the chosen pieces reach the driver.
    """

    def packed(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["piece", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = Counter(), 0
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                seen.update(cut(text))
                held += len(text)
                if held >= COUNTED_CHARACTERS:
                    yield packed(seen)
                    seen, held = Counter(), 0
        yield packed(seen)

    path = scratch_path(docs.sparkSession, "pieces")
    (docs.select("text").mapInArrow(count, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n")).where("n > 1")
     .withColumn("level", F.floor(16 * F.log2("n"))).write.parquet(path))
    counted = docs.sparkSession.read.parquet(path)
    chosen, least = 0, None
    for level, n in sorted(counted.groupBy("level").count().collect(), reverse=True):  # at most 16 levels for each doubling
        chosen += n
        if chosen > LEXICON_WORDS:
            break
        least = level
    if least is None:
        return []
    return [bytes(r.piece) for r in counted.where(F.col("level") >= least).orderBy(F.desc("n"), "piece").select("piece").collect()]


def share_lexicon(spark: SparkSession, pieces: list[bytes], merger: Merger) -> str:
    """Compile the lexicon and hand its file to all executors, later ones included; returns the file's name."""
    ids_of = {p: merger.ids(p.decode("utf-8")) for p in pieces}
    with tempfile.NamedTemporaryFile(prefix="lexicon-", suffix=".bin", delete=False) as file:
        file.write(compile_lexicon(ids_of))
    spark.sparkContext.addFile(file.name)
    return os.path.basename(file.name)


class Encoder(dict):
    """Ids of pieces as little-endian 32-bit integers: remembered, else from the lexicon, else merged."""

    def __init__(self, merger: Merger, lexicon: Lexicon | None = None) -> None:
        super().__init__()
        self.merger, self.lexicon = merger, lexicon

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = self.lexicon.ids(piece.encode("utf-8")) if self.lexicon else None
        if ids is None:
            merged = self.merger.ids(piece)
            ids = struct.pack(f"<{len(merged)}I", *merged)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PIECES.findall(text)))

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        tokens = memoryview(ids).cast("I").tolist()
        return b"".join(map(self.merger.bytes_of.__getitem__, tokens)).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, ids (binary, little-endian 32-bit), and decoded (the text made from the ids again) of every row."""
    spark = docs.sparkSession
    description = read_text(spark, tokenizer_file)
    lexicon = share_lexicon(spark, frequent_pieces(docs), Merger(description))
    shared = spark.sparkContext.broadcast(description)  # one vocabulary file, a few megabytes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Merger(shared.value), Lexicon(SparkFiles.get(lexicon)))
        for batch in batches:
            for at in range(0, len(batch), ENCODED_AT_ONCE):
                part = batch.slice(at, ENCODED_AT_ONCE)
                ids = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")


def encoded_with_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows of :func:`encode_documents` with n_tokens and the SHA-256 of the ids and of the decoded text."""
    return encode_documents(docs, tokenizer_file).select(
        "*", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of the ids and of the decoded text."""
    return encoded_with_digests(docs, tokenizer_file).drop("ids", "decoded")
