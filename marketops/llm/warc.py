"""Web archives as Zstandard-compressed WARC files: one frame per record, dictionary in front.

A file starts with a skippable frame that holds the compression dictionary; the
reader loads it from there and then decodes one frame after another, checking
each record's headers, length and digests.  It takes records of every type, from
other writers too.  A page whose payload an earlier page
already has is stored as a ``revisit`` record without the payload.

Spark's text writer puts the frames into files, with the cast from binary to
text leaving bytes as they are and an empty skippable frame as line separator.
So the files are written to any store, and again if an executor is lost.

Defined results for odd rows: a null html has an empty payload, a null url an
empty one; rows that repeat a ``page_id`` with the same payload are all
responses if that id is the smallest; without ``page_id`` a page is a response.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are always stored in full.
LEAST_REVISIT_BYTES = 100
#: A file's dictionary is trained on so many bytes of its first pages.
DICTIONARY_BYTES, SAMPLE_BYTES, SAMPLE_PAGES = 16_384, 1 << 20, 400
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
ZSTD_MAGIC = struct.pack("<I", 0xFD2FB528)
#: Compressed bytes that the reader hands on at a time.
SLICE_BYTES = 1 << 13
PAGE_TYPES = ("response", "revisit")
REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")


def with_revisits(pages: DataFrame) -> DataFrame:
    """page_id, url, html and refers_to: the smallest page_id with the same payload, if that is another page."""
    html = F.coalesce("html", F.lit(""))
    digest = F.sha2(html, 256)
    repeated = (pages.where(F.octet_length(html) >= LEAST_REVISIT_BYTES).groupBy(digest.alias("digest"))
                .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (pages.select("page_id", "url", html.alias("html"), digest.alias("digest")).join(repeated, "digest", "left")
            .select("page_id", "url", "html", F.when(F.col("page_id") != F.col("first_page"), F.col("first_page")).alias("refers_to")))


def written_now() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str | None = None) -> bytes:
    """One WARC record, dated now unless a date is given; a revisit keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {PAGE_TYPES[refers_to is not None]}", f"WARC-Record-ID: <urn:page:{page_id}>",
               f"WARC-Date: {date or written_now()}",
               f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
               f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        headers.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A trained dictionary, or none where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _frames(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """The frames of one file: the dictionary and then a frame for each record."""
    waiting, size, compress = [], 0, None

    def packed(frames: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    def start() -> tuple[list[bytes], zstandard.ZstdCompressor]:
        data = _dictionary(waiting)
        shared = {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, **shared)
        return [struct.pack("<II", DICTIONARY_FRAME, len(data)) + data, *map(compressor.compress, waiting)], compressor

    for batch in batches:
        for page_id, url, html, refers_to in zip(*batch.columns):
            made = record(page_id.as_py(), url.as_py(), html.as_py().encode("utf-8"), refers_to.as_py(), date)
            if compress:
                yield packed([compress.compress(made)])
                continue
            waiting.append(made)
            size += len(made)
            if size >= SAMPLE_BYTES or len(waiting) >= SAMPLE_PAGES:
                frames, compress = start()
                yield packed(frames)
    if waiting and not compress:
        yield packed(start()[0])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every page; each partition of the join for repeated payloads becomes one file."""
    date = written_now()
    (with_revisits(pages).mapInArrow(lambda batches: _frames(batches, date), "frame binary")
     .select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME.decode("ascii")).text(path))


def _matches(data: bytes, digest: str) -> bool:
    """Whether a labelled digest (hexadecimal or base 32) is that of the data; an unknown algorithm can't be checked."""
    algorithm, _, value = digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    made = hashlib.new(algorithm, data)
    return value.lower() == made.hexdigest() or value.upper().rstrip("=") == base64.b32encode(made.digest()).decode().rstrip("=")


def parse_record(data: bytes) -> dict:
    """Headers and payload figures of one record of any type; a wrong length or digest or a missing header raises an error.

    The payload of an HTTP message is its body, that of any other record its whole block.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if version not in ("WARC/1.0", "WARC/1.1") or any(name not in headers for name in REQUIRED_HEADERS):
        raise ValueError(f"not a WARC record, or one without a required header: {head[:200]!r}")
    name, kind, block = headers["warc-record-id"], headers["warc-type"], rest[:-4]
    if len(block) != int(headers["content-length"]) or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"{name} has {len(block)} bytes, not {headers['content-length']}")
    http, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    size, digest = len(payload), headers.get("warc-payload-digest")
    if kind == "revisit":  # the payload is elsewhere, its length in the HTTP headers if they are kept
        length = re.search(rb"^content-length:\s*(\d+)", http, re.I | re.M)
        size, payload = int(length[1]) if length else None, b""
    # Writers differ in whether the digest of a chunked body is taken before or after the chunks are joined, and a
    # continued record's digest is that of all its segments.
    elif digest and "warc-segment-number" not in headers and not re.search(rb"^transfer-encoding:.*chunked", http, re.I | re.M) and not _matches(
            payload, digest):
        raise ValueError(f"the payload of {name} is damaged")
    if not _matches(block, headers.get("warc-block-digest", "")):
        raise ValueError(f"the block of {name} is damaged")
    return {"record_id": name, "url": headers.get("warc-target-uri"), "record_type": kind, "payload_bytes": size,
            "payload_digest": digest and digest.removeprefix("sha256:"), "refers_to": headers.get("warc-refers-to"), "payload": payload}


def records(archive: bytes) -> Iterator[dict]:
    """The records of one archive file."""
    data, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:  # skippable
            if magic == DICTIONARY_FRAME and size:
                content = bytes(data[at + 8:at + 8 + size])
                if content.startswith(ZSTD_MAGIC):  # the dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                shared = zstandard.ZstdCompressionDict(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=shared)
            at += 8 + size
            continue
        frame, made = decompressor.decompressobj(), []
        while not frame.eof:  # in slices, since what follows the frame is copied each time
            if at >= len(data):
                raise ValueError("the archive ends within a record")
            part = data[at:at + SLICE_BYTES]
            made.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
        yield parse_record(b"".join(made))


RECORD_FIELDS = [("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                 ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archive files in ``path``; a revisit has an empty payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                some = []
                for row in records(content.as_py()):
                    some.append(row)
                    if len(some) == 200:
                        yield pa.RecordBatch.from_pylist(some, pa.schema(RECORD_FIELDS))
                        some = []
                yield pa.RecordBatch.from_pylist(some, pa.schema(RECORD_FIELDS))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        read, "record_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, "
              "payload binary")


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write all pages to archives in ``path`` and report from them, one row per page."""
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType

    def page(column):
        return F.regexp_extract(column, "^<urn:page:(.*)>$", 1)

    return read_archives(pages.sparkSession, path).where(F.col("record_type").isin(*PAGE_TYPES)).select(
        F.when(page("record_id") != "None", page("record_id")).cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", page("refers_to").cast(kind).alias("refers_to"))
