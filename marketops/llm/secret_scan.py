"""Secrets in whole texts: keyword search first, anchored patterns at the hits, then checksums.

One Aho-Corasick pass over a text finds every place where a credential may
start; the pattern of that kind is then matched at that place only.  Tokens
that carry a checksum count only if it is right.  Long hexadecimal strings have
no keyword to search for and are found by their own scan.

Positions are code points, with the end exclusive.  A null or empty text has no spans.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEX_STRING = re.compile("[0-9a-f]{32,}")
# Tokens of code hosting and package services: 30 characters, then their CRC-32 in base 62.
CHECKED = re.compile("(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Kinds in the order in which spans with the same start are listed; ``checked`` comes on top of the basic ones.
KINDS = ("assign", "access", "hex", "checked")
KEYWORDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
            "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")}
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def keyword_search() -> ahocorasick.Automaton:
    search = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            search.add_word(word, (kind, len(word)))
    search.make_automaton()
    return search


def base_62(number: int) -> str:
    """A CRC-32 as six base-62 digits."""
    digits = ""
    for _ in range(6):
        number, rest = divmod(number, 62)
        digits = BASE_62[rest] + digits
    return digits


def _match(kind: str, text: str, start: int) -> tuple[int, bool] | None:
    """End of the pattern of ``kind`` at ``start``, and whether the match is a secret."""
    if kind == "assign":
        found = ASSIGNMENT.match(text, start)
        return found and (found.end(), len(found[2]) >= 8)
    if kind == "access":
        found = ACCESS_KEY.match(text, start)
        return found and (found.end(), found.end() - start >= 16)
    found = CHECKED.match(text, start)
    return found and (found.end(), base_62(zlib.crc32(found[1].encode())) == found[2])


def secret_spans(text: str | None, search: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets, ordered by start and then by kind."""
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):  # some letters lower-case to two characters, which would shift the positions
        lower = text.translate(LOWER)
    spans = [(m.start(), "hex", m.end()) for m in HEX_STRING.finditer(text)]
    free = dict.fromkeys(KINDS, 0)  # matches of one kind don't overlap, whether they are secrets or not
    for start, kind in sorted((end - size + 1, kind) for end, (kind, size) in search.iter(lower)):
        if start >= free[kind] and (found := _match(kind, text, start)):
            free[kind] = found[0]
            if found[1]:
                spans.append((start, kind, found[0]))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and secrets, an array of (kind, start, end), of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = keyword_search()
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, k, b in secret_spans(t.as_py(), search)] for t in batch.column(1)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, secrets array<struct<kind:string,start:int,end:int>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """doc_id, count per basic kind, digest of the basic spans and the list of all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("secrets", lambda s: s["kind"] != "checked")
    return find_secrets(docs).select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                                     F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
