"""Near-duplicate documents by an exact Jaccard join over word 5-grams (grouped prefix join).

A document's set holds the 64-bit hashes of its distinct five-word shingles;
two documents link when intersection / union >= 0.75.  The join works on
prefixes: with the shingles of every set in one global order, rarest first,
two linked sets share a shingle within their first ``n - ceil(0.75 n) + 1``.

1. Documents with the same prefix and size collapse into one group.
2. Groups that share a prefix shingle are candidates, filtered by size and by
   the position of the shared shingle.
3. Candidate groups expand to their distinct member sets, and the sets are
   intersected exactly.

The result is connected components, so not every pair has to be formed.  The
members of each list (groups that share a shingle) are first compared with a
leader, in a few turns.  The pairs still in different components after that are all
compared, which makes the components exact, while a large family of near
copies costs a few comparisons for each of its members.

Defined results for odd rows: null or blank texts have no shingles and link
with nothing; a text of fewer than five words has its whole word sequence as
one shingle; rows that repeat a ``doc_id`` are separate texts of one document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketops.llm.components import components
from marketops.session import scratch_path

WORDS_PER_SHINGLE = 5
#: Two sets link when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
#: Shingles are ranked by the count of the hash bucket that they fall in.  There is
#: a bucket for every few shingles of the corpus, within these powers of two.
LEAST_RANK_BITS, MOST_RANK_BITS = 16, 26
BYTES_PER_BUCKET = 64
#: Buckets whose counts are sent and added up together.
RANK_CHUNK = 1 << 14
#: Turns in which every document is compared with one leader, before all remaining pairs are.
LEADER_TURNS = 3
#: Bits of the filter that tells which documents have a candidate partner.
FILTER_BITS = 23
#: The hash of a word is a polynomial in this odd number over the values of its bytes, modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
#: Value of every byte; A-Z have those of a-z.
BYTE_VALUES = np.array([xxhash.xxh3_64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


@lru_cache(maxsize=2)  # the lengths are powers of two; few texts need more than the shortest
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``length`` powers of ``BASE`` and of its inverse modulo 2 ** 64."""
    found = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(length, factor, np.uint64)
        powers[:1] = 1
        found.append(np.multiply.accumulate(powers))
    return found[0], found[1]


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``data``, in order; ASCII white space separates words.

    A word's polynomial is the difference of two prefix sums over the text,
    shifted back to the word's start.
    """
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(max(1 << 16, 1 << len(data).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[codes] * power[:len(codes)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a text; only A-Z are lower-cased."""
    hashes = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    width = min(WORDS_PER_SHINGLE, len(hashes))
    if not width:
        return hashes
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(hashes) - width + 1 + k]
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed.sort()
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def prefix_length(n: int) -> int:
    """How many of the first shingles of a set of ``n`` every linked set shares at least one of."""
    return n - (n * SIMILARITY + 99) // 100 + 1


def bucket_of(shingles: np.ndarray, ranks: np.ndarray | int) -> np.ndarray:
    """The bucket of each shingle in a table of ranks (or of this many buckets)."""
    size = ranks if isinstance(ranks, int) else len(ranks)
    return (shingles >> np.uint64(65 - size.bit_length())).astype(np.int64)


def shingle_ranks(docs: DataFrame) -> np.ndarray:
    """How common the shingles of each hash bucket are over all documents, in steps of about a tenth.

    Every task sends its counts as dense, compressed chunks of bytes, and chunks
    are added up side by side, so the table costs little more than a byte a bucket.
    """
    text_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    size = 1 << min(max((text_bytes // BYTES_PER_BUCKET).bit_length(), LEAST_RANK_BITS), MOST_RANK_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, pending, held = np.zeros(size, np.uint8), [], 0

        def add() -> None:
            used, n = np.unique(np.concatenate(pending), return_counts=True)
            total[used] = np.minimum(total[used] + n, 255)  # beyond that, a shingle is common in any case
            pending.clear()

        for batch in batches:
            for text in batch.column(0):
                pending.append(bucket_of(shingle_set(text.as_py()), size))
                held += len(pending[-1]) + 1
                if held > 1 << 20:
                    add()
                    held = 0
        if pending:
            add()
        for at in range(0, size, RANK_CHUNK):
            part = total[at:at + RANK_CHUNK]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([zlib.compress(part.tobytes(), 1)], pa.binary())], ["at", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(zlib.decompress(counts.as_py()), np.uint8)
                found[at] = found.get(at, 0) + part.astype(np.int64)
        for at, total in found.items():
            steps = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([zlib.compress(steps.tobytes(), 1)], pa.binary())], ["at", "steps"])

    ranks = np.zeros(size, np.uint8)
    for r in docs.select("text").mapInArrow(count, "at long, counts binary").repartition("at").mapInArrow(add_up, "at long, steps binary").collect():
        ranks[r.at:r.at + RANK_CHUNK] = np.frombuffer(zlib.decompress(r.steps), np.uint8)  # at most 64 MB in all
    return ranks


def document_prefixes(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, set_key and prefix_key (digests), the prefix, rarest shingle first, and a parity sketch.

    A bit of the sketch tells whether an odd number of shingles fall on it, so
    two sets differ in at least as many shingles as their sketches do in bits.
    It has two to four bits for each shingle, a power of two in all.
    """

    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            sizes, set_keys, prefix_keys, firsts, sketches = [], [], [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py())
                size = len(found)
                rank = table[bucket_of(found, table)]
                first = found[np.lexsort((found, rank))[:prefix_length(size) if size else 0]].view(np.int64)
                sizes.append(size)
                set_keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                prefix_keys.append(xxhash.xxh3_128_digest(first.tobytes() + size.to_bytes(8, "little")))
                firsts.append(first)
                bits = max(64, 1 << (2 * size).bit_length())
                odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
            offsets = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
            flat = np.concatenate(firsts) if firsts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_keys, pa.binary()),
                 pa.array(prefix_keys, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "prefix_key", "prefix", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        prefixes, f"doc_id {kind}, n_shingles long, set_key binary, prefix_key binary, prefix array<long>, "
                  "sketch array<long>")


def _differing_bits(one: str, other: str):
    """In how many bits two sketches differ; one of twice the other's length is folded in half first."""
    def xor(x, y):
        return x.bitwiseXOR(y)

    def folded(sketch: str, length):
        half = F.zip_with(F.slice(sketch, F.lit(1), length), F.slice(sketch, length + 1, length), xor)
        return F.when(F.size(sketch) > length, half).otherwise(F.col(sketch))

    length = F.least(F.size(one), F.size(other))
    return F.aggregate(F.zip_with(folded(one, length), folded(other, length), xor), F.lit(0), lambda n, x: n + F.bit_count(x))


def _may_link(n_a, n_b, pos_a, pos_b):
    """Size and position bounds of a pair whose first common shingle has these positions."""
    shared = F.least(n_a - pos_a, n_b - pos_b)
    return ((100 * F.least(n_a, n_b) >= SIMILARITY * F.greatest(n_a, n_b))
            & ((100 + SIMILARITY) * shared >= SIMILARITY * (n_a + n_b)))


def _member(turn: int):
    """A list's member as a struct whose smallest value is the list's leader, another one each turn.

    A text near the centre of a family of near copies has few shingles of its own
    before the shared ones, so leaders come from the members with early positions.
    """
    return F.struct(F.shiftright("pos", 2 * turn).alias("distance"), F.xxhash64("c", F.lit(turn)).alias("order"), "c", "n", "pos")


def shared_postings(filled: DataFrame) -> DataFrame:
    """(token, c, n, pos, leader) of the prefix shingles that two or more groups have.

    What is known of a whole list is aggregated and joined back, so a very common shingle can be spread over tasks.
    """
    group = F.xxhash64("prefix_key").alias("group")
    tokens = stored(filled.select(group, F.explode("prefix").alias("token")).groupBy("token")
                    .agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token"))
    # A group is named by its smallest document.
    groups = filled.groupBy("prefix_key").agg(F.min("doc_id").alias("c"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"))
    postings = stored(likely_in(groups.select("c", "n", F.posexplode("prefix").alias("pos", "token")), tokens, "token").join(tokens, "token"))
    return postings.join(postings.groupBy("token").agg(F.min(_member(0)).alias("leader")), "token")


def pairs_with_leaders(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of each class and the most central leader that it may link with in any of its lists.

    Copies of one text share most of their lists, so they tend to choose the
    same leader, and there is one pair at most for each class.
    """
    return (lists.where("c <> leader.c")
            .where(_may_link(F.col("n"), F.col("leader.n"), F.col("pos"), F.col("leader.pos")))
            .groupBy(F.col("c").alias("a")).agg(F.min("leader").alias("leader")).select("a", F.col("leader.c").alias("b")))


def likely_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in the one column of ``wanted``, and maybe a few others.

    A bit table of fixed size, at most 2 ** (FILTER_BITS - 5) rows, goes to
    every executor, so that rows without a partner are not shuffled.
    """
    slot = F.xxhash64(key).bitwiseAND((1 << FILTER_BITS) - 1)
    bit = F.expr("shiftleft(1L, CAST(slot & 31 AS INT))")
    bits = (wanted.select(F.xxhash64(wanted.columns[0]).bitwiseAND((1 << FILTER_BITS) - 1).alias("slot"))
            .groupBy(F.shiftright("slot", 5).alias("word")).agg(F.bit_or(bit).alias("bits")))
    return (rows.withColumn("slot", slot).withColumn("word", F.shiftright("slot", 5)).join(F.broadcast(bits), "word")
            .where(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns))


def candidate_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and shingles of the documents in ``wanted``; the joins that follow ignore the few others."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py()).view(np.int64) for text in batch.column(1)]
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = np.concatenate(found) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return likely_in(docs.select("doc_id", "text"), wanted, "doc_id").mapInArrow(sets, f"doc_id {kind}, shingles array<long>")


def verified(pairs: DataFrame, documents: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets link.

    Pairs whose sketches differ too much cannot link; the sets are made anew
    for the documents of the other pairs only.
    """
    pairs = stored(pairs)
    one, other = (likely_in(documents.select("doc_id", "n_shingles", "sketch"), pairs.select(c), "doc_id")
                  .toDF(c, f"n_{c}", f"sketch_{c}") for c in "ab")
    differing = _differing_bits("sketch_a", "sketch_b")
    pairs = stored(pairs.join(one, "a").join(other, "b")
                   .where((100 + SIMILARITY) * differing <= (100 - SIMILARITY) * (F.col("n_a") + F.col("n_b")))
                   .select("a", "b"))
    left, right = (candidate_sets(docs, pairs.select(c)).toDF(c, f"set_{c}") for c in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return stored(pairs.join(left, "a").join(right, "b")
                  .select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
                  .where(f"100 * common >= {SIMILARITY} * (total - common)").select("a", "b"))


def open_lists(lists: DataFrame, known: DataFrame, turn: int) -> DataFrame:
    """The rows of ``lists`` with their component so far and a new leader, without the lists that one component covers."""
    placed = (lists.select("token", "c", "n", "pos").join(known.withColumnRenamed("node", "c"), "c", "left")
              .withColumn("component", F.coalesce("component", "c")))
    still_open = (placed.groupBy("token").agg(F.min(_member(turn)).alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low < high").select("token", "leader"))
    return placed.join(still_open, "token")


def merged(lists: DataFrame) -> DataFrame:
    """``lists`` with one list in place of all that have the same members, such as those of a common passage.

    Each member keeps its first position, which rules out no pair that one of the lists allows.
    """
    members = lists.groupBy("token").agg(*[F.bit_xor(F.xxhash64("c", F.lit(i))).alias(f"sign_{i}") for i in (1, 2)])
    return (lists.join(members, "token").groupBy("sign_1", "sign_2", "c")
            .agg(F.min("pos").alias("pos"), F.first("n").alias("n"), F.first("component").alias("component"))
            .select(F.xxhash64("sign_1", "sign_2").alias("token"), "c", "n", "pos", "component"))


def all_pairs(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes that share a list, lie in different components and may link."""
    lists = stored(merged(lists))
    one, other = (lists.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("c", "n", "pos", "component")])
                  for side in "xy")
    return (one.join(other, "token").where("c_x < c_y AND component_x <> component_y")
            .where(_may_link(F.col("n_x"), F.col("n_y"), F.col("pos_x"), F.col("pos_y")))
            .select(F.col("c_x").alias("a"), F.col("c_y").alias("b")).distinct())


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared scratch folder and read back, which cuts their lineage."""
    path = scratch_path(rows.sparkSession, "similar")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every row of ``docs``."""
    documents = stored(document_prefixes(docs, shingle_ranks(docs)))
    filled = documents.where("n_shingles > 0 AND doc_id IS NOT NULL")
    shared = stored(shared_postings(filled))
    # Equal sets are one class, named by its smallest document.
    of_group = Window.partitionBy("prefix_key")
    classes = stored(filled.groupBy("set_key", "prefix_key").agg(F.min("doc_id").alias("c"), F.first("n_shingles").alias("n"))
                     .withColumn("g", F.min("c").over(of_group)).withColumn("in_group", F.count("*").over(of_group)))

    links = verified(pairs_with_leaders(shared), documents, docs)
    known = stored(components(links))
    # From here on the lists have all classes of a group, and the classes of a group are a list, too.
    members = classes.where("in_group > 1")
    others = members.where("c <> g").select("c", "g")
    lists = (shared.select("token", "c", "n", "pos")
             .union(likely_in(shared, others.select("g"), "c").withColumnRenamed("c", "g").join(others, "g")
                    .select("token", "c", "n", "pos"))
             .union(members.select(F.xxhash64("prefix_key"), "c", "n", F.lit(0))))
    for turn in range(1, LEADER_TURNS + 1):
        choose = pairs_with_leaders if turn < LEADER_TURNS else all_pairs
        lists = stored(open_lists(lists, known, turn))
        links = links.union(verified(choose(lists), documents, docs))
        known = stored(components(links))
    class_of = classes.select("set_key", "c").join(known.withColumnRenamed("node", "c"), "c", "left")
    return (documents.join(class_of.select("set_key", F.coalesce("component", "c").alias("component_id")), "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with only the smallest doc_id of each component left."""
    dropped = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])
