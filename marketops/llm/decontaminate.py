"""Benchmark passages inside documents, found by a prefix-filtered containment join in DataFrame operations only.

A window is ten consecutive words of a benchmark item (or the whole item, if
it is shorter).  A document contains a window only if it contains every word
of it, so one word is a sufficient prefix: the window's rarest, counted over
all documents.  Document positions join the windows on that word; the position
must leave room for the whole window, the neighbouring word must match, and
then all words of the window are compared in place.

The benchmark is joined in blocks of a fixed number of windows, so what is
broadcast never grows with it.  The outer form of ``explode`` keeps Spark from
splitting every text once more just to skip empty ones.

Defined results for odd rows: a null or wordless text has no words and no
hits; null or wordless items have no windows; equal items each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketops.session import checkpoint_root

WINDOW_WORDS = 10
#: Windows that one pass over the documents looks for; ten words each, so some ten megabytes.
WINDOWS_PER_PASS = 50_000
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, NOT_A_WORD), "")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window) for each window of ten words, or the whole item if it has fewer."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(1)))
    return (items.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), F.lit(WINDOW_WORDS)).alias("window")).distinct())


def anchored(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """The windows with their rarest word, its offset and the word beside it.

    The frequency of each benchmark word is counted over all documents.
    """
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counted = (documents.select(F.explode_outer("words").alias("word")).join(F.broadcast(vocabulary), "word", "left_semi")
               .groupBy("word").agg(F.count("*").alias("n")))
    placed = (windows.select("item_id", "window", F.posexplode("window").alias("offset", "word")).join(counted, "word", "left")
              .groupBy("item_id", "window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word")).alias("rare")))
    beside = F.when(F.col("rare.offset") > 0, -1).otherwise(1)
    return placed.select("item_id", "window", F.col("rare.word").alias("word"), F.col("rare.offset").alias("offset"),
                         beside.alias("step"), F.size("window").alias("length"),
                         F.get("window", F.col("rare.offset") + beside).alias("neighbour"))


def occurrences(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, start, length, item_id) of every place where a window occurs; ``windows`` must be small."""
    found = documents.select("doc_id", "words", F.posexplode_outer("words").alias("position", "word"))
    start = F.col("position") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    beside = F.col("neighbour").isNull() | (F.get("words", F.col("position") + F.col("step")) == F.col("neighbour"))
    return (found.join(F.broadcast(windows), "word").where(fits & beside)
            .where(F.slice("words", start + 1, F.col("length")) == F.col("window"))
            .select("doc_id", start.alias("start"), "length", "item_id"))


def covered_words(spans: Column) -> Column:
    """Number of positions that a sorted array of (start, length) spans covers."""
    begin = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["start"] + s["length"] - F.greatest(s["start"], acc["end"]), F.lit(0))).alias("n"),
            F.greatest(acc["end"], s["start"] + s["length"]).alias("end")))
    return begin["n"].cast("long")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated."""
    checkpoint_root(docs.sparkSession)
    documents = docs.select("doc_id", words(F.col("text")).alias("words"))
    windows = item_windows(benchmark).checkpoint()
    passes = -(-windows.count() // WINDOWS_PER_PASS)
    hits = None
    for k in range(max(passes, 1)):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k) if passes > 1 else windows
        found = occurrences(documents, anchored(part, documents).checkpoint())
        hits = found if hits is None else hits.union(found)
    by_document = hits.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hit = by_document.select("doc_id", covered_words(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                             F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"))
    sizes = documents.select("doc_id", F.size("words").cast("long").alias("n_words"))
    return sizes.join(hit, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without documents that hold a benchmark window."""
    dropped = contamination(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])
