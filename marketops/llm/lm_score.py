"""Score texts with a language model that the corpus itself trains.

1. All training documents are counted: their words, the subword ids of these
   words, and which class of ids follows each id.
2. A small causal self-attention model (:mod:`marketops.llm.attention`) is
   trained in a few rounds.  In each, every partition takes gradient steps on
   its own share of the documents from the same start, and the results are
   averaged.  Each training document takes part in one round with its whole
   text, so training grows with the corpus.
3. Every text is scored: by the model, and by the plain word frequencies.

A text is the sequence of its words with A-Z in lower case; ASCII white space
separates words, and an end mark follows the last one.

Defined results for odd rows: a null text has no words, only the end mark;
rows that repeat a ``doc_id`` are scored each for itself; rows without one
belong to the training documents.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketops.llm import attention
from marketops.llm.attention import BLOCK, Adam, Symbols
from marketops.llm.bpe import SPLIT_PATTERN, read_text
from marketops.llm.rows import rows_of
from marketops.session import scratch_path

#: Documents whose CRC-32 of ``doc_id`` leaves this rest are kept out of training.
FOLDS, HELD_OUT = 5, 1
ROUNDS, STEP_BLOCKS, RATE = 4, 64, 0.02
#: Words whose counts go to every task; the counts of all others are joined.
FREQUENT = 1 << 17
#: Words that a worker remembers, and the bytes of text that it takes at once.
REMEMBERED_WORDS, PART = 400_000, 1 << 20
#: Bytes of the longest word that is sent to every task.
LONGEST = 64
SCORED_BLOCKS, SLICE = 64, 1 << 13
SPACE = re.compile(rb"[\x20\x09-\x0D]")


class Vocabulary(dict):
    """Words of a worker process by number, with the subword ids of each and hashes of its beginnings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.end = len(ranks)
        self.plain = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.times_forgotten = 0
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.times_forgotten += 1
        self.ids, self.beginnings, self.ends = array("i"), array("q"), array("q", [0])
        self.rows, self.rows_of = np.empty(0, np.int16), None

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.ends) - 1
        ids = self.plain.encode_ordinary(" " + word.decode("utf-8", "replace"))
        self.ids.extend(ids)
        self.beginnings.extend(beginning_hashes(ids))
        self.ends.append(len(self.ids))
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        """The word numbers of a text."""
        data, found, at = (text or "").encode("utf-8", "surrogatepass").lower(), [np.empty(0, np.int32)], 0
        while at < len(data):
            cut = SPACE.search(data, at + PART)
            end = cut.start() if cut else len(data)
            words = data[at:end].split()
            found.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
            at = end
        return np.concatenate(found)

    def places(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the subwords of the words are in ``ids`` and ``beginnings``, and how many each word has."""
        ends = np.frombuffer(self.ends, np.int64)
        starts, lengths = ends[numbers], ends[numbers + 1] - ends[numbers]
        return np.repeat((starts - np.cumsum(lengths) + lengths).astype(np.int32), lengths) + np.arange(lengths.sum(), dtype=np.int32), lengths

    def rows_after(self, symbols: Symbols) -> np.ndarray:
        """The embedding row after every place of ``ids``, found once for each word."""
        if self.rows_of is not symbols:
            self.rows, self.rows_of = np.empty(0, np.int16), symbols
        new = slice(len(self.rows), len(self.ids))
        if new.start < new.stop:
            found = symbols.rows_after(np.frombuffer(self.ids, np.int32)[new], np.frombuffer(self.beginnings, np.int64)[new])
            self.rows = np.concatenate([self.rows, found])
        return self.rows


def beginning_hashes(ids: list[int]) -> Iterator[int]:
    """A hash of the first one, two and more subwords of a word."""
    value = 0
    for i in ids:
        value = (value * 0x5851F42D + i + 1) % ((1 << 61) - 1)
        yield value


@lru_cache(maxsize=1)
def vocabulary(ranks: str) -> Vocabulary:
    """One vocabulary for all tasks of a worker process; ``ranks`` has a token in base 64 and its rank on each line."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())})


def documents_of(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Values of the first column and word numbers of a few documents at a time."""
    keys, texts, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            keys.append(key.as_py())
            texts.append(words.numbers(text.as_py()))
            held += len(texts[-1])
            if held >= PART // 8 or len(keys) >= 1_000:
                yield keys, texts
                keys, texts, held = [], [], 0
                if len(words) > REMEMBERED_WORDS:
                    words.forget()
    if keys:
        yield keys, texts


def token_stream(words: Vocabulary, symbols: Symbols, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subword ids of all texts behind each other, each with its end mark; the embedding row before each; the lengths."""
    places, per_word = words.places(np.concatenate(texts))
    ends = np.concatenate([[0], np.cumsum(per_word)])[np.cumsum([len(t) for t in texts])]
    lengths = np.diff(ends, prepend=0) + 1
    ids = np.frombuffer(words.ids, np.int32)[places] if len(places) else np.empty(0, np.int32)
    after = words.rows_after(symbols)[places]
    return np.insert(ids, ends, words.end), np.insert(after, np.concatenate([[0], ends[:-1]]), 0), lengths


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def corpus_counts(docs: DataFrame, ranks) -> DataFrame:
    """n, how often the documents have each ``word`` and, in rows without a word, each subword ``id``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks.value)
        seen, n_docs = np.zeros(0, np.int64), 0

        def packed(seen: np.ndarray, n_docs: int) -> Iterator[pa.RecordBatch]:
            used = np.flatnonzero(seen)
            places, per_word = words.places(used)
            ids = np.frombuffer(words.ids, np.int32)[places] if len(places) else np.empty(0, np.int32)
            subwords = np.bincount(ids, np.repeat(seen[used], per_word), words.end + 1).astype(np.int64)
            subwords[words.end] = n_docs
            present = np.flatnonzero(subwords)
            names = ["word", "id", "n"]
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()).take(pa.array(used)),
                                              pa.nulls(len(used), pa.int64()), pa.array(seen[used])], names)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(present), pa.binary()), pa.array(present), pa.array(subwords[present])], names)

        for keys, texts in documents_of(batches, words):
            n_docs += len(keys)
            here = np.bincount(np.concatenate(texts), minlength=len(words))
            here[:len(seen)] += seen
            seen = here
            if len(words) > REMEMBERED_WORDS:
                yield from packed(seen, n_docs)
                seen, n_docs = np.zeros(0, np.int64), 0
        yield from packed(seen, n_docs)

    return (docs.select(F.lit(0), "text").mapInArrow(count, "word binary, id long, n long")
            .groupBy("word", "id").agg(F.sum("n").alias("n")))


def sliced(numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
    """An array in compressed slices, without those that are 0 throughout."""
    for at in range(0, len(numbers), SLICE):
        part = numbers[at:at + SLICE].astype(np.float64)
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([zlib.compress(part.tobytes(), 1)], pa.binary())], ["at", "numbers"])


def added_up(docs: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` numbers that ``of_task`` makes of the texts of each task.

    Slices are added up side by side, so that only the sum reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for at, numbers in rows_of(batches):
            found[at] = found.get(at, 0) + np.frombuffer(zlib.decompress(numbers))
        for at, numbers in found.items():
            yield from (pa.RecordBatch.from_arrays([pa.array([at]), b.column(1)], ["at", "numbers"]) for b in sliced(numbers))

    total, kind = np.zeros(size), "at long, numbers binary"
    parts = docs.select(F.lit(0), "text").mapInArrow(lambda batches: sliced(of_task(batches)), kind).repartition("at").mapInArrow(add, kind)
    for part in parts.collect():
        total[part.at:part.at + SLICE] = np.frombuffer(zlib.decompress(part.numbers))
    return total


def class_transitions(docs: DataFrame, ranks, symbols) -> np.ndarray:
    """How often each class of tokens follows each embedding row in the documents."""
    shape = (attention.ROWS, attention.CLASSES)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        words, known, seen = vocabulary(ranks.value), symbols.value, np.zeros(shape[0] * shape[1], np.int64)
        for _, texts in documents_of(batches, words):
            tokens, before, _ = token_stream(words, known, texts)
            seen += np.bincount(before.astype(np.int64) * shape[1] + known.class_of[tokens], minlength=len(seen))
        return seen

    return added_up(docs, count, shape[0] * shape[1]).reshape(shape)


def frequent_words(words: DataFrame) -> dict[bytes, int]:
    """The most frequent words with their counts, at most ``FREQUENT``."""
    size = F.floor(8 * F.log2("n"))
    steps = words.groupBy(size.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect()  # a few hundred
    total, least = 0, None
    for step in steps:
        total += step.n
        if total > FREQUENT:
            break
        least = step.step
    if least is None:
        return {}
    return {bytes(r.word): r.n for r in words.where((size >= least) & (F.length("word") <= LONGEST)).collect()}


def frequent_beginnings(words: DataFrame, ranks) -> dict[int, int]:
    """The sequences of subwords with which most words of the corpus begin, by hash, with their counts."""

    def packed(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], ["beginning", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, found = vocabulary(ranks.value).plain, Counter()
        for word, n in rows_of(batches):
            for beginning in beginning_hashes(plain.encode_ordinary(" " + word.decode("utf-8", "replace"))):
                found[beginning] += n
            if len(found) > REMEMBERED_WORDS:
                yield packed(found)
                found.clear()
        yield packed(found)

    counts = words.select("word", "n").mapInArrow(count, "beginning long, n long").groupBy("beginning").agg(F.sum("n").alias("n"))
    return {r.beginning: r.n for r in counts.orderBy(F.desc("n"), "beginning").limit(attention.EMBEDDED).collect()}


def training_blocks(words: Vocabulary, symbols: Symbols, texts: list[np.ndarray], seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All blocks of the texts in mixed order, the block before each, and the class of every next token (-1 behind a text's end)."""
    tokens, rows, lengths = token_stream(words, symbols, texts)
    now, before, places = attention.blocks(rows, np.cumsum(lengths) - lengths, lengths)
    target = np.full(now.size, -1, np.int64)
    target[places] = symbols.class_of[tokens]
    order = np.random.default_rng(seed).permutation(len(now))
    return now[order], before[order], target.reshape(-1, BLOCK)[order]


def train(docs: DataFrame, ranks, symbols, prior) -> dict[str, np.ndarray]:
    """Parameters of the attention model after all rounds over the documents."""
    parameters = attention.new_parameters()
    for turn in range(ROUNDS):
        start = parameters

        def steps(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            words, known = vocabulary(ranks.value), symbols.value
            own, rule, taken, waiting = dict(start), Adam(RATE), 0, []

            def step() -> None:
                now, before, target = (np.concatenate(part) for part in zip(*waiting))
                for at in range(0, len(now), STEP_BLOCKS):
                    part = slice(at, at + STEP_BLOCKS)
                    rule.step(own, attention.gradient(own, prior.value, now[part], before[part], target[part].ravel())[1])

            for _, texts in documents_of(batches, words):
                waiting.append(training_blocks(words, known, texts, taken))
                taken += len(waiting[-1][0])
                if sum(len(w[0]) for w in waiting) >= 8 * STEP_BLOCKS:
                    step()
                    waiting.clear()
            if waiting:
                step()
            return taken * np.concatenate([[1.0], *(own[name].ravel() for name in own)])

        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn)
        total = added_up(part, steps, 1 + sum(values.size for values in start.values()))
        if total[0]:
            flat, at, parameters = (total[1:] / total[0]).astype(np.float32), 0, {}
            for name, old in start.items():
                parameters[name] = flat[at:at + old.size].reshape(old.shape)
                at += old.size
    return parameters


def token_log_chances(parameters: dict[str, np.ndarray], prior: np.ndarray, symbols: Symbols, tokens: np.ndarray,
                      rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of every token of a stream, given the tokens before it in its text."""
    now, before, places = attention.blocks(rows, np.cumsum(lengths) - lengths, lengths)
    target = np.zeros(now.size, np.int64)
    target[places] = symbols.class_of[tokens]
    chances = np.empty(now.size)
    for at in range(0, len(now), SCORED_BLOCKS):
        found = attention.forward(parameters, prior, now[at:at + SCORED_BLOCKS], before[at:at + SCORED_BLOCKS])
        here = slice(at * BLOCK, at * BLOCK + len(found["total"]))
        chances[here] = np.log(found["chance"][np.arange(len(found["total"])), target[here]] / found["total"])
    return chances[places] + symbols.log_share[tokens]


def score_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    ``base_score`` is the log10 probability by smoothed word frequencies and
    ``score`` that of the attention model; ``n_known`` counts the words that the training documents have.
    ``ranks_file`` lists the subword tokens in base 64 with their ranks.
    """
    spark = docs.sparkSession
    sc = spark.sparkContext
    ranks = sc.broadcast(read_text(spark, ranks_file))  # one vocabulary file, under a megabyte
    docs = docs.select("doc_id", "text")
    training = docs.where(~held_out())
    path = scratch_path(spark, "corpus-counts")
    corpus_counts(training, ranks).write.parquet(path)
    counts = spark.read.parquet(path)
    words = counts.where("word IS NOT NULL").select("word", "n")
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    subwords = counts.where("word IS NULL").select("id", "n").toPandas()  # at most the tokenizer's vocabulary
    known = vocabulary(ranks.value)
    by_id = np.zeros(known.end + 1)
    by_id[subwords["id"].to_numpy(np.int64)] = subwords["n"].to_numpy(np.int64)
    n_ends = int(by_id[-1])
    train_tokens, distinct = n_words + n_ends, n_distinct + (n_ends > 0)
    most = frequent_words(words)
    symbols, frequent = sc.broadcast(Symbols(by_id, frequent_beginnings(words, ranks))), sc.broadcast(most)
    prior = sc.broadcast(symbols.value.starting_logits(class_transitions(training, ranks, symbols)))
    parameters = train(training, ranks, symbols, prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count_of = vocabulary(ranks.value), frequent.value
        row, logs, age = TaskContext.get().partitionId() << 33, np.empty(0), 0
        for keys, texts in documents_of(batches, known):
            tokens, rows, lengths = token_stream(known, symbols.value, texts)
            chances = token_log_chances(parameters, prior.value, symbols.value, tokens, rows, lengths)
            scores = np.add.reduceat(chances, np.cumsum(lengths) - lengths) / np.log(10)
            if age != known.times_forgotten:
                logs, age = np.empty(0), known.times_forgotten
            new = [count_of.get(word, np.nan) for word in islice(known, len(logs), None)]
            logs = np.concatenate([logs, np.log10(np.array(new, float) + 0.5)])
            numbers, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
            doc, of_word = np.repeat(np.arange(len(keys)), sizes), logs[numbers]
            rare = np.isnan(of_word)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(doc[rare], minlength=len(keys)))]).astype(np.int32)
            used, place = np.unique(numbers[rare], return_inverse=True)
            all_words = list(known) if len(used) else []
            rare_words = pa.array([all_words[i] for i in used], pa.binary()).take(pa.array(place))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(keys))), pa.array(keys, key_type), pa.array(sizes + 1),
                 pa.array(np.bincount(doc[~rare], minlength=len(keys))), pa.array(np.bincount(doc[~rare], of_word[~rare], len(keys))),
                 pa.array(scores), pa.ListArray.from_arrays(pa.array(offsets), rare_words)],
                ["row", "doc_id", "n_tokens", "n_frequent", "frequent_score", "score", "rare"])
            row += len(keys)

    kind = docs.schema["doc_id"].dataType.simpleString()
    key_type = pa.string() if kind == "string" else pa.int64()
    path = scratch_path(spark, "scores")
    (docs.mapInArrow(score, f"row long, doc_id {kind}, n_tokens long, n_frequent long, frequent_score double, score double, "
                            "rare array<binary>").write.parquet(path))
    scored = spark.read.parquet(path)
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5)).alias("rare_score")))
    # A word that the training documents lack has a count of 0, so each adds log10(0.5).
    unseen = F.size("rare") - F.coalesce("n_rare", F.lit(0))
    ends = (float(np.log10(n_ends + 0.5)), int(n_ends > 0))
    total = float(np.log10(train_tokens + 0.5 * (distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", held_out().alias("held_out"), "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + ends[1]).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) + unseen * float(np.log10(0.5)) + ends[0]
         - F.col("n_tokens") * total).alias("base_score"), "score")
