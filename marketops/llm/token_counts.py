"""Token counts of whole texts with a tokenizer compiled into a deterministic transducer.

The transducer reads bytes.  Its transition on white space emits the number of
tokens of the word just read and returns to the start.  It holds the corpus'
frequent words; a word that leaves it is counted exactly by the tokenizer.

Texts are laid end to end and cut into chunks of equal length, and all chunks
advance together, one byte at a time.  A chunk is longer than any word of the
transducer, so its map from entry state to exit state is constant: the state
after its last ``LONGEST_WORD`` bytes.  Composing the maps therefore gives each
chunk the exit state of the one before it as its entry, and the emitted counts
are added up by one prefix sum over all bytes.

Defined results for odd rows: a null text counts as empty, with 0 bytes and tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketops.llm.bpe import frequent_pieces, read_text
from marketops.llm.lexicon import minimal_automaton
from marketops.llm.word_bpe import FieldIds

#: Texts above this many tokens are marked.
TOKEN_LIMIT = 2048
#: Longest word of the transducer, and length of a chunk, in bytes.
LONGEST_WORD, CHUNK = 32, 256
#: Bytes of text that advance together.
BLOCK_BYTES = 1 << 21
SEPARATORS = b" \t\n\r\x0b\x0c"
DEAD = 0


class CountTransducer:
    """Transition table over byte classes, and the tokens that each state emits at white space (-1: unknown word)."""

    def __init__(self, counts: dict[bytes, int]) -> None:
        words = sorted(w for w in counts if 0 < len(w) <= LONGEST_WORD - 1 and counts[w] > 0)
        used = sorted(set(b"".join(words)))
        self.byte_class = np.full(256, 1, np.uint8)  # class 1: bytes that no word has
        self.byte_class[list(SEPARATORS)] = 0
        self.byte_class[used] = np.arange(2, 2 + len(used))
        self.width = len(used) + 2
        states = [minimal_automaton(words, counts)]
        states[0].number = 1
        emits, moves = [-1], []
        for state in states:  # grows while it runs
            for byte, child in state.edges.items():
                if child.number < 0:
                    child.number = len(states) + 1
                    states.append(child)
                moves.append((state.number, self.byte_class[byte], child.number))
            emits.append(state.final or -1)
        emits[1] = 0  # nothing was read since the last white space
        table = np.zeros((len(states) + 1, self.width), np.int32)
        table[:, 0] = 1
        if moves:
            source, byte, target = np.array(moves, np.int64).T
            table[source, byte] = target
        self.next = (table * self.width).ravel()  # states are held as row offsets
        self.emits = np.array(emits, np.int64)

    def word_states(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of white space in ``data`` (whole chunks of bytes) and the state that each finds, as a row number."""
        classes = np.ascontiguousarray(self.byte_class[data].reshape(-1, CHUNK).T)
        state = np.full(classes.shape[1], DEAD, np.int64)
        for row in classes[-LONGEST_WORD:]:  # the constant map of each chunk
            state = self.next[state + row]
        state = np.concatenate([[self.width], state[:-1]])  # composed: each chunk enters where the last one left
        before = np.empty(classes.shape, np.int32)
        for k, row in enumerate(classes):
            before[k] = state
            state = self.next[state + row]
        positions = np.flatnonzero(classes.T == 0)
        return positions, before.T[positions // CHUNK, positions % CHUNK] // self.width


def count_tokens(texts: list[bytes], transducer: CountTransducer, fields: FieldIds) -> np.ndarray:
    """Tokens of each text (UTF-8)."""
    joined = b" ".join(texts) + b" "
    joined += b" " * (-len(joined) % CHUNK)
    ends, states = transducer.word_states(np.frombuffer(joined, np.uint8))
    emitted = transducer.emits[states]
    starts = np.concatenate([[0], ends[:-1] + 1])
    unknown = np.flatnonzero(emitted < 0)
    emitted[unknown] = [len(fields[joined[a:b]]) // 4 for a, b in zip(starts[unknown].tolist(), ends[unknown].tolist())]
    total = np.concatenate([[0], np.cumsum(emitted)])
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    return np.diff(total[np.searchsorted(ends, text_ends, side="right")], prepend=0)


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and over_limit (more than ``TOKEN_LIMIT`` tokens)."""
    spark = docs.sparkSession
    description = read_text(spark, tokenizer_file)
    fields = FieldIds(description)
    frequent = {w: len(fields[w]) // 4 for w in frequent_pieces(docs, lambda text: text.encode("utf-8").split())}
    shared = spark.sparkContext.broadcast((description, frequent))  # a vocabulary file and a bounded word list

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        description, frequent = shared.value
        transducer, fields = CountTransducer(frequent), FieldIds(description)
        for batch in batches:
            ids, sizes, counts, block, held = batch.column(0), [], [], [], 0
            for text in batch.column(1):
                block.append((text.as_py() or "").encode("utf-8"))
                sizes.append(len(block[-1]))
                held += len(block[-1])
                if held > BLOCK_BYTES:
                    counts.append(count_tokens(block, transducer, fields))
                    block, held = [], 0
            if block:
                counts.append(count_tokens(block, transducer, fields))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(np.concatenate(counts) if counts else [], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))
