"""A minimal acyclic transducer from words to token ids, in one file that workers map into memory.

The automaton shares suffixes as well as prefixes, so a state cannot hold the
ids of a word.  Each transition carries a number instead; the numbers on the
path of a word add up to its rank among the sorted words, and the rank picks
its ids from a flat table.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterable

import numpy as np


class _State:
    __slots__ = ("final", "edges", "words", "number")

    def __init__(self) -> None:
        self.final, self.edges, self.words, self.number = 0, {}, 0, -1


def minimal_automaton(words: Iterable[bytes], outputs: dict[bytes, int] | None = None) -> _State:
    """Insert sorted words one by one, merging each finished branch with an equal one seen before.

    ``final`` of a word's last state is its output, which must not be zero, or 1.
    """
    root, known, path = _State(), {}, []

    def finish(depth: int) -> None:
        while len(path) > depth:
            parent, byte, child = path.pop()
            child.words = bool(child.final) + sum(s.words for s in child.edges.values())
            key = (child.final, tuple((b, id(s)) for b, s in child.edges.items()))
            parent.edges[byte] = known.setdefault(key, child)

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        finish(shared)
        state = path[-1][2] if path else root
        for byte in word[shared:]:
            child = state.edges[byte] = _State()
            path.append((state, byte, child))
            state = child
        state.final = outputs[word] if outputs else 1
        last = word
    finish(0)
    return root


def compile_lexicon(ids_of: dict[bytes, list[int]]) -> bytes:
    """The file of the transducer that maps each word to its ids."""
    words = sorted(ids_of)
    states = [minimal_automaton(words)]
    states[0].number = 0
    first, final, targets, skipped, labels = [0], [], [], [], bytearray()
    for state in states:  # grows while it runs: breadth first
        before = state.final
        for byte, child in state.edges.items():
            if child.number < 0:
                child.number = len(states)
                states.append(child)
            labels.append(byte)
            targets.append(child.number)
            skipped.append(before)
            before += child.words
        final.append(state.final)
        first.append(len(labels))
    ends = np.cumsum([0, *(len(ids_of[w]) for w in words)])
    flat = [i for w in words for i in ids_of[w]]
    parts = [np.asarray(x, "<i4").tobytes() for x in (first, final, targets, skipped, ends, flat)]
    sizes = np.asarray([*(len(p) for p in parts), len(labels)], "<i4").tobytes()
    return b"".join([sizes, *parts, bytes(labels)])


class Lexicon:
    """Read-only view of a compiled lexicon file; its pages are shared by all workers of a machine."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view, at, parts = memoryview(self.map), 28, []
        for size in view[:24].cast("i"):
            parts.append(view[at:at + size].cast("i"))
            at += size
        self.first, self.final, self.targets, self.skipped, self.ends, self.flat = parts
        self.labels = at

    def ids(self, word: bytes) -> bytes | None:
        """Token ids of a word as little-endian 32-bit integers, or None for a word it does not hold."""
        state = rank = 0
        for i in range(len(word)):
            edge = self.map.find(word[i:i + 1], self.labels + self.first[state], self.labels + self.first[state + 1])
            if edge < 0:
                return None
            edge -= self.labels
            rank += self.skipped[edge]
            state = self.targets[edge]
        return self.flat[self.ends[rank]:self.ends[rank + 1]].tobytes() if self.final[state] else None
