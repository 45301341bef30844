"""Lossless coding of token ids: an adaptive context-mixing range coder over independent blocks.

Three predictions are made for each id: by the two ids before it, by the one
before it, and by none.  Which of them is right (or that none is, followed by
the id itself) is coded with probabilities that mix two adaptive tables, chosen
by how often each prediction was right lately.

Every block starts from the same state, so blocks decode on their own and a
damaged one is noticed by its checksum.  All blocks of a segment are coded side
by side, one id of each per step.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids in a block; a segment of fewer ids is one shorter block.
BLOCK_IDS = 4096
SLOTS = 1024  # remembered contexts per order and block
SCALE = 13  # probabilities add up to 2 ** SCALE
LITERAL = 3  # the symbol for "no prediction is right"


class _Model:
    """Predictions and probabilities of all blocks, one row each."""

    def __init__(self, blocks: int) -> None:
        self.rows = np.arange(blocks)
        self.guess = [np.zeros(blocks * n, np.int32) for n in (1, SLOTS, SLOTS)]  # by order
        self.trust = [np.zeros(blocks * n, np.int8) for n in (1, SLOTS, SLOTS)]
        self.long = np.full((blocks * 4, 4), 1024, np.int32)  # chosen by the trust in order 2
        self.short = np.full((blocks * 16, 4), 1024, np.int32)  # chosen by the trust in orders 1 and 0
        self.last = self.before = np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The predicted ids, order 2 first, and the cumulative probabilities of the four symbols."""
        one = (self.last * 40503 >> 4) % SLOTS
        two = (self.last * 40503 + self.before * 30011 >> 4) % SLOTS
        self.at = [self.rows, self.rows * SLOTS + one, self.rows * SLOTS + two]
        self.trusted = [t[i] for t, i in zip(self.trust, self.at)]
        self.guessed = [g[i] for g, i in zip(self.guess, self.at)]
        self.in_long = self.rows * 4 + self.trusted[2]
        self.in_short = self.rows * 16 + self.trusted[1] * 4 + self.trusted[0]
        self.tables = self.long[self.in_long], self.short[self.in_short]
        return self.guessed[::-1], np.cumsum(self.tables[0] + self.tables[1], axis=1)

    def learn(self, symbol: np.ndarray, ids: np.ndarray) -> None:
        for table, where, row in ((self.long, self.in_long, self.tables[0]), (self.short, self.in_short, self.tables[1])):
            fade = row >> 5
            row = row - fade
            row[self.rows, symbol] += fade.sum(axis=1)
            table[where] = row
        for order in range(3):
            right = self.guessed[order] == ids
            trusted, at = self.trusted[order], self.at[order]
            self.guess[order][at] = np.where(right | (trusted > 0), self.guessed[order], ids)
            self.trust[order][at] = np.where(right, np.minimum(trusted + 1, 3), np.maximum(trusted - 1, 0))
        self.before, self.last = self.last, ids


def _as_blocks(ids: np.ndarray) -> np.ndarray:
    """The ids as rows of equal length; zeros fill up the last."""
    length = min(BLOCK_IDS, max(len(ids), 1))
    rows = np.zeros((-(-len(ids) // length), length), np.int64)
    rows.ravel()[:len(ids)] = ids
    return rows


def encode_ids(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
    """The coded blocks of ``ids`` (each below 65,536) and the CRC-32 of each block's ids."""
    if len(ids) and ids.max() > 0xFFFF:
        raise ValueError("an id needs more than 16 bits")
    blocks = _as_blocks(ids)
    n, length = blocks.shape
    model, rows = _Model(n), np.arange(n)
    low, width = np.zeros(n, np.int64), np.full(n, 1 << 32, np.int64)
    digits, used = np.zeros((n, 2 * length + 4), np.int64), np.zeros(n, np.int64)

    def shift(which: np.ndarray) -> None:
        """Move the top 16 bits out of the interval's lower end; a carry stays in the digit as a 17th bit."""
        digits[which, used[which]] = low[which] >> 16
        used[which] += 1
        low[which] = (low[which] & 0xFFFF) << 16
        width[which] <<= 16

    for column in blocks.T:
        (two, one, none), upper = model.predict()
        symbol = np.where(column == two, 0, np.where(column == one, 1, np.where(column == none, 2, LITERAL)))
        lower = np.where(symbol > 0, upper[rows, symbol - 1], 0)
        unit = width >> SCALE
        low += unit * lower
        width = unit * (upper[rows, symbol] - lower)
        shift(np.flatnonzero(width < 1 << 16))
        literal = np.flatnonzero(symbol == LITERAL)
        width[literal] >>= 16
        low[literal] += width[literal] * column[literal]
        shift(literal[width[literal] < 1 << 16])
        model.learn(symbol, column)
    for _ in range(2):
        shift(rows)
    for k in range(digits.shape[1] - 1, 0, -1):  # hand the carries on
        digits[:, k - 1] += digits[:, k] >> 16
    words = (digits & 0xFFFF).astype("<u2")
    return ([words[i, :used[i]].tobytes() for i in range(n)],
            [zlib.crc32(block.astype("<u4").tobytes()) for block in blocks])


def decode_ids(coded: list[bytes], checksums: list[int], n_ids: int) -> np.ndarray:
    """The ids of a segment's blocks; a block that fails its checksum raises an error."""
    n, length = len(coded), min(BLOCK_IDS, max(n_ids, 1))
    digits = np.zeros((n, max(map(len, coded), default=0) // 2 + 4), np.int64)
    for i, block in enumerate(coded):
        digits[i, :len(block) // 2] = np.frombuffer(block, "<u2")
    model, rows = _Model(n), np.arange(n)
    inside, width, used = digits[:, 0] << 16 | digits[:, 1], np.full(n, 1 << 32, np.int64), np.full(n, 2)
    blocks = np.zeros((length, n), np.int64)

    def shift(which: np.ndarray) -> None:
        inside[which] = inside[which] << 16 | digits[which, used[which]]
        used[which] += 1
        width[which] <<= 16

    for k in range(length):
        guesses, upper = model.predict()
        unit = width >> SCALE
        symbol = (inside[:, None] >= unit[:, None] * upper[:, :3]).sum(axis=1)
        lower = np.where(symbol > 0, upper[rows, symbol - 1], 0)
        inside -= unit * lower
        width = unit * (upper[rows, symbol] - lower)
        shift(np.flatnonzero(width < 1 << 16))
        ids = np.choose(np.minimum(symbol, 2), guesses)
        literal = np.flatnonzero(symbol == LITERAL)
        width[literal] >>= 16
        ids[literal] = np.minimum(inside[literal] // width[literal], 0xFFFF)
        inside[literal] -= width[literal] * ids[literal]
        shift(literal[width[literal] < 1 << 16])
        model.learn(symbol, ids)
        blocks[k] = ids
    found = np.ascontiguousarray(blocks.T)
    for i, checksum in enumerate(checksums):
        if zlib.crc32(found[i].astype("<u4").tobytes()) != checksum:
            raise ValueError(f"block {i} of {n} is damaged")
    return found.ravel()[:n_ids]
