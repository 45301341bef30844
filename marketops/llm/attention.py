"""A small causal self-attention model over subword ids, in numpy.

A document is cut into blocks of ``BLOCK`` positions.  Every position attends
to the positions up to itself in its own block and the one before, so context
windows of two blocks overlap by half and each token is scored once, with at
least ``BLOCK`` tokens of context where the document has them.

The next token's probability is that of its class, which the attention gives,
times the token's share in the class by the corpus counts.  Frequent tokens
are classes of their own.  The model starts from the corpus counts of classes
after each token and learns what the context adds to them.
"""

from __future__ import annotations

import numpy as np

BLOCK = 16
WIDTH = 16
CLASSES = 512
#: Classes that hold a single token each; the other tokens share the rest by rank.
SINGLES = 480
#: Beginnings of words with an embedding of their own.
EMBEDDED = 1000
#: Embedding rows: the start of a text, every class, and the frequent beginnings.
ROWS = 1 + CLASSES + EMBEDDED + 1
#: Weight of the overall class shares among the counts after one token.
PRIOR_COUNT = 20
#: Score of keys that a position must not see.
HIDDEN = np.float32(-1e4)
#: Position p of a block sees key k of two blocks at distance p + BLOCK - k.
DISTANCE = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)[None, :]


class Symbols:
    """Classes, shares and embedding rows of tokens, from corpus counts; the last token ends a text.

    A token's embedding row tells the word so far: frequent beginnings of words
    (``beginnings``, hashes and counts) have rows of their own, and other
    positions have that of their last token's class.
    """

    def __init__(self, counts: np.ndarray, beginnings: dict[int, int]) -> None:
        weights = counts + 0.5
        order = np.argsort(-weights, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        # Ranks beyond the singles are cut into classes that grow by a constant factor.
        growth = np.log(max(2, len(order) / SINGLES)) / (CLASSES - SINGLES)
        shared = SINGLES + (np.log(np.maximum(rank, SINGLES) / SINGLES) / growth).astype(np.int64)
        self.class_of = np.where(rank < SINGLES, rank, np.minimum(shared, CLASSES - 1)).astype(np.int16)
        mass = np.bincount(self.class_of, weights, CLASSES)
        self.log_share = np.log(weights / mass[self.class_of])
        self.mass = mass / mass.sum()
        frequent = sorted(beginnings, key=lambda k: (-beginnings[k], k))[:EMBEDDED]
        self.beginnings = np.sort(np.array([*frequent, np.iinfo(np.int64).max], np.int64))

    def rows_after(self, tokens: np.ndarray, beginnings: np.ndarray) -> np.ndarray:
        """The embedding row after each token, whose word so far has the hash in ``beginnings``; row 0 starts a text."""
        place = np.searchsorted(self.beginnings, beginnings)
        known = self.beginnings[place] == beginnings
        return np.where(known, 1 + CLASSES + place, 1 + self.class_of[tokens]).astype(np.int16)

    def starting_logits(self, transitions: np.ndarray) -> np.ndarray:
        """Log probability of every class after every embedding row, from counts; rare rows lean on the overall shares."""
        chances = (transitions + PRIOR_COUNT * self.mass) / (transitions.sum(1, keepdims=True) + PRIOR_COUNT)
        return np.log(np.maximum(chances, 1e-9)).astype(np.float32)


def new_parameters(seed: int = 7) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return draw.normal(0, scale, shape).astype(np.float32)

    return {"embedding": normal(ROWS, WIDTH, scale=0.5), "query": normal(WIDTH, WIDTH, scale=0.1),
            "key": normal(WIDTH, WIDTH, scale=0.1), "value": normal(WIDTH, WIDTH, scale=0.25),
            "direct": normal(WIDTH, WIDTH, scale=0.25), "near": np.zeros(2 * BLOCK, np.float32),
            "output": np.zeros((WIDTH, CLASSES), np.float32), "bias": np.zeros(CLASSES, np.float32)}


def blocks(rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs per block and the block before, and the flat place of every position of the documents.

    ``rows`` has the embedding rows of all texts behind each other, each text
    led by row 0.
    """
    counts = -(-lengths // BLOCK)
    # One empty block before each document keeps the windows of different documents apart.
    first = np.cumsum(counts + 1) - counts
    places = np.repeat(first * BLOCK - starts, lengths) + np.arange(len(rows))
    flat = np.full((int((counts + 1).sum())) * BLOCK, -1, np.int16)
    flat[places] = rows
    flat = flat.reshape(-1, BLOCK)
    used = np.ones(len(flat), bool)
    used[first - 1] = False
    used = np.flatnonzero(used)
    order = np.empty(len(flat), np.int64)
    order[used] = np.arange(len(used))
    return flat[used], flat[used - 1], order[places // BLOCK] * BLOCK + places % BLOCK


def forward(p: dict[str, np.ndarray], prior: np.ndarray, now: np.ndarray, before: np.ndarray) -> dict[str, np.ndarray]:
    """Weights of the next class at all positions of the blocks, their sums, and what a gradient needs.

    ``prior`` has the starting logits after each embedding row.

    States lie between -1 and 1 and scores are small, so no maximum has to be
    taken off before the exponentials.
    """
    window = np.concatenate([before, now], axis=1)
    x = p["embedding"].take(window, axis=0, mode="clip")
    mine = x[:, BLOCK:]
    q, k, v = mine @ p["query"], x @ p["key"], x @ p["value"]
    scores = np.matmul(q, k.transpose(0, 2, 1))
    scores += np.where(DISTANCE >= 0, p["near"][np.maximum(DISTANCE, 0)], HIDDEN)
    first = np.flatnonzero(window[:, 0] < 0)
    scores[first] += np.where(window[first] < 0, HIDDEN, np.float32(0))[:, None, :]
    weights = np.exp(scores, out=scores)
    weights /= weights @ np.ones((2 * BLOCK, 1), np.float32)
    state = np.tanh(np.matmul(weights, v) + mine @ p["direct"])
    logits = state.reshape(-1, WIDTH) @ p["output"]
    logits += prior.take(now.ravel(), axis=0, mode="clip")
    logits += p["bias"]
    chance = np.exp(logits, out=logits)
    return {"window": window, "x": x, "q": q, "k": k, "v": v, "weights": weights, "state": state,
            "chance": chance, "total": chance @ np.ones(CLASSES, np.float32)}


def gradient(p: dict[str, np.ndarray], prior: np.ndarray, now: np.ndarray, before: np.ndarray,
             target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss over the positions with a target class (others are -1), and its gradient."""
    f = forward(p, prior, now, before)
    x, mine = f["x"], f["x"][:, BLOCK:]
    real = np.flatnonzero(target >= 0)
    n = max(1, len(real))
    loss = float(np.log(f["total"][real] / f["chance"][real, target[real]]).sum()) / n
    d_logits = f["chance"] / f["total"][:, None]
    d_logits[real, target[real]] -= 1
    d_logits[target < 0] = 0
    d_logits /= n
    g = {"output": f["state"].reshape(-1, WIDTH).T @ d_logits, "bias": d_logits.sum(0)}
    d_state = (d_logits @ p["output"].T).reshape(f["state"].shape) * (1 - f["state"] ** 2)

    def outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.reshape(-1, WIDTH).T @ b.reshape(-1, WIDTH)

    g["direct"] = outer(mine, d_state)
    d_weights = np.matmul(d_state, f["v"].transpose(0, 2, 1))
    d_v = np.matmul(f["weights"].transpose(0, 2, 1), d_state)
    d_scores = f["weights"] * (d_weights - (d_weights * f["weights"]).sum(2, keepdims=True))
    g["near"] = np.bincount(np.maximum(DISTANCE, 0).ravel(), (d_scores.sum(0) * (DISTANCE >= 0)).ravel(), 2 * BLOCK)
    d_q, d_k = np.matmul(d_scores, f["k"]), np.matmul(d_scores.transpose(0, 2, 1), f["q"])
    g["query"], g["key"], g["value"] = outer(mine, d_q), outer(x, d_k), outer(x, d_v)
    d_x = d_k @ p["key"].T + d_v @ p["value"].T
    d_x[:, BLOCK:] += d_q @ p["query"].T + d_state @ p["direct"].T
    rows = np.maximum(f["window"], 0).ravel()
    g["embedding"] = np.stack([np.bincount(rows, d_x[..., i].ravel(), ROWS) for i in range(WIDTH)], axis=1)
    return loss, g


class Adam:
    """Gradient steps with running moments of the gradient."""

    def __init__(self, rate: float) -> None:
        self.rate, self.steps, self.mean, self.square = rate, 0, {}, {}

    def step(self, p: dict[str, np.ndarray], g: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, grad in g.items():
            mean = self.mean[name] = 0.9 * self.mean.get(name, 0.0) + 0.1 * grad
            square = self.square[name] = 0.99 * self.square.get(name, 0.0) + 0.01 * grad ** 2
            mean, square = mean / (1 - 0.9 ** self.steps), square / (1 - 0.99 ** self.steps)
            p[name] = (p[name] - self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
