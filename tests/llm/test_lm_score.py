"""The language model: gradient, probabilities and word frequencies against plain versions; texts are made up."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np

from marketops.llm import attention, lm_score
from marketops.llm.bpe import read_text

TEXTS = [None, "", "  ", "Ä ä A a\x1cb", "one two three\n ONE", "<|endoftext|> x", "w" * 3_000, "many words " * 20_000]


def test_gradient_equals_differences_of_the_loss():
    draw = np.random.default_rng(0)
    own = {k: v.astype(np.float64) for k, v in attention.new_parameters().items()}
    own["output"] += draw.normal(0, 0.2, own["output"].shape)
    prior = draw.normal(0, 1, (attention.ROWS, attention.CLASSES))
    now, before = (draw.integers(0, 40, (3, attention.BLOCK)).astype(np.int16) for _ in range(2))
    before[0], now[2, 9:] = -1, -1
    target = draw.integers(-1, attention.CLASSES, now.size)
    _, slope = attention.gradient(own, prior, now, before, target)
    for name, values in own.items():
        at = np.unravel_index(np.abs(slope[name]).argmax(), values.shape)
        losses = []
        for move in (1e-5, -2e-5):
            values[at] += move
            losses.append(attention.gradient(own, prior, now, before, target)[0])
        values[at] += 1e-5
        assert math.isclose((losses[0] - losses[1]) / 2e-5, slope[name][at], rel_tol=1e-3, abs_tol=1e-7), name


def test_chances_depend_on_earlier_tokens_only():
    own, prior = attention.new_parameters(), np.zeros((attention.ROWS, attention.CLASSES), np.float32)
    own["output"] += np.random.default_rng(0).normal(0, 1, own["output"].shape).astype(np.float32)
    rows, lengths = np.arange(50, dtype=np.int16), np.array([40, 10])

    def chances(rows):
        now, before, places = attention.blocks(rows, np.array([0, 40]), lengths)
        found = attention.forward(own, prior, now, before)
        return (found["chance"] / found["total"][:, None])[places]

    first = chances(rows)
    assert np.allclose(first.sum(1), 1, atol=1e-4)
    rows = rows.copy()
    rows[30] = 99
    changed = np.abs(chances(rows) - first).max(1) > 1e-7
    assert not changed[:30].any() and changed[30:40].all() and not changed[40:].any()


def test_scores_of_all_texts(spark, tokenizer_dir):
    draw = random.Random(5)
    prose = [" ".join(draw.choices(["the", "cat", "sat", "on", "a", "mat", "dog"], k=draw.randrange(60))) for _ in range(300)]
    texts = TEXTS + prose
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, word string")
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    found = {r.doc_id: r for r in lm_score.score_documents(docs.repartition(3), path).collect()}
    words = [[*(t or "").encode().lower().split(), None] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = Counter(w for ws, held in zip(words, held_out) if not held for w in ws)
    total = sum(counts.values())
    assert len(found) == len(texts)
    for i, ws in enumerate(words):
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(ws), sum(counts[w] > 0 for w in ws), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0
    assert lm_score.score_documents(docs.limit(0), path).count() == 0


def test_rare_words_are_joined_and_frequent_ones_bounded(spark):
    words = spark.createDataFrame([(f"w{i}".encode(), 1 + 1000 // (i + 1)) for i in range(50)], "word binary, n long")
    assert lm_score.frequent_words(words)[b"w0"] == 1001
    assert lm_score.frequent_words(words.limit(0)) == {}


def test_all_words_and_blocks_take_part_in_training(spark, tokenizer_dir):
    ranks = spark.sparkContext.broadcast(read_text(spark, os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")))
    known = lm_score.vocabulary(ranks.value)
    # Made-up words: a long one, too, counts towards the beginnings.
    counts = {b"cat": 5, b"cats": 2, b"x" * 100: 9}
    want = Counter()
    for word, n in counts.items():
        for beginning in lm_score.beginning_hashes(known.plain.encode_ordinary(" " + word.decode())):
            want[beginning] += n
    words = spark.createDataFrame(list(counts.items()), "word binary, n long")
    found = lm_score.frequent_beginnings(words, ranks)
    assert found == want
    symbols = attention.Symbols(np.ones(known.end + 1), found)
    texts = [known.numbers(t) for t in ["cat " * 500, "", "cats and a cat " * 40]]
    tokens, _, _ = lm_score.token_stream(known, symbols, texts)
    now, before, target = lm_score.training_blocks(known, symbols, texts, seed=1)
    assert now.shape == before.shape == target.shape
    assert sorted(target[target >= 0]) == sorted(symbols.class_of[tokens])
