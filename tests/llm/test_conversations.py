"""Conversation repair and the tree of beginnings against brute-force versions; all turns are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from marketops.llm import conversation_repair, prefix_trie

ROW = "conv_id long, turn long, role string, text string, span string, key int"
WORDS = ["Hi.", "Hi.", "Well", "So?", "", " \n", "Fine!"]


def cheapest_by_trial(roles, faults):
    """Least (cost, edits) over all edits of the turns with up to two insertions at every place."""
    options = []
    for role, fault in zip(roles, faults):
        extra = 5 if fault == "t" else 0
        kept = [] if fault in "bd" else [(extra, "K", role), (extra + 1, "R", "u"), (extra + 1, "R", "a")]
        options.append([(2, "D", ""), *kept])
    places = [[(5 * len(s), "I" * len(s), s) for s in ("", "u", "a", "ua", "au")]]
    steps = places + [x for o in options for x in (o, places[0])]
    return min((sum(c for c, _, _ in way), "".join(e for _, e, _ in way)) for way in itertools.product(*steps)
               if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in way)))


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_repair_equals_trial_of_all_edits(seed):
    draw = random.Random(seed)
    n = draw.randrange(4)
    roles, faults = "".join(draw.choices("suax", k=n)), "".join(draw.choices("...tbd", k=n))
    cell = conversation_repair.parse(roles, faults)
    assert conversation_repair.cheapest(cell) == cheapest_by_trial(roles, faults)
    if n > 1:
        cut = draw.randrange(1, n)
        parts = [conversation_repair.parse(roles[:cut], faults[:cut]), conversation_repair.parse(roles[cut:], faults[cut:])]
        assert conversation_repair.joined(parts) == cell


def test_repair_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "assistant", "Hello."),
            (2, None, "system", "Be kind."), (2, 1, "user", None), (2, 2, "user", "So?"), (2, 2, "user", "So?"), (2, 3, None, "Yes"),
            (3, 5, "user", "cut off")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], ROW)
    others = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(turns, others).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert found[1][1:7] == (2, 0, 0, 0, 0, 0) and found[1].audit == "KK"
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert found[2][1:6] == (0, 1, 1, 1, 3)
    assert found[3][1:] == (0, 0, 0, 1, 0, 2, "D", hashlib.sha256().hexdigest())
    assert found[4][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_is_parsed_in_spans(spark):
    n = 3 * conversation_repair.SPAN + 7
    turns = spark.range(n).selectExpr("5L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "id || '.' AS text")
    found = conversation_repair.repair_conversations(turns).first()
    assert found.audit == "K" * (n - 1) + "D" and found.cost == 2 and found.gaps == 0


def nodes_by_trial(rows):
    """The tree of beginnings from plain dictionaries."""
    paths, members, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths[conv].append((role or "", text or ""))
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
            if d:
                children[tuple(path[:d - 1])].add(tuple(path[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    ends = {node: ",".join(str(c) for c in sorted(m) if len(paths[c]) == len(node)) for node, m in members.items()}
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, m in members.items())


@pytest.mark.parametrize("adaptive", ["true", "false"])  # without it, the paths are dealt to many tasks
def test_beginnings_equal_plain_dictionaries(spark, adaptive):
    draw = random.Random(3)
    rows = [(conv, None if turn == 0 and conv % 7 == 0 else turn, draw.choice(["user", "assistant", None]), draw.choice(["é", "Hm", None]))
            for conv in range(200) for turn in range(draw.randrange(1, 7))]
    rows += [(conv, turn, "user", "same") for conv in range(500, 560) for turn in range(30)]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], ROW)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        found = prefix_trie.prefix_nodes(turns).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in found) == nodes_by_trial(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "x", 1)], ROW)
    found = prefix_trie.prefix_nodes(turns, spark.createDataFrame([(0,), (1,), (9,)], "conv_id long")).orderBy("depth").collect()
    assert [tuple(r)[:7] for r in found] == [(0, 0, None, 3, 1, 1, 0), (1, 1, 0, 1, 0, 1, 0)]
    assert found[0].ends_sha256 == hashlib.sha256(b"0,9").hexdigest()
    assert prefix_trie.prefix_nodes(turns.limit(0)).count() == 0


def test_double_array_finds_every_beginning_and_no_other():
    draw = random.Random(1)
    paths = sorted({tuple(draw.choices([b"a", b"b", b"c", b"d"], k=draw.randrange(6))) for _ in range(300)})
    trie = prefix_trie.DoubleArray([list(p) for p in paths])
    states = {tuple(p[:d]): s for p in paths for d, s in enumerate(trie.walk(list(p)))}
    assert len(set(states.values())) == len(states) == len(trie.states)
    with pytest.raises((KeyError, IndexError)):
        list(trie.walk([b"a"] * 9))
