"""Cheapest repair of damaged conversations by weighted CYK parsing.

A well-formed conversation is empty, or an optional system turn followed by one
or more pairs of user and assistant turns.  Turns can be kept, given another
role, deleted or inserted, each at a price, and the cheapest edits that give a
well-formed conversation are found.

The grammar is in Chomsky normal form.  Its nonterminals are pairs of states
of a well-formed conversation (before anything, after a system, user or
assistant turn): (p, q) derives the repaired turns that lead from p to q, by
the rules (p, q) -> (p, m) (m, q).  A span's cell holds, per nonterminal, the
least cost and, among equal costs, the least string of edits.  Edits of equal
cost over the same turns never extend each other, so this order survives
joining, and any cut of a span leads to the same cell.  Spans are therefore
joined bottom-up in pairs of growing length, first within a task, then across
tasks, so a conversation of any length is parsed by many tasks.

The repaired text has one checksum for each conversation, which has to be
computed in order; that last step streams the texts and holds none of them.

Defined results for odd rows: a missing role or text counts as one space;
missing turn numbers come first; turns with the same number follow each other
by a digest of their role and text; rows without ``conv_id`` are one
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketops.llm.rows import batches_of, rows_of

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Turns of a span that one task parses before it hands on the cell.
SPAN = 256
#: Initials of the roles that may follow each state, with the state that they lead to.
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
STATES = ("", "s", "u", "a")
COMPLETE = ("", "a")
NONTERMINALS = [("", ""), ("", "s"), ("", "u"), ("", "a"), ("s", "s"), ("s", "u"), ("s", "a"),
                ("u", "u"), ("u", "a"), ("a", "u"), ("a", "a")]
RULES = [[(NONTERMINALS.index((p, m)), NONTERMINALS.index((m, q))) for m in STATES
          if (p, m) in NONTERMINALS and (m, q) in NONTERMINALS] for p, q in NONTERMINALS]
BLANKS = r"\x20\x09-\x0D"

Cell = tuple  # per nonterminal (cost, edits), or None where nothing is derived


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two spans that follow each other."""
    return tuple(min([(left[a][0] + right[b][0], left[a][1] + right[b][1]) for a, b in pairs if left[a] and right[b]],
                     default=None) for pairs in RULES)


def _insertions() -> Cell:
    """What insertions alone derive: every nonterminal by its shortest way of user and assistant turns."""
    nothing = tuple((0, "") if p == q else None for p, q in NONTERMINALS)
    once = tuple((INSERT, "I") if any((p, role) in STEPS and STEPS[p, role] == q for role in "ua") else None
                 for p, q in NONTERMINALS)
    cell = tuple(a or b for a, b in zip(nothing, once))
    for _ in STATES:
        cell = join(cell, cell)
    return cell


INSERTIONS = _insertions()


@lru_cache(maxsize=None)  # a few roles and faults
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn: its edits, with insertions on both sides."""
    extra = TRUNCATED if fault == "t" else 0
    found = []
    for p, q in NONTERMINALS:
        edits = [(DELETE, "D")] if p == q else []
        if fault not in ("b", "d"):
            edits += [(KEEP + extra, "K")] if STEPS.get((p, role)) == q else []
            edits += [(REROLE + extra, "R")] if any(STEPS.get((p, new)) == q for new in "ua") else []
        found.append(min(edits, default=None))
    return join(join(INSERTIONS, tuple(found)), INSERTIONS)


def joined(cells: list[Cell]) -> Cell:
    """The cell of all spans together, joined in pairs, then pairs of pairs, and so on."""
    while len(cells) > 1:
        pairs = [join(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0] if cells else INSERTIONS


@lru_cache(maxsize=1 << 12)
def parse(roles: str, faults: str) -> Cell:
    """The cell of a span of turns, given by role initials and faults."""
    return joined([turn_cell(role, fault) for role, fault in zip(roles, faults)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits of the cheapest well-formed conversation."""
    return min(cell[NONTERMINALS.index(("", q))] for q in COMPLETE)


def turn_facts(turns: DataFrame) -> DataFrame:
    """conv_id, turn, key (digest of role and text), role initial and fault (b blank, t truncated or .) of every turn."""
    text = F.coalesce("text", F.lit(" "))
    role = F.coalesce("role", F.lit(" "))
    initial = F.substring(role, 1, 1)
    fault = (F.when(~text.rlike(f"[^{BLANKS}]"), "b").when(~text.rlike(rf"[.!?][{BLANKS}]*\z"), "t").otherwise("."))
    return turns.select("conv_id", "turn", F.unhex(F.md5(F.concat_ws("\0", role, text))).alias("key"),
                        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"), fault.alias("fault"))


SPAN_FIELDS = [("place", pa.int64()), ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("turns", pa.int64()),
               ("first_role", pa.string()), ("last_role", pa.string()), ("blank", pa.int64()), ("duplicate", pa.int64()),
               ("truncated", pa.int64()), ("illegal", pa.int64()), ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string()))]
SPAN_TYPE = ("struct<place:long,first_turn:long,last_turn:long,turns:long,first_role:string,last_role:string,blank:long,"
             "duplicate:long,truncated:long,illegal:long,costs:array<long>,edits:array<string>>")


def _illegal(roles: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _spans(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Parse the sorted turns of a task, at most SPAN of a conversation at a time."""

    def spans():
        place, before = TaskContext.get().partitionId() << 32, None
        for conv, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            more = True
            while more:
                roles, faults, numbers = [], [], []
                more = False
                for _, turn, key, role, fault, repeated in rows:
                    here = (conv, turn, key)
                    roles.append(role)
                    faults.append("d" if fault != "b" and (repeated or here == before) else fault)
                    numbers.append(turn)
                    before = here
                    if len(roles) == SPAN:
                        more = True
                        break
                if not roles:
                    break
                roles, faults, known = "".join(roles), "".join(faults), [n for n in numbers if n is not None]
                cell = parse(roles, faults)
                yield conv, {
                    "place": place, "first_turn": min(known, default=None), "last_turn": max(known, default=None),
                    "turns": len(set(known)), "first_role": roles[0], "last_role": roles[-1], "blank": faults.count("b"),
                    "duplicate": faults.count("d"), "truncated": faults.count("t"), "illegal": _illegal(roles),
                    "costs": [c and c[0] for c in cell], "edits": [c and c[1] for c in cell]}
                place += 1

    yield from batches_of(spans(), pa.schema([("conv_id", conv_type), ("span", pa.struct(SPAN_FIELDS))]))


def parsed_spans(turns: DataFrame) -> DataFrame:
    """conv_id and span: what a repair has to know of each run of turns, in order of ``span.place``."""
    facts = turn_facts(turns)
    order = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    first = (facts.groupBy("conv_id", "key").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
             .select(F.col("conv_id").alias("c"), F.col("key").alias("k"), "first"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("key") == F.col("k"))
    rows = (facts.join(first, same, "left")
            .select("conv_id", "turn", "key", "role", "fault", F.coalesce(order > F.col("first"), F.lit(False)).alias("repeated")))
    kind = turns.schema["conv_id"].dataType
    conv_type = pa.string() if kind.simpleString() == "string" else pa.int64()
    # Ranges, not hashes, so that the turns of a long conversation are spread over tasks in order.
    return (rows.repartitionByRange("conv_id", "turn", "key").sortWithinPartitions("conv_id", "turn", "key")
            .mapInArrow(lambda batches: _spans(batches, conv_type), f"conv_id {kind.simpleString()}, span {SPAN_TYPE}"))


def _whole(spans: list[dict]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost and edits of a conversation from its spans in order."""
    if not spans:
        return 0, 0, 0, 0, 0, 0, ""
    cost, edits = cheapest(joined([tuple(c if c[0] is not None else None for c in zip(s["costs"], s["edits"])) for s in spans]))
    numbered = [s for s in spans if s["turns"]]
    turns = sum(s["turns"] for s in numbered) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    gaps = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - turns if numbered else 0
    illegal = sum(s["illegal"] for s in spans) + sum(_illegal(a["last_role"] + b["first_role"]) for a, b in zip(spans, spans[1:]))
    return gaps, *(sum(s[c] for s in spans) for c in ("blank", "duplicate", "truncated")), illegal, cost, edits


def repaired_turns(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits leave or insert."""
    length = len(edits) - edits.count("D")
    at = -(length % 2)  # an odd number of turns starts with the system turn
    for edit in edits:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit != "D":
            yield (role if edit == "K" else ("user", "assistant")[at % 2]), text
            at += 1


RESULT = [("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
          ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]


def _repairs(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Join the spans of each conversation, which come first, then run through its turns."""

    def repairs():
        for conv, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            spans, turn = [], None
            for turn in rows:
                if turn[1] is None:
                    break
                if turn[1]["place"] >= 0:
                    spans.append(turn[1])
                turn = None
            found = _whole(spans)
            texts = ((role, text) for part in ([turn] if turn else [], rows) for _, _, role, text in part)
            digest, between = hashlib.sha256(), ""
            for role, text in repaired_turns(found[-1], texts):
                digest.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                between = "\n"
            yield conv, *found, digest.hexdigest()

    yield from batches_of(repairs(), pa.schema([("conv_id", conv_type), *RESULT]))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and a checksum of the repaired text of every conversation.

    ``turns`` has conv_id, turn, role and text.  ``conversations`` may name, in
    ``conv_id``, further conversations that are to be reported without turns.
    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (roles that must not follow each other), cost, audit (the edits K, R,
    D and I in order) and repaired_sha256.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    conv_type = pa.string() if kind == "string" else pa.int64()
    texts = turns.select("conv_id", F.lit(None).cast(SPAN_TYPE).alias("span"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"), "turn")
    texts = texts.withColumn("key", F.unhex(F.md5(F.concat_ws("\0", "role", "text"))))
    none = [F.lit(None).cast(t).alias(c) for c, t in (("role", "string"), ("text", "string"), ("turn", "long"), ("key", "binary"))]
    rows = parsed_spans(turns).select("conv_id", "span", *none).unionByName(texts)
    if conversations is not None:
        no_span = F.expr("CAST(named_struct('place', -1L) AS struct<place:long>)")
        bare = F.struct(no_span["place"].alias("place"), *[F.lit(None).alias(n) for n, _ in SPAN_FIELDS[1:]]).cast(SPAN_TYPE)
        rows = rows.unionByName(conversations.select("conv_id").distinct().select("conv_id", bare.alias("span"), *none))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("span").isNull(), "span.place", "turn", "key")
            .select("conv_id", "span", "role", "text")
            .mapInArrow(lambda batches: _repairs(batches, conv_type),
                        f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                        "audit string, repaired_sha256 string"))
