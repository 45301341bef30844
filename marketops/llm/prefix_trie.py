"""The tree of common conversation beginnings, packed into double arrays.

Every distinct sequence of first turns (role and text) is a node; the empty
sequence is the root.  For each node the job tells how many conversations
begin with it and how many bytes of text a cache of shared beginnings saves.

1. Each conversation becomes its path, a list of turn digests; equal paths are
   counted once.
2. Paths are dealt to tasks by ranges of their order, so that a task holds
   whole subtrees, however many conversations share their first turns.
3. A task packs its paths into a double array: turns get dense ids, and the
   child of state ``s`` by turn ``t`` is at ``BASE[s] + t``, where ``CHECK``
   names ``s``.  Walking the paths through it gives the aggregates.
4. Only beginnings of a task's first or last path can go on in another task.
   Their partial aggregates, a few for each task, are merged at the end.

A conversation's path is held as a whole, about 60 bytes for each turn.

Defined results for odd rows: a missing role or text counts as empty; missing
turn numbers come first; turns with the same number follow each other by a
digest of their role and text; rows without ``conv_id`` are left out; an empty
table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketops.llm.rows import batches_of, rows_of
from marketops.session import scratch_path

#: Turns that are packed into one double array.
SHARD_TURNS = 200_000
#: Places that are tried for the children of a node before they go to the end of the arrays.
TRIES = 16
NO_END = hashlib.sha256().hexdigest()


class DoubleArray:
    """A trie over sorted, distinct paths of turn digests."""

    def __init__(self, paths: list[list[bytes]]) -> None:
        self.base, self.check, self.low = [0], [0], 1
        self.ids: dict[bytes, int] = {}
        #: All states with their depths, parents before children.
        self.states = [(0, 0)]
        waiting = deque([(0, 0, len(paths), 0)])
        while waiting:
            state, start, end, depth = waiting.popleft()
            longer = (i for i in range(start, end) if len(paths[i]) > depth)
            children = [(turn, list(members)) for turn, members in groupby(longer, key=lambda i: paths[i][depth])]
            if not children:
                continue
            ids = [self.ids.setdefault(turn, len(self.ids)) for turn, _ in children]
            base = self.base[state] = self._place(ids)
            for t, (_, members) in zip(ids, children):
                self.check[base + t] = state
                self.states.append((base + t, depth + 1))
                waiting.append((base + t, members[0], members[-1] + 1, depth + 1))

    def _free(self, place: int) -> bool:
        return place >= len(self.check) or self.check[place] < 0

    def _place(self, ids: list[int]) -> int:
        """A base at which the places of all ``ids`` are free; it may be negative, the places are not."""
        while not self._free(self.low):
            self.low += 1
        least, place = min(ids), self.low
        for _ in range(TRIES):
            if all(self._free(place - least + t) for t in ids):
                break
            place += 1
            while not self._free(place):
                place += 1
        else:
            place = len(self.check)
        more = place - least + max(ids) + 1 - len(self.check)
        self.check.extend([-1] * more)
        self.base.extend([0] * more)
        return place - least

    def walk(self, path: list[bytes]) -> Iterator[int]:
        """The states of all beginnings of a path in the trie, the root first."""
        state = 0
        yield state
        for turn in path:
            child = self.base[state] + self.ids[turn]
            if self.check[child] != state:
                raise KeyError("no such beginning in the trie")
            state = child
            yield state


def beginning_key(parent: bytes, turn: bytes) -> bytes:
    return hashlib.md5(parent + turn).digest()


NODE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                  ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
                  ("node", pa.binary()), ("parent", pa.binary()), ("last_bytes", pa.int64())])
NODE_TYPE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
             "ends_sha256 string, node binary, parent binary, last_bytes long")


def shard_nodes(rows: list[tuple]) -> Iterator[tuple]:
    """NODE rows of one range of paths; ``rows`` are (turns, bytes of each turn, conv_id, conversations, ends_sha256) in order.

    Nodes that other ranges may share have a key in ``node`` and hold what their
    unshared children add up to; a child of such a node has its key in ``parent``.
    """
    trie = DoubleArray([turns for turns, *_ in rows])
    size = len(trie.check)
    n_convs, first, last_bytes = [0] * size, [None] * size, [0] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    ends: dict[int, str] = {}
    for turns, lengths, conv, n, end in rows:
        for state, length in zip(trie.walk(turns), (0, *lengths)):
            n_convs[state] += n
            first[state] = conv if first[state] is None else min(first[state], conv)
            last_bytes[state] = length
        ends[state] = end
    shared: dict[int, bytes] = {}
    for turns in (rows[0][0], rows[-1][0]):
        key = b""
        for state, turn in zip(trie.walk(turns), (None, *turns)):
            key = beginning_key(key, turn) if turn else key
            shared[state] = key
    for state, depth in reversed(trie.states):
        parent = trie.check[state]
        if state not in shared:
            leaves[state] = leaves[state] or 1
            saved[state] += (n_convs[state] - 1) * last_bytes[state]
            children[parent] += 1
            leaves[parent] += leaves[state]
            saved[parent] += saved[state]
        above = shared.get(parent) if depth else None
        yield (first[state], depth, None if parent in shared else first[parent], n_convs[state], children[state], leaves[state],
               saved[state], ends.get(state, NO_END), shared.get(state), above, last_bytes[state])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def nodes():
        held, turns = [], 0
        for row in rows_of(batches):
            held.append(row)
            turns += len(row[0])
            if turns >= SHARD_TURNS:
                yield from shard_nodes(held)
                held, turns = [], 0
        if held:
            yield from shard_nodes(held)

    yield from batches_of(nodes(), NODE)


def _merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the shared nodes, which come deepest first: add own values and pass the sums on to the parents."""

    def nodes():
        waiting, sums = [], {}
        for conv, depth, n, children, leaves, saved, end, node, parent, last_bytes in rows_of(batches):
            more_children, more_leaves, more_saved = sums.pop(node, (0, 0, 0))
            children += more_children
            leaves = leaves + more_leaves or 1
            saved += more_saved + (n - 1) * last_bytes
            if parent is not None:
                above = sums.get(parent, (0, 0, 0))
                sums[parent] = (above[0] + 1, above[1] + leaves, above[2] + saved)
            waiting.append((conv, depth, n, children, leaves, saved, end, node, parent, last_bytes))
        conv_of = {row[7]: row[0] for row in waiting}
        for conv, depth, n, children, leaves, saved, end, node, parent, last_bytes in waiting:
            yield conv, depth, conv_of.get(parent), n, children, leaves, saved, end, node, parent, last_bytes

    yield from batches_of(nodes(), NODE)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, smallest id and digest of the conversations of each path, which come in ascending order."""

    def paths():
        for path, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            digest, first, n = hashlib.sha256(), None, 0
            for _, conv in rows:
                digest.update(f",{conv}".encode() if n else str(conv).encode())
                first, n = conv if first is None else first, n + 1
            yield path, first, n, digest.hexdigest()

    yield from batches_of(paths(), pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())]))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, turns (digests of role and text in order) and lengths (bytes of each text) of every conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("number"),
                    F.unhex(F.md5(F.concat_ws("\0", role, text))).alias("key"), F.octet_length(text).cast("long").alias("length"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
            .select("conv_id", F.col("t.key").alias("turns"), F.col("t.length").alias("lengths")))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, with what the conversations under it add up to.

    ``turns`` has conv_id (long), turn, role and text.  ``conversations`` may name,
    in ``conv_id``, further conversations, which have no turns.  Returns conv_id
    (the smallest that begins so), depth, parent_conv_id, n_convs, n_children,
    n_leaves (in the subtree), saved_tokens (bytes of text that conversations
    share with an earlier one, in the subtree) and ends_sha256 (digest of the ids of
    the conversations that end here).
    """
    spark = turns.sparkSession
    paths = (conversation_paths(turns, conversations)
             .withColumn("path", F.unhex(F.md5(F.array_join(F.transform("turns", F.hex), "")))))
    ends = (paths.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
            .mapInArrow(_ends, "path binary, conv_id long, n long, ends string"))
    distinct = paths.groupBy("path").agg(F.first("turns").alias("turns"), F.first("lengths").alias("lengths")).join(ends, "path")
    found = scratch_path(spark, "beginnings")
    (distinct.select("turns", "lengths", "conv_id", "n", "ends").repartitionByRange("turns").sortWithinPartitions("turns")
     .mapInArrow(_pack, NODE_TYPE).write.parquet(found))
    nodes = spark.read.parquet(found)
    shared = (nodes.where("node IS NOT NULL").groupBy("node")
              .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
                   F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
                   F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_END, F.col("ends_sha256"))), F.lit(NO_END)).alias("ends_sha256"),
                   F.first("parent").alias("parent"), F.max("last_bytes").alias("last_bytes"))
              .repartition(1).sortWithinPartitions(F.desc("depth"))
              .select("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "node", "parent", "last_bytes")
              .mapInArrow(_merge_shared, NODE_TYPE))
    merged = scratch_path(spark, "shared-beginnings")
    shared.write.parquet(merged)
    shared = spark.read.parquet(merged)
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    own = nodes.where("node IS NULL").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return own.select(*result).unionByName(shared.select(*result))
