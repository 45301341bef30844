"""Connected components of an edge list by alternating large-star and small-star rounds.

Each round sends every node's neighbours to the smallest node next to it.  Both
steps are an aggregate and a join, so no node's neighbourhood is ever gathered
in one place, and each round's edges are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketops.session import checkpoint_root


def _hook(directed: DataFrame) -> DataFrame:
    """Attach each ``u`` and its neighbours ``v`` to the smallest of them."""
    smallest = directed.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
    return directed.join(smallest, "u")


def components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node it reaches) for every node of ``edges`` (columns a and b)."""
    checkpoint_root(edges.sparkSession)
    pairs = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u <> v").distinct().checkpoint())
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hook(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        hooked = _hook(large)
        pairs = (hooked.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(hooked.select("u", F.col("m").alias("v"))).where("u <> v").distinct().checkpoint())
        # The edge set is a fixed point once a round leaves its size and checksum as they were.
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
