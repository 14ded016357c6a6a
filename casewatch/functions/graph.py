"""Connected components of an edge table, computed with joins and aggregates.

Each round every node picks, among itself and its neighbours, the node with
the smallest hash under that round's seed, and the edges are contracted to the
picked nodes. A constant share of the nodes disappears per round whatever the
shape of the graph, so the rounds grow with the logarithm of its size: a chain
of a million nodes needs no more of them than a star. The picks of all rounds
are then composed backwards.

Picks are minima, so a hub is reduced on the map side. They are written to the
work folder before they are joined, which leaves both sides of each join as
plain exchanges that adaptive execution can split when one node has most edges.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.sources.workspace import stored

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of an edge table with columns ``a`` and ``b``.

    ``component`` is the smallest node reachable. A self-loop makes its node
    a component of its own; edges with a null end are ignored; no edges give
    no rows. ``folder`` takes the rounds' tables.
    """
    loops = edges.where("a = b").select(F.col("a").alias("node")).distinct()
    live = stored(_undirected(edges), folder, "edges-0")
    rounds = []
    while live.take(1):
        seed = F.lit(len(rounds))
        both = live.select("a", "b").unionAll(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64(seed, "b").alias("h"), F.col("b").alias("n"))).alias("m"))
        own = F.struct(F.xxhash64(seed, "a").alias("h"), F.col("a").alias("n"))
        picks = stored(
            lowest.select(F.col("a").alias("node"), F.least(F.col("m"), own)["n"].alias("pick")), folder, f"picks-{len(rounds)}"
        )
        rounds.append(picks)
        contracted = live.join(picks.toDF("a", "pick_a"), "a").join(picks.toDF("b", "pick_b"), "b")
        live = stored(
            _undirected(contracted.select(F.col("pick_a").alias("a"), F.col("pick_b").alias("b"))), folder, f"edges-{len(rounds)}"
        )
    log.info("connected components after %d rounds", len(rounds))
    if not rounds:
        return loops.select("node", F.col("node").alias("component"))

    members = rounds.pop()
    while rounds:
        later = members.toDF("pick", "final")
        members = rounds.pop().join(later, "pick", "left").select("node", F.coalesce("final", "pick").alias("pick"))
    members = stored(members, folder, "members")
    names = stored(members.groupBy("pick").agg(F.min("node").alias("component")), folder, "names")
    named = members.join(names, "pick").select("node", "component")
    return named.unionByName(
        loops.join(named.select("node"), "node", "left_anti").select("node", F.col("node").alias("component"))
    )


def _undirected(edges: DataFrame) -> DataFrame:
    """Each pair of different nodes once, smaller node first."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
