"""Connected components against a union-find over small graphs."""

from __future__ import annotations

import random
import re

from casewatch.functions.graph import connected_components
from casewatch.sources.workspace import job_dir


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            ra, rb = root(a), root(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def components(spark, edges, kind="long"):
    table = spark.createDataFrame(edges, f"a {kind}, b {kind}")
    return {r.node: r.component for r in connected_components(table, job_dir(spark, "graph-test")).collect()}


def test_random_graph_with_loops_nulls_and_repeats(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(500, 500), (7, None), (1, 2), (2, 1)]
    assert components(spark, edges) == union_find(edges)


def test_text_nodes_and_no_edges(spark):
    assert components(spark, [("b", "c"), ("a", "c"), ("x", "y")], "string") == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert components(spark, []) == {}


def test_rounds_of_a_chain_grow_with_the_logarithm_of_its_length(spark, caplog):
    with caplog.at_level("INFO"):
        chain = [(i, i + 1) for i in range(400)]
        assert set(components(spark, chain).values()) == {0}
    rounds = int(re.search(r"after (\d+) rounds", caplog.text).group(1))
    assert rounds <= 20
