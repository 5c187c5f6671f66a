"""Connected components against a plain union-find, on chains, stars and odd rows."""

from __future__ import annotations

import random

from reelhouse.operators.graph import bipartite_components, connected_components


def _union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def test_long_chain_star_and_nulls(spark):
    rng = random.Random(5)
    names = rng.sample(range(10_000), 300)
    edges = list(zip(names, names[1:]))                      # one chain in random order
    edges += [(20_000, 20_000 + i) for i in range(1, 50)]    # a star
    edges += [(30_000, 30_000), (40_001, 40_000), (40_001, 40_000)]
    want = _union_find(edges)
    df = spark.createDataFrame(edges + [(None, 5), (7, None)], "a long, b long")
    assert {r.vertex: r.component for r in connected_components(df, "a", "b").collect()} == want


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_groups_link_their_members(spark):
    edges = spark.createDataFrame([(1, "x"), (5, "x"), (5, "y"), (9, "y"), (4, "z"), (3, None)], "m long, g string")
    everyone = spark.createDataFrame([(i,) for i in (1, 3, 4, 5, 9, 11)], "m long")
    got = {r.m: r.component for r in bipartite_components(edges, "m", "g", everyone).collect()}
    assert got == {1: 1, 5: 1, 9: 1, 4: 4, 3: 3, 11: 11}
