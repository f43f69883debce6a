"""Connected components against a union-find in plain Python."""

from __future__ import annotations

import random

from plover.operators.components import connected_components


def expected(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            x, y = sorted((find(a), find(b)))
            parent[y] = x
    return {x: find(x) for x in list(parent)}


def check(spark, links):
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == expected(links)
    assert len(got) == len(expected(links))


def test_long_chain_star_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(-5, 400)]
    star = [(10_000, 10_000 + i) for i in range(1, 500)]
    check(spark, chain + star + star[:3] + [(7, 7), (None, 3), (20_000, None), (30_000, 30_000)])


def test_random_graph(spark):
    rng = random.Random(5)
    check(spark, [(rng.randrange(-900, 900), rng.randrange(-900, 900)) for _ in range(700)])


def test_no_links(spark):
    check(spark, [])
