"""Components of small graphs against a plain union of sets."""

import random

from workplan.operators.components import connected_components


def plain(edges):
    label = {}
    for a, b in edges:
        group = label.get(a, {a}) | label.get(b, {b})
        for n in group:
            label[n] = group
    return {n: min(g) for n, g in label.items()}


def components(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    return {r.node: r.component for r in found}


def test_descending_chain_hub_and_random_graph(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1300)] + [(1299, 0)]
    hub = [(5000, 5000 + i) for i in range(1, 200)]
    loose = [(rng.randint(9000, 9300), rng.randint(9000, 9300)) for _ in range(150)]
    edges = [(a, b) for a, b in chain + hub + loose if a != b]
    assert components(spark, edges + edges[:5]) == plain(edges)


def test_no_edges(spark):
    assert components(spark, []) == {}
    assert components(spark, [(1, 1), (None, 2)]) == {}
