import random

from tessera.operators import components
from tessera.operators.components import connected_components


def labels(spark, edges):
    df = spark.createDataFrame(edges, "x long, y long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(None, 4), (5, None), (900, 900)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    assert labels(spark, edges) == {x: find(x) for x in root}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    step = components._to_larger
    monkeypatch.setattr(components, "_to_larger", lambda edges: rounds.append(1) or step(edges))
    order = list(range(2001))
    random.Random(1).shuffle(order)
    found = labels(spark, list(zip(order, order[1:])))
    assert set(found.values()) == {0} and len(found) == 2001
    assert len(rounds) < 20


def test_no_edges(spark):
    assert labels(spark, []) == {}
