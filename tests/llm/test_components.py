"""Connected components against a plain search."""

from __future__ import annotations

import random

from coinframe.llm.components import connected_components


def test_equals_plain_search(spark):
    rng = random.Random(7)
    edges = [(i, i + 1) for i in range(40)] + [(200, i) for i in range(100, 130)] + [(500, 500)]
    edges += [(rng.randint(300, 380), rng.randint(300, 380)) for _ in range(50)] * 2
    least = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(3)).collect()
    assert sorted(map(tuple, got)) == sorted(least.items())


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
