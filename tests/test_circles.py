"""Circles of links against reachability in both directions."""

import random

from tessera.operators.graph import circles


def expected(edges):
    nodes = {v for e in edges for v in e}
    reach = {v: {v} for v in nodes}
    grown = True
    while grown:
        grown = False
        for a, b in edges:
            if not reach[b] <= reach[a]:
                reach[a] |= reach[b]
                grown = True
    mates = {v: [u for u in reach[v] if v in reach[u]] for v in nodes}
    return sorted((v, min(m)) for v, m in mates.items() if len(m) > 1)


def test_circles(spark):
    rng = random.Random(2)
    graphs = [[(1, 5), (5, 4), (4, 3), (3, 5)], [(1, 1)], [(1, 2), (2, 3)], [(i, (i + 3) % 20) for i in range(20)],
              [(9, 2), (2, 9), (2, 8), (8, 7), (7, 8), (1, 9)]]
    for size in (8, 30):
        graphs.append([(rng.randrange(size), rng.randrange(size)) for _ in range(int(1.3 * size))])
    for edges in graphs:
        got = circles(spark.createDataFrame(edges + edges[:1], "src long, dst long")).collect()
        assert sorted(tuple(r) for r in got) == expected(edges)
    assert circles(spark.createDataFrame([], "src long, dst long")).collect() == []
