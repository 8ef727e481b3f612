import os
import random
from collections import defaultdict

from tessera.operators.graph import reachable


def _stored(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def test_pairs_and_hops_equal_a_plain_search(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(1300) * 7, draw.randrange(1300) * 7) for _ in range(1600)]
    seeds = [7 * i for i in range(1200)]
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    want = {}
    for seed in seeds:
        ends, seen, hops = {seed}, set(), 0
        while ends:
            hops += 1
            ends = {b for a in ends for b in after[a]} - seen
            want |= {(seed, b): hops for b in ends}
            seen |= ends
    got = reachable(spark.createDataFrame(edges * 2, "src long, dst long"),
                    spark.createDataFrame([(s,) for s in seeds + seeds[:5]], "seed long")).collect()
    assert len(got) == len(want) and {(r["seed"], r["node"]): r["hops"] for r in got} == want


def test_a_pair_takes_little_room_on_the_way(spark):
    """All 1,500 nodes reach each other through one, so there are 2.25 million pairs."""
    n, folder = 1500, spark.sparkContext.getCheckpointDir().removeprefix("file:")
    edges = spark.createDataFrame([(i, 0) for i in range(n)] + [(0, i) for i in range(n)], "src long, dst long")
    before = _stored(folder)
    found = reachable(edges, spark.range(n).withColumnRenamed("id", "seed"))
    assert _stored(folder) - before < 2 * n * n
    assert found.count() == n * n
