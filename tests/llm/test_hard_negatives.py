"""Hard negatives against scoring every pair."""

import numpy as np

from tessera.llm import hard_negatives
from tessera.llm.hard_negatives import mine_hard_negatives


def expected(rows, anchors, positives, negatives):
    out = []
    for a, label, v in anchors:
        score = lambda r: int(np.dot(v, r[2]))
        order = lambda r: (-score(r), r[0])
        near = sorted((r for r in rows if r[1] == label and r[0] != a), key=order)[:positives]
        for p in near:
            inside = [r for r in rows if r[1] != label and 30 * score(p) <= 100 * score(r) <= 90 * score(p)]
            out += [(a, p[0], i + 1, r[0], score(p), score(r)) for i, r in enumerate(sorted(inside, key=order)[:negatives])]
    return sorted(out)


def test_mine_hard_negatives(spark, monkeypatch):
    rng = np.random.default_rng(11)
    x = np.floor(20 * rng.normal(size=(400, 12)) * np.linspace(3, 0.2, 12))
    x[50:80] = x[50]  # ties
    x[0] = 0
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(x)] + [(401, 1, x[50].tolist()), (401, 1, x[50].tolist())]
    odd = [(500, None, [1.0]), (501, 1, None), (502, 1, [None, 2.0]), (503, 1, [float("nan")]), (504, 1, [float("inf")]), (None, 1, [1.0])]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, vector array<double>, part int")
    anchors = df.filter("vec_id % 20 = 0 or vec_id > 499")
    want = expected(rows, [r for r in rows if r[0] % 20 == 0], 3, 4)
    got = mine_hard_negatives(df, anchors, 3, 4).collect()
    assert len(want) > 100 and sorted(tuple(r)[:6] for r in got) == want
    for name, size in (("BLOCK", 12 * 7), ("PART", 12 * 60), ("SET", 12 * 8)):
        monkeypatch.setattr(hard_negatives, name, size)
    assert sorted(tuple(r)[:6] for r in mine_hard_negatives(df, anchors.union(anchors), 3, 4).collect()) == want
    assert mine_hard_negatives(df.limit(0), df.limit(0)).collect() == []
    short = spark.createDataFrame([(1, 1, [2.0]), (2, 1, [5.0, 1.0]), (3, 2, [3.0, 9.0]), (4, 2, [])], "vec_id long, label int, vector array<double>")
    assert [tuple(r)[:6] for r in mine_hard_negatives(short, short.limit(1)).collect()] == [(1, 2, 1, 3, 10, 6)]
