"""Shards are even, gapless, reproducible, and follow a permutation of the row numbers."""

from pyspark.sql import functions as F

from tessera.llm.sharding import permute_rows, shard_rows


def test_permutation(spark):
    for n in (0, 1, 2, 3, 7, 50, 1000, 4097):
        out = [r[0] for r in permute_rows(spark.range(n), "id", n, seed=5).collect()]
        assert sorted(out) == list(range(n))
    assert out != sorted(out)


def test_shards(spark):
    rows = [(i, f"t{i}") for i in range(205)] + [(None, None), (None, None), (7, "t7"), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("old"))
    out = shard_rows(df, ["doc_id", "text"], 16, seed=1)
    got = [tuple(r) for r in out.collect()]
    assert out.columns == ["doc_id", "text", "shard", "slot"]
    slots = {}
    for r in got:
        slots.setdefault(r[2], []).append(r[3])
    assert sorted(len(x) for x in slots.values())[0] >= len(rows) // 16
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    again = shard_rows(df.repartition(7), ["doc_id", "text"], 16, seed=1).collect()
    assert sorted(got, key=repr) == sorted((tuple(r) for r in again), key=repr)
    assert shard_rows(df.limit(0), ["doc_id"], 16).collect() == []
