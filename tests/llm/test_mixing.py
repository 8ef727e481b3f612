"""Mixing reaches its targets, respects the repeat limit and repeats itself."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.mixing import mix_documents, plan_mix, split_quotas, word_targets


def test_targets():
    assert word_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    got = word_targets([10, 100, 400], [5, 2, 1])
    assert got[0] == 30 and got[1] == 300 and got[2] == pytest.approx(180)
    assert word_targets([0, 0], [5, 2]) == [0, 0] and word_targets([], []) == []


def test_quotas_are_exact():
    q = split_quotas([1000, 37, 0, 3], 7, seed=3)
    assert q.sum(axis=0).tolist() == [1000, 37, 0, 3]
    assert q.sum(axis=1).max() - q.sum(axis=1).min() <= 3 and (q >= 0).all()


def corpus(spark, n=3000):
    return (spark.range(n).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", F.array_repeat(F.lit("w"), (F.col("id") % 37).cast("int"))).alias("text"),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 100 == 1, "Z").when(F.col("id") % 7 == 2, None)
        .otherwise("b").alias("source"), F.lit(1).alias("size"))
        .union(spark.createDataFrame([(5, None, "a", 1), (5, None, "a", 1), (None, "x y", None, 1), (9, "", "b", 1)],
                                     "doc_id long, text string, source string, size int")))


def test_plan(spark):
    docs = corpus(spark)
    rows = plan_mix(docs, shard_words=9000, block_docs=50).collect()
    assert sum(r.copies for r in rows) == docs.count()
    by = {}
    for r in rows:
        assert len(r.shards) <= 3
        x = by.setdefault(r.source, [0, r.target, r.source_size, 0])
        x[0] += r.size * r.copies * len(r.shards)
        x[3] += r.size * r.copies
    assert len(by) == 4 and sum(x[1] for x in by.values()) == pytest.approx(sum(x[2] for x in by.values()))
    for taken, target, size, summed in by.values():
        assert summed == size and abs(taken - target) <= 37 and target <= 3 * size
    key = lambda r: repr(r)
    again = plan_mix(docs.repartition(5), shard_words=9000, block_docs=50).collect()
    assert sorted(rows, key=key) == sorted(again, key=key)


def test_documents(spark):
    docs = corpus(spark, 500)
    out = mix_documents(docs, shard_words=2000, block_docs=20)
    assert out.columns == docs.columns
    want = {}
    for r in plan_mix(docs, shard_words=2000, block_docs=20).collect():
        want[r.doc_id, r.source, r.size] = len(r.shards) * r.copies
    got = {}
    for r in out.collect():
        k = (r.doc_id, r.source, len((r.text or "").split()))
        got[k] = got.get(k, 0) + 1
    assert got == {k: v for k, v in want.items() if v}
    assert mix_documents(docs.limit(0)).collect() == []


def test_token_files_keep_the_mixed_order(spark):
    docs = corpus(spark, 500).filter("doc_id is not null")
    mixed = mix_documents(docs, shard_words=2000, block_docs=20, placed=True).checkpoint()
    want = [r.doc_id for r in sorted(mixed.collect(), key=lambda r: (r.mix_shard, r.mix_place))]
    assert mixed.agg(F.countDistinct("mix_shard")).first()[0] > 1
    stored = corpus_pipeline.write_tokens(spark, mixed.repartition(7), "")
    assert [r.doc_id for r in sorted(stored.collect(), key=lambda r: r.start)] == want
