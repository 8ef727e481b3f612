"""Joins with one very hot key give what a plain join gives, with few copied rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions.skew import TASK_ROWS, dealt, hot_keys, spread_join
from tessera.operators.graph_build import load_friendships


@pytest.fixture(scope="module")
def sides(spark):
    # key 0 is hot; the others have one row, no partner, or no value
    key = lambda hot: F.when(F.col("id") < hot, 0).when(F.col("id") == hot, F.lit(None)).otherwise(F.col("id") - hot)
    left = spark.range(310).select(key(300).alias("k"), F.col("id").alias("a"))
    right = spark.range(405).select(key(400).alias("k"), F.col("id").alias("b"))
    return left, right


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("pair_block", [9, 400, 1 << 17])
def test_equals_plain_join(sides, how, pair_block):
    left, right = sides
    got, want = spread_join(left, right, "k", pair_block, how), left.join(right, "k", how)
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_copies_are_few(sides):
    (row,) = hot_keys(*sides, ["k"], 400).collect()
    assert (row["k"], row["__nl"], row["__nr"]) == (0, 15, 20)
    assert 300 * row["__nr"] + 400 * row["__nl"] <= 0.1 * 300 * 400


def test_friendships_are_grouped_only_after_they_are_dealt(spark):
    """A task that reads friendships must not keep every pair of its part of the feed."""
    raw = spark.range(1000).select((F.col("id") % 40).alias("id1"), (F.col("id") % 50).alias("id2"))
    pairs = load_friendships(raw, spark.range(45).select(F.col("id").alias("user_id")))
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.rindex("HashAggregate(keys=[id1"):]
    assert "Exchange hashpartitioning(id1" in below or "REPARTITION_BY_NUM" in below
    assert {tuple(r) for r in pairs.collect()} == {(i % 40, i % 50) for i in range(1000) if i % 50 < 45}
    assert pairs.count() == pairs.distinct().count()


def test_rows_are_dealt_to_enough_tasks(spark):
    rows = spark.range(100).select((F.col("id") % 10).alias("k"))
    out = dealt(rows, ["k"], 5 * TASK_ROWS).withColumn("task", F.spark_partition_id())
    assert out.rdd.getNumPartitions() == 5 and out.count() == 100
    assert out.distinct().count() == 10
