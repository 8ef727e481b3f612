"""Pairs of episodes are grouped by the task that makes them; only the topic edges move."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.skew import CELL, grid_join
from tessera.operators import recommend as M


def _moves_pairs(grouped) -> bool:
    """Whether rows are exchanged between the grouping and the step that pairs them."""
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    return "Exchange" in plan[:min(plan.index(x) for x in ("Generate explode", "Join") if x in plan)]


@pytest.fixture(scope="module")
def topics(spark):
    return spark.range(600).select((F.col("id") % 60).alias("episode_id"), (F.col("id") % 7).alias("topic_id"), F.col("id").cast("double").alias("score"),
                                   F.concat(F.lit("t"), F.col("id") % 7).alias("topic")).checkpoint()


def test_grid_join_equals_a_join(spark):
    left = spark.range(300).select((F.col("id") % 50).alias("a"), F.when(F.col("id") > 9, F.col("id") % 6).alias("k"), F.col("id").alias("x"))
    right = spark.range(200).select((F.col("id") % 40).alias("b"), F.when(F.col("id") > 9, F.col("id") % 9).alias("k"))
    met, want = grid_join(left, right, "k", "a", "b", cell_pairs=100), left.join(right, "k")
    cells = met.groupBy("a", "b").agg(F.count_distinct(*CELL).alias("n"))
    assert cells.filter("n > 1").isEmpty() and met.select(*CELL).distinct().count() > 10
    got, want = (sorted(map(tuple, rows.select("k", "a", "x", "b").collect())) for rows in (met, want))
    assert got == want


def test_counts_of_shared_topics_are_summed_in_place(spark, topics, monkeypatch):
    seen, ranked = [], M.top_per_group
    monkeypatch.setattr(M, "top_per_group", lambda rows, *a: seen.append(_moves_pairs(rows)) or ranked(rows, *a))
    titles = spark.range(60).select(F.col("id").alias("episode_id"), F.concat(F.lit("e"), "id").alias("title")).checkpoint()
    assert M.similar_items(topics, titles).count() == 600
    assert seen == [False]


def test_lists_of_shared_topics_are_built_in_place(spark, topics):
    weights = topics.groupBy("topic_id", "topic").agg(F.lit(0.5).alias("weight")).checkpoint()
    assert not _moves_pairs(M.weighted_similar_items(topics, weights))
