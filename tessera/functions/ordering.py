"""Global positions (1..n) in a total order, without a single-task window.

A window with no partition clause moves every row into one task. Instead the
rows are range-partitioned and sorted on the order keys (Spark samples the keys
to pick balanced boundaries), each row is tagged with its partition and its
index inside that partition, and the tagged rows are checkpointed so that the
tags are fixed. Per-partition row counts - one row per partition, so their size
is bounded by the partition count - give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _sort_columns(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_position(df: DataFrame, order: list, name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    ``order`` must make the order total (end it with a unique key) for the
    positions to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tagged = (df.orderBy(*_sort_columns(order))
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
              .checkpoint(eager=True))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.coalesce(F.col("__off"), F.lit(0)) + F.col("__idx") + F.lit(start))
            .drop("__part", "__idx", "__off"))


def small_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Rank rows 1..n of a result already cut to a small bounded size (e.g. after a top-k)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_sort_columns(order))))


def top_k(df: DataFrame, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank; a sort-with-limit, then a k-row window."""
    cols = _sort_columns(order)
    return small_rank(df.orderBy(*cols).limit(k), order, name)
