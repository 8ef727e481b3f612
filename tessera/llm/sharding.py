"""Reproducible shuffle into shards by a keyed permutation of row numbers.

Rows are numbered 0..n-1 in a fixed order. A Feistel network permutes a grid of
``a * b >= n`` cells; a row that lands outside 0..n-1 walks on along its cycle
until it is back inside. The permuted number alone gives the place of a row:
``shard = p % shards`` and ``slot = p // shards``, so anybody who knows n and
the seed can compute where row r went, and shard sizes differ by one at most.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ordering import global_position

ROUNDS = 6


def _grid(n: int) -> tuple[int, int]:
    a = isqrt(max(n - 1, 0)) + 1
    return a, max(1, -(-n // a))


def _permute_once(number: Column, a: int, b: int, seed: int) -> Column:
    """The number after one way through the Feistel network; the two halves add keyed hashes in turn."""
    def turn(halves: Column, step: Column) -> Column:
        hi, lo = halves["hi"], halves["lo"]
        key = lambda half, size: F.pmod(F.xxhash64(half, F.lit(seed), step), F.lit(size))
        return F.when(step % 2 == 0, F.struct(((hi + key(lo, a)) % a).alias("hi"), lo.alias("lo"))).otherwise(
            F.struct(hi.alias("hi"), ((lo + key(hi, b)) % b).alias("lo")))

    lo = number % F.lit(b)
    start = F.struct(((number - lo) / b).cast("long").alias("hi"), lo.cast("long").alias("lo"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, turn, lambda x: x["hi"] * b + x["lo"])


def _walk_length(spark, n: int, a: int, b: int, seed: int) -> int:
    """Extra passes after which every number is back inside; fewer than ``a`` numbers leave at all."""
    moved, steps = spark.range(n).withColumnRenamed("id", "__p"), 0
    while True:
        moved = moved.select(_permute_once(F.col("__p"), a, b, seed).alias("__p")).filter(F.col("__p") >= n)
        if moved.isEmpty():
            return steps
        steps += 1


def permute_rows(df: DataFrame, number: str, n: int, seed: int = 0) -> DataFrame:
    """Replace ``number`` (0..n-1, each once) by its place in the seeded permutation of 0..n-1."""
    if n < 2:
        return df
    a, b = _grid(n)
    df = df.withColumn(number, _permute_once(F.col(number), a, b, seed))
    for _ in range(_walk_length(df.sparkSession, n, a, b, seed)):
        df = df.withColumn(number, F.when(F.col(number) >= n, _permute_once(F.col(number), a, b, seed))
                           .otherwise(F.col(number)))
    return df


def shard_rows(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (0.. without gaps in each shard) to every row.

    ``order`` names the columns that fix the row numbers; rows equal in all of them are
    interchangeable. Nulls sort first. Columns of ``df`` named shard or slot are replaced.
    An empty table gives an empty result.
    """
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                       *[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(order)])
    numbered = global_position(packed, [f"k{i}" for i in range(len(order))], "p", start=0)
    placed = permute_rows(numbered, "p", numbered.count(), seed)
    keep = [F.col(f"row.`{c}`") for c in df.columns if c not in ("shard", "slot")]
    return placed.select(*keep, (F.col("p") % shards).cast("int").alias("shard"),
                         F.expr(f"p div {shards}").alias("slot"))
