"""Equi-joins whose output per key can explode on a hot key.

Adaptive skew handling splits a join partition only when its *input* is large.
A key with a few thousand rows on each side is small as input yet yields
millions of pairs, all in one task. ``spread_join`` counts both sides per key and
cuts the rows of a key with more than ``pair_block`` pairs into blocks of about
sqrt(pair_block) rows, on either side. Every left block meets every right block in
a group of its own, so a row is copied once per block of the other side and the
copies stay near 2 / sqrt(pair_block) of the pairs. Blocks come from a hash of the
row, so a retried task makes the same split.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_BLOCK = 1 << 17
#: Rows of which one task keeps every key in memory.
TASK_ROWS = 1 << 18
#: Pairs of ids that ``grid_join`` brings together in one cell.
CELL_PAIRS = 1 << 20
#: What to group its rows by, before the two ids.
CELL = ["__row", "__col"]


def dealt(rows: DataFrame, keys: list[str], number: int) -> DataFrame:
    """``rows``, about ``number`` of them, dealt by key to so many tasks that each can group its share in memory.

    For keys that hardly repeat. Grouping them before the shuffle, as Spark does otherwise, saves nothing and
    makes each reading task hold all keys of its part of the input.
    """
    return rows.repartition(max(1, ceil(number / TASK_ROWS)), *keys)


def hot_keys(left: DataFrame, right: DataFrame, keys: list[str], pair_block: int = PAIR_BLOCK) -> DataFrame:
    """Keys with more than ``pair_block`` pairs, and the blocks of either side: *keys, __nl, __nr."""
    rows = F.ceil(F.count(F.lit(1)) / pair_block ** 0.5)
    left = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("__l"), rows.cast("int").alias("__nl"))
    right = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("__r"), rows.cast("int").alias("__nr"))
    return (left.join(right, keys).filter(F.col("__l").cast("double") * F.col("__r") > pair_block)
            .select(*keys, "__nl", "__nr"))


def _blocks(rows: DataFrame, hot: DataFrame, keys: list[str], own: str, other: str) -> DataFrame:
    """Each row with its own block, once for every block of the other side."""
    block = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.coalesce(F.col(f"__n{own}"), F.lit(1)))
    others = F.sequence(F.lit(0), F.coalesce(F.col(f"__n{other}"), F.lit(1)) - 1)
    return (rows.join(hot, keys, "left").withColumn(f"__{own}", block.cast("int"))
            .withColumn(f"__{other}", F.explode(others)))


def spread_join(left: DataFrame, right: DataFrame, key: list[str] | str, pair_block: int = PAIR_BLOCK,
                how: str = "inner") -> DataFrame:
    """``left.join(right, key, how)`` with hot keys spread over several tasks (inner or left)."""
    keys = [key] if isinstance(key, str) else list(key)
    hot = hot_keys(left, right, keys, pair_block)
    l = _blocks(left, hot, keys, "l", "r").drop("__nr")
    r = _blocks(right, hot, keys, "r", "l").drop("__nl", "__nr").withColumn("__met", F.lit(True))
    out = l.join(r, keys + ["__l", "__r"], how)
    if how == "left":
        # a hot key has partners, so a copy that met an empty block isn't an unmatched row
        out = out.filter(F.col("__met").isNotNull() | F.col("__nl").isNull())
    return out.drop("__l", "__r", "__nl", "__met")


def grid_join(left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str, cell_pairs: int = CELL_PAIRS) -> DataFrame:
    """``left.join(right, key)``, with all rows of two ids in one task, so that they can be grouped where they are made.

    Grouping them by ``CELL`` and the ids moves no rows, however many keys two ids share. The ids of either side are
    dealt to blocks of about sqrt(cell_pairs); every two blocks meet in a cell of their own. So what moves is each
    row once per block of the other side.
    """
    ids = [rows.agg(F.approx_count_distinct(i)).first()[0] for rows, i in ((left, left_id), (right, right_id))]
    rows, cols = (max(1, ceil(n / cell_pairs ** 0.5)) for n in ids)

    def placed(side: DataFrame, name: str, i: str, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return side.filter(F.col(key).isNotNull()).select(
            key, F.pmod(F.xxhash64(i), F.lit(blocks)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
            F.struct(*[c for c in side.columns if c != key]).alias(name))

    both = placed(left, "__l", left_id, "__row", rows, "__col", cols).unionByName(
        placed(right, "__r", right_id, "__col", cols, "__row", rows), allowMissingColumns=True)
    # a join would deal the rows by key as well, and so part the rows of two ids
    met = both.repartition(rows * cols, *CELL).groupBy(*CELL, key).agg(F.collect_list("__l").alias("__l"), F.collect_list("__r").alias("__r"))
    return (met.select(*CELL, key, "__r", F.explode("__l").alias("__one")).select(*CELL, key, "__one", F.explode("__r").alias("__other"))
            .select(*CELL, key, "__one.*", "__other.*"))
