"""Mix the documents of several sources to target weights.

Every source's documents are put in a seeded random order and cut into blocks.
A source that must give more than it has is read several times (``max_repeats``
at most); one that must give less stops inside its order where its target is
reached, so the words taken miss the target by half a document at most.

The drawn blocks are dealt to output shards by a splitting tree: the root holds
the exact number of drawn blocks per source; each node gives its left half of
the shards a multivariate hypergeometric draw from those numbers and the rest to
the right half. A leaf holds exact block quotas per source, as a random deal of
all blocks would. Shards then take disjoint runs of each source's blocks and are
shuffled locally.

The driver holds one row per source and one number per source and shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"


def word_targets(sizes: list[int], weights: list[float], max_repeats: int = 3) -> list[float]:
    """Share sum(sizes) by weight; nobody gets over ``max_repeats`` times its size, the excess is shared anew."""
    total, targets, open_ = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else weights[i] * unit
        open_ = open_ - full if full else set()
    return targets


def split_quotas(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by recursive hypergeometric splits."""
    out = np.zeros((shards, len(blocks)), dtype=np.int64)

    def split(counts: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            out[first] = counts
            return
        middle, total = (first + last) // 2, int(counts.sum())
        left_total = total * (middle - first) // (last - first)
        rng = np.random.default_rng([seed, first, last])
        left, open_left, rest = np.zeros_like(counts), left_total, total
        for i, c in enumerate(counts):
            rest -= int(c)
            left[i] = rng.hypergeometric(int(c), rest, open_left) if open_left and c + rest else 0
            open_left -= int(left[i])
        split(left, first, middle)
        split(counts - left, middle, last)

    split(np.array(blocks, dtype=np.int64), 0, shards)
    return out


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), shard_words: int = 20_000_000,
             block_docs: int = 256, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often, and into which shards, the mix takes each document.

    ``docs`` needs doc_id, text and source; other columns are ignored. Sources in code-point
    order, null last, get ``weights`` in turn. Returns doc_id, text_hash, source, copies (equal
    rows of docs), size (words; 0 for a null or empty text), source_size, target, and shards:
    one shard number for each time the document is taken. Equal rows share one plan row and
    are taken equally often. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
            .groupBy("doc_id", "text_hash", "source", "size").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("h", F.xxhash64("doc_id", "text_hash", F.lit(seed))))
    per_source = sorted((tuple(r) for r in rows.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")), F.count(F.lit(1))).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in per_source]
    targets = word_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_repeats)
    info = spark.createDataFrame(
        [(i, r[0], r[1], float(t), int(min(max_repeats, t // r[1])) if r[1] else 0, max(1, -(-r[2] // block_docs)))
         for i, (r, t) in enumerate(zip(per_source, targets))],
        "s int, source_name string, source_size long, target double, whole int, n_blocks long")

    # running word count in the random order of each source: over its blocks, then inside a block
    rows = (rows.join(info, rows["source"].eqNullSafe(info["source_name"])).drop("source_name")
            .withColumn("block", F.pmod(F.shiftrightunsigned("h", 8), F.col("n_blocks"))))
    words = F.col("size") * F.col("copies")
    blocks = (rows.groupBy("s", "block", "target", "source_size", "whole").agg(F.sum(words).alias("block_words"))
              .withColumn("before_block", F.coalesce(F.sum("block_words").over(
                  Window.partitionBy("s").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
              # a block is read once more if the partial pass reaches it
              .withColumn("draws", F.col("whole") + ((F.col("whole") < max_repeats)
                                                    & (F.col("before_block") < F.col("rest"))).cast("int"))
              .withColumn("first_draw", F.coalesce(F.sum("draws").over(
                  Window.partitionBy("s").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("s", "block", "before_block", "rest", "draws", "first_draw"))
    drawn = {r[0]: r[1] for r in blocks.groupBy("s").agg(F.sum("draws")).collect()}
    n_shards = max(1, -(-sum(sizes) // shard_words))
    ends = split_quotas([drawn.get(i, 0) for i in range(len(sizes))], n_shards, seed).cumsum(axis=0)
    quotas = spark.createDataFrame(
        [(i, k, int(ends[k - 1][i]) if k else 0, int(ends[k][i]) - 1) for i in range(len(sizes))
         for k in range(n_shards) if ends[k][i] > (ends[k - 1][i] if k else 0)],
        "s int, shard int, first long, last long")
    dealt = (blocks.select("s", "block", "first_draw", F.explode(F.expr("sequence(0, draws)")).alias("pass"), "draws")
             .filter(F.col("pass") < F.col("draws")).withColumn("draw", F.col("first_draw") + F.col("pass"))
             .join(quotas.select("s", "shard", F.explode(F.sequence("first", "last")).alias("draw")), ["s", "draw"])
             .groupBy("s", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("dealt")))
    blocks = blocks.join(dealt, ["s", "block"], "left")

    inside = Window.partitionBy("s", "block").orderBy("h", "doc_id", "text_hash").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.col("before_block") + F.coalesce(F.col("in_block"), F.lit(0))
    takes = F.col("whole") + ((F.col("draws") > F.col("whole"))
                              & (before + words / 2 <= F.col("rest"))).cast("int")
    return (rows.withColumn("in_block", F.sum(words).over(inside)).join(blocks, ["s", "block"])
            .select("doc_id", "text_hash", "source", "copies", "size", "source_size", "target",
                    F.coalesce(F.slice(F.col("dealt.shard"), F.lit(1), takes), F.array().cast("array<int>"))
                    .alias("shards")))


def mix_documents(docs: DataFrame, seed: int = 0, placed: bool = False, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a document once for each time it is taken.

    Rows of one shard stand together in one seeded order. That order is lost once the rows are stored
    and read again; with ``placed`` they come in any order, with columns mix_shard and mix_place
    for ``in_mixed_order`` to restore it, in place of any that ``docs`` has under these names. Options as
    for ``plan_mix``.
    """
    plan = plan_mix(docs, seed=seed, **options).filter(F.size("shards") > 0).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("h"), F.col("source").alias("src"), "shards")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    taken = (rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("id"))
                       & (F.xxhash64("row.text") == F.col("h")) & F.col("row.source").eqNullSafe(F.col("src")))
             .select("row", F.posexplode("shards").alias("pass", "shard"))
             .withColumn("place", F.xxhash64("row.doc_id", "row.text", "pass", F.lit(seed))))
    columns = lambda *others: [F.col(f"row.`{c}`") for c in docs.columns if c not in others]
    place = F.col("shard").alias("mix_shard"), F.col("place").alias("mix_place")
    if placed:
        return taken.select(*columns("mix_shard", "mix_place"), *place)
    return in_mixed_order(taken.select("row", *place)).select(*columns())


def in_mixed_order(rows: DataFrame) -> DataFrame:
    """Rows in the order of their shard and place."""
    # shards are spread by place as well, so that one shard isn't one task
    return rows.repartitionByRange("mix_shard", "mix_place").sortWithinPartitions("mix_shard", "mix_place")
