"""Exact top-k search by inner product with a pivot table.

For vectors no longer than M, x -> (x, sqrt(M^2 - |x|^2)) turns the largest inner product
into the smallest distance. Distances from every vector to some pivots are computed once.
By the triangle inequality |d(q, p) - d(x, p)| never exceeds d(q, x), so the largest such
difference over all pivots bounds the score of x from above. Candidates are scored in the
order of their bounds; when the next bound can't reach the k-th best score, the search of
that block is over. The result is exact.

Vectors travel in packed blocks. Candidates are dealt to parts and queries to sets, both of
bounded size. Every set meets every part in a group of its own, so that a task never holds
all queries; each group keeps k results per query, merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
#: Blocks of candidates in a part, and of queries in a set.
PART, SET = 4, 16
_PACK = "ids binary, vectors binary, width int, far binary"


def _distances(x: np.ndarray, extra: np.ndarray, pivots: np.ndarray, pivot_extra: np.ndarray) -> np.ndarray:
    square = ((x * x).sum(1) + extra ** 2)[:, None] + ((pivots * pivots).sum(1) + pivot_extra ** 2)[None]
    return np.sqrt(np.maximum(square - 2 * (x @ pivots.T + extra[:, None] * pivot_extra[None]), 0))


def _packed(rows: DataFrame, pivots: np.ndarray, longest: float, query: bool) -> DataFrame:
    """Blocks of up to BLOCK vectors with their distances to the pivots."""
    lift = lambda x: np.sqrt(np.maximum(longest ** 2 - (x * x).sum(1), 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, lists = b.column(0).to_numpy(zero_copy_only=False).astype(np.int64), b.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            x = np.zeros((len(ids), pivots.shape[1]))
            x[np.repeat(np.arange(len(ids)), sizes), np.concatenate([np.arange(n) for n in sizes] or [sizes])] = \
                lists.flatten().to_numpy(zero_copy_only=False)
            far = _distances(x, np.zeros(len(x)) if query else lift(x), pivots, lift(pivots))
            for i in range(0, len(ids), BLOCK):
                yield pa.RecordBatch.from_pydict({
                    "ids": [ids[i:i + BLOCK].tobytes()], "vectors": [x[i:i + BLOCK].tobytes()],
                    "width": pa.array([x.shape[1]], pa.int32()), "far": [far[i:i + BLOCK].tobytes()]})

    return rows.mapInArrow(run, _PACK)


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["vectors"]).reshape(len(ids), -1), np.frombuffer(row["far"]).reshape(len(ids), -1)


def search_block(query: tuple, rows: tuple, longest: float, k: int, best: list) -> None:
    """Improve ``best`` (per query: scores and ids, best first) with one block of candidates."""
    (q_ids, q, q_far), (ids, x, far) = query, rows
    for i in range(len(q_ids)):
        low = np.abs(far - q_far[i]).max(axis=1)
        bound = (q[i] @ q[i] + longest ** 2 - low * low) / 2 + 1e-6 * (1 + longest ** 2)  # room for rounding
        scores, found = best[i]
        open_ = np.flatnonzero((bound >= scores[-1]) & (ids != q_ids[i]) if len(scores) == k else ids != q_ids[i])
        open_ = open_[np.argsort(-bound[open_], kind="stable")]
        at, step = 0, max(1024, 8 * k)
        while at < len(open_) and (len(scores) < k or bound[open_[at]] >= scores[-1]):
            some = open_[at:at + step]
            scores, found = np.r_[scores, x[some] @ q[i]], np.r_[found, ids[some]]
            order = np.lexsort((found, -scores))[:k]
            scores, found, at, step = scores[order], found[order], at + step, 2 * step
        best[i] = scores, found


def _dealt(blocks: DataFrame, asked: DataFrame, n_parts: int, n_sets: int) -> DataFrame:
    """Blocks of candidates and of queries, copied so that each two meet in one group of (part, set)."""
    pick = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    return (blocks.withColumn("part", pick(n_parts)).withColumn("set", every(n_sets)).withColumn("query", F.lit(False))
            .unionByName(asked.withColumn("set", pick(n_sets)).withColumn("part", every(n_parts)).withColumn("query", F.lit(True))))


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 20, n_pivots: int = 16, seed: int = 0) -> DataFrame:
    """The ``k`` rows with the largest inner products for every query: query_id, rank, vec_id, score.

    Both tables have vec_id (long) and vector (array of numbers); other columns are ignored. Ties go
    to the smaller vec_id. A row isn't a result of the query with its own vec_id. Shorter vectors
    count as filled up with zeros. Rows with a null id or vector, or null or non-finite components,
    take no part; of several queries with one vec_id, the smallest vector is used.
    """
    spark = rows.sparkSession
    good = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows, queries = good(rows), good(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    width, longest, n_queries = (rows.select("vector", F.lit(0).alias("asked")).union(queries.select("vector", F.lit(1)))
                                 .agg(F.max(F.size("vector")), F.max(norm), F.sum("asked")).first())
    picked = rows.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(n_pivots).collect()
    width, longest = max(width or 0, 1), longest or 0.0
    pivots = np.zeros((max(len(picked), 1), width))
    for i, r in enumerate(picked):
        pivots[i, :len(r.vector)] = r.vector

    n_parts = max(1, min(rows.count() // (PART * BLOCK) + 1, 1 << 20))
    n_sets = (n_queries or 0) // (SET * BLOCK) + 1
    together = _dealt(_packed(rows, pivots, longest, False), _packed(queries, pivots, longest, True), n_parts, n_sets)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        blocks, out = [_unpack(r) for r in parts if not r["query"]], []
        for query in (_unpack(r) for r in parts if r["query"]):
            best = [(np.zeros(0), np.zeros(0, np.int64))] * len(query[0])
            for block in blocks:
                search_block(query, block, longest, k, best)
            for i, (scores, ids) in zip(query[0], best):
                out.append((np.full(len(ids), i), ids, scores))
        a, b, c = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        return pa.table({"query_id": a.astype(np.int64), "vec_id": b.astype(np.int64), "score": c})

    found = together.groupBy("part", "set").applyInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
