"""Hard negatives for contrastive training: rows of other labels that score almost like the positives.

Vectors lie in blocks, one column for each dimension. An anchor reads the columns in the order of
its own largest magnitudes. After each few columns, the least and greatest value of the columns still
unread bound the score of every candidate from both sides, and a bitmap keeps those whose bounds
leave them a place: among the best of the anchor's label when looking for positives, among the first
inside a positive's score window when looking for negatives. What is left at the last column has
its exact score.

Candidates are dealt to parts and anchors to sets, both of bounded size, and every set meets every
part in a group of its own. No task holds all anchors or all rows of a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in a block of candidates, in a part and in a set of anchors.
BLOCK, PART, SET = 1 << 20, 1 << 21, 1 << 21
_FIRST_COLUMNS = 8


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each list, filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width)[None] < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _in_columns(rows: DataFrame, width: int) -> DataFrame:
    """Blocks of rows: ids, labels, and the vectors column by column."""
    size = max(1, BLOCK // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, labels, x = b.column(0).to_numpy(), b.column(1).to_numpy(), _matrix(b.column(2), width)
            for i in range(0, len(ids), size):
                yield pa.RecordBatch.from_pydict({"ids": [ids[i:i + size].tobytes()], "labels": [labels[i:i + size].tobytes()],
                                                  "columns": [np.ascontiguousarray(x[i:i + size].T).tobytes()]})

    return rows.select("vec_id", "label", "vector").mapInArrow(run, "ids binary, labels binary, columns binary")


class Block:
    """Candidates with their columns' least and greatest values."""

    def __init__(self, ids: bytes, labels: bytes, columns: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.columns = np.frombuffer(columns).reshape(-1, len(self.ids))
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, open_: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
        """Read the columns in the anchor's order while ``keep(lower, upper)`` shrinks the open rows; (rows, scores)."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        order = order[anchor[order] != 0]
        ends = np.sort([anchor[order] * self.least[order], anchor[order] * self.greatest[order]], axis=0)
        # bounds on what the columns from each place on can add
        least, greatest = (np.r_[np.cumsum(e[::-1])[::-1], 0.0] for e in ends)
        room = 1e-12 * np.abs(ends).sum()
        rows, score, at, step = np.flatnonzero(open_), np.zeros(int(open_.sum())), 0, _FIRST_COLUMNS
        while at < len(order) and len(rows):
            some = order[at:at + step]
            part = self.columns[some] if len(rows) == len(self.ids) else self.columns[some[:, None], rows]
            score, at, step = score + anchor[some] @ part, at + step, 2 * step
            rest = min(at, len(order))
            kept = keep(score + least[rest] - room * (rest < len(order)), score + greatest[rest] + room * (rest < len(order)))
            rows, score = rows[kept], score[kept]
        return rows, score


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _kth(scores: np.ndarray, more: np.ndarray, k: int) -> float:
    """The k-th largest number of both arrays, or minus infinity."""
    n = len(scores) + len(more)
    return np.partition(np.r_[scores, more], n - k)[n - k] if n >= k else -np.inf


def best_in_label(blocks: list[Block], anchor: np.ndarray, own: int, label: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best other rows of the anchor's label."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    for b in blocks:
        found, more = b.scan(anchor, (b.labels == label) & (b.ids != own), lambda low, high: high >= _kth(scores, low, k))
        ids, scores = _first(np.r_[ids, b.ids[found]], np.r_[scores, more], k)
    return ids, scores


def best_in_windows(blocks: list[Block], anchor: np.ndarray, label: int, windows: list[tuple[float, float]],
                    k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every score window, ids and scores of the first k rows of other labels inside it."""
    best = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        out = np.zeros(len(low), bool)
        for (start, end), (_, scores) in zip(windows, best):
            sure = low[(low >= start) & (high <= end)]
            out |= (high >= max(start, _kth(scores, sure, k))) & (low <= end)
        return out

    for b in blocks:
        found, more = b.scan(anchor, b.labels != label, keep)
        for i, ((start, end), (ids, scores)) in enumerate(zip(windows, best)):
            inside = (more >= start) & (more <= end)
            best[i] = _first(np.r_[ids, b.ids[found[inside]]], np.r_[scores, more[inside]], k)
    return best


def _meet(blocks: DataFrame, anchors: DataFrame, n_parts: int, n_sets: int, search, schema: str) -> DataFrame:
    """Run ``search(blocks, anchors)`` for every part of the blocks with every set of the anchors."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(n_parts)).cast("int")).withColumn("set", every(n_sets))
             .unionByName(anchors.withColumn("set", F.pmod(F.xxhash64("vec_id"), F.lit(n_sets)).cast("int"))
                          .withColumn("part", every(n_parts)), allowMissingColumns=True))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        some = table.filter(table["ids"].is_valid())
        found = [Block(*(c.as_py() for c in r)) for r in zip(some["ids"], some["labels"], some["columns"])]
        return search(found, table.filter(table["vec_id"].is_valid()))

    return dealt.groupBy("part", "set").applyInArrow(run, schema)


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of equally long arrays, put together."""
    types = [np.float64 if n.endswith("score") else np.int64 for n in names]
    return pa.table({n: np.concatenate([np.asarray(r[i], t) for r in rows] or [np.zeros(0, t)])
                     for i, (n, t) in enumerate(zip(names, types))})


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id, both scores, positive_rank.

    Both tables have vec_id, label (whole numbers) and vector (array of numbers). A row's score is its
    inner product with the anchor, exact for whole numbers. Higher scores come first, ties by smaller
    vec_id. The positives are the first rows of the anchor's label other than itself; the negatives of one
    are the first rows of other labels whose score lies between the two percentages of the positive's.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Shorter
    vectors count as filled up with zeros. Repeated rows count as often as they occur; of several
    anchors with one vec_id, the smallest by label and vector is used. Other columns are ignored.
    """
    good = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                F.col("vector").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = good(rows)
    anchors = good(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.label", "a.vector")
    (n_rows, wide), (n_anchors, wider) = (df.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first() for df in (rows, anchors))
    width = max(wide or 0, wider or 0, 1)
    n_parts, n_sets = n_rows * width // PART + 1, n_anchors * width // SET + 1
    blocks = _in_columns(rows, width)

    def find_positives(found: list[Block], asked: pa.Table) -> pa.Table:
        out = []
        for own, label, a in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), _matrix(asked["vector"], width)):
            ids, scores = best_in_label(found, a, own, label, positives)
            out.append((np.full(len(ids), own), ids, scores))
        return _table(out, ["anchor_id", "positive_id", "score"])

    near = _meet(blocks, anchors, n_parts, n_sets, find_positives, "anchor_id long, positive_id long, score double")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = (near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
            .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "score"))).alias("near")))

    def find_negatives(found: list[Block], asked: pa.Table) -> pa.Table:
        out = []
        for own, label, near, a in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), asked["near"].to_pylist(),
                                       _matrix(asked["vector"], width)):
            # scores times 100 are compared with whole percentages, so that no division rounds
            limits = [(window[0] * p["score"], window[1] * p["score"]) for p in near]
            for p, (ids, scores) in zip(near, best_in_windows(found, 100 * a, label, limits, negatives)):
                n = len(ids)
                out.append((np.full(n, own), np.full(n, p["place"]), np.full(n, p["positive_id"]), ids, np.full(n, p["score"]), scores / 100))
        return _table(out, ["anchor_id", "positive_rank", "positive_id", "negative_id", "positive_score", "negative_score"])

    hard = _meet(blocks, anchors.join(near, "vec_id"), n_parts, n_sets, find_negatives,
                 "anchor_id long, positive_rank long, positive_id long, negative_id long, positive_score double, negative_score double")
    order = Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("negative_score"), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score",
                    F.col("positive_rank").cast("int").alias("positive_rank")))
