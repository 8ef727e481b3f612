"""Text quality by positive-unlabelled learning.

Trusted good documents are the positives; ordinary web text, good and bad mixed, is
unlabelled. A small network minimises the non-negative unbiased risk

    prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive)),

where the class prior (share of good text among the unlabelled) is estimated first: a
plain positive-against-unlabelled classifier scores all documents, and the prior is the
least ratio of documents to trusted ones above a threshold, with a margin for chance.
Features describe form, not content: characters by kind, repetition, lengths.

Both classifiers are fitted in one task each on at most ``sample`` documents of either kind,
chosen by a hash of their ids; the prior and the scores cover every document and its whole text.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import SPACE, words

#: Kind of each byte: lower case, upper case, digit, lead and inner bytes of other letters, every sign of its own.
_KIND = np.array([0 if 97 <= i <= 122 else 1 if 65 <= i <= 90 else 2 if 48 <= i <= 57 else 3 if i >= 192 else 4 if i >= 128
                  else 5 + (i if i < 48 else i - 10 if i < 65 else i - 36 if i < 97 else i - 62) % 70 for i in range(256)])
_KINDS = 75
HIDDEN = 24


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; all zero for a text without words."""
    out = np.zeros((len(texts), _KINDS + 8), np.float32)
    for w in words(texts, SPACE):
        n, rows = w.last - w.first, np.repeat(np.arange(w.last - w.first), np.diff(w.offsets))
        size = np.maximum(np.diff(w.offsets), 1)
        kinds = np.bincount(rows * _KINDS + _KIND[w.data], minlength=n * _KINDS).reshape(n, _KINDS) / size[:, None]
        count = w.counts()
        some = np.maximum(count, 1)
        distinct = lambda at, h: np.bincount(np.unique(np.rec.fromarrays([at, h])).f0, minlength=n)
        at, pairs = w.windows(2)
        signs = ~np.isin(_KIND[w.data[w.end - 1]], (0, 1, 2, 3, 4)) if len(w.end) else np.zeros(0, bool)
        upper = _KIND[w.data[np.minimum(w.end - 1, w.start + 1)]] == 1 if len(w.end) else signs
        more = np.stack([
            np.log1p(count), np.bincount(w.row, w.end - w.start, n) / some / 10,
            np.bincount(w.row, (w.end - w.start) <= 3, n) / some, np.bincount(w.row, signs, n) / some,
            np.bincount(w.row, upper, n) / some, distinct(w.row, w.hash) / some,
            distinct(w.row[at], pairs) / np.maximum(count - 1, 1), np.minimum(count, 20) / 20], axis=1)
        out[w.first:w.last] = np.sqrt(np.c_[kinds, np.maximum(more, 0)]) * (count > 0)[:, None]
    return out


def _network(x: np.ndarray, model: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ model[0] + model[1])
    return hidden, (hidden @ model[2] + model[3])[:, 0]


def _descend(positive: np.ndarray, other: np.ndarray, share: np.ndarray, prior: float | None, epochs: int,
             seed: int) -> list[np.ndarray]:
    """Fit by Adam. ``share`` is each other row's part in the whole. Without a prior: plain logistic loss of positive against other."""
    rng = np.random.default_rng(seed)
    d = positive.shape[1]
    model = [rng.normal(0, d ** -0.5, (d, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)]
    moments = [[np.zeros_like(m), np.zeros_like(m)] for m in model]
    x, n = np.r_[positive, other], len(positive)
    for t in range(1, epochs + 1):
        hidden, g = _network(x, model)
        p = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        up, down = p - 1, p  # slopes of the losses for good and for bad
        slope = np.empty(len(x))
        if prior is None:
            slope[:n], slope[n:] = up[:n] / n, down[n:] * share
        else:
            loss = np.logaddexp(0, g)
            negative = loss[n:] @ share - prior * loss[:n].mean()
            slope[:n] = prior * (up[:n] - down[:n]) / n
            slope[n:] = down[n:] * share
            if negative < 0:  # the risk of the bad can't be below zero: go back instead
                slope[:n], slope[n:] = prior * down[:n] / n, -down[n:] * share
        back = slope[:, None] @ model[2].T * (1 - hidden ** 2)
        grads = [x.T @ back + 1e-4 * model[0], back.sum(0), hidden.T @ slope[:, None] + 1e-4 * model[2], slope.sum(keepdims=True)]
        for m, grad, (a, b) in zip(model, grads, moments):
            a += 0.1 * (grad - a)
            b += 0.01 * (grad ** 2 - b)
            m -= 0.02 * a / (1 - 0.9 ** t) / (np.sqrt(b / (1 - 0.99 ** t)) + 1e-9)
    return model


def class_prior(good: np.ndarray, others: np.ndarray, total: int, margin: float = 1.0) -> float:
    """Share of good documents among ``total``, of which ``others[i]`` score at least ``cuts(good)[i]``."""
    reached = lambda s: 1 - np.searchsorted(np.sort(s), cuts(good), "left") / len(s)
    slack = margin * (len(good) ** -0.5 + total ** -0.5)
    best = int(np.argmin((others / total + slack) / np.maximum(reached(good), 1e-9)))
    return float(np.clip(others[best] / total / reached(good)[best], 0.05, 0.98))


def cuts(good: np.ndarray) -> np.ndarray:
    """Thresholds at which documents are counted, from the scores of trusted ones."""
    return np.quantile(good, np.linspace(0, 0.95, 96))


def _scaled(x: np.ndarray, model: list[np.ndarray]) -> np.ndarray:
    return np.clip((x - model[0]) / model[1], -8, 8)


def fit(good: np.ndarray, other: np.ndarray, prior: float | None, weight: np.ndarray | None = None, epochs: int = 300,
        seed: int = 0) -> list[np.ndarray]:
    """Fit on rows of features; the model's first two arrays are their means and spreads."""
    scale = [other.mean(0), other.std(0) + 1e-3]
    weight = np.ones(len(other)) if weight is None else weight
    return [*scale, *_descend(_scaled(good, scale), _scaled(other, scale), weight / weight.sum(), prior, epochs, seed)]


def like_all(scores: np.ndarray, limits: np.ndarray, others: np.ndarray, total: int) -> np.ndarray:
    """Weights that give a sample the scores of all documents: ``others[i]`` of ``total`` reach ``limits[i]``."""
    some = slice(None, None, 16)  # few classes, so that each has enough of the sample
    every = -np.diff(np.r_[total, others[some], 0])
    own = np.searchsorted(limits[some], scores, "right")
    return (every / np.maximum(np.bincount(own, minlength=len(every)), 1))[own] + 1e-9


def describe(docs: DataFrame) -> DataFrame:
    """doc_id and features (32-bit numbers as bytes) of every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = pa.array([x.tobytes() for x in features(b.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column(0), rows], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, features binary")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def _in_one_task(rows: DataFrame, work: Callable[[np.ndarray, np.ndarray], object]):
    """Result of ``work`` on the features of trusted and of other documents; None if either are missing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        table = pa.Table.from_batches(batches) if batches else None
        good = table["good"].to_numpy() == 1 if batches else np.zeros(0, bool)
        if good.any() and not good.all():
            x = _matrix(table["features"])
            yield pa.RecordBatch.from_pydict({"result": [pickle.dumps(work(x[good], x[~good]))]})

    found = rows.repartition(1).mapInArrow(run, "result binary").collect()
    return pickle.loads(found[0][0]) if found else None


def _count_above(described: DataFrame, model: list[np.ndarray], limits: np.ndarray) -> tuple[np.ndarray, int]:
    """How many documents score at least each limit, and how many there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(limits) + 1, np.int64)
        for b in batches:
            if len(b):
                scores = _network(_scaled(_matrix(b.column(0)), model), model[2:])[1]
                counts += np.bincount(np.searchsorted(limits, scores, "right"), minlength=len(counts))
        yield pa.RecordBatch.from_pydict({"bin": np.arange(len(counts)), "n": counts})

    counts = np.zeros(len(limits) + 1, np.int64)
    for r in described.select("features").mapInArrow(run, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        counts[r["bin"]] = r["n"]
    return counts[::-1].cumsum()[::-1][1:], int(counts.sum())


def train_described(described: DataFrame, labels: DataFrame, pool: DataFrame | None = None, sample: int = 10_000,
                    seed: int = 0) -> tuple[float, list[np.ndarray]]:
    """(prior, model) from the rows of ``describe``, which are read several times: store them first.

    Both classifiers see up to ``sample`` trusted documents (quality 1 in ``labels``) and as many of ``pool``
    (by default all documents), whose labels aren't read. The prior comes from all documents, and the pool's are
    weighted so that they score as all do under the first classifier. Without trusted
    or other documents the prior is 0.5 and the model empty.
    """
    pick = lambda ids, s: ids.select("doc_id").filter("doc_id is not null").distinct().orderBy(
        F.xxhash64("doc_id", F.lit(s)), "doc_id").limit(sample)
    chosen = pick(labels.filter("quality = 1"), seed).withColumn("good", F.lit(1)).union(
        pick(described if pool is None else pool, seed + 1).withColumn("good", F.lit(0)))
    rows = described.join(F.broadcast(chosen), "doc_id").select("features", "good")

    def plain(good: np.ndarray, other: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        unseen = good[1::2] if len(good) > 1 else good
        model = fit(good[::2], other, None, epochs=100, seed=seed)
        return model, _network(_scaled(unseen, model), model[2:])[1]

    first = _in_one_task(rows, plain)
    if first is None:
        return 0.5, []
    model, scores = first
    limits = cuts(scores)
    others, total = _count_above(described, model, limits)
    prior = class_prior(scores, others, total)
    return prior, _in_one_task(rows, lambda good, other: fit(good, other, prior, like_all(
        _network(_scaled(other, model), model[2:])[1], limits, others, total), seed=seed))


def train(docs: DataFrame, labels: DataFrame, pool: DataFrame | None = None, sample: int = 10_000,
          seed: int = 0) -> tuple[float, list[np.ndarray]]:
    """``train_described`` on documents (doc_id, text)."""
    return train_described(describe(docs), labels, pool, sample, seed)


def score_described(described: DataFrame, model: list[np.ndarray]) -> DataFrame:
    """``score_quality`` on the rows of ``describe``."""
    shared = described.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, m = _matrix(b.column(1)) if len(b) else np.zeros((0, 1), np.float32), shared.value
            some = x.any(axis=1)
            g = _network(_scaled(x, m), m[2:])[1] if m and len(x) else np.zeros(len(x))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(some / (1 + np.exp(-np.clip(g, -30, 30))))],
                                             ["doc_id", "score"])

    kind = described.schema["doc_id"].dataType.simpleString()
    return described.select("doc_id", "features").mapInArrow(run, f"doc_id {kind}, score double")


def score_quality(docs: DataFrame, model: list[np.ndarray]) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of ``docs`` (doc_id, text).

    A text without words, or null, scores 0. Other columns are ignored. Without a model all others score 0.5.
    """
    return score_described(describe(docs), model)
