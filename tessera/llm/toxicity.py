"""Toxicity by multiple-instance learning.

Labels mark whole documents, but what offends is a sentence. Each sentence gets a
probability p from its distinct words; the document's is 1 - prod(1 - p), the noisy-or. The
word weights are fitted so that this matches the document labels, after which the
sentence probabilities tell where the offence is.

The model is fitted in one task on at most ``sample`` labelled documents, chosen by a
hash of their ids; scoring covers every document and its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import SIGNS, Words, mix, words

SLOTS = 1 << 18
#: Lengths in bytes of the word beginnings that count beside the whole word, for inflected forms.
STEMS = (4, 5, 6)
#: How many false alarms a missed toxic document is as bad as: it puts the cut of least harm at a score of 0.5.
MISS_COST = 2
_BREAK = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def _sentences(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word of each sentence, and the sentence's row."""
    stop = np.cumsum(_BREAK[w.data])[w.start] if len(w.start) else w.start
    first = np.flatnonzero(np.r_[True, (np.diff(stop) > 0) | (np.diff(w.row) > 0)]) if len(w.start) else w.start
    return first, w.row[first]


def _distinct(w: Words, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each sentence's distinct words: their indexes, and their sentences. A word said often is no stronger sign."""
    sentence = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(w.hash)]))
    _, at = np.unique(w.hash ^ mix(sentence.astype(np.uint64)), return_index=True)
    return at, sentence[at]


def _slots(w: Words) -> np.ndarray:
    """One row per word: the weight slots of the word and of its beginnings."""
    return np.stack([(h % SLOTS).astype(np.int64) for h in (w.hash, *map(w.prefixes, STEMS))], axis=1)


def fit(texts: pa.Array, toxic: np.ndarray, epochs: int = 100, least_docs: int = 5, decay: float = 1e-4) -> np.ndarray:
    """Weights of the word slots, the bias last."""
    parts, in_docs = [], np.zeros(SLOTS, np.int64)
    for w in words(texts, SIGNS, lower=True):
        first, rows = _sentences(w)
        own = _slots(w)
        in_docs += np.bincount(np.unique(own * (w.last - w.first) + w.row[:, None]) // (w.last - w.first), minlength=SLOTS)
        at, sentence = _distinct(w, first)
        # equal words have equal slots, so those are kept once and a word is held by its number
        _, one, word = np.unique(w.hash[at], return_index=True, return_inverse=True)
        parts.append((own[at[one]], word.astype(np.int32), sentence.astype(np.int32), rows, toxic[w.first:w.last]))
    weights = np.zeros(SLOTS + 1)
    weights[-1] = -5
    if not in_docs.any() or not 0 < toxic.sum() < len(toxic):
        weights[-1] = 5 if len(toxic) and toxic.all() else -5
        return weights.astype(np.float32)
    # words of too few documents can only be learnt by heart; they share number 0, whose value stays 0
    used = np.flatnonzero(in_docs >= least_docs)
    number = np.zeros(SLOTS, np.int64)
    number[used] = np.arange(1, len(used) + 1)
    for slots, *_ in parts:
        slots[:] = number[slots]
    value, bias = np.zeros(len(used) + 1), -5.0
    moments, step = np.zeros((2, len(used) + 2)), 0.1
    for t in range(1, epochs + 1):
        grad = np.r_[decay * value, 0.0]
        # a document lies in one part, so each part gives its share of the slope by itself
        for slots, word, sentence, rows, bad in parts:
            logit = np.bincount(sentence, value[slots].sum(axis=1)[word], len(rows)) + bias
            p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            clean = np.bincount(rows, np.log1p(-np.minimum(p, 1 - 1e-9)), len(bad))
            odds = np.where(bad == 1, -np.exp(clean) / np.maximum(1 - np.exp(clean), 1e-9), 1.0)
            slope = odds[rows] * p / len(toxic)
            of_word = np.bincount(word, slope[sentence], len(slots))
            grad[:-1] += np.bincount(slots.ravel(), np.repeat(of_word, slots.shape[1]), len(value))
            grad[-1] += slope.sum()
        grad[0] = 0
        moments = np.array([0.9 * moments[0] + 0.1 * grad, 0.99 * moments[1] + 0.01 * grad ** 2])
        move = step * moments[0] / (1 - 0.9 ** t) / (np.sqrt(moments[1] / (1 - 0.99 ** t)) + 1e-10)
        value, bias = value - move[:-1], bias - move[-1]
    weights[used], weights[-1] = value[1:], bias
    return weights.astype(np.float32)


def score(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
    """Per text: score (probability weighed by MISS_COST), worst sentence, and that sentence's probability (None and 0 without words)."""
    total, worst, most = np.zeros(len(texts)), [None] * len(texts), np.zeros(len(texts))
    for w in words(texts, SIGNS, lower=True):
        first, rows = _sentences(w)
        if not len(first):
            continue
        at, sentence = _distinct(w, first)
        logit = np.bincount(sentence, weights[_slots(w)[at]].sum(axis=1, dtype=np.float64), len(first)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        clean = np.exp(np.bincount(rows, np.log1p(-np.minimum(p, 1 - 1e-9)), w.last - w.first))
        total[w.first:w.last] = MISS_COST * (1 - clean) / (MISS_COST * (1 - clean) + clean)
        order = np.lexsort((np.arange(len(p)), -p, rows))
        lead = order[np.r_[True, np.diff(rows[order]) > 0]]
        ends = np.r_[first[1:], len(w.hash)] - 1
        for k in lead:
            worst[w.first + rows[k]] = w.data[w.start[first[k]]:w.end[ends[k]]].tobytes().decode("utf-8", "replace")
            most[w.first + rows[k]] = p[k]
    return total, worst, most


def train(docs: DataFrame, labels: DataFrame, sample: int = 14_000, seed: int = 0) -> np.ndarray:
    """Fit on up to ``sample`` labelled documents: ``labels`` needs doc_id and toxic (0/1; null is left out)."""
    chosen = (labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        fitted = fit(table["text"], table["toxic"].to_numpy())
        yield pa.RecordBatch.from_pydict({"weights": [fitted.tobytes()]})

    found = rows.select("text", F.col("toxic").cast("int")).repartition(1).mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0][0], np.float32) if found else fit(pa.array([], pa.string()), np.zeros(0))


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, score (0 to 1), worst_sentence and sentence_score of every row of ``docs`` (doc_id, text).

    A text without words, or null, scores 0 and has no worst sentence. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            total, worst, most = score(b.column(1), model.value)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(total), pa.array(worst, pa.string()), pa.array(most)],
                                             ["doc_id", "score", "worst_sentence", "sentence_score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, score double, worst_sentence string, sentence_score double")


def drop_toxic(docs: DataFrame, weights: np.ndarray, cut: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (any columns beside text) that score below ``cut``; texts that are null or without words stay."""
    model = docs.sparkSession.sparkContext.broadcast(weights)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), 1000):  # a worker's results are small, whatever the batch
                some = b.slice(i, 1000)
                yield some.filter(pa.array(score(some.column(text), model.value)[0] < cut))

    return docs.mapInArrow(run, docs.schema)
