"""Remove passages that an earlier document already has.

Suffixes (a text from one word on) that begin with the same ``window`` words meet in one node
of the texts' suffix tree. The tree is never built as a whole: suffixes are dealt out by a
prefix, two words long where few suffixes share it, longer where many do, so that every group
fits in memory. Each group is sorted, which yields its subtree; the nodes at least ``window``
words deep are the repeats, and runs of such suffixes in one document are the maximal ones.
Suffixes are compared by fingerprints of their first ``window`` words; nothing deeper can
change what is removed.

Most suffixes have no twin. They are left out beforehand: every window is marked by the smallest
hash among its six-word pieces; equal windows have equal marks, neighbouring windows mostly share
theirs, and only windows whose mark other documents have, too, become suffixes.

Repeats that many documents share are settled within a batch of rows first: all but the first
document are marked there, and only the first one travels on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.filters import bit_table, codes, may_contain, shared_keys
from tessera.llm.texts import SPACE, Words, mix, words
from tessera.session import new_run_dir
from tessera.sources.tables import write_snapshot

PIECE = 6
#: Prefix lengths in words, and the slots in which suffixes are counted for each.
PREFIXES = (2, 4, 8)
_SLOTS = 1 << 16
#: Suffixes in the corpus for each group of documents whose repeats are gathered together.
_GATHERED = 1 << 21
_LAST = np.iinfo(np.int64).max


def _marks(w: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and mark of every window."""
    at, _ = w.windows(window)
    piece_at, piece = w.windows(PIECE)
    all_ = np.full(len(w.hash), np.iinfo(np.uint64).max, np.uint64)
    all_[piece_at] = piece
    count, low, width, done = window - PIECE + 1, None, 1, 0
    part = all_
    while width <= count:
        if count & width:
            low = part[done:] if low is None else np.minimum(low[:len(part) - done], part[done:])
            done += width
        part = np.minimum(part[:-width], part[width:]) if len(part) > width else part[:0]
        width *= 2
    return at, low[at] if len(at) else piece[:0]


def _cut(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else part
    for a, b in zip(cuts, np.r_[cuts[1:], len(part)]):
        yield int(part[a]), *(c[order[a:b]] for c in columns)


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    rows: dict = {}
    for b in batches:
        for r in zip(*(c.to_pylist() for c in b.columns)):
            rows.setdefault(r[0], []).append(r[1:])
    yield from rows.values()


def _prefix_counts(rows: DataFrame) -> np.ndarray:
    """Suffixes per slot for each prefix length: a table of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(PREFIXES), _SLOTS), np.int64)
        for b in batches:
            for w in words(b.column(0), SPACE):
                for i, k in enumerate(PREFIXES):
                    total[i] += np.bincount((w.windows(k)[1] % np.uint64(_SLOTS)).astype(np.int64), minlength=_SLOTS)
        for i in range(len(PREFIXES)):
            yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "counts": [zlib.compress(total[i].tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for b in batches:
            for i, x in zip(b.column(0).to_pylist(), b.column(1)):
                sums[i] = sums.get(i, 0) + np.frombuffer(zlib.decompress(x.as_py()), np.int64)
        for i, x in sums.items():
            yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "counts": [zlib.compress(x.tobytes(), 1)]})

    out = np.zeros((len(PREFIXES), _SLOTS), np.int64)
    for i, x in rows.select("text").mapInArrow(run, "i int, counts binary").repartition("i").mapInArrow(add, "i int, counts binary").collect():
        out[i] += np.frombuffer(zlib.decompress(x), np.int64)
    return out


def repeated_windows(rows: DataFrame, window: int = 13, group_size: int = 50_000) -> DataFrame:
    """(row_id, starts): windows of each row that also start in a row with a smaller doc_id.

    ``rows`` has row_id (equal rows only may share one), doc_id and text; starts are word numbers as packed
    int32, in one row per row_id. ``group_size`` is the number of suffixes up to which a
    prefix isn't made longer.
    """
    spark = rows.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = spark.sparkContext.broadcast(_prefix_counts(rows))
    buckets = 1 + int(counts.value[0].sum()) // _GATHERED

    def marks(b: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for w in words(b.column(0), SPACE):
            at, mark = _marks(w, window)
            yield mark, w.row[at]

    shared = spark.sparkContext.broadcast(shared_keys(rows.select("text"), marks, parts))

    def groups(w: Words, at: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The hash of each suffix's prefix, as long as its frequency asks for."""
        out, open_ = value.copy(), np.ones(len(at), bool)
        for i, k in enumerate(PREFIXES):
            if k < window:
                start, prefix = w.windows(k)
                prefix = prefix[np.searchsorted(start, at)]
                small = open_ & (counts.value[i][(prefix % np.uint64(_SLOTS)).astype(np.int64)] <= group_size)
                out[small], open_ = prefix[small], open_ & ~small
        return out

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            all_ids, docs = b.column(0).to_numpy(), b.column(1).fill_null(_LAST).to_numpy()
            for w in words(b.column(2), SPACE):
                ids, doc = all_ids[w.first:w.last], docs[w.first:w.last]
                at, mark = _marks(w, window)
                value, row = w.windows(window)[1], w.row[at]
                keep = may_contain(shared.value, codes(mark, parts))
                at, value, row = at[keep], value[keep], row[keep]
                place = (at - np.searchsorted(w.row, row)).astype(np.int32)
                order = np.lexsort((doc[row], value))
                at, value, row, place = at[order], value[order], row[order], place[order]
                first = np.r_[True, value[1:] != value[:-1]] if len(value) else value.astype(bool)
                least = doc[row][first][np.cumsum(first) - 1] if len(value) else doc[:0]
                late = doc[row] > least
                out = [(-1 - int(r) % parts, b"", b"", p.tobytes(), ids[r:r + 1].tobytes(), b"") for r, p in _cut(row[late], place[late])]
                at, value, row, place = at[~late], value[~late], row[~late], place[~late]
                for part, v, r, p in _cut((mix(groups(w, at, value)) % np.uint64(parts)).astype(np.int64), value, row, place):
                    who, back = np.unique(r, return_inverse=True)
                    out.append((part, v.tobytes(), back.astype(np.uint16 if len(who) <= 1 << 16 else np.uint32).tobytes(), p.tobytes(),
                                ids[who].tobytes(), doc[who].tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["part", "suffixes", "owners", "places", "ids", "docs"])

    def subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows_ in _by_part(batches):
            known = [(r[3], r[2]) for r in rows_ if not r[4]]
            rows_ = [r for r in rows_ if r[4]]
            late_ids = [np.repeat(np.frombuffer(i, np.int64), len(p) // 4) for i, p in known]
            late_places = [np.frombuffer(p, np.int32) for _, p in known]
            if rows_:
                owners = [np.frombuffer(r[1], np.uint16 if len(r[3]) <= 8 << 16 else np.uint32) for r in rows_]
                value, place = (np.frombuffer(b"".join(r[i] for r in rows_), t) for i, t in ((0, np.uint64), (2, np.int32)))
                ids, doc = (np.concatenate([np.frombuffer(r[i], np.int64)[o] for r, o in zip(rows_, owners)]) for i in (3, 4))
                order = np.lexsort((doc, value))
                value, place, ids, doc = value[order], place[order], ids[order], doc[order]
                first = np.r_[True, value[1:] != value[:-1]]
                late = doc > doc[first][np.cumsum(first) - 1]
                late_ids.append(ids[late])
                late_places.append(place[late])
            ids, place = np.concatenate(late_ids), np.concatenate(late_places)
            out = []
            for bucket, i, p in _cut((mix(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64), ids, place):
                order = np.argsort(i, kind="stable")
                who, n = np.unique(i, return_counts=True)
                out.append((bucket, who.tobytes(), n.astype(np.int32).tobytes(), p[order].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["bucket", "ids", "counts", "places"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows_ in _by_part(batches):
            ids, n = (np.frombuffer(b"".join(r[i] for r in rows_), t) for i, t in ((0, np.int64), (1, np.int32)))
            i, p = zip(*_cut(np.repeat(ids, n), np.frombuffer(b"".join(r[2] for r in rows_), np.int32)))
            yield pa.RecordBatch.from_pydict({"row_id": pa.array(i, pa.int64()), "starts": pa.array([x.tobytes() for x in p], pa.binary())})

    return (rows.select("row_id", "doc_id", "text")
            .mapInArrow(send, "part long, suffixes binary, owners binary, places binary, ids binary, docs binary")
            .repartition("part").mapInArrow(subtree, "bucket long, ids binary, counts binary, places binary")
            .repartition("bucket").mapInArrow(gather, "row_id long, starts binary"))


def drop_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed and kept of every row of ``docs`` (doc_id: long, text).

    ``kept`` is the text's words, one blank apart, without those in a run of ``window`` words that also
    starts in a document with a smaller doc_id. Words are what stands between ASCII white space. A null
    text has none; a null doc_id counts as the largest. Rows with the same doc_id don't affect each other.
    Other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    starts = write_snapshot(repeated_windows(rows, window), new_run_dir(docs.sparkSession, "repeats"))
    touched = docs.sparkSession.sparkContext.broadcast(bit_table(starts.select("row_id")))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only rows that lose something need to meet their repeats."""
        for b in batches:
            yield b.filter(pa.array(may_contain(touched.value, b.column(0).to_numpy())))

    def trim(doc_ids: pa.Array, texts: pa.Array, starts: pa.Array) -> pa.RecordBatch:
        n, removed, kept = [], [], []
        for text, own in zip(texts, starts):
            parts = (text.as_py() or "").encode().split()
            n.append(len(parts))
            if own.is_valid:
                cover = np.zeros(len(parts) + 1, np.int64)
                at = np.unique(np.frombuffer(own.as_py(), np.int32))
                cover[at] += 1
                cover[at + window] -= 1
                parts = [parts[i] for i in np.flatnonzero(np.cumsum(cover)[:-1] == 0)]
            removed.append(n[-1] - len(parts))
            kept.append(b" ".join(parts).decode())
        return pa.RecordBatch.from_arrays([doc_ids, pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                          ["doc_id", "n_words", "n_removed", "kept"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), 1000):
                yield trim(*b.slice(i, 1000).columns)

    def run_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            b = b.filter(pa.array(~may_contain(touched.value, b.column(0).to_numpy())))
            for i in range(0, len(b), 1000):
                x = b.slice(i, 1000)
                yield trim(x.column(1), x.column(2), pa.nulls(len(x)))

    columns = "doc_id long, n_words long, n_removed long, kept string"
    some = rows.mapInArrow(pick, "row_id long, doc_id long, text string").join(starts, "row_id", "left")
    return some.select("doc_id", "text", "starts").mapInArrow(run, columns).union(rows.mapInArrow(run_whole, columns))
