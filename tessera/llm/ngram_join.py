"""Group documents whose sets of word n-grams are nearly equal (Jaccard similarity).

A pair with similarity t shares at least t times the larger set. Whatever global order the
n-grams are put in, such a pair therefore has a common n-gram among the first (1 - t) * n + 1
of each set: the prefix. This holds for every order at once, so candidates must meet in the
prefixes of several different orders.

1. Equal sets form one class; from here on each class counts once.
2. Longer prefixes of one order must hold several n-grams that other classes have, too. This
   drops most documents, those that only share a passage included.
3. For what is left, n-grams are ordered by rarity, with other ties in each order. Classes that
   meet in the first order's prefixes form groups; those that also meet in the next order's
   prefixes within a group form smaller groups, and so on. No pairs are written out.
4. Groups are cut into blocks; every pair of blocks is compared exactly, and the links' connected
   components are the result.

N-grams that many documents share are first reduced within each batch of rows, so no task gets
all documents of a frequent one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components, local_roots
from tessera.llm.filters import bit_table, codes, may_contain, shared_keys
from tessera.llm.texts import SPACE, Words, mix, words
from tessera.session import new_run_dir
from tessera.sources.tables import write_snapshot

ORDERS = 2
BLOCK = 400
_SLOTS = 1 << 22


def ngram_sets(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct n-grams of each row, sorted; of a shorter text, its whole word sequence."""
    count = w.counts()
    at, value = w.windows(n)
    rows, values = [w.row[at]], [value]
    for k in range(1, n):
        at, value = w.windows(k) if (count == k).any() else (np.zeros(0, np.int64), value[:0])
        whole = count[w.row[at]] == k
        rows.append(w.row[at][whole])
        values.append(mix(value[whole] + np.uint64(k)))
    row, value = np.concatenate(rows), np.concatenate(values)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.r_[True, (np.diff(row) > 0) | (value[1:] != value[:-1])] if len(row) else np.zeros(0, bool)
    return row[new], value[new]


def _set_ids(row: np.ndarray, value: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set and an id that equal sets share."""
    size = np.bincount(row, minlength=n_rows)
    total = np.r_[np.uint64(0), np.cumsum(mix(value ^ np.uint64(0x2545F4914F6CDD1D)), dtype=np.uint64)]
    end = np.cumsum(size)
    return size, mix((total[end] - total[end - size]) + size.astype(np.uint64)).view(np.int64)


def _heads(row: np.ndarray, key: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Places of the ``length[r]`` smallest keys of each row r."""
    order = np.lexsort((key, row))
    size = np.bincount(row, minlength=len(length))
    rank = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    return order[rank < length[row[order]]]


def _deal(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.r_[True, np.diff(part) > 0]) if len(part) else part
    for a, b in zip(cuts, np.r_[cuts[1:], len(part)]):
        yield int(part[a]), [c[order[a:b]].tobytes() for c in columns]


def _least_shared(size: np.ndarray, percent: int) -> np.ndarray:
    return -(-size * percent // 100)


def _extra(size: np.ndarray) -> np.ndarray:
    """By how many n-grams the first, coarse prefix is longer; as many of it must be shared."""
    return size // 10


def _coarse_prefix(row: np.ndarray, value: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    return _heads(row, mix(value ^ np.uint64(0x9FB21C651E98DF25)), size - _least_shared(size, percent) + 1 + _extra(size))


def _speaks(table: np.ndarray, ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether rows may be the first document of their class."""
    return may_contain(table, ids ^ mix(docs.astype(np.uint64)).view(np.int64))


def _held(b: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-grams of a batch of sets (set_id, ngrams), each with its set."""
    for i in range(0, len(b), 500):
        x = b.slice(i, 500)
        lists = x.column(1).to_pylist()
        yield np.frombuffer(b"".join(lists), np.uint64), np.repeat(x.column(0).to_numpy(), [len(v) // 8 for v in lists])


def _rarity(sets: DataFrame, common, parts: int) -> np.ndarray:
    """Logarithmic frequency class of every hash slot: a table of fixed size, whatever the input.

    Only n-grams in the table ``common`` count. The others are most of a corpus and would fill every slot.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLOTS, np.uint32)
        for b in batches:
            for x in b.column(0).to_pylist():
                value = np.frombuffer(x, np.uint64)
                value = value[may_contain(common.value, codes(value, parts))]
                total[(value % np.uint64(_SLOTS)).astype(np.int64)] += 1
        if total.any():
            for i, x in enumerate(np.split(np.minimum(total, 255).astype(np.uint8), 16)):
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "counts": [zlib.compress(x.tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for b in batches:
            for i, x in zip(b.column(0).to_pylist(), b.column(1)):
                sums[i] = sums.get(i, 0) + np.frombuffer(zlib.decompress(x.as_py()), np.uint8).astype(np.int64)
        for i, x in sums.items():
            level = np.floor(2 * np.log2(x + 1)).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "level": [zlib.compress(level.tobytes(), 1)]})

    out = np.zeros(_SLOTS, np.uint8)
    for i, x in (sets.select("ngrams").mapInArrow(run, "slice int, counts binary").repartition("slice")
                 .mapInArrow(add, "slice int, level binary").collect()):
        out[i * _SLOTS // 16:(i + 1) * _SLOTS // 16] = np.frombuffer(zlib.decompress(x), np.uint8)
    return out


def _meetings(sets: DataFrame, groups: DataFrame | None, common, rarity, percent: int, order: int, parts: int) -> DataFrame:
    """Edges (u, v) that connect all sets of a group which share an n-gram in this order's prefixes.

    N-grams of one set only come first, whatever their slot in ``rarity`` says: nobody can meet there.
    """
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), 500):
                x = b.slice(i, 500)
                lists = [np.frombuffer(v, np.uint64) for v in x.column(1).to_pylist()]
                size = np.array([len(v) for v in lists])
                row, value = np.repeat(np.arange(len(lists)), size), np.concatenate(lists)
                tie = mix(value ^ np.uint64(0xD6E8FEB86659FD93 * (order + 1) % (1 << 64)))
                level = rarity.value[(value % np.uint64(_SLOTS)).astype(np.int64)].astype(np.uint64) + np.uint64(1)
                level[~may_contain(common.value, codes(value, parts))] = 0
                length = size - _least_shared(size, percent) + 1
                head = value[_heads(row, level << np.uint64(56) | tie >> np.uint64(8), length)]
                end = np.cumsum(length)
                yield pa.RecordBatch.from_arrays([x.column(0), pa.array(
                    [head[z - n:z].tobytes() for z, n in zip(end, length)], pa.binary())], ["set_id", "prefix"])

    def edges(key: np.ndarray, who: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per key the smallest set, and an edge from every other one to it."""
        at = np.lexsort((who, key))
        key, who = key[at], who[at]
        first = np.r_[True, key[1:] != key[:-1]] if len(key) else key.astype(bool)
        least = who[first][np.cumsum(first) - 1]
        return key[first], who[first], who[~first], least[~first]

    def forest(u: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
        nodes, number = np.unique(np.r_[u, v], return_inverse=True)
        root = local_roots(len(nodes), number[:len(u)], number[len(u):])
        other = root != np.arange(len(nodes))
        return pa.RecordBatch.from_pydict({"u": nodes[other], "v": nodes[root[other]]})

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size = np.array([len(x) // 8 for x in b.column(1).to_pylist()], np.int64)
            value = np.frombuffer(b"".join(b.column(1).to_pylist()), np.uint64)
            ids, group = (np.repeat(b.column(i).to_numpy(), size) for i in (0, 2))
            if not len(value):
                continue
            key, least, u, v = edges(mix(value ^ mix(group.astype(np.uint64))), ids)
            links = forest(u, v)
            rows = [(0, b"", b"", links["u"].to_numpy().tobytes(), links["v"].to_numpy().tobytes())] if len(links) else []
            rows += [(part, k, w, b"", b"") for part, (k, w) in _deal((mix(key) % np.uint64(parts)).astype(np.int64), key, least)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "keys", "sets", "u", "v"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns[1:]))]
        if rows:
            key, who, u, v = (np.frombuffer(b"".join(r[i] for r in rows), np.uint64 if i == 0 else np.int64) for i in range(4))
            _, _, a, b = edges(key, who)
            yield forest(np.r_[a, u], np.r_[b, v])

    found = sets.select("set_id", "ngrams").mapInArrow(prefixes, "set_id long, prefix binary")
    found = found.join(groups, "set_id") if groups else found.withColumn("group", F.lit(0).cast("long"))
    return (found.select("set_id", "prefix", "group").mapInArrow(heads, "part long, keys binary, sets binary, u binary, v binary")
            .repartition("part").mapInArrow(meet, "u long, v long"))


def links_within(ids: np.ndarray, side: np.ndarray, lists: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare sets of two blocks exactly (side 0 or 1; of one block all with all); edges that connect all links."""
    size = np.array([len(x) for x in lists])
    row = np.repeat(np.arange(len(lists)), size)
    _, number, seen = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    row, number = row[seen[number] > 1], number[seen[number] > 1]
    _, number = np.unique(number, return_inverse=True)
    common, step = np.zeros((len(lists), len(lists)), np.float32), 8192
    order = np.argsort(number, kind="stable")
    row, number = row[order], number[order]
    for a in range(0, int(number[-1]) + 1 if len(number) else 0, step):
        i, j = np.searchsorted(number, (a, a + step))
        x = np.zeros((len(lists), min(step, int(number[-1]) + 1 - a)), np.float32)
        x[row[i:j], number[i:j] - a] = 1
        common += x @ x.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (size[:, None] + size[None] - common)
    if side.any() and not side.all():
        linked &= side[:, None] != side[None]
    u, v = np.nonzero(np.triu(linked, 1))
    root = local_roots(len(lists), u, v)
    other = np.flatnonzero(root != np.arange(len(lists)))
    return ids[other], ids[root[other]]


def _links(sets: DataFrame, groups: DataFrame, percent: int, parts: int) -> DataFrame:
    """Edges that connect all linked sets of each group."""
    blocks = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = groups.join(blocks, "group").select("set_id", "group", "blocks")
    dealt = (sets.join(placed, "set_id").dropDuplicates(["set_id"])
             .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     (F.col("block") > F.col("other")).cast("int").alias("side"), "set_id", "ngrams")
             .withColumn("part", F.pmod(F.xxhash64("group", "i", "j"), F.lit(parts))))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("i", "ascending"), ("j", "ascending")])
        at = np.stack([table[c].to_numpy() for c in ("group", "i", "j")])
        cuts = np.flatnonzero(np.r_[True, (np.diff(at) != 0).any(axis=0)])
        ids, side, lists = table["set_id"].to_numpy(), table["side"].to_numpy(), table["ngrams"]
        found = [links_within(ids[a:b], side[a:b], [np.frombuffer(x, np.uint64) for x in lists[int(a):int(b)].to_pylist()], percent)
                 for a, b in zip(cuts, np.r_[cuts[1:], table.num_rows]) if b - a > 1]
        u, v = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return pa.table({"u": u, "v": v})

    return dealt.groupBy("part").applyInArrow(run, "u long, v long")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id: long, text).

    Rows are linked if their sets of ``n``-word n-grams (A-Z lower-cased; a shorter text counts as one
    n-gram) have at least ``percent`` percent of their union in common; component_id is the smallest
    doc_id that links lead to. A text without words, or null, is linked with nothing. A row with
    a null id joins only rows with the same set. Other columns are ignored; an empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "similar-groups")
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in words(b.column(1), SPACE, lower=True):
                size, ids = _set_ids(*ngram_sets(w, n), w.last - w.first)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(w.first, w.last - w.first), pa.array(size), pa.array(ids)],
                                                 ["doc_id", "n_shingles", "set_id"])

    def speaking(b: pa.RecordBatch) -> Iterator[tuple]:
        """Sets of the rows that speak for their class: owner ids, their documents, row, n-gram, sizes."""
        for w in words(b.column(1), SPACE, lower=True):
            row, value = ngram_sets(w, n)
            size, ids = _set_ids(row, value, w.last - w.first)
            own = b.column(0).slice(w.first, w.last - w.first)
            right = (size > 0) & own.is_valid().to_numpy(zero_copy_only=False)
            right &= _speaks(speakers.value, ids, own.fill_null(0).to_numpy())
            keep = right[row]
            yield ids, row[keep], value[keep], np.where(right, size, 0)

    def prefixes(b: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for ids, row, value, size in speaking(b):
            head = _coarse_prefix(row, value, size, percent)
            yield value[head], ids[row[head]]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, row, value, size in speaking(b):
                head = _coarse_prefix(row, value, size, percent)
                met = np.bincount(row[head][may_contain(shared.value, codes(value[head], parts))], minlength=len(size))
                likely = np.flatnonzero((size > 0) & (met > _extra(_least_shared(size, percent))))
                end = np.cumsum(size)
                yield pa.RecordBatch.from_pydict({"set_id": ids[likely], "ngrams": pa.array(
                    [value[end[i] - size[i]:end[i]].tobytes() for i in likely], pa.binary())})

    every = write_snapshot(docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id long"), f"{folder}/documents")
    first = every.filter("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    def voices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(b.column(0).to_numpy() ^ mix(b.column(1).to_numpy().astype(np.uint64)).view(np.int64))], ["v"])

    speakers = spark.sparkContext.broadcast(bit_table(write_snapshot(first.mapInArrow(voices, "v long"), f"{folder}/speakers")))
    shared = spark.sparkContext.broadcast(shared_keys(docs, prefixes, parts))
    sets = write_snapshot(docs.mapInArrow(pick, "set_id long, ngrams binary"), f"{folder}/sets")
    common = spark.sparkContext.broadcast(shared_keys(sets, _held, parts))
    rarity = spark.sparkContext.broadcast(_rarity(sets, common, parts))
    groups = None
    for order in range(ORDERS):
        roots = components(_meetings(sets, groups, common, rarity, percent, order, parts))
        groups = roots.select(F.col("node").alias("set_id"), F.col("root").alias("group"))
    roots = components(_links(sets, groups, percent, parts))
    placed = (every.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least"))
                                             .otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of ``similar_groups``: that with the smallest doc_id.

    Rows equal in doc_id and text are one document; texts without words are kept.
    """
    kept = (similar_groups(docs, n, percent).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("kept_id")).distinct())
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col("doc_id").alias("id"), F.xxhash64("text").alias("h"))
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["id", "h"])
            .select(*[F.col(f"row.`{c}`") for c in docs.columns]))
