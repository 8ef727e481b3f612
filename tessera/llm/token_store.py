"""Token ids on disk, with constant-time access by document key.

A store is a folder of shards. ``<shard>.ids`` holds nothing but the ids of its
documents, one after another, as little-endian integers of 2 bytes (4 for larger
vocabularies). ``<shard>.idx`` holds a minimal perfect hash of the keys: level after level,
keys that hash to a place of their own keep it, the others go on to the next level; the
number of taken places before a key's own is its slot. A slot stores a fingerprint, which
turns away nearly all foreign keys, and the number of the key's first document; the exact
keys, the offsets and the next document with the same key follow in document order.

Tasks write under names of their own, so a repeated task can't damage a shard; only files
named in the list that ``write_store`` returns belong to the store.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import mix

# White space other than blanks and line ends.
_OTHER_SPACE = "[\\t\\v\\f\\r\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
_NULL_KEY = np.iinfo(np.int64).min
_encoders: dict = {}


class Encoder:
    """A tokenizer that remembers the ids of short words.

    Byte-level tokenizers never join what ends before white space with what follows, so a text's
    ids are those of its pieces: white space and the word after it. Texts with white space other
    than blanks and line ends are encoded as a whole.

    Pieces of up to 24 bytes are held as three numbers each, in a table where a piece has one
    place and a newer one takes it over. So whole arrays of pieces are looked up at once, and the
    table's size is fixed.
    """

    PLACES, MOST_IDS, CHUNK = 1 << 19, 1 << 22, 1 << 18

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # which ids begin or end with a blank or a line end, as byte-level vocabularies write them
        self.leads, self.trails = np.zeros((2, 1 << 8 * self.dtype.itemsize if self.dtype.itemsize == 2 else self.tokenizer.get_vocab_size()), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.leads[i], self.trails[i] = token[:1] in ("Ġ", "Ċ"), token[-1:] in ("Ġ", "Ċ")
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.sizes = np.zeros((3, self.PLACES), np.uint64), np.zeros(self.PLACES, np.int8)
        self.begin, self.count, self.ids = np.zeros(self.PLACES, np.int32), np.zeros(self.PLACES, np.int8), np.zeros(0, self.dtype)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some texts after another, each text's followed by ``end_id``, and their numbers; null is empty."""
        texts = texts.cast(pa.large_string())
        texts = texts.fill_null("") if len(texts) else texts
        size, first = pc.binary_length(texts).to_numpy(), 0
        ends = np.cumsum(size)
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - size[first] + self.CHUNK, "right")))
            yield self._encode(texts.slice(first, last - first), end_id)
            first = last

    def _encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        content = texts.buffers()[2]
        data = np.zeros(offsets[-1] - offsets[0] + 24, np.uint8)
        data[:-24] = np.frombuffer(content, np.uint8)[offsets[0]:offsets[-1]] if content else 0
        offsets = offsets - offsets[0]
        space = (data[:-24] == 32) | (data[:-24] == 10)
        cut = np.zeros(len(space) + 1, bool)
        cut[1:-1] = ~space[:-1] & space[1:]
        for i in np.flatnonzero(pc.match_substring_regex(texts, _OTHER_SPACE).to_numpy(zero_copy_only=False)):
            cut[offsets[i]:offsets[i + 1]] = False
        cut[offsets] = True
        start = np.flatnonzero(cut)
        start, size = start[:-1], np.diff(start)
        begin, count = self._look_up(data, start, size)

        row, total = np.searchsorted(offsets, start, "right") - 1, int(count.sum())
        places = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(total)
        out = np.full(total + len(texts), end_id, self.dtype)
        out[np.arange(total) + np.repeat(row, count)] = self.ids[places]
        return out, np.bincount(row, count, len(texts)).astype(np.int64) + 1

    def _look_up(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece begin in ``self.ids``, and how many it has."""
        if len(self.ids) > self.MOST_IDS:
            self._forget()
        eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
        piece = np.stack([eight[np.minimum(start + k, len(eight) - 1)] & masks[np.clip(size - k, 0, 8)] for k in (0, 8, 16)])
        place = (mix(piece[0] ^ mix(piece[1] ^ mix(piece[2] + size.astype(np.uint64)))) % np.uint64(self.PLACES)).astype(np.int64)
        new = np.flatnonzero((self.pieces[:, place] != piece).any(axis=0) | (self.sizes[place] != size) | (size > 24))
        begin, count = self.begin[place].astype(np.int64), self.count[place].astype(np.int64)
        if len(new):
            _, one, which = np.unique(np.r_[piece[:, new], [size[new].astype(np.uint64), np.where(size[new] > 24, start[new], 0).astype(np.uint64)]][
                [4, 3, 2, 1, 0]].T.copy().view("V40").ravel(), return_index=True, return_inverse=True)
            ids, begins, counts = self._encode_pieces(data, start[new[one]], size[new[one]])
            begin[new], count[new] = len(self.ids) + begins[which], counts[which]
            self.ids = np.r_[self.ids, ids]
            new = new[one][size[new[one]] <= 24]
            # of several pieces with one place one stays, the same in every array
            _, first = np.unique(place[new], return_index=True)
            new = new[first]
            self.pieces[:, place[new]], self.sizes[place[new]] = piece[:, new], size[new]
            self.begin[place[new]], self.count[place[new]] = begin[new], count[new]
        return begin, count

    def _encode_pieces(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, where each one's begin, and how many it has."""
        blank = lambda at: (data[at] == 32) | (data[at] == 10)
        begin, count, parts = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64), []
        together = blank(start) & ~blank(start + size - 1) & (size <= 24)
        some = np.flatnonzero(together)
        if len(some):
            # such pieces can stand in one text: each begins where white space follows a word
            before = np.cumsum(size[some]) - size[some]
            text = data[np.repeat(start[some] - before, size[some]) + np.arange(size[some].sum())].tobytes().decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            first = np.flatnonzero(self.leads[ids] & ~np.r_[False, self.trails[ids[:-1]]])
            if len(first) == len(some):
                begin[some], count[some] = first, np.diff(np.r_[first, len(ids)])
                parts.append(ids)
            else:
                together[:] = False
        some = np.flatnonzero(~together)
        found = [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(
            [data[a:a + n].tobytes().decode() for a, n in zip(start[some], size[some])], add_special_tokens=False)]
        count[some] = [len(x) for x in found]
        begin[some] = sum(map(len, parts)) + np.cumsum(count[some]) - count[some]
        return np.concatenate(parts + found), begin, count


def _encoder(path: str) -> Encoder:
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class KeyIndex:
    """Minimal perfect hash of distinct 64-bit keys to 0..n-1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = list(accumulate((int(x.sum()) for x in levels), initial=0))
        self.rank = [np.cumsum(x) - x for x in levels]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels = []
        while len(keys):
            size = 2 * len(keys)
            at = cls._place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone.astype(np.int64))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; for a foreign key any slot, or -1."""
        out = np.full(len(keys), -1)
        for i, taken in enumerate(self.levels):
            at = self._place(keys, i, len(taken))
            hit = (out < 0) & (taken[at] == 1)
            out[hit] = self.before[i] + self.rank[i][at[hit]]
        return out


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


def pack_index(keys: np.ndarray, sizes: np.ndarray) -> bytes:
    """Index of documents in storage order."""
    distinct, first = np.unique(keys, return_index=True)
    order, following = np.argsort(keys, kind="stable"), np.full(len(keys), -1, np.int64)
    same = keys[order[1:]] == keys[order[:-1]]
    following[order[:-1][same]] = order[1:][same]
    index = KeyIndex.build(distinct)
    slots = index.slots(distinct)
    prints, documents = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
    prints[slots], documents[slots] = _fingerprint(distinct), first
    out = io.BytesIO()
    np.savez(out, keys=keys, offsets=np.r_[0, np.cumsum(sizes)].astype(np.int64), prints=prints, documents=documents, following=following,
             **{f"level{i}": np.packbits(x.astype(bool)) for i, x in enumerate(index.levels)},
             level_sizes=np.array([len(x) for x in index.levels], np.int64))
    return out.getvalue()


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


class Shard:
    """One shard opened for reading."""

    def __init__(self, folder: str, name: str, width: int):
        self.files, base = _open(folder)
        self.path, self.dtype = f"{base}/{name}", np.dtype(f"<u{width}")
        with self.files.open_input_file(f"{self.path}.idx") as f:
            x = np.load(io.BytesIO(f.read()))
            self.keys, self.offsets, self.prints, self.documents, self.following = (
                x[k] for k in ("keys", "offsets", "prints", "documents", "following"))
            self.index = KeyIndex([np.unpackbits(x[f"level{i}"], count=n).astype(np.int64) for i, n in enumerate(x["level_sizes"])])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of the first document of each key, by the key's slot; -1 for a foreign key."""
        slots = self.index.slots(keys)
        out = np.full(len(keys), -1, np.int64)
        near = np.flatnonzero(slots >= 0)
        near = near[self.prints[slots[near]] == _fingerprint(keys[near])]
        at = self.documents[slots[near]]
        own = self.keys[at] == keys[near]
        out[near[own]] = at[own]
        return out

    def get(self, key: int) -> list[np.ndarray]:
        """Ids of every document with this key."""
        return [ids for _, _, found in self.get_all(np.array([key], np.int64)) for ids in found]

    def get_all(self, keys: np.ndarray, most: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """(keys, document numbers, ids) of all documents with these keys, some at a time."""
        with self.files.open_input_file(f"{self.path}.ids") as f:
            at = self.find(keys)
            keys, at = keys[at >= 0], at[at >= 0]
            while len(at):
                # neighbours in the file are read together
                run, first = np.cumsum(np.r_[0, np.diff(at) != 1]), 0
                while first < len(at):
                    last = int(np.searchsorted(run, run[first], "right"))
                    last = min(last, first + max(1, int(np.searchsorted(self.offsets, self.offsets[at[first]] + most, "right")) - 1 - int(at[first])))
                    ids = self._read(f, at[first], at[last - 1] + 1)
                    yield keys[first:last], at[first:last], np.split(ids, self.offsets[at[first:last - 1] + 1] - self.offsets[at[first]])
                    first = last
                at = self.following[at]
                keys, at = keys[at >= 0], at[at >= 0]

    def _read(self, f, first: int, last: int) -> np.ndarray:
        begin, end = (int(self.offsets[i]) * self.dtype.itemsize for i in (first, last))
        f.seek(begin)
        return np.frombuffer(f.read(end - begin), self.dtype)


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, keep_order: bool = False) -> list[dict]:
    """Encode ``docs`` (doc_id: whole numbers, text) in ascending doc_id order; returns the shards in order.

    With ``keep_order`` rows stay where they are, as a shuffled corpus needs it.

    Every document ends with ``end_id``; a null or empty text is that id alone. A null doc_id comes first.
    Rows with one doc_id stand together, ordered by a hash of the text. Other columns are ignored. An empty
    table gives no shards. ``folder`` must be reachable from every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, files, keys, sizes = _encoder(tokenizer), None, [], []
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        for b in batches:
            if files is None:
                files, base = _open(folder)
                files.create_dir(base, recursive=True)
                out = files.open_output_stream(f"{base}/{name}.ids")
            keys.append(b.column(0).fill_null(_NULL_KEY).to_numpy())
            for ids, n in encoder.encode(b.column(1), end_id):
                out.write(ids.tobytes())
                sizes.append(n)
        if files is None:
            return
        out.close()
        sizes = np.concatenate(sizes or [np.zeros(0, np.int64)])
        with files.open_output_stream(f"{base}/{name}.idx") as f:
            f.write(pack_index(np.concatenate(keys), sizes))
        yield pa.RecordBatch.from_pydict({"number": [TaskContext.get().partitionId()], "name": [name], "documents": [len(sizes)],
                                          "ids": [int(sizes.sum())], "width": [encoder.dtype.itemsize]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not keep_order:
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    found = ordered.mapInArrow(run, "number long, name string, documents long, ids long, width long").collect()
    return [r.asDict() for r in sorted(found)]


def read_store(spark, folder: str, shards: list[dict]) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it in the store), n_tokens, ids_crc32.

    Every document is found by its key, through the shard's hash and fingerprints.
    """
    starts = accumulate((s["ids"] for s in shards), initial=0)
    rows = [(s["name"], s["width"], start) for s, start in zip(shards, starts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                shard = Shard(folder, r["name"], r["width"])
                _, first = np.unique(shard.keys, return_index=True)
                for keys, at, ids in shard.get_all(shard.keys[np.sort(first)]):
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(keys, mask=keys == _NULL_KEY), "start": shard.offsets[at] + r["start"],
                        "n_tokens": [len(x) for x in ids], "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]})

    named = spark.createDataFrame(rows, "name string, width int, start long")
    return named.repartition(max(1, len(rows))).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
