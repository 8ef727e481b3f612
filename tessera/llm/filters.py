"""Bit tables that tell which hashes may be in a set, to drop rows before they are shuffled.

A table has 16 bits for each hash, up to MOST_BITS in all; beyond, it lets more strangers pass.
It never turns away a member, so whoever uses it stays right at any size and only saves less.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import mix
from tessera.session import new_run_dir
from tessera.sources.tables import write_snapshot

MOST_BITS = 1 << 30
_SLICES = 16


def _places(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    a = mix(values.astype(np.uint64))
    return (a % np.uint64(bits)).astype(np.int64), ((a >> np.uint64(32) ^ a * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(bits)).astype(np.int64)


def may_contain(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True for every member of the table's set, and for a few others."""
    out = np.ones(len(values), bool)
    for at in _places(values, 8 * len(table)):
        out &= (table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
    return out


def bit_table(values: DataFrame) -> np.ndarray:
    """The table of a one-column DataFrame of longs, which is read twice."""
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(12, (16 * values.count()).bit_length()))
    width = bits // 8 // _SLICES

    def pack(tables: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for i, x in tables.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "bits": [zlib.compress(x.tobytes(), 1)]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for b in batches:
            table = np.zeros(bits // 8, np.uint8) if table is None else table
            for at in _places(b.column(0).to_numpy(), bits):
                np.bitwise_or.at(table, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))
        if table is not None:
            yield from pack(dict(enumerate(np.split(table, _SLICES))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for i, x in zip(b.column(0).to_pylist(), b.column(1)):
                sums[i] = sums.get(i, 0) | np.frombuffer(zlib.decompress(x.as_py()), np.uint8)
        yield from pack(sums)

    out = np.zeros((_SLICES, width), np.uint8)
    for i, x in values.mapInArrow(run, "slice int, bits binary").repartition("slice").mapInArrow(add, "slice int, bits binary").collect():
        out[i] = np.frombuffer(zlib.decompress(x), np.uint8)
    return out.ravel()


def codes(keys: np.ndarray, parts: int) -> np.ndarray:
    """What stands for a hash in the table of ``shared_keys``: its part and 32 of its bits."""
    return mix(keys) % np.uint64(parts) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def shared_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]], parts: int) -> np.ndarray:
    """Table of the ``codes`` of all hashes that more than one owner has.

    ``keys_of`` turns a batch of rows into (hash, owner) arrays; no owner may come in two batches.
    A batch sends each hash once, so a frequent one costs a task no more than one entry per batch.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for key, owner in keys_of(b):
                code = codes(key, parts)
                order = np.lexsort((owner, code))
                code, owner = code[order], owner[order]
                if not len(code):
                    continue
                first = np.r_[True, code[1:] != code[:-1]]
                # a hash whose first and last owner differ is shared already
                last = np.r_[first[1:], True]
                known = owner[first] != owner[last]
                code = code[first]
                part, low = (code >> np.uint64(32)).astype(np.int64), code.astype(np.uint32)
                cuts = np.flatnonzero(np.r_[True, np.diff(part) > 0])
                ends = np.r_[cuts[1:], len(part)]
                yield pa.RecordBatch.from_pydict({
                    "part": part[cuts], "keys": [low[a:z].tobytes() for a, z in zip(cuts, ends)],
                    "known": [low[a:z][known[a:z]].tobytes() for a, z in zip(cuts, ends)]})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for b in batches:
            for part, *lists in zip(*(c.to_pylist() for c in b.columns)):
                found.setdefault(part, []).extend(lists)
        for part, lists in found.items():  # what is known counts twice
            low, n = np.unique(np.frombuffer(b"".join(lists), np.uint32), return_counts=True)
            yield pa.RecordBatch.from_pydict({"code": low[n > 1].astype(np.int64) | part << 32})

    shared = (rows.mapInArrow(send, "part long, keys binary, known binary").repartition("part").mapInArrow(meet, "code long"))
    return bit_table(write_snapshot(shared, new_run_dir(rows.sparkSession, "shared-keys")))
