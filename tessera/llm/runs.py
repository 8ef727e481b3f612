"""Finding and collapsing stretches of words that repeat with a fixed period.

A run is a stretch of at least LEAST_WORDS words in which words q apart are identical, which
holds its smallest period q at least LEAST_PERIODS times and which no neighbour extends.

The suffix automaton of a stretch of words has a tree of links in which the ancestors of a
prefix are its suffixes. Words are taken in order; each one "accesses" its prefix as a link-cut
tree does: the path to the root becomes one segment coloured with the word's number. A segment
met on the way has the number at which its suffixes last ended, so its deepest suffix says how
far the text before both ends agrees. Where that reaches back at least the distance of the two
ends, the text holds a square; the last square of a start and period gives the whole run.

Few words of natural text can lie in a run at all. Words are therefore compared as arrays first:
in a run of period q every five-word sequence but the last ones recurs within q words, and such
places come in unbroken stretches in proportion to q. Only these stretches, with their
surroundings, go through the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import Words, words

LEAST_WORDS = 6
LEAST_PERIODS = 4
_SPAN = 5
_FAR = np.iinfo(np.int64).max


def suffix_automaton(symbols: list) -> tuple[list[int], list[int], list[int]]:
    """(link, length of the longest string, state of each prefix) of all states; state 0 is the empty string."""
    link, length, moves, ends = [-1], [0], [{}], []
    last = 0
    for s in symbols:
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        moves.append({})
        at = last
        while at >= 0 and s not in moves[at]:
            moves[at][s] = new
            at = link[at]
        if at >= 0:
            old = moves[at][s]
            if length[old] > length[at] + 1:  # only a part of its strings also ends here
                part = len(link)
                link.append(link[old])
                length.append(length[at] + 1)
                moves.append(dict(moves[old]))
                link[old] = part
                while at >= 0 and moves[at].get(s) == old:
                    moves[at][s] = part
                    at = link[at]
                old = part
            link[new] = old
        ends.append(new)
        last = new
    return link, length, ends


class Segments:
    """Root paths of a tree, cut into coloured segments: one splay tree by depth for each.

    ``up`` leads to the parent in the splay tree or, from its top, to the node that the segment
    hangs from. The top holds the segment's colour. Nodes count from 1; 0 means none.
    """

    def __init__(self, parents: list[int]):
        self.up = [0] + [p + 1 for p in parents]
        self.left, self.right, self.colour = ([0] * len(self.up) for _ in range(3))

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        top = None
        while True:
            p = up[x]
            if left[p] != x and right[p] != x or not p:
                break
            g = up[p]
            inner = left[g] == p or right[g] == p
            if g and inner:
                # turn the upper edge first when both lean the same way, else the lower one twice
                for node, above in ((p, g), (x, p)) if (left[g] == p) == (left[p] == x) else ((x, p), (x, g)):
                    over = up[above]
                    if left[above] == node:
                        moved = left[above] = right[node]
                        right[node] = above
                    else:
                        moved = right[above] = left[node]
                        left[node] = above
                    if moved:
                        up[moved] = above
                    if over:
                        if left[over] == above:
                            left[over] = node
                        elif right[over] == above:
                            right[over] = node
                    up[node], up[above] = over, node
                top = g
            else:
                if left[p] == x:
                    moved = left[p] = right[x]
                    right[x] = p
                else:
                    moved = right[p] = left[x]
                    left[x] = p
                if moved:
                    up[moved] = p
                up[x], up[p] = g, x
                top = p
        if top:
            self.colour[x] = self.colour[top]

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Make the path from the root to ``node`` one segment; returns (deepest node, colour) of those it had before."""
        met, x, below = [], node + 1, 0
        while x:
            self._splay(x)
            met.append((x - 1, self.colour[x]))
            if self.right[x]:
                self.colour[self.right[x]] = self.colour[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self.colour[below] = colour
        return met


def find_runs(symbols: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a sequence, by start, then period."""
    link, length, ends = suffix_automaton(symbols)
    tree, found = Segments(link), {}
    for i, state in enumerate(ends, 1):
        for deepest, before in tree.access(state, i):
            period = i - before
            if before and length[deepest] >= period:
                found[before - length[deepest], period] = i
    return sorted((start, end - start, period) for (start, period), end in found.items()
                  if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period))


def _stretches(w: Words) -> Iterator[tuple[int, int]]:
    """(first word, end) of every part of the texts that can hold a run, neighbours of the run included."""
    at, value = w.windows(_SPAN)
    if not len(at):
        return
    value = value ^ (w.row[at].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(value, kind="stable")
    same = np.flatnonzero(value[order[1:]] == value[order[:-1]])
    next_ = np.full(len(w.hash), _FAR)
    next_[at[order[same]]] = at[order[same + 1]] - at[order[same]]
    places = np.flatnonzero(next_ < _FAR)
    # A run of period q has at least 3q - 4 such places (1 for q = 1) in a row, none further than q from the next.
    for _ in range(4):
        if not len(places):
            return
        cuts = np.flatnonzero(np.r_[True, np.diff(places) > 1])
        sizes = np.diff(np.r_[cuts, len(places)])
        longest = (sizes + _SPAN - 1) // (LEAST_PERIODS - 1)
        near = next_[places] <= np.repeat(longest, sizes)
        if near.all():
            break
        places = places[near]
    if not len(places):
        return
    cuts = np.flatnonzero(np.r_[True, np.diff(places) > 1])
    sizes = np.diff(np.r_[cuts, len(places)])
    bounds = np.r_[0, np.cumsum(w.counts())]
    row = w.row[places[cuts]]
    first = np.maximum(places[cuts] - 1, bounds[row])
    end = np.minimum(places[cuts] + sizes + (sizes + _SPAN - 1) // (LEAST_PERIODS - 1) + _SPAN + 1, bounds[row + 1])
    begun, until = int(first[0]), int(end[0])
    for a, z in zip(first[1:].tolist(), end[1:].tolist()):
        if a >= until:
            yield begun, until
            begun = a
        until = max(until, z)
    yield begun, until


def _kept_text(w: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every row, joined by one blank."""
    edges = np.zeros(len(w.data) + 1, np.int8)
    edges[w.start[kept]] = 1
    edges[w.end[kept]] -= 1
    take = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    row = w.row[kept]
    blanks = w.end[kept][:-1][row[1:] == row[:-1]]  # a word that isn't the row's last is followed by white space
    data = w.data.copy()
    data[blanks] = 32
    take[blanks] = True
    offsets = np.r_[0, np.cumsum(take)][w.offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[take])])


def _runs_of(w: Words) -> tuple[pa.Array, pa.Array]:
    """(runs, kept text) of every row."""
    bounds = np.r_[0, np.cumsum(w.counts())]
    rows, parts, marks = [], [], np.zeros(len(w.hash) + 1, np.int64)
    for first, end in _stretches(w):
        row = w.row[first]
        found = find_runs([w.data[a:z].tobytes() for a, z in zip(w.start[first:end], w.end[first:end])])
        for start, length, period in found:
            marks[first + start + period] += 1
            marks[first + start + length] -= 1
            rows.append(row)
            parts.append((first + start - bounds[row], length, period))
    table = np.array(parts, np.int64).reshape(-1, 3)
    items = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], ["start", "length", "period"])
    ends = np.r_[0, np.cumsum(np.bincount(np.array(rows, np.int64), minlength=w.last - w.first))]
    return (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items),
            _kept_text(w, np.flatnonzero(np.cumsum(marks[:-1]) == 0)))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document and its words without their repetitions: doc_id, runs, collapsed.

    Words are separated by ASCII white space and numbered from 0. Each run keeps its first period.
    ``runs`` holds (start, length, period) by start, then period. Null, empty and blank texts have
    no runs and an empty collapsed text. Every row gives one, repeated rows and null ids included;
    other columns are ignored. Texts are taken whole; a task holds one text at a time if it is long.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in words(b.column(1)):
                runs, kept = _runs_of(w)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(w.first, w.last - w.first), runs, kept.cast(pa.string())],
                                                 ["doc_id", "runs", "collapsed"])

    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
