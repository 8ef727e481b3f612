"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes: every node hands its larger neighbours to the
smallest one it knows (large star), then all its smaller neighbours (small star). What is
left are stars around the smallest node of each component. Minima are combined before the
shuffle and hubs are only joined, so no task needs all edges of a node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_run_dir
from tessera.sources.tables import write_snapshot


def _star(edges: DataFrame, large: bool) -> DataFrame:
    both = edges.union(edges.select("v", "u")) if large else edges
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = both.join(least, "u")
    if large:
        out = joined.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                              F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*")
    return out.filter("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v: long); root is the component's smallest node.

    Loops, repeated and reversed edges do no harm; a node known from loops only has no row.
    """
    spark, folder, turn = edges.sparkSession, new_run_dir(edges.sparkSession, "components"), 0
    edges = write_snapshot(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                           .filter("u > v").distinct(), f"{folder}/0")
    mark = lambda e: tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
    before, now = None, mark(edges)
    while before != now:
        turn += 1
        edges = write_snapshot(_star(_star(edges, True), False), f"{folder}/{turn}")
        before, now = now, mark(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node of each node's component in a graph of nodes 0..n-1 that fits in memory."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root
