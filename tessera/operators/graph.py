"""Graph queries over node and edge DataFrames: sequences, traversals and counts.

Edges are (src, dst) DataFrames. Unbounded traversals run as breadth-first
frontier loops: each level is one join of the new frontier with the edge table,
less what earlier levels have visited; every level is stored so lineage stays short.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.ordering import global_position
from tessera.session import checkpoint_dir, new_run_dir
from tessera.sources.tables import write_snapshot

DAY_SECONDS = 86400


def link_sequence(nodes: DataFrame, key: str, next_name: str) -> DataFrame:
    """Each node points to the next larger key, even across gaps: (key, next_name).

    Uses global positions (no single-task window) and an equi-join on position + 1.
    """
    pos = global_position(nodes.select(key).distinct(), [key], name="__pos")
    nxt = pos.select(F.col(key).alias(next_name), (F.col("__pos") - 1).alias("__pos"))
    return pos.join(nxt, "__pos").select(key, next_name)


def chain_steps(links: DataFrame, key: str, next_name: str, steps: int) -> DataFrame:
    """Pairs exactly ``steps`` links apart along a chain: (first, last)."""
    cur = links.select(F.col(key).alias("first"), F.col(next_name).alias("last"))
    for _ in range(steps - 1):
        cur = cur.join(links.select(F.col(key).alias("last"), F.col(next_name).alias("__n")), "last") \
            .select("first", F.col("__n").alias("last"))
    return cur


def days_between(t1, t2):
    """Whole days from t1 to t2 (epoch seconds), truncated toward zero; null if either is null."""
    return F.expr(f"({t2} - {t1}) div {DAY_SECONDS}")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


#: Seeds that share a row while ``reachable`` runs: one bit each in so many 64-bit words.
_WORDS = 16


def reachable(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Distinct (seed, node) reached by one or more edges, with the fewest hops; a seed appears only on a cycle.

    Up to the result a pair is one bit: seeds are numbered, and a row holds which seeds of one block reach a node.
    So each level moves at most a bit for every seed and edge, and the pairs are only written out as rows at the end.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "reachable")
    numbered = global_position(seeds.select("seed").filter("seed is not null").distinct(), ["seed"], name="at", start=0)
    words, fresh = [f"w{i}" for i in range(_WORDS)], [f"f{i}" for i in range(_WORDS)]
    any_fresh = reduce(lambda a, b: a | b, [F.col(f) != 0 for f in fresh])
    links = edges.select(F.col("src").alias("node"), F.col("dst").alias("__next")).distinct().checkpoint(eager=True)
    bit, word = F.expr("shiftleft(1L, cast(at % 64 as int))"), F.expr(f"at div 64 % {_WORDS}")
    step = (links.join(numbered.withColumnRenamed("seed", "node"), "node")
            .groupBy(F.col("__next").alias("node"), F.expr(f"at div {64 * _WORDS}").alias("block"))
            .agg(*[F.bit_or(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f) for i, f in enumerate(fresh)]))
    now = write_snapshot(step.select("node", "block", *fresh, *[F.col(f).alias(w) for f, w in zip(fresh, words)]), f"{folder}/1")
    levels = []
    for hops in count(1):
        level = now.filter(any_fresh).select("node", "block", *fresh)
        if hops > 1 and level.isEmpty():
            break
        levels.append(level.withColumn("hops", F.lit(hops)))
        none = [F.lit(0).cast("long").alias(x) for x in fresh]
        sent = level.join(links, "node").groupBy(F.col("__next").alias("node"), "block").agg(*[F.bit_or(f).alias(f) for f in fresh])
        met = (now.select("node", "block", *none, *words)
               .unionByName(sent.select("node", "block", *fresh, *[F.lit(0).cast("long").alias(w) for w in words]))
               .groupBy("node", "block").agg(*[F.bit_or(c).alias(c) for c in fresh + words]))
        now = write_snapshot(met.select("node", "block", *[F.col(f).bitwiseAND(F.bitwise_not(w)).alias(f) for f, w in zip(fresh, words)],
                                        *[F.col(f).bitwiseOR(F.col(w)).alias(w) for f, w in zip(fresh, words)]), f"{folder}/{hops + 1}")
    ids = numbered.groupBy(F.expr("at div 64").alias("slot")).agg(F.sort_array(F.collect_list("seed")).alias("seeds"))
    found = (_union_all(levels).select("node", "hops", "block", F.posexplode(F.array(*fresh)).alias("word", "bits")).filter("bits <> 0")
             .select("node", "hops", (F.col("block") * _WORDS + F.col("word")).alias("slot"), "bits"))
    return (found.join(ids, "slot").select("node", "hops", "bits", F.posexplode("seeds").alias("at", "seed"))
            .filter("shiftright(bits, at) & 1 = 1").select("seed", "node", "hops"))


def shortest_paths(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """For every seed and node it reaches: (seed, node, hops, path) with the fewest edges.

    Among equally short paths the one whose id list is smallest element by element
    is kept: the smallest path to a node extends the smallest path to some
    predecessor at the previous level. The seed itself is not a target.
    """
    checkpoint_dir(edges.sparkSession)
    start = seeds.select("seed", F.array(F.col("seed")).alias("path"), F.col("seed").alias("node"))
    frontier = start.checkpoint(eager=True)
    levels = []
    visited = [start.select("seed", "node")]
    e = edges.select(F.col("src").alias("node"), F.col("dst").alias("__next"))
    for hops in count(1):
        cand = (frontier.join(e, "node")
                .select("seed", F.col("__next").alias("node"), F.concat("path", F.array("__next")).alias("path"))
                .join(_union_all(visited), ["seed", "node"], "left_anti"))
        nxt = (cand.groupBy("seed", "node").agg(F.min("path").alias("path"))
               .withColumn("hops", F.lit(hops)).checkpoint(eager=True))
        if nxt.isEmpty():
            break
        levels.append(nxt)
        visited.append(nxt.select("seed", "node"))
        frontier = nxt.select("seed", "path", "node")
    if not levels:
        return start.select("seed", "node", F.lit(0).alias("hops"), "path").filter(F.lit(False))
    return _union_all(levels).select("seed", "node", F.col("hops").cast("int"), "path")


#: Nodes that every task may hold to look up the edges from them.
FEW = 1 << 17


def _next_nodes(frontier: DataFrame, few: bool, edges: DataFrame) -> DataFrame:
    """(node, path) of what one edge leads to from ``frontier``; if that is ``few`` nodes, they go to the edges and no edge moves."""
    links = edges.select(F.col("src").alias("node"), F.col("dst").alias("__next"))
    return (links.join(F.broadcast(frontier) if few else frontier, "node")
            .select(F.col("__next").alias("node"), F.concat("path", F.array("__next")).alias("path"))
            .groupBy("node").agg(F.min("path").alias("path")))


def pair_shortest_path(edges: DataFrame, source, target) -> DataFrame:
    """One fewest-hop path from ``source`` to ``target``: (hops, path); no row when unconnected.

    Breadth-first from both ends until they meet, each time from the end that reached fewer nodes last.
    ``edges`` are read once a level and may repeat.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    # each end: its edges, the nodes reached last with their paths from there, how many, all nodes reached
    ends = []
    for node, links in ((source, edges), (target, edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))):
        start = spark.createDataFrame([(node, [node])], "node string, path array<string>").checkpoint(eager=True)
        ends.append((links, start, 1, [start.select("node")]))
    if source == target:
        return ends[0][1].select(F.lit(0).alias("hops"), "path")
    for hops in count(1):
        at = int(ends[1][2] < ends[0][2])
        links, frontier, number, visited = ends[at]
        frontier = (_next_nodes(frontier, number <= FEW, links).join(_union_all(visited), "node", "left_anti")
                    .checkpoint(eager=True))
        number = frontier.count()
        ends[at] = (links, frontier, number, visited + [frontier.select("node")])
        first, last = (end[1] for end in ends)
        met = (first.join(last.select("node", F.col("path").alias("__back")), "node")
               .select(F.lit(hops).alias("hops"), F.concat("path", F.expr("slice(reverse(__back), 2, size(__back))")).alias("path"))
               .orderBy("path").limit(1).checkpoint(eager=True))
        if not number or not met.isEmpty():
            return met


def _spread_least(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Give every node the least value that reaches it along the edges: (node, value).

    ``values`` has (node, value) of some nodes. Only nodes whose value fell in a round pass it on in the next.
    """
    known = fell = values.select("node", "value").checkpoint(eager=True)
    while not fell.isEmpty():
        sent = fell.join(edges, fell["node"] == edges["src"]).groupBy(F.col("dst").alias("node")).agg(F.min("value").alias("sent"))
        now = known.join(sent, "node", "full").select(
            "node", F.least("value", "sent").alias("value"), F.coalesce(F.col("sent") < F.col("value"), F.col("value").isNull()).alias("fell"))
        now = now.checkpoint(eager=True)
        known, fell = now.select("node", "value"), now.filter("fell").select("node", "value")
    return known


def circles(edges: DataFrame) -> DataFrame:
    """Strongly connected components with more than one node: (node, circle), circle being the smallest node.

    Every node first learns the smallest node that leads to it. A node that nothing smaller leads to is the
    smallest of its component, which consists of the nodes with its number that lead back to it. These are
    settled, links to and from them are dropped, and the rest goes on. Each pass costs about as many rounds as the
    links of a shortest path, and no table is larger than the nodes and links themselves.
    """
    checkpoint_dir(edges.sparkSession)
    open_ = edges.select("src", "dst").filter("src <> dst").distinct().checkpoint(eager=True)
    found = []
    while not open_.isEmpty():
        nodes = open_.select(F.col("src").alias("node")).union(open_.select("dst")).distinct()
        reached = _spread_least(nodes.withColumn("value", F.col("node")), open_)
        start, end = (reached.select(F.col("node").alias(c), F.col("value").alias(f"{c}_value")) for c in ("src", "dst"))
        # only links inside one number can close a circle there; they are followed backwards from its smallest node
        inside = open_.join(start, "src").join(end, "dst").filter("src_value = dst_value").select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        settled = _spread_least(reached.filter("node = value"), inside.checkpoint(eager=True))
        found.append(settled)
        gone = settled.select(F.col("node").alias("src"))
        open_ = (open_.join(gone, "src", "left_anti").join(gone.withColumnRenamed("src", "dst"), "dst", "left_anti")
                 .select("src", "dst").checkpoint(eager=True))
    if not found:
        return open_.select(F.col("src").alias("node"), F.col("dst").alias("circle"))
    members = _union_all(found).withColumnRenamed("value", "circle")
    return members.join(members.filter("node <> circle").select("circle").distinct(), "circle", "left_semi").select("node", "circle")


def longest_chain(edges: DataFrame) -> DataFrame:
    """Longest chain of nodes each linked to the next, over links that close no cycle.

    A link to a smaller id always counts; one to a larger id counts unless both ends lie
    in one circle. What counts forms an acyclic graph. Round r keeps the nodes that start
    a chain of exactly r links, each with its smallest such chain (element by
    element): it is the node followed by the smallest chain of r - 1 links among
    its successors kept in round r - 1. The level sets only shrink, so a round
    costs the surviving nodes' links, and the rounds stop after the longest
    chain. Returns one row: start_id, links, chain (ties to the smaller chain); none without links.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("src", "dst").distinct().checkpoint(eager=True)
    ahead = edges.filter(F.col("dst") > F.col("src"))
    member = circles(edges).checkpoint(eager=True)
    circular = (ahead.join(member.withColumnRenamed("node", "src"), "src")
                .join(member.withColumnRenamed("node", "dst"), ["dst", "circle"]).select("src", "dst"))
    back = edges.filter(F.col("dst") < F.col("src")).unionByName(
        ahead.join(circular, ["src", "dst"], "left_anti")).checkpoint(eager=True)
    nodes = back.select(F.col("src").alias("node")).union(back.select(F.col("dst").alias("node"))).distinct()
    level = nodes.select("node", F.array("node").alias("chain")).checkpoint(eager=True)
    links = 0
    while True:
        nxt = (back.join(level.select(F.col("node").alias("dst"), "chain"), "dst")
               .groupBy(F.col("src").alias("node"))
               .agg(F.min(F.concat(F.array("src"), "chain")).alias("chain"))
               .checkpoint(eager=True))
        if nxt.isEmpty():
            break
        level, links = nxt, links + 1
    top = level.filter(F.lit(links > 0)).orderBy(F.col("node").asc()).limit(1)
    return top.select(F.col("node").alias("start_id"), F.lit(links).cast("int").alias("links"), "chain")


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their rank (Spark plans this as a per-group limit)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
