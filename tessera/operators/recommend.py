"""Friendship-circle statistics and recommenders, for every seed user at once.

Path counts come from ``tessera.operators.paths``; a path's weight in a vote is
the number of friendship paths that end at a user, so repeated routes count
as many times as they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.skew import CELL, grid_join, spread_join
from tessera.operators.graph import top_per_group
from tessera.session import checkpoint_dir
from tessera.operators.paths import (end_values_by_length, extend_counts, path_counts_long, reused_after_three,
                                     reused_after_two, two_hop_counts, two_hop_paths)


def friend_edges(friendships: DataFrame) -> DataFrame:
    return friendships.select(F.col("id1").alias("src"), F.col("id2").alias("dst"))


def seeds_of(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("seed")).distinct()


def friend_topic_histogram(edges: DataFrame, users: DataFrame) -> DataFrame:
    """(seed_id, topic_id, friends): direct friends' favourite topics, one per edge."""
    fav = users.select(F.col("user_id").alias("dst"), F.col("fav_topic").alias("topic_id"))
    return (edges.join(fav, "dst").filter(F.col("topic_id").isNotNull())
            .groupBy(F.col("src").alias("seed_id"), "topic_id").agg(F.count(F.lit(1)).alias("friends")))


def top_topic(histogram: DataFrame, seed: str, count: str) -> DataFrame:
    """The topic with the highest count per seed, ties to the smallest topic_id."""
    return top_per_group(histogram, [seed], [F.col(count).desc(), F.col("topic_id").asc()], 1).drop("rank")


def episodes_for_top_topic(edges: DataFrame, users: DataFrame, topic_edges: DataFrame, k: int = 5) -> DataFrame:
    """(seed_id, topic_id, episode_id): the k smallest episode ids on each seed's friends' top topic."""
    top = top_topic(friend_topic_histogram(edges, users), "seed_id", "friends").select("seed_id", "topic_id")
    per_topic = top_per_group(topic_edges.select("topic_id", "episode_id").distinct(), ["topic_id"],
                              [F.col("episode_id").asc()], k)
    return top.join(per_topic, "topic_id").select("seed_id", "topic_id", "episode_id")


def episode_score(episodes: DataFrame) -> DataFrame:
    """(episode_id, score = viewers + ranking div 10), null when either is null."""
    return episodes.select("episode_id", (F.col("viewers") + F.expr("ranking div 10")).alias("score"))


def favorite_episode_scores(edges: DataFrame, users: DataFrame, episodes: DataFrame) -> DataFrame:
    """One row per 1- or 2-hop path whose end user's favourite episode is loaded:
    seed_id, hops, episode_id, score (repeats kept)."""
    counts = path_counts_long(edges, seeds_of(users), 1, 2)
    fav = users.select(F.col("user_id").alias("node"), F.col("fav_episode").alias("episode_id"))
    scored = counts.join(fav, "node").join(episode_score(episodes), "episode_id")
    return scored.select(F.col("seed").alias("seed_id"), "hops", "episode_id", "score",
                         F.explode(F.array_repeat(F.lit(0), F.col("paths").cast("int"))).alias("__copy")) \
        .drop("__copy")


def circle_topic_weights(edges: DataFrame, users: DataFrame, min_hops: int = 1, max_hops: int = 3,
                         by_depth: bool = False) -> DataFrame:
    """(seed, [hops,] topic_id, paths, weight) over the paths of min..max hops from every user.

    weight = 1 - paths / all paths of the seed (or of the seed and depth); paths to
    users with no favourite topic count in the total only.
    """
    fav = users.select(F.col("user_id").alias("node"), F.col("fav_topic").alias("value"))
    counts = end_values_by_length(edges, seeds_of(users), fav, max_hops)[min_hops - 1:]
    by = ["seed", "hops"] if by_depth else ["seed"]

    def weighed(per: DataFrame) -> DataFrame:
        # a window has at most one row per topic
        return (per.withColumn("__total", F.sum("paths").over(Window.partitionBy("seed"))).filter(F.col("value").isNotNull())
                .select(*by, F.col("value").alias("topic_id"), "paths", (F.lit(1.0) - F.col("paths") / F.col("__total")).alias("weight")))

    if by_depth:
        return _union([weighed(part) for part in counts])
    return weighed(_union(counts).groupBy("seed", "value").agg(F.sum("paths").alias("paths")))


def recommend_episodes(edges: DataFrame, users: DataFrame, episodes: DataFrame, topic_edges: DataFrame,
                       k: int = 5, min_hops: int = 1, max_hops: int = 3) -> DataFrame:
    """(seed_id, rank, episode_id, title): the circle's commonest favourite topic, then the
    top-k liked episodes carrying it by score (nulls first), then id.

    Candidates are the favourite episodes of users min..max hops away. Each seed's topic
    travels along with it for up to max_hops - 1 hops and meets the on-topic favourite episodes of the
    reached users' friends, so only matching candidates are ever produced.
    """
    weights = circle_topic_weights(edges, users, min_hops, max_hops)
    chosen = top_per_group(weights, ["seed"], [F.col("weight").asc(), F.col("topic_id").asc()], 1) \
        .select("seed", "topic_id")
    fav = users.select(F.col("user_id").alias("__to"), F.col("fav_episode").alias("episode_id"))
    on_topic = topic_edges.select("episode_id", "topic_id").distinct()
    # (node, topic, episode): episodes liked by a friend of the node, with each topic they carry
    friend_likes = (edges.select(F.col("src").alias("node"), F.col("dst").alias("__to")).join(fav, "__to")
                    .select("node", "episode_id").distinct().join(on_topic, "episode_id"))
    if min_hops > 1:
        raise ValueError("recommend_episodes counts the circle from one hop")
    near = [chosen.checkpoint(eager=True).select("seed", F.col("seed").alias("node"), "topic_id")]
    for _ in range(max_hops - 1):
        near.append(near[-1].join(edges.select(F.col("src").alias("node"), F.col("dst").alias("__to")), "node")
                    .select("seed", F.col("__to").alias("node"), "topic_id"))
    cand = _union(near).join(friend_likes, ["node", "topic_id"]).select("seed", "episode_id").distinct()
    scored = cand.join(episode_score(episodes), "episode_id").join(episodes.select("episode_id", "title"),
                                                                   "episode_id")
    ranked = top_per_group(scored, ["seed"], [F.col("score").desc_nulls_first(), F.col("episode_id").asc()], k)
    return ranked.select(F.col("seed").alias("seed_id"), F.col("rank").cast("int"), "episode_id", "title")


def _qualifies():
    same_nat = F.col("s_nat") == F.col("f_nat")
    age = (F.col("f_age") == F.col("s_age")) | (F.col("f_age") == F.col("s_age") + 3)
    favs = ((F.col("f_topic") == F.col("s_topic")) & (F.col("f_episode") == F.col("s_episode")) &
            (F.col("f_char") == F.col("s_char")))
    return F.coalesce((same_nat & age) | favs, F.lit(False))


def _profiles(users: DataFrame, prefix: str, key: str) -> DataFrame:
    return users.select(F.col("user_id").alias(key), F.col("nationality").alias(f"{prefix}_nat"),
                        F.col("age").alias(f"{prefix}_age"), F.col("fav_topic").alias(f"{prefix}_topic"),
                        F.col("fav_episode").alias(f"{prefix}_episode"),
                        F.col("fav_character").alias(f"{prefix}_char"))


def suggest_friends(edges: DataFrame, users: DataFrame, k: int = 4, min_hops: int = 2, max_hops: int = 4) -> DataFrame:
    """(seed_id, rank, friend_id, hops): the first k qualifying paths per seed by (hops, friend).

    A path's end user qualifies on the same nationality with an equal age or one
    exactly three years older, or on the same favourite topic, episode and
    character. Repeats, direct friends and the seed itself are not removed. A seed
    that already has k rows at a shorter length needs no longer paths, so longer
    lengths are counted only for the seeds still short of k.
    """
    checkpoint_dir(users.sparkSession)
    if not 2 <= min_hops <= max_hops <= 4:
        raise ValueError("hops must satisfy 2 <= min_hops <= max_hops <= 4")
    seeds = seeds_of(users)
    sp = _profiles(users, "s", "seed")
    fp = _profiles(users, "f", "node")
    # the end user's profile rides on the edge, the seed's on the count row, so the
    # match test runs inside the last-hop join and only matching paths are aggregated
    e_prof = (edges.select(F.col("src").alias("node"), F.col("dst").alias("__next"))
              .join(fp.withColumnRenamed("node", "__next"), "__next"))

    def qualifying_next_hop(base: DataFrame, reused: DataFrame) -> DataFrame:
        walks = (spread_join(base.join(sp, "seed"), e_prof, "node").filter(_qualifies())
                 .groupBy("seed", F.col("__next").alias("node")).agg(F.sum("paths").alias("paths")))
        minus = (reused.join(sp, "seed").join(fp, "node").filter(_qualifies())
                 .groupBy("seed", "node").agg(F.count(F.lit(1)).alias("__reused")))
        return (walks.join(minus, ["seed", "node"], "left")
                .select("seed", "node", (F.col("paths") - F.coalesce(F.col("__reused"), F.lit(0))).alias("paths"))
                .filter(F.col("paths") > 0))

    found = []
    open_seeds = seeds
    p2 = two_hop_paths(edges, seeds).checkpoint(eager=True)
    prev = two_hop_counts(p2).checkpoint(eager=True)

    def record(q: DataFrame, h: int):
        nonlocal open_seeds
        found.append(q.select("seed", "node", F.lit(h).alias("hops"), "paths").checkpoint(eager=True))
        have = _union(found).groupBy("seed").agg(F.sum("paths").alias("__n"))
        open_seeds = open_seeds.join(have.filter(F.col("__n") >= k), "seed", "left_anti").checkpoint(eager=True)

    if min_hops <= 2:
        record(prev.join(sp, "seed").join(fp, "node").filter(_qualifies()).select("seed", "node", "paths"), 2)
    for h in range(3, max_hops + 1):
        mine = p2.join(open_seeds, "seed", "left_semi")
        reused = reused_after_two(mine) if h == 3 else reused_after_three(mine, edges)
        base = prev.join(open_seeds, "seed", "left_semi")
        if h >= min_hops:
            record(qualifying_next_hop(base, reused), h)
        if h < max_hops:
            # full counts for the next hop, only for seeds still short of k
            base = base.join(open_seeds, "seed", "left_semi")
            reused = reused.join(open_seeds, "seed", "left_semi")
            prev = extend_counts(base, edges, reused).checkpoint(eager=True)
    rows = _union(found)
    w_order = [F.col("hops").asc(), F.col("node").asc()]
    w = Window.partitionBy("seed").orderBy(*w_order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__upto", F.sum("paths").over(w)).withColumn("__before", F.col("__upto") - F.col("paths"))
    rows = rows.filter(F.col("__before") < k)
    take = F.least(F.col("paths"), F.lit(k) - F.col("__before"))
    out = rows.select("seed", "node", "hops", "__before",
                      F.posexplode(F.array_repeat(F.lit(0), take.cast("int"))).alias("__i", "__z"))
    return out.select(F.col("seed").alias("seed_id"), (F.col("__before") + F.col("__i") + 1).cast("int").alias("rank"),
                      F.col("node").alias("friend_id"), F.col("hops").cast("int"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inverse_weights(topic_edges: DataFrame, episode_nodes: DataFrame) -> DataFrame:
    """(topic_id, topic, edges, weight = 1 - edges / number of episode nodes)."""
    n = episode_nodes.agg(F.count(F.lit(1)).alias("__n"))
    per = topic_edges.groupBy("topic_id").agg(F.count(F.lit(1)).alias("edges"), F.first("topic").alias("topic"))
    return per.crossJoin(F.broadcast(n)).select("topic_id", "topic", "edges",
                                                (F.lit(1.0) - F.col("edges") / F.col("__n")).alias("weight"))


def similar_items(topic_edges: DataFrame, episodes: DataFrame, k: int = 10) -> DataFrame:
    """(seed_id, rank, title, shared, topics): titles sharing the most topic matches with each episode.

    A match is two different topic edges to the same topic. Edges are first
    counted per (topic, other title), so the pairing is topic edges x distinct
    titles on the topic rather than edges x edges; the seed's own edge is
    subtracted when the titles agree.
    """
    checkpoint_dir(episodes.sparkSession)
    e = topic_edges.select("episode_id", "topic_id", "score", "topic")
    titled = e.join(episodes.select("episode_id", "title"), "episode_id")
    per_title = titled.groupBy("topic_id", "title").agg(F.count(F.lit(1)).alias("__cnt"))
    seeds = titled.select(F.col("episode_id").alias("seed_id"), "topic_id", "topic",
                          F.col("title").alias("__own"))

    def matches(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("__m", F.col("__cnt") - F.when(F.col("title") == F.col("__own"), 1).otherwise(0)).filter(F.col("__m") > 0)

    pairs = matches(grid_join(seeds.select("seed_id", "topic_id", "__own"), per_title, "topic_id", "seed_id", "title"))
    shared = pairs.groupBy(*CELL, "seed_id", "title").agg(F.sum("__m").alias("shared")).drop(*CELL)
    ranked = top_per_group(shared, ["seed_id"], [F.col("shared").desc(), F.col("title").asc()], k).checkpoint(eager=True)
    # topic lists are built only for the k titles kept per seed
    kept = matches(seeds.join(ranked.select("seed_id", "title"), "seed_id").join(per_title, ["topic_id", "title"]))
    lists = kept.groupBy("seed_id", "title").agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat(F.col("topic"), F.col("__m").cast("int")))))
        .alias("topics"))
    return (ranked.join(lists, ["seed_id", "title"])
            .select("seed_id", F.col("rank").cast("int"), "title", "shared", "topics"))


def weighted_similar_items(topic_edges: DataFrame, weights: DataFrame) -> DataFrame:
    """(seed_id, episode_id, score, topics): every other episode by the summed weight of matches."""
    e = topic_edges.select("episode_id", "topic_id", "score")
    # weights ride on the edges, so the pairs need no further join
    left = (e.join(weights.select("topic_id", "topic", "weight"), "topic_id")
            .select(F.col("episode_id").alias("seed_id"), "topic_id", F.col("score").alias("__s1"), "topic", "weight"))
    right = e.select("episode_id", "topic_id", F.col("score").alias("__s2"))
    # all matches of a cell are sorted to build the lists, so cells are smaller than for counts
    pairs = grid_join(left, right, "topic_id", "seed_id", "episode_id", 1 << 18).filter(
        (F.col("seed_id") != F.col("episode_id")) | (F.col("__s1") != F.col("__s2")))
    return pairs.groupBy(*CELL, "seed_id", "episode_id").agg(
        F.sum("weight").alias("score"),
        F.sort_array(F.collect_list(F.struct("topic", "weight"))).alias("topics")).drop(*CELL)
