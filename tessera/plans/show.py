"""Show-graph jobs over a folder holding the raw feeds: episodes, appearances,
episode_topics, episode_refs, users and friendships.

``ShowGraph`` loads each part of the graph on first use, so a job only plans
the loaders it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ordering import top_k
from tessera.operators import graph as G
from tessera.operators import graph_build as B
from tessera.operators import recommend as M
from tessera.operators.influence import influence
from tessera.operators.paths import path_counts_long, two_hop_paths
from tessera.session import checkpoint_dir, new_run_dir
from tessera.sources.tables import read_table, write_snapshot

# Parameters of the show queries.
LOOKUP_IDS = [6, 7]
LOOKUP_TITLE = None
ANCHOR_ACTOR = "Rena Calloway"
NAMED_TOPIC = "rooftop talks"


class ShowGraph:
    def __init__(self, spark: SparkSession, data_dir: str):
        checkpoint_dir(spark)
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @staticmethod
    def _keep(df: DataFrame) -> DataFrame:
        """Materialise a loaded table once: later queries read it instead of re-running its loader."""
        return df.checkpoint(eager=True)

    @cached_property
    def _episodes(self):
        nodes, report = B.load_episodes(self.raw("episodes"))
        return self._keep(nodes), report

    def episodes_with(self, *properties: str) -> DataFrame:
        """Episodes with a few properties, straight from the feed, for jobs that need no more."""
        return B.episode_nodes(self.raw("episodes"), *properties)

    @property
    def episode_ids(self) -> DataFrame:
        """Ids of the feed's episodes, to test whether one exists; repeated where the feed repeats them."""
        return self.raw("episodes").select("episode_id")

    @property
    def episodes(self) -> DataFrame:
        return self._episodes[0]

    @property
    def episode_report(self) -> DataFrame:
        return self._episodes[1]

    @cached_property
    def seasons(self) -> DataFrame:
        return B.season_links(self.episodes_with("season"))

    @cached_property
    def next_links(self) -> DataFrame:
        return self._keep(G.link_sequence(self.episodes, "episode_id", "next_episode_id"))

    @cached_property
    def appearances(self) -> DataFrame:
        return self._keep(B.load_appearances(self.raw("appearances"), self.episode_ids))

    @cached_property
    def _topics(self):
        nodes, edges, rejected = B.load_topics(self.raw("episode_topics"), self.episode_ids)
        return self._keep(nodes), self._keep(edges), rejected

    @property
    def topics(self) -> DataFrame:
        return self._topics[0]

    @property
    def topic_edges(self) -> DataFrame:
        return self._topics[1]

    @cached_property
    def _users(self):
        users, rejected = B.load_users(self.raw("users"))
        return self._keep(users), rejected

    @property
    def users(self) -> DataFrame:
        return self._users[0]

    @cached_property
    def favorites(self) -> DataFrame:
        likes = B.link_foreign_key(self.users, "fav_episode", self.episode_ids, "episode_id", "likes_episode")
        interest = B.link_foreign_key(self.users, "fav_topic", self.topics, "topic_id", "has_interest")
        return self._keep(likes.unionByName(interest))

    @cached_property
    def stub_episodes(self) -> DataFrame:
        return (self.favorites.filter((F.col("relation") == "likes_episode") & F.col("target_is_stub"))
                .select(F.col("target_id").alias("episode_id")).distinct())

    @cached_property
    def stub_topics(self) -> DataFrame:
        return (self.favorites.filter((F.col("relation") == "has_interest") & F.col("target_is_stub"))
                .select(F.col("target_id").alias("topic_id")).distinct())

    @cached_property
    def friendships(self) -> DataFrame:
        return self._keep(B.load_friendships(self.raw("friendships"), self.users))

    @property
    def friend_edges(self) -> DataFrame:
        return M.friend_edges(self.friendships)

    @cached_property
    def references(self) -> DataFrame:
        return self._keep(B.load_references(self.raw("episode_refs"), self.episode_ids))

    @cached_property
    def reference_links(self) -> DataFrame:
        return self._keep(B.compose_references(self.references))

    @cached_property
    def people(self) -> DataFrame:
        return self._keep(B.load_people(self.raw("episodes"), self.episode_ids))

    @property
    def wrote(self) -> DataFrame:
        return self.people.filter(F.col("relation") == "wrote").select(F.col("person").alias("writer"), "episode_id")


# ---------------------------------------------------------------- loading

def load_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode nodes, written with the report of unreadable viewers or rating text."""
    g = ShowGraph(spark, data_dir)
    out = new_run_dir(spark, "load_episodes")
    write_snapshot(g.episode_report, f"{out}/unreadable")
    return write_snapshot(g.episodes, f"{out}/episodes")


def season_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShowGraph(spark, data_dir).seasons


def next_episode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShowGraph(spark, data_dir).next_links


def load_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShowGraph(spark, data_dir).appearances


def cast_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cast list, with spelling variants of actors joined."""
    g = ShowGraph(spark, data_dir)
    return B.cast_register(g.raw("appearances"), g.episode_ids)


def load_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic edges; the topic nodes and rejected feed rows are written beside them."""
    g = ShowGraph(spark, data_dir)
    out = new_run_dir(spark, "load_topics")
    write_snapshot(g.topics, f"{out}/topics")
    write_snapshot(g._topics[2], f"{out}/rejected")
    return write_snapshot(g.topic_edges, f"{out}/topic_edges")


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users; ids that arrived with conflicting rows are written to a rejection report."""
    g = ShowGraph(spark, data_dir)
    out = new_run_dir(spark, "load_users")
    write_snapshot(g._users[1], f"{out}/rejected")
    return write_snapshot(g.users, f"{out}/users")


def link_user_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite edges; the id-only stub episode and topic nodes are written beside them."""
    g = ShowGraph(spark, data_dir)
    out = new_run_dir(spark, "link_user_favorites")
    write_snapshot(g.stub_episodes, f"{out}/stub_episodes")
    write_snapshot(g.stub_topics, f"{out}/stub_topics")
    return g.favorites


def load_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShowGraph(spark, data_dir).friendships


def load_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShowGraph(spark, data_dir).references


def reference_episode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShowGraph(spark, data_dir).reference_links


def load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShowGraph(spark, data_dir).people


def all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node with its kind and key (as text), stubs included."""
    g = ShowGraph(spark, data_dir)
    return _node_table(g)


def _node_table(g: ShowGraph) -> DataFrame:
    def kind(df: DataFrame, name: str, key: str) -> DataFrame:
        return df.select(F.lit(name).alias("kind"), F.col(key).cast("string").alias("key"))
    parts = [
        kind(g.episodes, "episode", "episode_id"),
        kind(g.stub_episodes, "episode", "episode_id"),
        kind(g.seasons.select("season").distinct(), "season", "season"),
        kind(g.appearances.select("character").distinct(), "character", "character"),
        kind(g.topics, "topic", "topic_id"),
        kind(g.stub_topics, "topic", "topic_id"),
        kind(g.users, "user", "user_id"),
        kind(g.raw("episode_refs").filter(F.col("reference_text").isNotNull()).select("reference_text").distinct(),
             "reference", "reference_text"),
        kind(g.people.select("person").distinct(), "person", "person"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def load_show_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every node and edge table into a fresh run folder; returns per-table row counts."""
    g = ShowGraph(spark, data_dir)
    out = new_run_dir(spark, "load_show_graph")
    tables = {
        "episodes": g.episodes, "seasons": g.seasons, "next_episode": g.next_links,
        "appearances": g.appearances, "topics": g.topics, "topic_edges": g.topic_edges,
        "users": g.users, "favorites": g.favorites, "stub_episodes": g.stub_episodes,
        "stub_topics": g.stub_topics, "friendships": g.friendships,
        "season_nodes": g.seasons.select("season").distinct(),
        "characters": g.appearances.select("character", "actor").distinct(),
        "references": g.references, "reference_links": g.reference_links, "people": g.people,
    }
    counts = []
    for name, df in tables.items():
        stored = write_snapshot(df, f"{out}/{name}")
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def detach_delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove users with no age plus their friendship and favourite edges; returns the kept friendships."""
    g = ShowGraph(spark, data_dir)
    doomed = g.users.filter(F.col("age").isNull()).select("user_id")
    out = new_run_dir(spark, "detach_delete_users")
    write_snapshot(g.users.join(doomed, "user_id", "left_anti"), f"{out}/users")
    write_snapshot(g.favorites.join(doomed, "user_id", "left_anti"), f"{out}/favorites")
    kept = (g.friendships
            .join(doomed.withColumnRenamed("user_id", "id1"), "id1", "left_anti")
            .join(doomed.withColumnRenamed("user_id", "id2"), "id2", "left_anti"))
    return write_snapshot(kept.select("id1", "id2"), f"{out}/friendships")


# ---------------------------------------------------------------- episode queries

def episode_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShowGraph(spark, data_dir).episode_ids.agg(F.count_distinct("episode_id").alias("episodes"))


def episode_lookup(spark: SparkSession, data_dir: str, ids=tuple(LOOKUP_IDS), title=LOOKUP_TITLE) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    cond = F.col("episode_id").isin(list(ids))
    if title is not None:
        cond = cond | (F.col("title") == F.lit(title))
    return g.episodes_with("title", "season", "number_in_season", "viewers").filter(cond)


def next_id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    e = ShowGraph(spark, data_dir).episodes_with("title")
    nxt = e.select((F.col("episode_id") - 1).alias("episode_id"), F.col("episode_id").alias("next_id"),
                   F.col("title").alias("next_title"))
    return e.join(nxt, "episode_id").select("episode_id", "next_id", "title", "next_title")


def _gaps(g: ShowGraph) -> DataFrame:
    a = g.episodes.select("episode_id", "title", F.col("aired_ts").alias("t1"), F.col("season").alias("season"))
    b = g.episodes.select(F.col("episode_id").alias("next_episode_id"), F.col("title").alias("next_title"),
                          F.col("aired_ts").alias("t2"), F.col("season").alias("next_season"))
    return g.next_links.join(a, "episode_id").join(b, "next_episode_id")


def episode_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps = _gaps(ShowGraph(spark, data_dir))
    return gaps.select("episode_id", "next_episode_id", "title", "next_title",
                       G.days_between("t1", "t2").alias("days_wait"))


def same_day_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episode_gaps(spark, data_dir).filter(F.col("days_wait") == 0) \
        .select("episode_id", "next_episode_id", "title", "next_title")


def longest_single_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps = _gaps(ShowGraph(spark, data_dir)).filter(F.col("t1").isNotNull() & F.col("t2").isNotNull())
    top = gaps.orderBy((F.col("t2") - F.col("t1")).desc(), F.col("episode_id").asc()).limit(1)
    return top.select("episode_id", "next_episode_id", G.days_between("t1", "t2").alias("days"))


def longest_five_episode_span(spark: SparkSession, data_dir: str, links: int = 5) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    pairs = G.chain_steps(g.next_links, "episode_id", "next_episode_id", links)
    ts = g.episodes.select("episode_id", "aired_ts")
    p = (pairs.join(ts.withColumnRenamed("episode_id", "first").withColumnRenamed("aired_ts", "t1"), "first")
         .join(ts.withColumnRenamed("episode_id", "last").withColumnRenamed("aired_ts", "t2"), "last")
         .filter(F.col("t1").isNotNull() & F.col("t2").isNotNull()))
    top = p.orderBy((F.col("t2") - F.col("t1")).desc(), F.col("first").asc()).limit(1)
    return top.select(F.col("first").alias("first_id"), F.col("last").alias("last_id"),
                      G.days_between("t1", "t2").alias("days"))


def longest_wait_between_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps = _gaps(ShowGraph(spark, data_dir)).withColumn("days_wait", G.days_between("t1", "t2"))
    c = gaps.filter(F.col("season").isNotNull() & F.col("next_season").isNotNull() &
                    (F.col("next_season") > F.col("season")) & F.col("days_wait").isNotNull())
    top = c.orderBy(F.col("days_wait").desc(), F.col("episode_id").asc()).limit(1)
    return top.select("episode_id", "next_episode_id", "season", "next_season", "days_wait")


def episodes_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return g.seasons.groupBy("season").agg(F.count(F.lit(1)).alias("episodes"))


def most_viewed_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return (g.episodes.filter(F.col("viewers").isNotNull())
            .orderBy(F.col("viewers").desc(), F.col("episode_id").asc()).limit(1)
            .select("episode_id", "title", "viewers"))


def _happened_in(g: ShowGraph) -> DataFrame:
    return g.references.filter(F.col("relation") == "happened_in").select("episode_id", "reference_text")


def most_referenced_episodes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    refs = _happened_in(g).groupBy("episode_id").agg(F.count(F.lit(1)).alias("__refs"))
    e = g.episodes.join(refs, "episode_id", "left").withColumn(
        "references", F.coalesce(F.col("__refs"), F.lit(0)).cast("bigint"))
    ranked = top_k(e, [F.col("references").desc(), F.col("episode_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "episode_id", "season", "number_in_season", "title",
                         "references")


def never_referenced_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return g.episodes.join(_happened_in(g), "episode_id", "left_anti").select("episode_id", "title")


def reference_chain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    refs = g.references.filter(F.col("relation") == "references").select("episode_id", "reference_text")
    happened = _happened_in(g).select(F.col("episode_id").alias("other_episode_id"), "reference_text")
    return refs.join(happened, "reference_text").select("episode_id", "reference_text", "other_episode_id")


def _episode_seeds(g: ShowGraph) -> DataFrame:
    return g.episodes.select(F.col("episode_id").alias("seed"))


def _link_edges(g: ShowGraph) -> DataFrame:
    return g.reference_links.select(F.col("episode_id").alias("src"), F.col("referenced_episode_id").alias("dst"))


def reachable_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    r = G.reachable(_link_edges(g), _episode_seeds(g))
    return r.select(F.col("seed").alias("episode_id"), F.col("node").alias("prerequisite_id"))


def reachable_episodes_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prerequisites of every episode with the fewest links to each, so that a viewer can cut the list anywhere."""
    g = ShowGraph(spark, data_dir)
    return G.reachable(_link_edges(g), _episode_seeds(g)).select(
        F.col("seed").alias("episode_id"), F.col("node").alias("prerequisite_id"), "hops")


def watch_next_episodes(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """Every episode with itself (0 hops) and up to ``most`` that follow it in the chain."""
    g = ShowGraph(spark, data_dir)
    step = g.episodes.select(F.col("episode_id").alias("start_id"), F.lit(0).alias("hops"), "episode_id")
    out = step
    for _ in range(most):
        step = step.join(g.next_links, "episode_id").select(
            "start_id", (F.col("hops") + 1).alias("hops"), F.col("next_episode_id").alias("episode_id"))
        out = out.unionByName(step)
    return out.join(g.episodes.select("episode_id", "title"), "episode_id").select("start_id", "hops", "episode_id", "title")


def shortest_reference_path(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    sp = G.shortest_paths(_link_edges(g), _episode_seeds(g))
    return sp.select(F.col("seed").alias("from_id"), F.col("node").alias("to_id"), "hops", "path")


def longest_prerequisite_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest chain of episodes each referring to the next, without links that lie on a cycle."""
    g = ShowGraph(spark, data_dir)
    return G.longest_chain(_link_edges(g))


def _labelled_edges(g: ShowGraph) -> DataFrame:
    def lab(kind: str, col):
        return F.concat(F.lit(kind + ":"), col.cast("string"))
    parts = [
        g.seasons.select(lab("episode", F.col("episode_id")).alias("a"), lab("season", F.col("season")).alias("b")),
        g.next_links.select(lab("episode", F.col("episode_id")).alias("a"),
                            lab("episode", F.col("next_episode_id")).alias("b")),
        g.appearances.select(lab("character", F.col("character")).alias("a"),
                             lab("episode", F.col("episode_id")).alias("b")),
        g.topic_edges.select(lab("episode", F.col("episode_id")).alias("a"),
                             lab("topic", F.col("topic_id")).alias("b")),
        g.favorites.select(lab("user", F.col("user_id")).alias("a"),
                           F.when(F.col("relation") == "likes_episode", lab("episode", F.col("target_id")))
                           .otherwise(lab("topic", F.col("target_id"))).alias("b")),
        g.friendships.select(lab("user", F.col("id1")).alias("a"), lab("user", F.col("id2")).alias("b")),
        g.references.select(lab("episode", F.col("episode_id")).alias("a"),
                            lab("reference", F.col("reference_text")).alias("b")),
        g.reference_links.select(lab("episode", F.col("episode_id")).alias("a"),
                                 lab("episode", F.col("referenced_episode_id")).alias("b")),
        g.people.select(lab("person", F.col("person")).alias("a"), lab("episode", F.col("episode_id")).alias("b")),
    ]
    both = []
    for p in parts:
        both.append(p.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        both.append(p.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    out = both[0]
    for p in both[1:]:
        out = out.unionByName(p)
    return out


def shortest_path_any_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest hops from the largest to the smallest episode id over every relation, ignoring direction."""
    g = ShowGraph(spark, data_dir)
    ends = g.episodes.agg(F.max("episode_id").alias("hi"), F.min("episode_id").alias("lo")).first()
    if ends is None or ends["hi"] is None:
        return spark.createDataFrame([], "hops int, path array<string>")
    return G.pair_shortest_path(_labelled_edges(g), f"episode:{ends['hi']}", f"episode:{ends['lo']}")


# ---------------------------------------------------------------- characters, people, topics

def never_costarred_actors(spark: SparkSession, data_dir: str, actor: str = ANCHOR_ACTOR) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    app = g.appearances
    anchors = app.filter(F.col("actor") == F.lit(actor)).select("episode_id").distinct()
    costars = app.join(anchors, "episode_id", "left_semi").select("character").distinct()
    chars = app.select("character", "actor").distinct()
    return chars.join(costars, "character", "left_anti")


def writer_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return (g.wrote.join(g.topic_edges.select("episode_id", "topic"), "episode_id")
            .groupBy("writer", "topic").agg(F.count(F.lit(1)).alias("paths")))


def cowriter_topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    w1 = g.wrote.select(F.col("writer").alias("writer1"), "episode_id")
    w2 = g.wrote.select(F.col("writer").alias("writer2"), "episode_id")
    pairs = w1.join(w2, "episode_id").filter(F.col("writer1") != F.col("writer2"))
    return (pairs.join(g.topic_edges.select("episode_id", "topic"), "episode_id")
            .groupBy("writer1", "writer2", "topic").agg(F.count(F.lit(1)).alias("paths")))


def episodes_with_many_writers(spark: SparkSession, data_dir: str, more_than: int = 2) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return (g.wrote.groupBy("episode_id").agg(F.count_distinct("writer").alias("writers"))
            .filter(F.col("writers") > more_than))


def episodes_with_topic(spark: SparkSession, data_dir: str, topic: str = NAMED_TOPIC) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    te = g.topic_edges
    hits = te.filter(F.col("topic") == F.lit(topic)).select("episode_id").distinct()
    others = (te.join(hits, "episode_id", "left_semi").filter(F.col("topic") != F.lit(topic))
              .groupBy("episode_id").agg(F.sort_array(F.collect_set("topic")).alias("other_topics")))
    return (hits.join(others, "episode_id", "left")
            .select("episode_id", F.coalesce(F.col("other_topics"), F.array().cast("array<string>"))
                    .alias("other_topics")))


def user_interest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    interests = g.favorites.filter(F.col("relation") == "has_interest").select(
        "user_id", F.col("target_id").alias("topic_id"))
    named = interests.join(g.topics, "topic_id").filter(F.col("topic").isNotNull())
    lists = named.groupBy("user_id").agg(F.sort_array(F.collect_list("topic")).alias("topics"))
    return (g.users.select("user_id").join(lists, "user_id", "left")
            .select("user_id", F.coalesce(F.col("topics"), F.array().cast("array<string>")).alias("topics")))


def topic_inverse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    nodes = g.episodes.select("episode_id").unionByName(g.stub_episodes.select("episode_id"))
    return M.inverse_weights(g.topic_edges, nodes)


def similar_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return M.similar_items(g.topic_edges, g.episodes)


def weighted_similar_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    nodes = g.episodes.select("episode_id").unionByName(g.stub_episodes.select("episode_id"))
    return M.weighted_similar_items(g.topic_edges, M.inverse_weights(g.topic_edges, nodes))


# ---------------------------------------------------------------- friendship queries

def friend_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    prof = g.users.select(F.col("user_id").alias("friend_id"), "nationality", "age", "fav_topic")
    return (g.friendships.select(F.col("id1").alias("user_id"), F.col("id2").alias("friend_id"))
            .join(prof, "friend_id").select("user_id", "friend_id", "nationality", "age", "fav_topic"))


def _user_seeds(g: ShowGraph) -> DataFrame:
    return M.seeds_of(g.users)


def exact_hop_paths(spark: SparkSession, data_dir: str, hops: int = 2) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    c = path_counts_long(g.friend_edges, _user_seeds(g), hops, hops)
    return c.select(F.col("seed").alias("seed_id"), F.col("node").alias("user_id"), "paths")


def friend_paths_within_hops(spark: SparkSession, data_dir: str, min_hops: int = 1, max_hops: int = 3) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    c = path_counts_long(g.friend_edges, _user_seeds(g), min_hops, max_hops)
    return c.select(F.col("seed").alias("seed_id"), F.col("node").alias("user_id"), "hops", "paths")


def path_topic_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    topics = g.users.select(F.col("user_id").alias("node"), F.col("fav_topic").alias("value"))
    return (two_hop_paths(g.friend_edges, _user_seeds(g), topics)
            .select(F.array("seed", "n1", "n2").alias("path"), F.array("v0", "v1", "v2").alias("topics")))


def friend_topic_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return M.friend_topic_histogram(g.friend_edges, g.users)


def top_friend_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return M.top_topic(M.friend_topic_histogram(g.friend_edges, g.users), "seed_id", "friends") \
        .select("seed_id", "topic_id", "friends")


def topic_histogram_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    w = M.circle_topic_weights(g.friend_edges, g.users, 1, 2, by_depth=True)
    return w.select(F.col("seed").alias("seed_id"), "hops", "topic_id", "paths", "weight")


def global_top_friend_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    fav = g.users.select(F.col("user_id").alias("id2"), F.col("fav_topic").alias("topic_id"))
    counts = (g.friendships.select("id2").join(fav, "id2").filter(F.col("topic_id").isNotNull())
              .groupBy("topic_id").agg(F.count(F.lit(1)).alias("edges")))
    return counts.orderBy(F.col("edges").desc(), F.col("topic_id").asc()).limit(1)


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central every user is: befriended by many, and by people who are central themselves."""
    g = ShowGraph(spark, data_dir)
    return influence(g.users.select(F.col("user_id").alias("node")), g.friend_edges).withColumnRenamed("node", "user_id")


def friend_topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    w = M.circle_topic_weights(g.friend_edges, g.users, 1, 3)
    return w.select(F.col("seed").alias("seed_id"), "topic_id", "paths", "weight")


def episodes_for_top_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return M.episodes_for_top_topic(g.friend_edges, g.users, g.topic_edges)


def favorite_episode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return M.favorite_episode_scores(g.friend_edges, g.users, g.episodes)


def recommend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return M.recommend_episodes(g.friend_edges, g.users, g.episodes, g.topic_edges)


def suggest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    g = ShowGraph(spark, data_dir)
    return M.suggest_friends(g.friend_edges, g.users)
