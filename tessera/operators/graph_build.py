"""Building the show graph from raw feeds.

Nodes are one DataFrame per kind, keyed by their natural key; edges are one
DataFrame per relation with the two endpoint keys. Merging follows
"insert if absent": the first feed row of a key (by ``row_no``) sets its
properties, later rows of the same key are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.skew import dealt, spread_join
from tessera.functions.parsing import parse_double_text, parse_truncated_int, unreadable


def first_by_row(df: DataFrame, key: list[str], order: str = "row_no") -> DataFrame:
    """One row per key: the one with the smallest ``order`` (a partial, map-side aggregate)."""
    others = [c for c in df.columns if c not in key and c != order]
    agg = df.groupBy(*key).agg(F.min(F.struct(order, *others)).alias("__first"))
    return agg.select(*key, *[F.col(f"__first.{c}").alias(c) for c in [order] + others])


def new_nodes(existing: DataFrame, rows: DataFrame, key: list[str], order: str = "row_no") -> DataFrame:
    """Nodes whose key is absent from ``existing``; the first row per key sets the properties."""
    return first_by_row(rows, key, order).join(existing.select(*key), key, "left_anti")


def merge_nodes(existing: DataFrame, rows: DataFrame, key: list[str], order: str = "row_no") -> DataFrame:
    """Insert nodes whose key is absent; the first new row per key sets the properties."""
    return existing.unionByName(new_nodes(existing, rows, key, order).select(*existing.columns))


def new_edges(existing: DataFrame, rows: DataFrame, src_keys: DataFrame, dst_keys: DataFrame,
              src: str, dst: str, key_props: tuple = ()) -> DataFrame:
    """Edges absent from ``existing`` whose two endpoints exist; an edge is (src, dst, *key_props).

    ``src_keys`` and ``dst_keys`` are one-column DataFrames of the endpoint node keys.
    """
    cols = [src, dst, *key_props]
    return (rows.select(*cols)
            .join(src_keys.select(F.col(src_keys.columns[0]).alias(src)), src, "left_semi")
            .join(dst_keys.select(F.col(dst_keys.columns[0]).alias(dst)), dst, "left_semi")
            .dropDuplicates(cols).join(existing.select(*cols), cols, "left_anti").select(*cols))


def merge_edges(existing: DataFrame, rows: DataFrame, src_keys: DataFrame, dst_keys: DataFrame,
                src: str, dst: str, key_props: tuple = ()) -> DataFrame:
    """Insert absent edges whose two endpoints exist. Running it again with the same rows adds nothing."""
    return existing.unionByName(new_edges(existing, rows, src_keys, dst_keys, src, dst, key_props).select(*existing.columns))


def load_episodes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(episode nodes, unreadable-text report) from the raw episode feed.

    One node per episode_id from its first row: viewers read as a decimal number,
    ranking = the rating truncated toward zero; unreadable text becomes null.
    """
    nodes = episode_nodes(raw, "title", "viewers", "date_aired", "aired_ts", "number_in_season", "season", "ranking")
    viewers, ranking = parse_double_text(F.col("viewers")), parse_truncated_int(F.col("rating"))
    report = raw.filter(unreadable(F.col("viewers"), viewers) | unreadable(F.col("rating"), ranking)) \
        .select("episode_id", "row_no", "viewers", "rating")
    return nodes, report


def episode_nodes(raw: DataFrame, *properties: str) -> DataFrame:
    """Episode nodes with only these properties, so that only their columns are read from the feed."""
    read = {"viewers": parse_double_text(F.col("viewers")), "ranking": parse_truncated_int(F.col("rating"))}
    fields = ["rating" if p == "ranking" else p for p in properties]
    first = first_by_row(raw.select("episode_id", "row_no", *fields), ["episode_id"])
    return first.select("episode_id", *[read.get(p, F.col(p)).alias(p) for p in properties])


def season_links(episodes: DataFrame) -> DataFrame:
    """IN_SEASON edges (episode_id, season); the distinct seasons are the season nodes."""
    return episodes.filter(F.col("season").isNotNull()).select("episode_id", "season")


def load_appearances(raw: DataFrame, episodes: DataFrame) -> DataFrame:
    """Character-in-episode edges with the character's actor: character, episode_id, actor.

    Each (character, episode) pair takes its first feed row; among those first rows
    the latest one (largest row_no) sets the character's actor.
    """
    rows = (raw.filter(F.col("character").isNotNull())
            .join(episodes.select("episode_id"), "episode_id", "left_semi"))
    pairs = first_by_row(rows.select("character", "episode_id", "row_no", "actor"), ["character", "episode_id"])
    actor = pairs.groupBy("character").agg(F.max(F.struct("row_no", "actor")).getField("actor").alias("actor"))
    return pairs.select("character", "episode_id").join(actor, "character")


def cast_register(raw: DataFrame, episodes: DataFrame) -> DataFrame:
    """Who played each character: character, actor, episodes, first_episode, last_episode.

    Actor texts that differ only in white space or case are one actor, shown as spelled on most rows (ties to
    the smallest spelling). Rows without a character, a name or a loaded episode are left out.
    """
    name = F.trim(F.regexp_replace("actor", r"[ \t\n\x0B\f\r]+", " "))
    rows = (raw.filter(F.col("character").isNotNull()).select("character", "episode_id", name.alias("name")).filter("name <> ''")
            .join(episodes.select("episode_id"), "episode_id", "left_semi").withColumn("who", F.lower("name")))
    spelled = (rows.groupBy("who", "name").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("who").agg(F.min(F.struct(-F.col("n"), "name")).getField("name").alias("actor")))
    played = rows.select("character", "who", "episode_id").distinct().groupBy("character", "who").agg(
        F.count(F.lit(1)).alias("episodes"), F.min("episode_id").alias("first_episode"), F.max("episode_id").alias("last_episode"))
    return played.join(spelled, "who").select("character", "actor", "episodes", "first_episode", "last_episode")


def load_topics(raw: DataFrame, episodes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(topic nodes (topic_id, topic), edges (episode_id, topic_id, score, topic), rejected rows)."""
    named = raw.filter(F.col("topic_id").isNotNull())
    nodes = first_by_row(named.select("topic_id", "row_no", "topic"), ["topic_id"]).select("topic_id", "topic")
    good = (named.filter(F.col("score").isNotNull())
            .join(episodes.select("episode_id"), "episode_id", "left_semi")
            .select("episode_id", "topic_id", "score").dropDuplicates())
    edges = good.join(nodes, "topic_id").select("episode_id", "topic_id", "score", "topic")
    rejected = raw.filter(F.col("score").isNull() | F.col("topic_id").isNull())
    return nodes, edges, rejected


def load_users(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users, rejected rows): exact reloads merge; an id with conflicting rows is rejected."""
    distinct = raw.dropDuplicates()
    versions = distinct.groupBy("user_id").agg(F.count(F.lit(1)).alias("__versions"))
    tagged = distinct.join(versions, "user_id")
    users = tagged.filter(F.col("__versions") == 1).drop("__versions")
    rejected = tagged.filter(F.col("__versions") > 1).drop("__versions")
    return users.select(*raw.columns), rejected.select(*raw.columns)


def link_foreign_key(users: DataFrame, column: str, targets: DataFrame, target_key: str,
                     relation: str) -> DataFrame:
    """Edges user -> target named by ``column``: user_id, relation, target_id, target_is_stub."""
    known = targets.select(F.col(target_key).alias("target_id")).distinct().withColumn("__known", F.lit(True))
    edges = users.filter(F.col(column).isNotNull()).select("user_id", F.col(column).alias("target_id"))
    return (edges.join(known, "target_id", "left")
            .select("user_id", F.lit(relation).alias("relation"), "target_id",
                    F.col("__known").isNull().alias("target_is_stub")))


def load_friendships(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct directed (id1, id2) pairs between loaded users; self-pairs kept."""
    # by merging, as a table of all users would else be held by every task
    known = lambda name: users.select(F.col("user_id").alias(name)).hint("merge")
    return (dealt(raw.select("id1", "id2"), ["id1", "id2"], raw.count()).dropDuplicates()
            .join(known("id1"), "id1", "left_semi").join(known("id2"), "id2", "left_semi").select("id1", "id2"))


def load_references(raw: DataFrame, episodes: DataFrame) -> DataFrame:
    """Reference edges: relation ('references' episode->text, 'happened_in' text->episode),
    episode_id, reference_text. The distinct texts are the reference nodes."""
    rows = raw.filter(F.col("reference_text").isNotNull())
    ids = episodes.select("episode_id")
    refs = (rows.select(F.col("referencing_episode_id").alias("episode_id"), "reference_text")
            .join(ids, "episode_id", "left_semi").withColumn("relation", F.lit("references")))
    happened = (rows.select(F.col("referenced_episode_id").alias("episode_id"), "reference_text")
                .join(ids, "episode_id", "left_semi").withColumn("relation", F.lit("happened_in")))
    return refs.unionByName(happened).select("relation", "episode_id", "reference_text").dropDuplicates()


def compose_references(edges: DataFrame) -> DataFrame:
    """Episode -> episode links through a shared reference text: episode_id, referenced_episode_id."""
    refs = edges.filter(F.col("relation") == "references").select("episode_id", "reference_text")
    happened = edges.filter(F.col("relation") == "happened_in").select(
        F.col("episode_id").alias("referenced_episode_id"), "reference_text")
    return (spread_join(refs, happened, "reference_text")
            .select("episode_id", "referenced_episode_id").dropDuplicates())


def load_people(raw: DataFrame, episodes: DataFrame) -> DataFrame:
    """Person edges: person, relation ('directed' or 'wrote'), episode_id.

    Writers are split at every comma and kept untrimmed; other separators do not split.
    """
    rows = raw.join(episodes.select("episode_id"), "episode_id", "left_semi")
    directed = rows.filter(F.col("director").isNotNull()).select(
        F.col("director").alias("person"), F.lit("directed").alias("relation"), "episode_id")
    wrote = rows.filter(F.col("writers").isNotNull()).select(
        F.explode(F.split(F.col("writers"), ",")).alias("person"), F.lit("wrote").alias("relation"), "episode_id")
    return directed.unionByName(wrote).dropDuplicates()
