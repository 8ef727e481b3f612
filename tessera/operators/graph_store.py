"""A stored show graph that takes newer exports: what it already holds stays as it is, the rest is added.

Merging an export again adds nothing. A merge writes only new rows and reads of the stored tables
only the keys it compares with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_double_text, parse_truncated_int
from tessera.operators import graph_build as B
from tessera.sources.steps import StepTables

#: Node and edge tables with their columns.
TABLES = {
    "episodes": "episode_id long, title string, viewers double, date_aired string, aired_ts long, number_in_season int, season int, ranking int",
    "seasons": "season int",
    "characters": "character string, actor string",
    "topics": "topic_id long, topic string",
    "in_season": "episode_id long, season int",
    "appeared_in": "character string, episode_id long",
    "has_topic": "episode_id long, topic_id long, score double",
}
#: What ``merge_export`` calls the rows of each table: element, key or start, end.
_ELEMENTS = {
    "episodes": ("episode", "episode_id", None), "seasons": ("season", "season", None), "characters": ("character", "character", None),
    "topics": ("topic", "topic_id", None), "in_season": ("in_season", "episode_id", "season"),
    "appeared_in": ("appeared_in", "character", "episode_id"), "has_topic": ("has_topic", "episode_id", "topic_id"),
}


def merge_export(store: StepTables, episodes: DataFrame, appearances: DataFrame, episode_topics: DataFrame) -> DataFrame:
    """Add the nodes and edges of an export that the stored graph lacks; returns them: element, source, target, score.

    Stored episodes keep their properties, their season included, so only new ones get a season edge.
    An episode, character or topic that is new takes its properties from the export.
    """
    step = store.last() + 1
    stored = {name: store.read(name, schema) for name, schema in TABLES.items()}
    added = {}

    def add(name: str, rows: DataFrame) -> DataFrame:
        """Store new rows; returns the table with them."""
        added[name] = store.write(name, step, rows.select(*stored[name].columns).to(stored[name].schema))
        return stored[name].unionByName(added[name])

    rows = episodes.select("episode_id", "row_no", "title", parse_double_text(F.col("viewers")).alias("viewers"), "date_aired", "aired_ts",
                           "number_in_season", "season", parse_truncated_int(F.col("rating")).alias("ranking"))
    known = add("episodes", B.new_nodes(stored["episodes"], rows, ["episode_id"]))
    links = B.season_links(added["episodes"])
    seasons = add("seasons", links.select("season").distinct().join(stored["seasons"], "season", "left_anti"))
    add("in_season", B.new_edges(stored["in_season"], links, known.select("episode_id"), seasons, "episode_id", "season"))

    played = B.load_appearances(appearances, known)
    characters = add("characters", played.select("character", "actor").distinct().join(stored["characters"], "character", "left_anti"))
    add("appeared_in", B.new_edges(stored["appeared_in"], played, characters.select("character"), known.select("episode_id"),
                                   "character", "episode_id"))

    topics, on_topic, _ = B.load_topics(episode_topics, known)
    topics = add("topics", topics.join(stored["topics"], "topic_id", "left_anti"))
    add("has_topic", B.new_edges(stored["has_topic"], on_topic, known.select("episode_id"), topics.select("topic_id"),
                                 "episode_id", "topic_id", ("score",)))
    store.finish(step)

    def listed(name: str) -> DataFrame:
        element, source, target = _ELEMENTS[name]
        text = lambda c: (F.col(c) if c else F.lit(None)).cast("string")
        score = F.col("score") if name == "has_topic" else F.lit(None).cast("double")
        return added[name].select(F.lit(element).alias("element"), text(source).alias("source"), text(target).alias("target"), score.alias("score"))
    return reduce(DataFrame.unionByName, map(listed, added))
