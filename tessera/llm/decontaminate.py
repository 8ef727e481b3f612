"""Find benchmark passages in documents by a prefix-filtered join.

An item is contained in a document where one of its windows (``window`` consecutive
words; a shorter item is one window) occurs word for word. Full containment needs
every word of the window, so one word of it suffices to find candidates: the rarest
in the documents, whose frequencies are counted first. Documents' words join those
few rare words; the place in the document must leave room for the window before and
after; then the window is compared word by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words: ASCII characters other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows up to which the benchmark's windows or words are sent to every executor; beyond, the join shuffles.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN), "")


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, words of one window) for each window of each item; none for an item without words."""
    w = items.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    return w.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1))),
        lambda i: F.slice("w", i, window))).alias("win")).distinct()


def rare_anchors(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each distinct window with its rarest word, that word's offset, and the items that hold the window."""
    vocabulary = windows.select(F.explode("win").alias("word")).distinct()
    counts = (docs.select(F.explode(words(F.col("text"))).alias("word"))
              .join(_small(vocabulary, vocabulary.count()), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    at = (windows.select("item_id", "win", F.posexplode("win").alias("offset", "word"))
          .join(counts, "word", "left")
          .groupBy("win", "item_id").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("a")))
    # a word that no document has can't lead to a match
    return at.filter("a.n > 0").groupBy("win").agg(
        F.first("a.word").alias("word"), F.first("a.offset").alias("offset"), F.collect_set("item_id").alias("items"))


def find_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document with benchmark passages: doc_id, text_hash, items (sorted ids), hits (word places).

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored. Equal rows of
    ``docs`` share one result row, which text_hash (xxhash64 of the text) helps to join. Null texts and
    null item ids match nothing; an empty table gives no rows.
    """
    windows = item_windows(items.filter("item_id is not null"), window)
    anchors = rare_anchors(docs, windows).cache()
    at = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
          .select("doc_id", "text_hash", "w", F.posexplode("w").alias("place", "word"))
          .join(_small(anchors, anchors.count()), "word")
          .withColumn("start", F.col("place") - F.col("offset"))
          .filter((F.col("start") >= 0) & (F.col("start") + F.size("win") <= F.size("w")))
          .filter(F.slice("w", F.greatest(F.col("start"), F.lit(0)) + 1, F.size("win")) == F.col("win")))
    found = at.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", (F.col("start") + F.size("win") - 1).alias("last"))).alias("runs"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    return found.select("doc_id", "text_hash", F.array_sort("items").alias("items"), F.array_sort(F.array_distinct(
        F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["last"]))))).alias("hits"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, least_share: float = 0.0) -> DataFrame:
    """``docs`` without the documents of which more than ``least_share`` of the words are benchmark passages.

    All columns stay, whatever their names. Null and empty texts and null ids are kept; equal rows go or
    stay together. An empty table of either kind drops nothing.
    """
    found = find_items(docs, items, window)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
                     & (F.size("hits") > least_share * F.size(words(F.col("row.text")))), "left_anti")
    return kept.select("row.*")
