"""Corpus jobs ``job(spark, data_dir)`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import quality, toxicity
from tessera.llm.decontaminate import find_items, words
from tessera.llm.mixing import plan_mix
from tessera.llm.ngram_join import similar_groups
from tessera.llm.repeats import drop_repeats
from tessera.llm.secrets import KNOWN, find_secrets, span_list
from tessera.llm.sharding import shard_rows
from tessera.llm.token_store import read_store, write_store
from tessera.llm.vector_search import top_inner_products
from tessera.session import new_run_dir
from tessera.sources.tables import read_table, write_snapshot

SHARDS = 16


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of the known spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KNOWN], F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
                        span_list(F.array_sort(F.concat("known", "random"))).alias("spans"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in 16 shuffled shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shard_rows(rows, ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that belong to passages of benchmark items, and those items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, data_dir, "benchmark")).withColumnsRenamed(
        {"doc_id": "id", "text_hash": "h"})
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).alias("n"))
    n = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("long")
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return (sizes.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("h")), "left")
            .select("doc_id", F.col("n").cast("long").alias("n_words"), n("hits").alias("n_hit"), n("items").alias("n_items"),
                    F.sha2(F.coalesce(ids, F.lit("")), 256).alias("items_sha256"), (n("hits") > 0).alias("contaminated")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document, and the shards they go to."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    return (plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"))


def _fold(folds: int, number: int):
    """True for the documents whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == number


def _judged(scores: DataFrame, folds: int, number: int, cut: float, *more: str) -> DataFrame:
    return scores.select("doc_id", F.coalesce(_fold(folds, number), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= cut).cast("int").alias("predicted"), *more)


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that the toxicity model may learn from."""
    return read_table(spark, data_dir, "labels").filter(~_fold(5, 0))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth, and its worst sentence."""
    docs = read_table(spark, data_dir, "documents")
    weights = toxicity.train(docs, toxicity_labels(spark, data_dir))
    return _judged(toxicity.score_toxicity(docs, weights), 5, 0, 0.5, "worst_sentence", "sentence_score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from good labels outside the held-out quarter and text taken as unlabelled.

    That text is drawn from the labelled documents of the same folds; the class prior comes from all documents.
    """
    described = write_snapshot(quality.describe(read_table(spark, data_dir, "documents")), f"{new_run_dir(spark, 'quality')}/features")
    labels = read_table(spark, data_dir, "labels").filter(~_fold(4, 2))
    _, model = quality.train_described(described, labels, pool=labels)
    return _judged(quality.score_described(described, model), 4, 2, 0.7)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest integer inner products for every twentieth embedding."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(64 * x.cast("double")).cast("double")))
        .alias("vector"))
    found = top_inner_products(rows, rows.filter("vec_id % 20 = 0"))
    return found.withColumn("score", F.col("score").cast("long"))


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to a store in the session's shared folder and read it back."""
    folder = new_run_dir(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_store(spark, folder, write_store(read_table(spark, data_dir, "documents"), folder, tokenizer))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates that every document belongs to, at 80 percent of common five-word n-grams."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    kept = drop_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
