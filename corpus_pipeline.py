"""From raw documents to token files for training, in five stages.

Every stage takes (spark, docs, data_dir) and works on all rows that the stage before kept.
Its result is written as Parquet in the session's shared folder and read again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import toxicity
from tessera.llm.decontaminate import drop_contaminated
from tessera.llm.jobs import toxicity_labels
from tessera.llm.mixing import in_mixed_order, mix_documents
from tessera.llm.ngram_join import drop_near_duplicates
from tessera.llm.token_store import read_store, write_store
from tessera.session import new_run_dir
from tessera.sources.tables import read_table, write_snapshot


#: Documents that Spark hands to a Python worker at once. Its default of 10,000 takes tens of megabytes several times over.
BATCH = 2000


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    _in_small_batches(spark)
    return toxicity.drop_toxic(docs, toxicity.train(docs, toxicity_labels(spark, data_dir)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    _in_small_batches(spark)
    return drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for; columns mix_shard and mix_place say where it goes."""
    return mix_documents(docs, placed=True)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids in the mixed order; returns where each document's ids are."""
    _in_small_batches(spark)
    folder = new_run_dir(spark, "training-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_store(spark, folder, write_store(in_mixed_order(docs), folder, tokenizer, keep_order=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmarks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_snapshot(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs
