"""From a raw corpus to training shards: five stages, each on all documents that the one before kept.

``run`` applies them to the ``documents`` of a folder. Every stage is written as Parquet below the
session's shared checkpoint folder and read again, so a lost executor repeats a part of one stage
only, and each stage's documents can be looked at afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import decontamination, mixing, ngram_join, sharding, toxicity
from restock.llm.queries import SHARDS, TOXICITY_CATEGORIES
from restock.session import checkpoint_dir
from restock.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity chain does not mark."""
    labels = spark.read.parquet(table_path(base, "labels"))
    chain = toxicity.train_chain(docs, labels, TOXICITY_CATEGORIES)
    judged = toxicity.score_toxicity(docs.select(F.struct("*").alias("document"), "text"), chain)
    return judged.where("NOT toxic").select("document.*")


def drop_similar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group that shares at least 80% of its word 5-grams."""
    return ngram_join.keep_one_of_each_group(docs, words=5, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(base, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for, up to three times."""
    return mixing.mix(docs, mixing.word_count(F.col("text")), F.col("doc_id"))


def deal_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents with their shard and their slot in the shuffled order."""
    return sharding.shard_rows(docs, SHARDS, [F.col("doc_id"), F.xxhash64("text")])


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark passages", drop_benchmark_copies),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The sharded training corpus from the documents below ``base``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(table_path(base, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
