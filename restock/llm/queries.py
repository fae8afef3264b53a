"""The corpus operators applied to the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import decontamination, exact_dedup, language_id, line_dedup, mixing, ngram_join, sharding, simhash, toxicity, url_filter
from restock.llm import personal_data as pii
from restock.llm.frames import lower_ascii
from restock.llm.url_filter import ALLOW, BLOCK, UrlRule
from restock.sources.tables import table_path

SHARDS = 40
URL_RULES = [UrlRule("org/", ALLOW), UrlRule("example.org/es/", BLOCK), UrlRule("example.org/en/1", BLOCK),
             UrlRule("com/fr/", ALLOW), UrlRule("com/de/", BLOCK)]
#: What the toxicity chain learns from the labels, in this order.
TOXICITY_CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Where the global shuffle puts every document: shard and slot, with its size and a checksum of its text."""
    docs = _table(spark, base, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"))
    placed = sharding.shard_rows(docs, SHARDS, [F.col("doc_id"), F.col("text_crc32"), F.col("size")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which crawled pages the URL rules allow or block."""
    pages = _table(spark, base, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def equal_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its group of equal texts (A-Z in either case) and whether it is the one that stays."""
    docs = _table(spark, base, "documents").select("doc_id", lower_ascii(F.col("text")).alias("lowered"))
    named = docs.select("doc_id", _sha256(F.col("lowered")).alias("text_sha256"), "lowered")
    return (exact_dedup.group_equal_texts(named, "lowered")
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by a model trained on four fifths of the labelled ones."""
    docs = _table(spark, base, "documents").select("doc_id", "text", "lang", language_id.held_out(F.col("doc_id")).alias("held_out"))
    model = language_id.train(docs.where("NOT held_out"))
    return language_id.identify_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix by source weights takes of every document."""
    docs = _table(spark, base, "documents").select("doc_id", "source", "text")
    planned = mixing.plan_copies(docs, mixing.word_count(F.col("text")), F.col("doc_id"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def documents_without_repeated_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the line runs that an earlier document holds."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_runs(docs)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The probabilities of the label categories for every document, and whether it counts as toxic."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    chain = toxicity.train_chain(docs, _table(spark, base, "labels"), TOXICITY_CATEGORIES)
    return toxicity.score_toxicity(docs, chain).drop("text")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its group of documents that share at least 85% of their word 4-grams."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return ngram_join.link_similar(docs, words=4, percent=85)


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of documents with nearly the same one."""
    return simhash.link_near_copies(_table(spark, base, "documents").select("doc_id", "text"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data, and how often each certain kind occurs."""
    found = pii.find_personal_data(_table(spark, base, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s["certain"])
    return found.select("doc_id", *[pii.count_certain(F.col("spans"), k).alias(f"n_{k}") for k in pii.STRICT],
                        F.sha2(pii.spans_text(certain), 256).alias("base_sha256"), pii.spans_text(F.col("spans")).alias("spans"))
