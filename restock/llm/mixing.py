"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Where the target is more than the source holds, every
document first gets the whole copies that are certain; the rest of the target is a sample. Documents
are ranked by their random odds divided by their own inclusion odds, and each source takes its documents
in that order until its words are used up. Longer documents carry more of the source's words and have
higher odds, set so that the expected words of the sample are the rest of the target. The document that no longer fits is left
out, and smaller ones further down the order fill the gap in further passes.

Only one narrow row for each document (source, rank, words) is materialised. A pass ends in a single
cut for each source, so the choice for a document is a comparison with the cuts of its source, and
texts are never shuffled. Running sums go over bins of the rank, so no source is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.frames import join_lookup, unboxed
from restock.session import checkpoint_dir

BINS = 4096
PASSES = 6
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """One row per source with its ``source_size``, ``target``, ``largest`` size and ``typical`` size (the mean over words).

    Sources in code point order, null last, take the weights in turn. All targets together equal all
    sizes; no target exceeds ``most`` times its source's size, and what is cut off there is shared
    among the others by weight. ``sizes`` has columns source and size.
    """
    squared = F.col("size").cast("decimal(18,0)") * F.col("size").cast("decimal(18,0)")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    found = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.max("size").alias("largest"), F.sum(squared).alias("squares"))
             .withColumn("typical", F.try_divide(F.col("squares").cast("double"), F.col("source_size")))
             .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                         (F.row_number().over(by_name) - 1) % len(weights)))
             .withColumn("cap", F.col("source_size") * float(most)))
    # In order of cap / weight the capped sources come first; the first one below its cap sets the level for the rest.
    upwards = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = upwards.rowsBetween(Window.unboundedPreceding, -1), upwards.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = found.withColumn("level", level).withColumn("capped", F.col("cap") <= F.col("weight") * F.col("level"))
    shared = F.max(F.when(~F.col("capped"), F.col("level"))).over(Window.partitionBy())
    return levelled.select("source", "source_size", "largest", "typical",
                           F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * shared).alias("target"))


def _inclusion(size: Column, sample: Column) -> Column:
    """How likely a document is in the sample of its source: between 0 and 1, and more for a longer one.

    Weighted by size, the differences from the typical size cancel out, so the expected words are the
    ``part`` of the source that is wanted. Documents without words have the rate of their source.
    """
    part = sample["part"]
    longer = F.when(size > 0, (size - sample["typical"]) / sample["largest"]).otherwise(0.0)
    return part + part * (1 - part) * longer


def _rank(chance: Column, size: Column, sample: Column) -> Column:
    """Random odds over inclusion odds, mapped from 0..infinity to 0..1."""
    included = _inclusion(size, sample)
    ratio = F.try_divide(chance / (1 - chance), included / (1 - included))
    return F.coalesce(ratio / (1 + ratio), F.lit(1.0))


def _chosen(cuts: Column, size: Column, rank: Column) -> Column:
    return F.exists(cuts, lambda c: (size <= c["limit"]) & (rank <= c["rank"]))


def _next_cut(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """The plan with one more cut for each source: the rank up to which documents fit into its gap."""
    p = plan.select(F.col("source").alias("s"), "gap", "cuts")
    left = (join_lookup(ranked, p, F.col("source").eqNullSafe(F.col("s")))
            .where((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & ~_chosen(F.col("cuts"), F.col("size"), F.col("rank")))
            .withColumn("bin", F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1))))
    upwards = Window.partitionBy("s").orderBy("bin")
    bins = (left.groupBy("s", "gap", "bin").agg(F.sum("size").alias("words"))
            .withColumn("end", F.sum("words").over(upwards)))
    full = bins.where("end <= gap").groupBy("s").agg(F.max("end").alias("words"), ((F.max("bin") + 1) / BINS).alias("rank"))
    split = (bins.where("end > gap").groupBy("s").agg(F.min_by(F.struct("bin", (F.col("end") - F.col("words")).alias("start")), "bin").alias("at"))
             .select(F.col("s").alias("t"), F.col("at.bin").alias("b"), F.col("at.start").alias("start")))
    inside = (left.join(split, F.col("s").eqNullSafe(F.col("t")) & (F.col("bin") == F.col("b")))
              .withColumn("end", F.col("start") + F.sum("size").over(Window.partitionBy("s").orderBy("rank")))
              .where("end <= gap").groupBy("s").agg(F.max("end").alias("words"), F.max("rank").alias("rank")))
    # The split bin starts where the full ones end: its last fitting rank, if any, is the cut.
    cut = full.unionByName(inside).groupBy(F.col("s").alias("c")).agg(F.max("words").alias("words"), F.max("rank").alias("rank"))
    joined = plan.join(cut, F.col("source").eqNullSafe(F.col("c")), "left")
    rank = F.coalesce("rank", F.lit(-1.0))
    return joined.select("source", "source_size", "target", "whole", "sample",
                         (F.col("gap") - F.coalesce("words", F.lit(0))).alias("gap"),
                         F.concat("cuts", F.array(F.struct(F.col("gap").alias("limit"), rank.alias("rank")))).alias("cuts"))


def plan_copies(docs: DataFrame, size: Column, key: Column, source: str = "source", weights: Sequence[int] = (1, 2, 3),
                most: int = 3, seed: int = 0) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` (its source's, in words) and ``copies`` to every row.

    ``key`` identifies a document; reruns with the same seed agree. A null source is a source of its
    own. Documents without words count nothing and are kept at the rate of their source. No document
    gets more than ``most`` copies. An empty table gives an empty result; input columns with the
    names of results are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    sized = docs.select(row, F.col(f"`{source}`").cast("string").alias("source"), size.alias("size"), chance.alias("chance"))
    narrow = sized.select("source", "size", "chance").checkpoint()
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0))
    rest = F.col("rate") - F.col("whole")
    plan = (source_targets(narrow, weights, most).withColumn("rate", rate).withColumn("whole", F.floor("rate"))
            .select("source", "source_size", "target", "whole", F.struct(rest.alias("part"), "typical", "largest").alias("sample"),
                    (F.col("target") - F.col("whole") * F.col("source_size")).alias("gap"),
                    F.array().cast("array<struct<limit:double,rank:double>>").alias("cuts")).checkpoint())
    lookup = plan.select(F.col("source").alias("o"), "sample")
    ranked = (join_lookup(narrow, lookup, F.col("source").eqNullSafe(F.col("o")))
              .select("source", "size", _rank(F.col("chance"), F.col("size"), F.col("sample")).alias("rank")))
    for _ in range(PASSES):
        plan = _next_cut(ranked, plan).checkpoint()
    p = plan.withColumnRenamed("source", "s")
    mixed = (join_lookup(sized, p, F.col("source").eqNullSafe(F.col("s")))
             .withColumn("rank", _rank(F.col("chance"), F.col("size"), F.col("sample"))))
    extra = F.when(F.col("size") > 0, _chosen(F.col("cuts"), F.col("size"), F.col("rank"))).otherwise(F.col("rank") <= 0.5)
    return unboxed(mixed, docs.columns, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"),
                   copies=(F.col("whole") + extra.cast("long")).cast("int"))


def mix(docs: DataFrame, size: Column, key: Column, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as planned, with its columns as they are."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    source = options.pop("source", "source")
    planned = plan_copies(docs.select(row, size.alias("words"), key.alias("key"), F.col(f"`{source}`").alias("source")),
                          F.col("words"), F.col("key"), **options)
    repeated = planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return unboxed(repeated, docs.columns)
