"""Removing repeated runs of lines with a suffix array over line numbers.

Lines that occur more than once are numbered in order of their text, so a document becomes a sequence
of line numbers. Prefix doubling then ranks all suffixes of these sequences by their first 2, 4, 8 ...
lines: the rank of a suffix at one depth and the rank of the suffix that many lines on give its rank
at twice the depth. Suffixes that share no first lines with another one drop out at once. Suffixes
of one rank have that many lines in common: an interval of the suffix array with this longest common
prefix. Any run of m lines is named by the ranks of the two longest power-of-two runs at its ends.

A run counts as repeated from ``min_words`` words on, so the depth is bounded by ``min_words`` lines:
the shortest such runs from each line and up to each line together cover every longer repeated run.
The first copy, by document order, stays and all later ones are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.frames import unboxed
from restock.operators.ordering import number_within
from restock.session import checkpoint_dir

MIN_WORDS = 50


def _digest(value: Column) -> Column:
    return F.unhex(F.md5(value))


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line with words: its place, its word count and the shortest runs from it and up to it."""
    entries = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("at"), _digest(line).alias("line"), F.regexp_count(line, F.lit(r"\S+")).alias("words")))
    lines = (docs.select("doc", "key", F.posexplode(F.filter(entries, lambda e: e["words"] > 0)).alias("seq", "e"))
             .select("doc", "key", "seq", "e.at", "e.line", "e.words").repartition("key").distinct())
    by_place = Window.partitionBy("key").orderBy("seq")
    placed = lines.withColumn("end", F.sum("words").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("start", F.col("end") - F.col("words"))
    # Lines that begin within the next min_words words, and lines that end within the last ones.
    ahead = F.count(F.lit(1)).over(Window.partitionBy("key").orderBy("start").rangeBetween(0, min_words - 1))
    behind = F.count(F.lit(1)).over(Window.partitionBy("key").orderBy("end").rangeBetween(1 - min_words, 0))
    total = F.max("end").over(Window.partitionBy("key"))
    return placed.select("doc", "key", "seq", "at", "line", F.when(total - F.col("start") >= min_words, ahead).alias("ahead"),
                         F.when(F.col("end") >= min_words, behind).alias("behind"))


def _ranked(named: DataFrame, by: list[str]) -> DataFrame:
    """Names that occur more than once, numbered in order."""
    repeated = named.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return number_within(repeated, [], [F.col(c) for c in by], "rank").select(*[F.col(c).alias(f"r_{c}") for c in by], "rank")


def _suffix_ranks(lines: DataFrame, depth: int) -> DataFrame:
    """The rank of every suffix by its first 2^level lines, for each level up to ``depth`` lines."""
    first = _ranked(lines, ["line"])
    level, size = 0, 1
    ranks = lines.join(first, F.col("line") == F.col("r_line")).select("key", "seq", "rank").checkpoint()
    levels = ranks.withColumn("level", F.lit(0))
    while 2 * size <= depth:
        ahead = F.max("rank").over(Window.partitionBy("key").orderBy("seq").rangeBetween(size, size))
        pairs = ranks.withColumn("then", ahead).where("then IS NOT NULL").withColumnRenamed("rank", "head")
        names = _ranked(pairs, ["head", "then"])
        ranks = (pairs.join(names, (F.col("head") == F.col("r_head")) & (F.col("then") == F.col("r_then")))
                 .select("key", "seq", "rank").checkpoint())
        level, size = level + 1, 2 * size
        if ranks.isEmpty():
            break
        levels = levels.unionByName(ranks.withColumn("level", F.lit(level)))
    return levels


def _later_copies(lines: DataFrame, levels: DataFrame) -> DataFrame:
    """Runs of ``m`` lines from ``seq`` on that occurred before."""
    runs = lines.select("doc", "key", F.explode(F.array(
        F.struct(F.col("seq"), F.col("ahead").alias("m")),
        F.struct((F.col("seq") - F.col("behind") + 1).cast("int").alias("seq"), F.col("behind").alias("m")))).alias("run"))
    level = F.floor(F.log2("m") + 1e-9).cast("int")
    runs = (runs.select("doc", "key", "run.seq", "run.m").where("m IS NOT NULL").distinct().withColumn("level", level)
            .withColumn("tail", (F.col("seq") + F.col("m") - F.expr("shiftleft(1, level)")).cast("int")))
    end = levels.select("key", "level", F.col("seq").alias("tail"), F.col("rank").alias("last"))
    named = (runs.join(levels.withColumnRenamed("rank", "head"), ["key", "level", "seq"]).join(end, ["key", "level", "tail"]))
    place = F.struct(F.col("doc").isNull(), "doc", "key", "seq")
    first = (named.groupBy("m", "head", "last").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select(F.col("m").alias("m1"), F.col("head").alias("h1"), F.col("last").alias("l1"), "first"))
    return (named.join(first, (F.col("m") == F.col("m1")) & (F.col("head") == F.col("h1")) & (F.col("last") == F.col("l1")))
            .where(place != F.col("first")).select("key", "seq", "m"))


def remove_repeated_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """All rows, with later copies of repeated line runs cut out of the text; adds ``removed_lines`` (int).

    Runs of fewer than ``min_words`` words stay. Lines without words belong to the run around them.
    Documents are ordered by id, null last. Rows that agree in id and text are judged as one document.
    A null text stays null. An input column named ``removed_lines`` is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    key = _digest(F.concat_ws(":", F.md5(text), F.col(doc_id).cast("string")))
    keyed = docs.select(row, F.col(doc_id).alias("doc"), F.col(text).alias("text"), key.alias("key"))
    lines = _lines(keyed.select("doc", "key", "text").where("text IS NOT NULL"), min_words)
    repeated = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line")
    lines = lines.join(repeated, "line").checkpoint()
    copies = _later_copies(lines, _suffix_ranks(lines, min_words))
    inside = copies.select("key", F.explode(F.expr("sequence(seq, cast(seq + m - 1 as int))")).alias("seq")).distinct()
    island = F.col("seq") - F.row_number().over(Window.partitionBy("key").orderBy("seq"))
    cuts = (inside.join(lines.select("key", "seq", "at").distinct(), ["key", "seq"]).withColumn("island", island)
            .groupBy("key", "island").agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .groupBy(F.col("key").alias("cut_key")).agg(F.collect_list(F.struct("first", "last")).alias("cuts")))
    found = keyed.join(cuts, F.col("key") == F.col("cut_key"), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.exists("cuts", lambda c: (c["first"] <= i) & (i <= c["last"])))
    removed = F.aggregate("cuts", F.lit(0), lambda n, c: n + c["last"] - c["first"] + 1)
    out = unboxed(found, docs.columns, **{text: F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
                                          "removed_lines": F.coalesce(removed, F.lit(0))})
    return out.select(*[f"`{c}`" for c in docs.columns if c.lower() != "removed_lines"], "removed_lines")
