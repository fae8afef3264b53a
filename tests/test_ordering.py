"""Numbering within groups matches a plain window, also when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from restock.operators.ordering import number_within, running_totals, top_within


def test_number_within_matches_row_number_with_a_hot_group(spark):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 17).cast("string")))
        .alias("g"), ((F.col("id") * 7919) % 1000).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = number_within(df, ["g"], order, "n", partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == 20000
    assert got.select("g", "id", "n").exceptAll(want.select("g", "id", "n")).count() == 0


def test_number_within_null_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, v int")
    got = sorted(((r["g"], r["v"], r["n"]) for r in number_within(df, ["g"], [F.col("v")], "n", 3).collect()), key=str)
    assert got == sorted([(None, 1, 1), (None, 2, 2), ("a", 3, 1)], key=str)


def test_top_within(spark):
    df = spark.range(0, 100).select((F.col("id") % 4).alias("g"), "id")
    got = top_within(df, ["g"], [F.col("id").desc()], 2)
    assert sorted((r["g"], r["id"]) for r in got.collect()) == [(0, 92), (0, 96), (1, 93), (1, 97), (2, 94), (2, 98),
                                                                 (3, 95), (3, 99)]


def test_running_totals_of_a_hot_group(spark):
    df = spark.range(0, 5000).select(F.when(F.col("id") % 3 > 0, "hot").alias("g"), ((F.col("id") * 7919) % 1000).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = running_totals(df, ["g"], order, before=F.col("v"))
    want = df.withColumn("before", F.sum("v").over(Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("v"))
    assert got.count() == 5000
    assert got.exceptAll(want).count() == 0
