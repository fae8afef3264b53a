"""Reading feed files from folders, master data from a database, and exposing everything to SQL.

Order and stock files are read as whole texts (one row per file) and go through
the same parsing as the landed feed tables, so a folder of raw files and the
feed tables give the same typed rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.sources import feeds


class NoInputFiles(FileNotFoundError):
    pass


def _day_globs(root: str, prefix: str, extension: str, dates: Iterable[dt.date | str] | None) -> list[str]:
    if dates is None:
        return [os.path.join(root, f"{prefix}_*.{extension}")]
    return [os.path.join(root, f"{prefix}_*_{d}.{extension}") for d in dates]


def read_texts(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """(path, content, modification_time) for every file matching the patterns, one row per file.

    Zero-byte files give no row in a text or binary scan, so the scan's file
    listing (which Spark's file index already holds) is anti-joined with the rows
    read, and the files without a row are added back with empty content.
    """
    try:
        scan = (spark.read.text(patterns, wholetext=True)
                .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"),
                        F.col("_metadata.file_modification_time").alias("modification_time")))
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            raise NoInputFiles(f"no files match {patterns}") from error
        raise
    def same_form(c):
        return F.regexp_replace(c, r"^file:/+", "file:/")

    listed = spark.createDataFrame([(p,) for p in scan.inputFiles()], "path string")
    seen = scan.select(same_form(F.col("path")).alias("_seen"))
    empty = (listed.select(same_form(F.col("path")).alias("path"))
             .join(seen, F.col("path") == F.col("_seen"), "left_anti")
             .select("path", F.lit("").alias("content"), F.lit(None).cast("timestamp").alias("modification_time")))
    return scan.withColumn("path", same_form(F.col("path"))).unionByName(empty)


def read_orders(spark: SparkSession, root: str, dates: Iterable[dt.date | str] | None = None) -> DataFrame:
    """Typed order lines from ``pos_<store>_<date>.json`` files in a folder, for the given dates.

    A date without any matching file is an error, as is an empty selection.
    """
    lines, _ = feeds.land_orders(read_texts(spark, _day_globs(root, "pos", "json", dates)))
    return lines


def read_stock(spark: SparkSession, root: str, dates: Iterable[dt.date | str] | None = None) -> DataFrame:
    """Typed stock rows from ``wh_<warehouse>_<date>.csv`` files, bound to each file's own header by name."""
    rows, _ = feeds.land_stock(read_texts(spark, _day_globs(root, "wh", "csv", dates)))
    return rows


REPLENISHMENT_SCHEMA = (
    "sku string, rule_id bigint, total_demand bigint, available_stock bigint, product_name string, "
    "category string, case_size int, minimum_order_qty int, safety_stock_level int, supplier_id string, "
    "supplier_name string, net_demand bigint, cases_needed bigint, order_quantity bigint")


def read_replenishment(spark: SparkSession, root: str, dates: Iterable[dt.date | str] | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """A saved replenishment table, filed by business date, so later stages can run on their own.

    CSV output is read with its header and doubled-quote escaping; a missing
    date folder is an error.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').schema(REPLENISHMENT_SCHEMA)
    if dates is None:
        return reader.load(root)
    paths = [os.path.join(root, f"business_date={d}") for d in dates]
    frames = [reader.load(p).withColumn("business_date", F.lit(str(d)).cast("date")) for p, d in zip(paths, dates)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


MASTER_TABLES = ("products", "suppliers", "replenishment_rules")


def read_master(spark: SparkSession, jdbc_url: str | None = None, properties: dict | None = None,
                base: str | None = None) -> dict[str, DataFrame]:
    """The three master tables from a relational database over JDBC, or from Parquet under ``base``."""
    if jdbc_url:
        return {name: spark.read.jdbc(jdbc_url, name, properties=properties or {}) for name in MASTER_TABLES}
    if base is None:
        raise ValueError("give a JDBC URL or a base folder")
    from restock.sources.tables import read_table
    return {name: read_table(spark, base, name) for name in MASTER_TABLES}


def register_tables(spark: SparkSession, base: str) -> list[str]:
    """Expose the input tables and the two analysis views to SQL as temporary views.

    ``daily_demand`` dates each order line by its event timestamp and
    ``daily_net_demand`` sets it against the same day's stock, so one SQL query
    can join raw feeds with master data.
    """
    from restock.operators import demand as dm
    from restock.sources.tables import TABLE_COLUMNS, read_table
    names = []
    for name in TABLE_COLUMNS:
        read_table(spark, base, name).createOrReplaceTempView(name)
        names.append(name)
    orders, stock, products = spark.table("pos_orders"), spark.table("stock"), spark.table("products")
    dm.daily_demand(orders).createOrReplaceTempView("daily_demand")
    dm.daily_net_demand(orders, stock, products).createOrReplaceTempView("daily_net_demand")
    return names + ["daily_demand", "daily_net_demand"]
