"""The landed lake: typed rows of raw feed files, and what became of every file.

Each landing appends its rows under their business date and its own landing id, and then one
manifest entry per file. The latest manifest entry of a path says which landing holds the file's
rows, or why the file is in quarantine. So landing a file again, changed, emptied or repaired,
replaces all that an earlier version left, and a landing that stops half-way has no manifest entries
and leaves nothing to see.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.sinks.writers import exists
from restock.sources.feeds import land_orders, land_stock

ROWS = {
    "orders": "path string, record_index int, item_index int, order_id string, pos_id string, timestamp string, "
              "sku string, quantity bigint, price double, business_date date, landing string",
    "stock": "path string, line_number int, warehouse_id string, date string, sku string, quantity_on_hand bigint, "
             "business_date date, landing string",
}
MANIFEST = "path string, reason string, row_count bigint, landing string"


def _rows_dir(lake_dir: str, dataset: str) -> str:
    return os.path.join(lake_dir, "landed", dataset)


def _manifest_dir(lake_dir: str, dataset: str) -> str:
    return os.path.join(lake_dir, "manifest", dataset)


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], schema)


def _land(files: DataFrame, rows: DataFrame, quarantine: DataFrame, lake_dir: str, dataset: str) -> str:
    spark = files.sparkSession
    # Ids sort by time, so the largest id of a path is its latest landing.
    landing = f"at-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    # Rebalancing splits the rows of a very large file over several tasks and joins those of small ones.
    (rows.withColumn("landing", F.lit(landing)).hint("rebalance", F.col("business_date"))
     .write.mode("append").partitionBy("business_date", "landing").parquet(_rows_dir(lake_dir, dataset)))
    counts = (_read(spark, _rows_dir(lake_dir, dataset), ROWS[dataset]).where(F.col("landing") == landing)
              .groupBy("path").agg(F.count(F.lit(1)).alias("row_count")))
    (files.select("path").distinct().join(quarantine.distinct(), "path", "left").join(counts, "path", "left")
     .select("path", "reason", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.lit(landing).alias("landing"))
     .write.mode("append").parquet(_manifest_dir(lake_dir, dataset)))
    return landing


def land_order_feeds(files: DataFrame, lake_dir: str) -> str:
    """Land raw order files (path, content) as typed, dated order lines; returns the id of this landing."""
    return _land(files, *land_orders(files), lake_dir, "orders")


def land_stock_feeds(files: DataFrame, lake_dir: str) -> str:
    """Land raw stock files (path, content) as typed, dated stock rows; returns the id of this landing."""
    return _land(files, *land_stock(files), lake_dir, "stock")


def landed_files(spark: SparkSession, lake_dir: str, dataset: str) -> DataFrame:
    """The latest state of every file landed so far: its row count, or the reason of its quarantine."""
    entries = _read(spark, _manifest_dir(lake_dir, dataset), MANIFEST)
    return (entries.groupBy("path").agg(F.max_by(F.struct("reason", "row_count", "landing"), "landing").alias("last"))
            .select("path", "last.*"))


def landed_rows(spark: SparkSession, lake_dir: str, dataset: str, days: list[dt.date] | None = None) -> DataFrame:
    """Rows of the latest version of every landed file; with ``days``, only the folders of these dates are read."""
    rows = _read(spark, _rows_dir(lake_dir, dataset), ROWS[dataset])
    if days is not None:
        rows = rows.where(F.col("business_date").isin([F.lit(str(d)).cast("date") for d in days]))
    current = landed_files(spark, lake_dir, dataset).where("reason IS NULL").select("path", "landing")
    return rows.join(current, ["path", "landing"], "left_semi").drop("landing")


def quarantined_files(spark: SparkSession, lake_dir: str, dataset: str) -> DataFrame:
    """Files whose latest version could not be landed, with the reason."""
    return landed_files(spark, lake_dir, dataset).where("reason IS NOT NULL").select("path", "reason")
