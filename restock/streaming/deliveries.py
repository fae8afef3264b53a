"""Take in raw feed files as they are delivered, corrections included.

Each micro-batch writes the order lines and stock rows of its files under their business date, and only then
enters its deliveries in the ledger. A reader takes the lines of each path's latest delivery in the ledger, so a new
delivery replaces all that the path had before, in whatever order deliveries arrive. Both writes go to folders named
after the batch. A batch that stopped half-way is repeated by Spark and writes the same folders again. The stream
keeps its progress in the same lake folder, so a second run without new deliveries does nothing.

Compaction writes the lines of several batches anew under a batch number of its own, below 0. Its log says which folders
that replaced. Lines of a number that the log lacks are those of a compaction that stopped half-way; nobody reads them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from restock.functions.dates import order_file_date, stock_file_date
from restock.operators.deliveries import latest_deliveries
from restock.operators.lifecycle import RAW_FEED
from restock.sinks.writers import exists
from restock.sources import feeds

DELIVERY = "delivery_id bigint, path string, content string, delivered_at timestamp"
COMPACTIONS = "business_date date, batch bigint, merged bigint"
LEDGER = "delivery_id bigint, path string, delivered_at timestamp, reason string, lines bigint, batch bigint"
ROWS = {
    "orders": "path string, delivery_id bigint, record_index int, item_index int, order_id string, pos_id string, "
              "timestamp string, sku string, quantity bigint, price double, business_date date, batch bigint",
    "stock": "path string, delivery_id bigint, line_number int, warehouse_id string, date string, sku string, "
             "quantity_on_hand bigint, business_date date, batch bigint",
}


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], schema)


def read_ledger(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _read(spark, os.path.join(lake_dir, "ledger"), LEDGER)


def read_compactions(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """The folders of a dataset that compaction replaced, and the batch number of what replaced them."""
    return _read(spark, os.path.join(lake_dir, "compactions", name), COMPACTIONS)


def read_rows(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """All lines in the folders of a dataset, also those that compaction replaced or left behind."""
    return _read(spark, os.path.join(lake_dir, name), ROWS[name])


def in_use(rows: DataFrame, compactions: DataFrame) -> DataFrame:
    """The rows whose folder counts by the compactions' log."""
    folder = ["business_date", "batch"]
    merged = rows.where("batch < 0").join(compactions.select("business_date", F.col("merged").alias("batch")), folder, "left_semi")
    return rows.where("batch >= 0").unionByName(merged).join(compactions, folder, "left_anti").select(*rows.columns)


def dataset() -> Column:
    return F.regexp_extract("path", RAW_FEED, 1)


def file_date() -> Column:
    """The business date in the name of an order or stock file; null for any other name."""
    return F.when(dataset() == "orders", order_file_date(F.col("path"))).otherwise(stock_file_date(F.col("path")))


def _not_replaced(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """The batch's deliveries that are the latest of their path in the batch and in the ledger."""
    newest = ledger.groupBy("path").agg(F.max(F.struct("delivered_at", "delivery_id")).alias("newest"))
    batch_paths = batch.select("path").distinct()
    replaced = (batch.select("path", "delivery_id", "delivered_at").join(newest.join(batch_paths, "path", "left_semi"), "path")
                .where(F.struct("delivered_at", "delivery_id") < F.col("newest")).select("delivery_id"))
    return latest_deliveries(batch).join(replaced, "delivery_id", "left_anti")


def take_in_batch(batch: DataFrame, number: int, lake_dir: str, every_version: bool = False) -> None:
    """Write the lines of a batch's deliveries, then enter these in the ledger. Repeating a batch changes nothing.

    Deliveries that a later one has already replaced are entered, but parsed only with ``every_version``.
    """
    spark = batch.sparkSession
    batch = batch.where(dataset() != "")
    files = batch if every_version else _not_replaced(batch, read_ledger(spark, lake_dir).where(F.col("batch") != number))
    found = None
    for name, land in (("orders", feeds.land_orders), ("stock", feeds.land_stock)):
        folder = os.path.join(lake_dir, name)
        rows, refused = land(files.where(dataset() == name), ["delivery_id"])
        (rows.withColumn("batch", F.lit(number).cast("long")).hint("rebalance", F.col("business_date"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("business_date", "batch").parquet(folder))
        counts = (_read(spark, folder, ROWS[name]).where(F.col("batch") == number)
                  .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("lines")))
        of_kind = (files.where(dataset() == name).select("delivery_id", "path").join(refused.select("delivery_id", "reason").distinct(), "delivery_id", "left")
                   .join(counts, "delivery_id", "left").select("delivery_id", "reason", F.coalesce("lines", F.lit(0)).alias("lines")))
        found = of_kind if found is None else found.union(of_kind)
    reason = F.when(file_date().isNull(), "WRONG_NAME").otherwise(F.col("reason"))
    (batch.select("delivery_id", "path", "delivered_at").join(found, "delivery_id", "left")
     .select("delivery_id", "path", "delivered_at", reason.alias("reason"), F.coalesce("lines", F.lit(0)).alias("lines"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(os.path.join(lake_dir, "ledger", f"batch={number}")))


def start_intake(spark: SparkSession, deliveries: str, lake_dir: str, available_now: bool = True, **options) -> StreamingQuery:
    """Start the intake of a growing Parquet table of deliveries, a folder or a pattern for its files. With ``available_now`` it stops when all are in."""
    stream = spark.readStream.schema(DELIVERY).options(**options).parquet(deliveries)
    writer = (stream.writeStream.foreachBatch(lambda batch, number: take_in_batch(batch, number, lake_dir))
              .option("checkpointLocation", os.path.join(lake_dir, "progress")))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def latest_entries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ledger's entry for the latest delivery of every path, with the path's number of deliveries."""
    return (read_ledger(spark, lake_dir).groupBy("path")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.max(F.struct("delivered_at", "delivery_id", "reason", "lines")).alias("last"))
            .select("path", "deliveries", "last.*"))


def taken_in(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every path with the outcome of its latest delivery: landed with so many lines, or quarantined with a reason."""
    return latest_entries(spark, lake_dir).select(
        "path", dataset().alias("dataset"), file_date().alias("business_date"), "deliveries",
        F.when(F.col("reason").isNull(), "LANDED").otherwise("QUARANTINED").alias("status"), "reason", "lines")


def current_rows(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """The landed ``orders`` or ``stock`` lines of each path's latest delivery."""
    # Files are listed here, in this order: lines are written before the ledger, and the ledger before a compaction reads it.
    compactions = read_compactions(spark, lake_dir, name)
    current = latest_entries(spark, lake_dir).where("lines > 0").select("delivery_id")
    rows = in_use(read_rows(spark, lake_dir, name), compactions)
    return rows.join(current, "delivery_id", "left_semi").drop("delivery_id", "batch")
