"""Compaction of the lake of delivered files: fewer and larger files, without lines that a later delivery replaced.

The lines to keep are written to new folders first. Readers go on with the old ones until one entry in the compaction
log names the new folders and those that they replace. It is a single file, so a reader sees all of the switch or nothing.
A compaction that stops before that has changed nothing, and the next one starts anew. The replaced folders stay until
somebody removes them: only then can readers that had started before the switch be known to have finished.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.session import checkpoint_dir
from restock.streaming.deliveries import ROWS, in_use, latest_entries, read_compactions, read_ledger, read_rows, take_in_batch

#: Size that merged files come close to.
TARGET_BYTES = 128 * 1024 * 1024
FOLDER = ["business_date", "batch"]


def folders_to_merge(spark: SparkSession, lake_dir: str, name: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """The folders of a dataset worth writing anew, with their bytes and lines.

    These are folders with replaced lines, and folders under ``target_bytes`` that have another to be merged with.
    Large ones are left alone, so a late file does not cause a whole date to be written again. Batches that are
    still being taken in are left alone too.
    """
    compactions = read_compactions(spark, lake_dir, name)
    latest = latest_entries(spark, lake_dir).select("delivery_id", F.lit(True).alias("latest"))
    complete = read_ledger(spark, lake_dir).select("batch").union(compactions.select("merged")).distinct()
    stored = read_rows(spark, lake_dir, name).select(*FOLDER, "delivery_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    files = (in_use(stored, compactions).join(complete, "batch", "left_semi").join(latest, "delivery_id", "left")
             .groupBy(*FOLDER, "file").agg(F.max("size").alias("size"), F.count(F.lit(1)).alias("lines"), F.count_if(F.col("latest").isNull()).alias("replaced")))
    folders = files.groupBy(*FOLDER).agg(*[F.sum(c).alias(c) for c in ("size", "lines", "replaced")])
    # One row a folder: dates have few of them.
    of_date = F.count(F.lit(1)).over(Window.partitionBy("business_date"))
    return (folders.where((F.col("replaced") > 0) | (F.col("size") < target_bytes)).withColumn("candidates", of_date)
            .where((F.col("replaced") > 0) | (F.col("candidates") > 1)).drop("candidates"))


def write_merged(spark: SparkSession, lake_dir: str, name: str, folders: DataFrame, target_bytes: int = TARGET_BYTES) -> None:
    """Write the lines to keep of ``folders`` to the folders that they name in ``merged``. Readers do not see them yet."""
    total = folders.agg(F.sum("size").alias("size"), F.sum("lines").alias("lines")).first()
    latest = latest_entries(spark, lake_dir).select("delivery_id")
    kept = read_rows(spark, lake_dir, name).join(folders.select(*FOLDER, "merged"), FOLDER).join(latest, "delivery_id", "left_semi")
    (kept.drop("batch").withColumnRenamed("merged", "batch").hint("rebalance", F.col("business_date"))
     .write.mode("append").option("maxRecordsPerFile", max(1, target_bytes * total["lines"] // total["size"]))
     .partitionBy(*FOLDER).parquet(os.path.join(lake_dir, name)))


def compact(spark: SparkSession, lake_dir: str, name: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the ``orders`` or ``stock`` lines of a lake; returns the folders (business_date, batch) that are no longer read.

    One compaction of a dataset may run at a time, beside any number of readers and the intake. Where there is nothing
    to merge and nothing to drop, it writes nothing.
    """
    checkpoint_dir(spark)
    merged = -(time.time_ns() // 1000)
    if read_rows(spark, lake_dir, name).isEmpty():
        return read_compactions(spark, lake_dir, name).limit(0)
    folders = folders_to_merge(spark, lake_dir, name, target_bytes).withColumn("merged", F.lit(merged).cast("bigint")).checkpoint()
    replaced = folders.select(*FOLDER, "merged")
    if not folders.isEmpty():
        write_merged(spark, lake_dir, name, folders, target_bytes)
        replaced.coalesce(1).write.mode("append").parquet(os.path.join(lake_dir, "compactions", name))
    return replaced


def stored_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Lines in use per dataset and business date, replaced ones included."""
    counts = [in_use(read_rows(spark, lake_dir, name), read_compactions(spark, lake_dir, name)).groupBy("business_date").count()
              .select(F.lit(name).alias("dataset"), "business_date", F.col("count").alias("lines")) for name in ROWS]
    return counts[0].union(counts[1])


def land_and_compact(deliveries: DataFrame) -> DataFrame:
    """Land every delivery in a new lake below the checkpoint folder, compact it, and count its lines before and after.

    Nobody else reads this lake, so its replaced folders are removed at once.
    """
    spark = deliveries.sparkSession
    lake_dir = os.path.join(checkpoint_dir(spark), f"compacted-{uuid.uuid4()}")
    take_in_batch(deliveries, 0, lake_dir, every_version=True)
    before = stored_lines(spark, lake_dir).checkpoint()
    jvm = spark.sparkContext._jvm
    for name in ROWS:
        # One row a date.
        for day, batch, _ in compact(spark, lake_dir, name).collect():
            folder = jvm.org.apache.hadoop.fs.Path(os.path.join(lake_dir, name, f"business_date={day}", f"batch={batch}"))
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    after = stored_lines(spark, lake_dir).withColumnRenamed("lines", "kept")
    kept = F.coalesce("kept", F.lit(0)).cast("bigint")
    return (before.join(after, ["dataset", "business_date"], "left")
            .select("dataset", "business_date", F.col("lines").alias("lines_before"), (F.col("lines") - kept).alias("lines_dropped"), kept.alias("lines_after")))
