"""Land each newly listed raw lake file once, retry the failed ones, and survive restarts.

New rows of the lake listing arrive as a file stream. Each micro-batch keeps the raw order and stock
files that have no successful ledger entry yet, hands them to a processing step that writes its
outputs and reports a status per file, and only then appends those statuses to the ledger. After a
crash between the two, the files are processed again, which landing allows: it replaces what the same
file left before. Files that failed in earlier runs are tried again at every start, whether or not
the listing has grown. With ``available_now`` the job takes in what is there and stops, so it can run
on a schedule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from restock.operators.lifecycle import pending_files, raw_files
from restock.sinks.lake import land_order_feeds, land_stock_feeds, landed_files
from restock.sinks.writers import exists
from restock.sources.files import read_texts

LISTING_SCHEMA = "path string, length bigint, modification_time timestamp"
LEDGER_SCHEMA = "path string, processed_at timestamp, status string, rows_read bigint"
LISTED_PATH = r"(/lake/raw/(?:orders|stock)/.*)$"


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    if exists(spark, ledger_dir):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def landing_step(lake_dir: str, store: str = "") -> Callable[[DataFrame], DataFrame]:
    """A processing step that lands the pending files in ``lake_dir``.

    ``store`` goes before the listed paths, such as the address of a file system. Files that are missing
    or go to quarantine are FAILED, so a repaired file is landed by a later run.
    """

    def process(pending: DataFrame) -> DataFrame:
        spark = pending.sparkSession
        found = spark.createDataFrame([], "path string, reason string, row_count bigint")
        for dataset, land in (("orders", land_order_feeds), ("stock", land_stock_feeds)):
            # Only file names come to the driver, which lists the files of every scan.
            names = [store + r["path"] for r in pending.where(F.col("dataset") == dataset).select("path").collect()]
            names = [name for name in names if exists(spark, name)]
            if names:
                files = read_texts(spark, names).withColumn("path", F.regexp_extract("path", LISTED_PATH, 1))
                landing = land(files, lake_dir)
                found = found.union(landed_files(spark, lake_dir, dataset).where(F.col("landing") == landing)
                                    .select("path", "reason", "row_count"))
        return pending.join(found, "path", "left").select(
            "path", F.when(F.col("row_count").isNotNull() & F.col("reason").isNull(), "OK").otherwise("FAILED").alias("status"),
            F.col("row_count").alias("rows_read"))

    return process


def take_in(files: DataFrame, ledger_dir: str, process: Callable[[DataFrame], DataFrame]) -> None:
    """Process the listed files without a successful ledger entry, each once, then record how they went."""
    spark = files.sparkSession
    latest = (files.groupBy("path").agg(F.max(F.struct("modification_time", "length")).alias("last"))
              .select("path", "last.length", "last.modification_time"))
    pending = pending_files(latest, read_ledger(spark, ledger_dir))
    if pending.isEmpty():
        return
    (process(pending).select("path", F.current_timestamp().alias("processed_at"), "status",
                             F.col("rows_read").cast("bigint").alias("rows_read"))
     .write.mode("append").parquet(ledger_dir))


def start_intake(spark: SparkSession, listing_dir: str, ledger_dir: str, checkpoint_dir: str,
                 process: Callable[[DataFrame], DataFrame], available_now: bool = True) -> StreamingQuery:
    """Retry what failed before, then start the intake stream over a folder of listing snapshots.

    ``process`` receives the pending files (path, dataset, file_date, length, modification_time,
    attempts), writes whatever it produces, and returns (path, status, rows_read) with status OK or
    FAILED; ``landing_step`` makes the usual one.
    """
    failed = read_ledger(spark, ledger_dir).where("status = 'FAILED'").select("path")
    take_in(spark.read.schema(LISTING_SCHEMA).parquet(listing_dir).join(failed, "path", "left_semi"), ledger_dir, process)

    listing = spark.readStream.schema(LISTING_SCHEMA).parquet(listing_dir)
    candidates = raw_files(listing).select("path", "length", "modification_time")
    writer = (candidates.writeStream.foreachBatch(lambda batch, epoch: take_in(batch, ledger_dir, process))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
