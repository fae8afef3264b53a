"""Outputs filed by business date, each date replaced as a whole.

Every requested date has its own ``business_date=<date>`` folder, which is emptied and written anew, so a rerun replaces everything earlier runs
left for that date (including suppliers that dropped out, or rows of a date
that now has nothing to order), and leaves other dates alone. Readers see the
folders as one table partitioned by ``business_date``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_KEY = "business_date"


def date_folder(root: str, day: dt.date | str) -> str:
    return os.path.join(root, f"{DATE_KEY}={day}")


def write_dates(df: DataFrame, root: str, days: Iterable[dt.date | str], fmt: str = "parquet",
                sub_partition: str | None = None, options: dict | None = None, keep_date: bool = False) -> None:
    """Replace the folder of each day with that day's rows of ``df`` (empty when it has none).

    The date is in the folder's name, and with ``keep_date`` in the rows too. Several dates are written
    in one pass over ``df``, unless the rows keep their date or have folders of their own.
    """
    days = list(days)
    if len(days) > 1 and not keep_date and not sub_partition:
        wanted = df.where(F.col(DATE_KEY).isin([F.lit(str(d)).cast("date") for d in days]))
        for day in days:
            # Without the success marker: the date is not done before its rows are there.
            (df.limit(0).drop(DATE_KEY).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
             .format(fmt).options(**(options or {})).save(date_folder(root, day)))
        wanted.write.mode("append").format(fmt).options(**(options or {})).partitionBy(DATE_KEY).save(root)
        return
    for day in days:
        part = df.where(F.col(DATE_KEY) == F.lit(str(day)).cast("date"))
        part = part if keep_date else part.drop(DATE_KEY)
        # Static mode: the whole date folder is replaced, whatever the session's overwrite mode.
        writer = (part.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
                  .options(**(options or {})))
        if sub_partition:
            writer = writer.partitionBy(sub_partition)
        writer.save(date_folder(root, day))


def read_dates(spark: SparkSession, root: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(root)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
