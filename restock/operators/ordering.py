"""Ordered numbering and top-k within groups.

``number_within`` gives each row its 1-based position inside its group without
sending a whole group to one task: rows are range-partitioned on the group and
sort keys and sorted there, and each (partition, group) piece is shifted by the
row count of the same group in earlier partitions. Without group columns the
whole table is numbered. A hot group
is therefore spread over as many tasks as its size needs. The sorted partitions
are written once, as compressed Parquet below the session's checkpoint folder, before
the counts are taken: range bounds come from sampling, so the counts and the
rows must come from the same materialised partitioning. The order must end on
a unique key so that the numbering is deterministic.

``top_within`` keeps the first k rows per group; Spark plans it with a partial
per-task limit before the shuffle, so at most k rows per group and task move.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.session import checkpoint_dir


def _placed(df: DataFrame, keys: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``keys`` over range partitions and written, with each row's place ``_at`` and its partition ``_piece``."""
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/placed-{uuid.uuid4()}"
    # The id holds the partition in its high bits and the position in the sorted partition in the low 33.
    placed = (df.repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys)
              .withColumn("_at", F.monotonically_increasing_id()).withColumn("_piece", F.shiftright("_at", 33)))
    placed.write.parquet(folder)
    return spark.read.schema(placed.schema).parquet(folder)


def number_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str,
                  partitions: int | None = None) -> DataFrame:
    placed = _placed(df, [*[F.col(c).asc_nulls_first() for c in group_cols], *order], partitions)
    before = Window.partitionBy(*group_cols).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        placed.groupBy("_piece", *group_cols).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1)
    )
    o = pieces.select(*[F.col(c).alias(f"_o_{c}") for c in ["_piece", *group_cols]], "_shift")
    on = [placed[c].eqNullSafe(o[f"_o_{c}"]) for c in ["_piece", *group_cols]]
    return (
        placed.join(o, on, "inner")
        .withColumn(name, F.col("_at") + F.col("_shift"))
        .drop("_piece", "_at", "_shift", *[f"_o_{c}" for c in ["_piece", *group_cols]])
    )


def running_totals(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], **values: Column) -> DataFrame:
    """Adds, under each name, the sum of a value over all earlier rows of the group; 0 for the first.

    Like the numbering above, the sum is taken piece by piece and shifted by the totals of earlier pieces, so a
    hot group is spread over tasks. Rows that tie in the whole order may change places.
    """
    placed = _placed(df.withColumns({f"_v_{n}": v for n, v in values.items()}), [*[F.col(c).asc_nulls_first() for c in group_cols], *order])
    earlier_pieces = Window.partitionBy(*group_cols).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy("_piece", *group_cols).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    pieces = pieces.select(*[F.col(c).alias(f"_o_{c}") for c in ["_piece", *group_cols]],
                           *[F.coalesce(F.sum(f"_t_{n}").over(earlier_pieces), F.lit(0)).alias(f"_b_{n}") for n in values])
    on = [placed[c].eqNullSafe(pieces[f"_o_{c}"]) for c in ["_piece", *group_cols]]
    earlier_rows = Window.partitionBy("_piece", *group_cols).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumns({f"_w_{n}": F.coalesce(F.sum(f"_v_{n}").over(earlier_rows), F.lit(0)) for n in values})
    return within.join(pieces, on).select(*df.columns, *[(F.col(f"_w_{n}") + F.col(f"_b_{n}")).alias(n) for n in values])


def top_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
               name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
