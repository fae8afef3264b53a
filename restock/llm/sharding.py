"""Reproducible global shuffle of a corpus into training shards.

Rows are numbered over the whole table, and a keyed Feistel network permutes the numbers. The
network works on a power-of-four domain; a number that lands outside the table is sent through it
again until it falls inside (cycle walking), which keeps the map a permutation of exactly the row
numbers. Row p of the shuffled order goes to shard ``p mod shards`` at slot ``p div shards``, so
shard sizes differ by one at most, slots have no gaps, and ``shuffled_position`` and
``original_position`` compute where any row went, or which row stands at a place, without the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.frames import unboxed
from restock.operators.ordering import number_within

ROUNDS = 4
GOLDEN = 0x9E3779B97F4A7C15
WORD = 0xFFFFFFFFFFFFFFFF


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _walk(position: np.ndarray, rows: int, seed: int, backwards: bool) -> np.ndarray:
    half = np.uint64(max(1, ((max(rows, 2) - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [(seed + (r + 1) * GOLDEN) & WORD for r in range(ROUNDS)]
    out = np.array(position, dtype=np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in reversed(keys) if backwards else keys:
            if backwards:
                left, right = right ^ (_mix(left, key) & mask), left
            else:
                left, right = right, left ^ (_mix(right, key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= rows]
    return out.astype(np.int64)


def shuffled_position(position: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """Where the rows at these positions (from 0) stand in the shuffled order of a table of ``rows`` rows."""
    return _walk(position, rows, seed, backwards=False)


def original_position(shuffled: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """The inverse of :func:`shuffled_position`: which row stands at a place of the shuffled order."""
    return _walk(shuffled, rows, seed, backwards=True)


def shard_rows(docs: DataFrame, shards: int, order: Sequence[Column], seed: int = 0) -> DataFrame:
    """Adds ``shard`` (int, from 0) and ``slot`` (long, from 0) to every row.

    ``order`` defines the row numbers; with a unique order, reruns on any cluster agree. Rows that
    tie in it (repeated rows, null keys) are interchangeable: they are spread at random and share
    out their places. Nulls sort first. An empty table gives an empty result; input columns named
    ``shard`` or ``slot`` are replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, F.rand(seed).alias("tie"), *[k.alias(f"order_{i}") for i, k in enumerate(order)])
    keys = [F.col(f"order_{i}").asc_nulls_first() for i in range(len(order))]
    numbered = number_within(keyed, [], [*keys, F.col("tie")], "number")
    rows = numbered.count()

    @F.pandas_udf("long")
    def permuted(number: pd.Series) -> pd.Series:
        return pd.Series(shuffled_position(number.to_numpy() - 1, rows, seed))

    placed = numbered.withColumn("place", permuted("number"))
    return unboxed(placed, docs.columns, shard=(F.col("place") % shards).cast("int"),
                   slot=F.expr(f"place div {int(shards)}"))
