"""Column handling shared by the corpus operators.

Callers' tables may carry any extra columns. An operator boxes the whole input row in one struct
while it works, so its own working columns cannot clash with the caller's, and unboxes it at the
end; a result column of the same name then replaces the input's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def boxed(df: DataFrame) -> DataFrame:
    """The input row as one struct column ``row``."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def unboxed(df: DataFrame, names: list[str], **results: Column) -> DataFrame:
    """The input columns ``names`` of the boxed row, then the results, which replace input columns of their name."""
    taken = {r.lower() for r in results}
    kept = [F.col("row").getField(c).alias(c) for c in names if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


#: Rows of a lookup table that every executor can hold; a larger one is joined by shuffling.
BROADCAST_ROWS = 100_000


def small(lookup: DataFrame) -> DataFrame:
    """A materialised table, marked for broadcasting only if it is counted to be small."""
    return F.broadcast(lookup) if lookup.count() <= BROADCAST_ROWS else lookup


def join_lookup(df: DataFrame, lookup: DataFrame, on: Column) -> DataFrame:
    """Inner join with a materialised table that is usually tiny."""
    return df.join(small(lookup), on)
