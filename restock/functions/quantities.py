"""Integer arithmetic for ordering quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ceil_div(numerator: Column, denominator: Column) -> Column:
    """Ceiling of a positive numerator over a positive denominator, as a bigint.

    The division is one of integers. A denominator of 0 gives null.
    """
    n, d = numerator.cast("bigint"), denominator.cast("bigint")
    return F.call_function("div", n + d - 1, F.nullif(d, F.lit(0).cast("bigint")))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
