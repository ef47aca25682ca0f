"""Numeric helpers for missing values, rounding and partition-independent means."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.when(F.abs(value) < math.inf, value)


def round_to_even_tenth(value: Column) -> Column:
    """Round the exact binary value to one decimal, ties to even, as Python's `round` does.

    Spark's `round` and `bround` use the shortest decimal representation instead, so they treat
    0.15 (actually 0.1499...) as a tie. `format_number` is exact but slow, so it is used only for
    the few values that look like a tie after scaling by 10.
    """
    scaled = value * 10
    exact = F.call_function("format_number", value, F.lit("0.0")).cast("double")
    return F.when(F.abs(scaled) % 1 == 0.5, exact).otherwise(F.rint(scaled) / 10)


def tenths(col_name: str) -> Column:
    """Convert a one-decimal column to integer tenths, so sums are exact and order-independent."""
    return F.expr(f"CAST(rint(CAST({col_name} AS DOUBLE) * 10) AS BIGINT)")


def mean_of_tenths(total: Column, count: Column) -> Column:
    """Return the unrounded mean from a `total` in tenths, or null if `count` is zero."""
    return F.try_divide(total, count * 10)


def rounded_mean_of_tenths(total: Column, count: Column) -> Column:
    """Return the mean from a `total` in tenths, rounded once to one decimal, half away from zero."""
    return F.round(F.try_divide(total.cast("decimal(19,0)"), count)).cast("double") / 10
