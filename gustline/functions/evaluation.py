"""Helpers to avoid repeated evaluation of expensive Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column) -> Column:
    """Wrap `value` so that downstream filters reuse the result instead of recomputing it.

    Predicate pushdown inlines a column's expression into every reference, even for inferred
    filters. A single-row generator acts as a barrier to that pushdown.
    """
    return F.explode(F.array(value))
