"""Key-based DataFrame operations that tolerate data skew."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.sources.workspace import materialize


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, with all columns. Null keys form one group.

    Spark turns the row number filter into a partial limit before the shuffle, so each map task
    emits at most `limit` rows per key, regardless of its input size. Unlike `max_by` over a
    struct, this also allows column pruning at the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {limit}").drop("_place")
    )


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest `order_by` values for each key, preserving its nulls."""
    return keep_first_per_key(df, keys, [F.desc(name) for name in order_by])


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with `updates` inserted, replacing any rows with matching keys."""
    return target.join(updates, list(keys), "left_anti").unionByName(updates)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup`, which has one row per key, using null-safe equality.

    An aggregate is already partitioned by its key, and adaptive query execution does not split
    skewed partitions in a join that reuses that partitioning. The rebalance hint puts the aggregate
    in its own stage, so Spark measures it and then either broadcasts it or splits the skewed partition.
    """
    right = lookup.withColumnsRenamed({key: f"_{key}" for key in keys}).hint(
        "rebalance"
    )
    join_condition = F.expr(" AND ".join(f"{key} <=> _{key}" for key in keys))
    return df.join(right, join_condition, how).drop(*(f"_{key}" for key in keys))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, without shuffling to a single partition.

    Each partition of a distributed sort numbers its own rows, offset by the row counts of the
    preceding partitions. The sorted rows are materialized first, because range boundaries are
    sampled and could otherwise change between computing the offsets and applying them.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    start_rows = accumulate((size for _, _, size in stats), initial=1)
    offsets = {
        index: start - min_serial
        for (index, min_serial, _), start in zip(stats, start_rows)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    row_number = F.expr(f"_serial + array({offsets_sql})[_range]")
    return sorted_df.withColumn(output_column, row_number).drop("_range", "_serial")
