"""Approximate aggregations using mergeable sketches, to avoid shuffling every value."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gustline.functions.numbers import finite_or_null
from gustline.functions.risk import is_high
from gustline.schemas import DATE, LONG, SCORED_MEASURES, struct_of

# A KLL sketch of this size has a rank error below 0.1 percentage points at 99% confidence.
QUANTILE_SKETCH_SIZE = 4096

# 2**14 HyperLogLog registers take 16 kB and have a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# Partial sketches are merged in this many tasks before the final single-task merge.
MERGE_GROUPS = 256

DAILY_RISK_SUMMARIES_SCHEMA = struct_of(
    forecast_date=DATE, high_rows=LONG, cities=BinaryType()
)


def estimate_measure_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of each scored measure, per issue date and overall (null date).

    The overall sketch is merged from the daily ones, so every value is sketched only once.
    """
    values = history.unpivot(
        "issue_date", list(SCORED_MEASURES), "measure_name", "value"
    )
    daily_sketches = (
        values.filter(finite_or_null(F.col("value")).isNotNull())
        .groupBy("measure_name", "issue_date")
        .agg(F.expr(f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE}) AS sketch"))
    )
    quantile_exprs = (
        f"{pct}, kll_sketch_get_quantile_double(sketch, {pct / 100}D)"
        for pct in percentiles
    )
    return (
        daily_sketches.withColumn(
            "issue_date", F.expr("explode(array(issue_date, NULL))")
        )
        .groupBy("measure_name", "issue_date")
        .agg(F.expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"))
        .selectExpr(
            "measure_name",
            "issue_date",
            "kll_sketch_get_n_double(sketch) AS value_count",
            f"explode(map({', '.join(quantile_exprs)})) AS (pct, estimate)",
        )
        .select("measure_name", "issue_date", "pct", "value_count", "estimate")
    )


def build_daily_risk_summaries(forecasts: DataFrame) -> DataFrame:
    """Return the high-risk row count and an HLL sketch of high-risk cities for each date."""
    is_high_risk = is_high()
    return forecasts.groupBy("forecast_date").agg(
        F.count_if(is_high_risk).alias("high_rows"),
        F.hll_sketch_agg(
            F.when(is_high_risk, F.col("city_id")), DISTINCT_SKETCH_BITS
        ).alias("cities"),
    )


def cities_at_risk(
    summaries: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct high-risk cities over trailing windows of `window_days` for each date."""
    expanded = summaries.withColumn(
        "span_days", F.explode(F.lit(list(window_days)))
    ).selectExpr(
        "* EXCEPT (forecast_date)",
        "explode(sequence(forecast_date, date_add(forecast_date, span_days - 1))) AS forecast_date",
    )
    return (
        expanded.join(summaries.select("forecast_date"), "forecast_date", "left_semi")
        .groupBy("forecast_date", "span_days")
        .agg(
            F.sum("high_rows").alias("high_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("cities_estimate"),
        )
    )


def find_heavy_hitter_cities(
    history: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find cities with more than `min_share` of all rows, using a one-pass frequent-items sketch.

    The count error is at most `tolerance` of all rows, regardless of input order. False positives
    are possible for cities up to twice that much below `min_share`.
    """
    max_items_tracked = math.ceil(4 / tolerance)
    max_results = math.ceil(1 / (min_share - 2 * tolerance))
    partial_sketches = history.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(city_id, {max_items_tracked}) AS sketch"),
        F.count("*").alias("rows"),
    )
    # Grouping by a constant returns no rows for empty input, where a global aggregate would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_results})) AS (city_id, rows_estimate)",
        "total_rows",
    ).filter(f"rows_estimate >= {min_share - tolerance}D * total_rows")
