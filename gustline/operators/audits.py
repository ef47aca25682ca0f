"""Completeness and consistency checks across layers. They only report and never drop rows."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.dates import timestamp_ntz_literal
from gustline.functions.numbers import tenths
from gustline.operators.gold import is_past
from gustline.operators.history import ISSUE_KEY, replace_nan_with_null
from gustline.operators.keyed import join_null_safe, find_duplicate_keys
from gustline.schemas import MEASURE_COLUMNS


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each of `columns` in a single pass."""
    counts_df = df.selectExpr(
        "count(*) AS row_count",
        *(f"count_if({name} IS NULL) AS {name}" for name in columns),
    )
    profile_df = counts_df.unpivot(
        "row_count", list(columns), "column_name", "null_count"
    )
    return profile_df.select("column_name", "null_count", "row_count")


def count_by_risk_level(gold_df: DataFrame) -> DataFrame:
    """Count total and unscored rows per risk level, most frequent level first."""
    return (
        gold_df.groupBy("risk_level")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("risk_score")).alias("unscored_rows"),
        )
        .orderBy(F.desc("row_count"), "risk_level")
    )


def layer_summary(parsed_df: DataFrame, as_of: date) -> DataFrame:
    """Return one row reconciling file, flattened, silver and gold counts in one archive scan.

    Each file is counted once: on its first forecast day, or on a null-date row if it has no days.
    """
    days_df = parsed_df.selectExpr(
        "city_id",
        "daily IS NULL AS rejected",
        "posexplode_outer(daily.time) AS (day_index, day)",
    )
    city_days_df = days_df.groupBy("city_id", F.expr("date(day) AS forecast_date")).agg(
        F.expr("count_if(coalesce(day_index, 0) = 0) AS files"),
        F.expr("count_if(rejected) AS rejected"),
        F.expr("count(day_index) AS flat"),
    )
    return city_days_df.withColumn("is_past", is_past(as_of)).selectExpr(
        "coalesce(sum(files), 0) AS json_files",
        "coalesce(sum(rejected), 0) AS rejected_files",
        "coalesce(sum(flat), 0) AS flat_rows",
        "count(forecast_date) AS silver_rows",
        "count(DISTINCT IF(flat > 0, city_id, NULL)) AS silver_cities",
        "count_if(is_past) AS past_rows",
        "count_if(NOT is_past) AS gold_rows",
    )


def find_duplicate_forecast_keys(history_df: DataFrame) -> DataFrame:
    """Return forecast keys duplicated within an issue date, with row, fetch and version counts.

    Duplicate keys are found first with a narrow aggregation, so the expensive distinct counts
    run only on their rows.
    """
    duplicates_df = join_null_safe(
        history_df, find_duplicate_keys(history_df, ISSUE_KEY), ISSUE_KEY, "left_semi"
    )
    return (
        replace_nan_with_null(duplicates_df)
        .groupBy(*ISSUE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("fetch_id").alias("fetches"),
            F.count_distinct(F.struct(*MEASURE_COLUMNS)).alias("versions"),
        )
    )


def archive_gaps(
    parsed_df: DataFrame,
    selected_cities_df: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the issue date ranges for which a selected city has no file containing a forecast.

    A sentinel row is added per city on the day after `end_date`, so the same lag comparison also
    detects trailing gaps and cities with no files at all.
    """
    expected_df = selected_cities_df.filter("id IS NOT NULL").selectExpr(
        "id AS city_id"
    )
    covered_df = (
        parsed_df.filter(F.col("issue_date").between(start_date, end_date))
        .filter("size(daily.time) > 0")
        .select("city_id", "issue_date")
        .distinct()
        .join(expected_df.distinct(), "city_id", "left_semi")
    )
    sentinels_df = expected_df.distinct().withColumn(
        "issue_date", F.date_add(F.lit(end_date), 1)
    )
    previous_date = F.lag("issue_date").over(
        Window.partitionBy("city_id").orderBy("issue_date")
    )
    return (
        covered_df.unionByName(sentinels_df)
        .select(
            "city_id",
            F.coalesce(F.date_add(previous_date, 1), F.lit(start_date)).alias(
                "gap_start"
            ),
            F.date_sub("issue_date", 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter("gap_days > 0")
    )


def summarize_city_coverage(
    forecasts: DataFrame, cities: DataFrame, as_of: date, fresh_since: datetime
) -> DataFrame:
    """Summarize each stored city's forecast date range, missing days and load freshness."""
    coverage_df = forecasts.groupBy("city_id").agg(
        F.min("forecast_date").alias("first_date"),
        F.max("forecast_date").alias("last_date"),
        F.max("run_date").alias("last_run_date"),
        F.expr(
            "datediff(max(forecast_date), min(forecast_date)) + 1 - count(*) AS missing_days"
        ),
        F.count_if(~is_past(as_of)).alias("days_left"),
        (F.max("run_date") < timestamp_ntz_literal(fresh_since)).alias("is_stale"),
    )
    return (
        cities.selectExpr("id AS city_id")
        .join(coverage_df, "city_id", "left")
        .fillna({"missing_days": 0, "days_left": 0, "is_stale": True})
    )


def summarize_stored_tables(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return a one-row summary of the stored tables, for comparison before and after a load."""
    loads_df = forecasts.groupBy("run_date").agg(
        F.count("*").alias("rows"), F.sum(tenths("risk_score")).alias("score_tenths")
    )
    totals_df = loads_df.selectExpr(
        "coalesce(sum(rows), 0) AS forecast_rows",
        "sum(score_tenths) / 10 AS score_sum",
        "max(run_date) AS last_run_date",
        "coalesce(max_by(rows, run_date), 0) AS last_run_rows",
    )
    return totals_df.select(cities.agg(F.count("*")).scalar().alias("city_rows"), "*")
