"""Parse raw archive documents into flat forecast rows and identify rejected files."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions import documents, file_names
from gustline.functions.dates import timestamp_ntz_literal
from gustline.functions.evaluation import computed_once
from gustline.operators.keyed import keep_latest_per_key
from gustline.schemas import CITY_DATE_KEY, MEASURE_TYPES, REJECTED_FILES
from gustline.sources.workspace import ScratchTables, observe_count

# For each city and date, the row that sorts last by these columns is the latest forecast.
FILE_ORDER = ("issue_date", "file_path", "day_index")

# Like FILE_ORDER, but prefers the latest version when a path was ingested more than once.
LANDING_ORDER = ("issue_date", "file_path", "modified_at", "day_index")

_HAS_VALID_NAME = "city_id IS NOT NULL AND issue_date IS NOT NULL"


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each `.json` file once, in the JVM and without a shuffle.

    Adds `city_id` and `issue_date` from the file name, and the `daily` arrays, which are null for
    files that are not valid forecasts.
    """
    parsed_df = files_df.filter(file_names.is_json_file()).withColumns(
        {
            "city_id": file_names.extract_city_id(),
            "issue_date": file_names.extract_issue_date(),
            "parsed": documents.parse_document("body"),
        }
    )
    daily = F.col("daily")
    return (
        parsed_df.withColumn("daily", documents.extract_daily_arrays(F.col("parsed")))
        .withColumn(
            "daily",
            F.when(F.expr(_HAS_VALID_NAME) & documents.is_valid_daily(daily), daily),
        )
        .withColumn("daily", computed_once(daily))
        .drop("parsed")
    )


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Run `parse_files` and add a rejection `reason`, keeping `body` only for invalid files.

    The reason is the first of bad_name, bad_json, no_days, uneven and bad_value that applies.
    """
    is_invalid = F.isnull("daily")
    reason = F.when(
        F.expr(_HAS_VALID_NAME), documents.rejection_reason("body")
    ).otherwise("bad_name")
    return parse_files(files_df).withColumns(
        {
            "reason": F.when(is_invalid, reason),
            "body": F.when(is_invalid, F.col("body")),
        }
    )


def _explode_days(
    parsed_df: DataFrame, generator: str, *extra_columns: str
) -> DataFrame:
    days_df = parsed_df.selectExpr("*", f"{generator}(daily.time) AS (day_index, day)")
    return days_df.selectExpr(
        "file_path",
        "day_index",
        "city_id",
        "issue_date",
        "date(day) AS forecast_date",
        *(
            f"{data_type.simpleString()}(daily.{name}[day_index]) AS {name}"
            for name, data_type in MEASURE_TYPES.items()
        ),
        *extra_columns,
    )


def flatten_files(files_df: DataFrame) -> DataFrame:
    """Return one row per valid file and day. A measure missing from a file is null in its rows."""
    return _explode_days(parse_files(files_df), "posexplode")


def rejected_files(inspected_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their rejection reason and raw body."""
    return inspected_df.filter("reason IS NOT NULL").select(*REJECTED_FILES.names)


def flatten_with_rejects(inspected_df: DataFrame) -> DataFrame:
    """Return one row per file and day. Files with no days get one row, with `reason` if any."""
    return _explode_days(
        inspected_df, "posexplode_outer", "modified_at", "reason", "body"
    )


class FileSummary(NamedTuple):
    """A compact summary of a job's input files: latest forecasts, rejected files and file count."""

    newest: DataFrame
    rejected: DataFrame
    file_count: int


def digest(files_df: DataFrame, scratch: ScratchTables) -> FileSummary:
    """Materialize the latest row per city and date, plus the rejected files, in a single scan.

    Files with no forecast days are keyed by path so they can share the deduplication shuffle.
    """
    inspected_df, get_file_count = observe_count(inspect_files(files_df))
    fallback_key = F.expr("IF(forecast_date IS NULL, file_path, NULL)")
    keyed_df = flatten_with_rejects(inspected_df).withColumn("dayless", fallback_key)
    latest_df = keep_latest_per_key(
        keyed_df, [*CITY_DATE_KEY, "dayless"], LANDING_ORDER
    )
    materialized_df = scratch.table(latest_df.drop("dayless"))
    latest_forecasts_df = materialized_df.filter("forecast_date IS NOT NULL").drop(
        "reason", "body"
    )
    return FileSummary(
        latest_forecasts_df, rejected_files(materialized_df), get_file_count()
    )


def to_archive_files(
    fetch_results_df: DataFrame, issue_date: date, landed_at: datetime
) -> DataFrame:
    """Convert saved fetch results to archive file rows, leaving each body unchanged."""
    return fetch_results_df.filter("status = 'saved'").select(
        file_names.archive_path("city_id", issue_date).alias("file_path"),
        timestamp_ntz_literal(landed_at).alias("modified_at"),
        "body",
        F.lit(issue_date).alias("issue_date"),
    )
