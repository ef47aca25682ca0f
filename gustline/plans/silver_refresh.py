"""Incrementally refresh silver from the lake's archive, parsing only the changed issue dates.

Parsed rows are stored by issue date alongside the archive. When a date's files change, all of its
rows are overwritten. If a file was truncated or corrupted, silver therefore falls back to older
forecasts, just as it would in a full rebuild.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators import bronze, silver
from gustline.plans.layers import publish_silver
from gustline.schemas import CITY_ATTRIBUTES, SILVER
from gustline.sources.archive import repartition_if_skewed
from gustline.sources.lake import Lake
from gustline.sources.workspace import ScratchTables

_WEATHER_COLUMNS = [name for name in SILVER.names if name not in CITY_ATTRIBUTES]


class ParsedIssue(NamedTuple):
    """The archive version, file count and forecast date range of a parsed issue date."""

    version: list[str]
    files: int = 0
    first_day: str = str(date.max)
    last_day: str = str(date.min)


def refresh_silver(
    lake: Lake, strict: bool = False, file_format: str = "parquet"
) -> dict[str, int]:
    """Run the incremental equivalent of `write_silver` over the lake's whole archive.

    The returned counts include `parsed_files`. The checkpoint is committed last, so a failed run
    is safe to retry.
    """
    checkpoint = lake.parsed_issues.latest()
    versions = lake.bronze.versions()
    previous_issues = {
        day: ParsedIssue(*issue)
        for day, issue in checkpoint.content.get("issues", {}).items()
    }
    issues = {
        day: issue
        for day, issue in previous_issues.items()
        if issue.version == versions.get(day)
    }
    changed_days = (versions.keys() | previous_issues.keys()) - issues.keys()
    updated_issues = _parse_issues(lake, changed_days, versions) if changed_days else {}
    issues |= updated_issues

    since = None
    if (
        lake.silver.exists()
        and checkpoint.content.get("silver") == lake.silver.current_folder()
    ):
        affected = [
            *updated_issues.values(),
            *(previous_issues[day] for day in changed_days & previous_issues.keys()),
        ]
        since = min((issue.first_day for issue in affected), default=str(date.max))
    with ScratchTables(lake.spark) as scratch:
        summary = bronze.FileSummary(
            scratch.table(_newest(lake, issues, since)),
            bronze.rejected_files(lake.parsed.read()),
            sum(issue.files for issue in issues.values()),
        )
        counts = publish_silver(lake, summary, strict, file_format)
    lake.parsed_issues.publish(
        {"issues": issues, "silver": lake.silver.current_folder()}, checkpoint
    )
    return counts | {
        "parsed_files": sum(issue.files for issue in updated_issues.values())
    }


def _parse_issues(
    lake: Lake, days: set[str], versions: dict[str, list[str]]
) -> dict[str, ParsedIssue]:
    inspected_df = bronze.inspect_files(repartition_if_skewed(lake.bronze.read(days)))
    lake.parsed.replace_days(bronze.flatten_with_rejects(inspected_df), also=days)
    stats_df = (
        lake.parsed.read(days)
        .groupBy(lake.parsed.part())
        .agg(
            F.expr("count_if(coalesce(day_index, 0) = 0)"),
            F.expr(f"coalesce(string(min(forecast_date)), '{date.max}')"),
            F.expr(f"coalesce(string(max(forecast_date)), '{date.min}')"),
        )
    )
    stats_by_day = {day: values for day, *values in stats_df.collect()}
    return {
        day: ParsedIssue(versions[day], *stats_by_day.get(day, ()))
        for day in days & versions.keys()
    }


def _newest(lake: Lake, issues: dict[str, ParsedIssue], since: str | None) -> DataFrame:
    """Return the latest forecast per city and date, reusing silver for dates before `since`."""
    if since is None:
        parsed_df = lake.parsed.read().filter("forecast_date IS NOT NULL")
        return silver.newest_per_city_day(parsed_df).select(*_WEATHER_COLUMNS)
    needs_refresh = F.col("forecast_date") >= F.lit(since).cast("date")
    parsed_df = lake.parsed.read(
        day for day, issue in issues.items() if issue.last_day >= since
    )
    latest_df = silver.newest_per_city_day(parsed_df.filter(needs_refresh)).select(
        *_WEATHER_COLUMNS
    )
    return (
        lake.silver.read()
        .filter(~needs_refresh)
        .select(*_WEATHER_COLUMNS)
        .union(latest_df)
    )
