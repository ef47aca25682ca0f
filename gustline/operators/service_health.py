"""Weather service health: load and failures over time, retry sessions and unarchived responses.

Replies must already be deduplicated. The jobs in `gustline.streaming.replies` keep these metrics
up to date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions import file_names
from gustline.functions.dates import period_start

PERIOD_MINUTES = 10
SESSION_GAP_SECONDS = 60

_IS_SUCCESS_SQL = "coalesce(outcome = 'http' AND http_status < 400, false)"


def compute_period_totals(replies: DataFrame) -> DataFrame:
    """Aggregate requests, failures and response times per ten-minute tumbling window."""
    return replies.groupBy(
        period_start("requested_at", PERIOD_MINUTES).alias("window_start")
    ).agg(
        F.count("*").alias("requests"),
        F.expr("count_if(outcome != 'http') AS unanswered"),
        F.expr("count_if(outcome = 'http' AND http_status = 429) AS quota_refusals"),
        F.expr(
            "count_if(outcome = 'http' AND http_status >= 400 AND http_status != 429)"
        ).alias("http_errors"),
        F.expr("sum(elapsed_ms) / count(*) AS mean_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


def merge_session_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's consecutive request spans that are at most the session gap apart."""
    by_start = Window.partitionBy(*keys).orderBy("first_at")
    session_expiry = F.lag("last_at").over(by_start) + F.expr(
        f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
    )
    return (
        spans.withColumn("opens", F.col("first_at") > session_expiry)
        .withColumn("session", F.count_if("opens").over(by_start))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failures"),
            F.max_by("recovered", "last_at").alias("recovered"),
        )
        .drop("session")
    )


def daily_sessions(replies: DataFrame) -> DataFrame:
    """Sessionize each city's requests, splitting sessions at midnight.

    Apply `merge_session_spans` by city to merge sessions that cross midnight.

    Requests in the same minute always share a session, so they are pre-aggregated map-side. The
    window then sees at most one row per minute, regardless of a city's request volume.
    """
    minute_spans = replies.groupBy(
        "city_id", period_start("requested_at", 1).alias("minute")
    ).agg(
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count("*").alias("requests"),
        F.expr(f"count_if(NOT {_IS_SUCCESS_SQL}) AS failures"),
        F.expr(f"max_by({_IS_SUCCESS_SQL}, (requested_at, reply_id)) AS recovered"),
    )
    return merge_session_spans(
        minute_spans.withColumn("day", F.to_date("minute")), ["city_id", "day"]
    )


def to_response_events(replies: DataFrame) -> DataFrame:
    """Convert successful responses to events keyed by city and issue date."""
    return replies.filter(_IS_SUCCESS_SQL).selectExpr(
        "city_id",
        "date(requested_at) AS issue_date",
        "false AS is_file",
        "string(reply_id) AS name",
    )


def to_file_events(files: DataFrame) -> DataFrame:
    """Convert files with canonical archive names to events in the response event schema."""
    has_canonical_id = F.expr("string(city_id)") == file_names.extract_city_id_text(
        "name"
    )
    return files.select(
        file_names.extract_city_id().alias("city_id"),
        file_names.extract_issue_date().alias("issue_date"),
        F.lit(True).alias("is_file"),
        F.col("file_path").alias("name"),
    ).filter(F.isnotnull("issue_date") & has_canonical_id)


def reconcile(events: DataFrame) -> DataFrame:
    """Return response and file counts and archive status for each city-day with a response."""
    return (
        events.groupBy("city_id", "issue_date")
        .agg(
            F.expr("count_if(NOT is_file) AS answer_count"),
            F.expr("count_if(is_file) AS file_count"),
        )
        .filter("answer_count > 0")
        .withColumn("is_archived", F.col("file_count") > 0)
    )
