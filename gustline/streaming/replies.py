"""Streaming jobs over the weather service's responses, for operational monitoring of fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.dates import period_start
from gustline.operators import service_health
from gustline.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    struct_of,
)
from gustline.sources.tables import BucketSpec, DatePartitionedTable
from gustline.streaming.jobs import NUM_BUCKETS, IncrementalAggregate, StreamJob

REQUESTS = struct_of(
    reply_id=LONG,
    city_id=LONG,
    requested_at=TIMESTAMP,
    outcome=STRING,
    http_status=INT,
    elapsed_ms=INT,
    window_start=TIMESTAMP,
    day=DATE,
)
WINDOW_METRICS = struct_of(
    window_start=TIMESTAMP,
    requests=LONG,
    unanswered=LONG,
    quota_refusals=LONG,
    http_errors=LONG,
    mean_elapsed_ms=DOUBLE,
    max_elapsed_ms=INT,
    day=DATE,
)
SESSIONS = struct_of(
    city_id=LONG,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    requests=LONG,
    failures=LONG,
    recovered=BOOLEAN,
    day=DATE,
)
ARCHIVE_EVENTS = struct_of(city_id=LONG, issue_date=DATE, is_file=BOOLEAN, name=STRING)
RECONCILED = struct_of(
    city_id=LONG,
    issue_date=DATE,
    answer_count=LONG,
    file_count=LONG,
    is_archived=BOOLEAN,
)


def _prepare_requests(replies: DataFrame) -> DataFrame:
    """Drop the response body and add the window start and request date."""
    return replies.drop("body").withColumns(
        {
            "window_start": period_start("requested_at", service_health.PERIOD_MINUTES),
            "day": F.to_date("requested_at"),
        }
    )


def fetch_monitor(
    replies: DataFrame, path: str, buckets: int = NUM_BUCKETS
) -> StreamJob:
    """Maintain request, failure and rate-limit metrics per ten-minute window."""
    spark = replies.sparkSession
    by_window = BucketSpec("window_start", buckets)
    metrics = IncrementalAggregate(
        events=DatePartitionedTable(
            spark, f"{path}/requests", REQUESTS, "day", by_window
        ),
        table=DatePartitionedTable(
            spark, f"{path}/periods", WINDOW_METRICS, "day", by_window
        ),
        event_key=["reply_id"],
        derive=lambda requests: service_health.compute_period_totals(
            requests
        ).withColumn("day", F.to_date("window_start")),
    )
    requests = _prepare_requests(replies)
    return StreamJob(
        requests, metrics.absorb, lambda: metrics.table.read().drop("day"), path
    )


def retry_sessions(
    replies: DataFrame, path: str, buckets: int = NUM_BUCKETS
) -> StreamJob:
    """Sessionize each city's requests. The result contains only sessions with a failure.

    Stored sessions are split at midnight, so that a batch changes only its own date partitions.
    """
    spark = replies.sparkSession
    by_city = BucketSpec("city_id", buckets)
    sessions = IncrementalAggregate(
        events=DatePartitionedTable(
            spark, f"{path}/requests", REQUESTS, "day", by_city
        ),
        table=DatePartitionedTable(spark, f"{path}/sessions", SESSIONS, "day", by_city),
        event_key=["reply_id"],
        derive=service_health.daily_sessions,
    )

    def read_sessions_with_failures() -> DataFrame:
        return service_health.merge_session_spans(
            sessions.table.read(), ["city_id"]
        ).filter("failures > 0")

    return StreamJob(
        _prepare_requests(replies), sessions.absorb, read_sessions_with_failures, path
    )


def archive_reconciliation(
    replies: DataFrame, files: DataFrame, path: str, buckets: int = NUM_BUCKETS
) -> StreamJob:
    """Reconcile responses with landed files, to find fetches that have a response but no file.

    The two streams are unioned and counted per city and day. A join would pair every response
    for a frequently fetched city with every one of its files.
    """
    spark = replies.sparkSession
    by_city = BucketSpec("city_id", buckets)
    reconciliation = IncrementalAggregate(
        events=DatePartitionedTable(
            spark, f"{path}/events", ARCHIVE_EVENTS, "issue_date", by_city
        ),
        table=DatePartitionedTable(
            spark, f"{path}/reconciled", RECONCILED, "issue_date", by_city
        ),
        event_key=["is_file", "name"],
        derive=service_health.reconcile,
    )
    events = service_health.to_response_events(replies).unionByName(
        service_health.to_file_events(files)
    )
    return StreamJob(events, reconciliation.absorb, reconciliation.table.read, path)
