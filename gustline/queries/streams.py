"""Streaming queries that replay the input tables in micro-batches, with a restart in between."""

from pyspark.sql import DataFrame, SparkSession

from gustline.queries.layers import MEASURE_COLUMNS_SQL, LATEST_WEATHER_SQL
from gustline.queries.reports import IS_HIGH_SQL
from gustline.queries.scoring import HISTORY_WITHOUT_NAN_SQL, SCORED_HISTORY_SQL
from gustline.schemas import CITY_DATE_KEY, MEASURE_COLUMNS
from gustline.sources.inputs import InputTables
from gustline.sources.workspace import new_workspace_path
from gustline.streaming import forecasts, replies
from gustline.streaming.backfill import BackfillSource, backfill

DISTINCT_REPLIES_SQL = """
    SELECT DISTINCT *, (outcome = 'http' AND http_status < 400) IS TRUE AS is_good
    FROM service_replies
"""


def _create_feed(df: DataFrame) -> BackfillSource:
    return BackfillSource(df, new_workspace_path(df.sparkSession, "feed"))


def _create_arrival_order_feed(files_df: DataFrame) -> BackfillSource:
    path = new_workspace_path(files_df.sparkSession, "feed")
    return BackfillSource(files_df, path, order=("modified_at", "file_path"))


def stream_bronze_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest archive files incrementally, keeping the latest forecast per city and date."""
    files_source = _create_arrival_order_feed(InputTables(spark, input_dir).files())
    job = forecasts.bronze_ingest(
        files_source.stream, new_workspace_path(spark, "ingest")
    )
    return backfill(job, [files_source]).selectExpr(
        *CITY_DATE_KEY, "issue_date", "file_path", *MEASURE_COLUMNS
    )


STREAM_BRONZE_INGEST_SQL = f"""
    SELECT city_id, forecast_date, issue_date, file_path, {MEASURE_COLUMNS_SQL}
    FROM ({LATEST_WEATHER_SQL})
"""


def stream_risk_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score and upsert incoming forecasts. An older issue never overwrites a newer one."""
    inputs = InputTables(spark, input_dir)
    history_source = _create_feed(inputs.history())
    job = forecasts.risk_upsert(
        history_source.stream, inputs.cities, new_workspace_path(spark, "upsert")
    )
    return backfill(job, [history_source]).selectExpr(
        *CITY_DATE_KEY,
        "city_ascii",
        "fetch_id",
        "issue_date",
        "risk_score",
        "risk_level",
        "days_ahead",
    )


STREAM_RISK_UPSERT_SQL = f"""
    SELECT city_id, forecast_date, city_ascii, fetch_id, issue_date, risk_score, risk_level,
        (forecast_date - issue_date)::INT AS days_ahead
    FROM ({SCORED_HISTORY_SQL}) JOIN stored_cities ON id = city_id
    WHERE risk_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id, forecast_date
        ORDER BY issue_date DESC, fetched_at DESC, fetch_id DESC) = 1
"""


def stream_distinct_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append incoming forecasts exactly once, deduplicating redelivered fetches."""
    history_source = _create_feed(InputTables(spark, input_dir).history())
    job = forecasts.distinct_history(
        history_source.stream, new_workspace_path(spark, "history")
    )
    return backfill(job, [history_source]).selectExpr(
        "fetch_id",
        "forecast_date",
        "city_id",
        "issue_date",
        "fetched_at",
        *MEASURE_COLUMNS,
    )


STREAM_DISTINCT_HISTORY_SQL = f"""
    SELECT DISTINCT fetch_id, forecast_date, city_id, issue_date, fetched_at, {MEASURE_COLUMNS_SQL}
    FROM ({HISTORY_WITHOUT_NAN_SQL})
"""


def stream_risk_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raise an alert when a city-day becomes high risk, and clear it when it no longer is."""
    history_source = _create_feed(InputTables(spark, input_dir).history())
    job = forecasts.risk_alerts(
        history_source.stream, new_workspace_path(spark, "alerts")
    )
    return backfill(job, [history_source])


STREAM_RISK_ALERTS_SQL = f"""
    SELECT city_id, forecast_date, fetch_id, fetched_at,
        if({IS_HIGH_SQL}, 'raised', 'cleared') AS alert, risk_score
    FROM (SELECT DISTINCT * FROM ({SCORED_HISTORY_SQL}))
    WHERE risk_score IS NOT NULL
    QUALIFY alert != lag(alert, 1, 'cleared') OVER (
        PARTITION BY city_id, forecast_date ORDER BY fetched_at, fetch_id)
"""


def stream_fetch_monitor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count requests, failures and rate-limited responses in ten-minute tumbling windows."""
    responses_source = _create_feed(
        InputTables(spark, input_dir).replies().drop("body")
    )
    job = replies.fetch_monitor(
        responses_source.stream, new_workspace_path(spark, "monitor")
    )
    return backfill(job, [responses_source])


STREAM_FETCH_MONITOR_SQL = f"""
    SELECT time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start, count(*) AS requests,
        count(*) FILTER (outcome != 'http') AS unanswered,
        count(*) FILTER (outcome = 'http' AND http_status = 429) AS quota_refusals,
        count(*) FILTER (outcome = 'http' AND http_status >= 400 AND http_status != 429)
            AS http_errors,
        avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
    FROM ({DISTINCT_REPLIES_SQL})
    GROUP BY ALL
"""


def stream_retry_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each city's request sessions that contain a failure, and whether they recovered."""
    responses_source = _create_feed(
        InputTables(spark, input_dir).replies().drop("body")
    )
    job = replies.retry_sessions(
        responses_source.stream, new_workspace_path(spark, "sessions")
    )
    return backfill(job, [responses_source])


STREAM_RETRY_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, requested_at - lag(requested_at) OVER (
            PARTITION BY city_id ORDER BY requested_at, reply_id) > INTERVAL 60 SECOND AS opens
        FROM ({DISTINCT_REPLIES_SQL}))
    SELECT city_id, min(requested_at) AS first_at, max(requested_at) AS last_at,
        count(*) AS requests, count(*) FILTER (NOT is_good) AS failures,
        last(is_good ORDER BY requested_at, reply_id) AS recovered
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (
            PARTITION BY city_id ORDER BY requested_at, reply_id) AS session
        FROM marked)
    GROUP BY city_id, session
    HAVING failures > 0
"""


def stream_archive_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile service responses with archive files to find responses that were not archived."""
    inputs = InputTables(spark, input_dir)
    responses_source = _create_feed(inputs.replies().drop("body"))
    files_source = _create_arrival_order_feed(inputs.files().drop("body"))
    path = new_workspace_path(spark, "reconciliation")
    job = replies.archive_reconciliation(
        responses_source.stream, files_source.stream, path
    )
    return backfill(job, [responses_source, files_source])


STREAM_ARCHIVE_RECONCILIATION_SQL = f"""
    SELECT city_id, issue_date, answer_count, count(file_path) AS file_count,
        file_count > 0 AS is_archived
    FROM (
        SELECT city_id, requested_at::DATE AS issue_date, count(*) AS answer_count
        FROM ({DISTINCT_REPLIES_SQL}) WHERE is_good GROUP BY ALL)
    LEFT JOIN weather_files
        ON split_part(file_path, '/', -1) = concat('weather_', city_id, '_', issue_date, '.json')
    GROUP BY city_id, issue_date, answer_count
"""
