"""Queries that fetch and archive forecasts from recorded responses or the live service.

Set `spark.gustline.service.lanes` in the session config to control fetch concurrency.
"""

import logging
import math
import uuid
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.errors import QuotaExceededError
from gustline.operators.bronze import to_archive_files
from gustline.operators.cities import select_cities
from gustline.operators.fetching import FetchPolicy, InstantClock
from gustline.plans.fetch import FetchJob
from gustline.plans.layers import archive_documents, import_archive
from gustline.queries import DAY_BEFORE_RUN, LOAD_TIME, RUN_DAY
from gustline.queries.catalog import SELECTED_IDS_SQL
from gustline.sources.inputs import InputTables
from gustline.sources.lake import Lake
from gustline.sources.service import HttpService, RecordedService
from gustline.sources.workspace import new_workspace_path, shared_folder

log = logging.getLogger(__name__)

REPLY_STATUSES_SQL = """
    SELECT city_id, requested_at::DATE AS day, body,
        row_number() OVER (PARTITION BY city_id, day ORDER BY requested_at, reply_id) AS request,
        CASE WHEN outcome IN ('timeout', 'connection') THEN 'gave_up'
            WHEN outcome = 'http' AND http_status = 429 THEN 'quota'
            WHEN outcome = 'http' AND http_status < 400 AND json_valid(body) THEN 'saved'
            ELSE 'skipped' END AS status
    FROM (SELECT DISTINCT * FROM service_replies)
"""


def _get_service_setting(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(f"spark.gustline.service.{name}", None)


def _get_concurrency(spark: SparkSession) -> int:
    return int(_get_service_setting(spark, "lanes") or FetchPolicy.lanes)


def build_playback_options(inputs: InputTables, day: date) -> dict:
    """Build the service, policy and clock to replay one day's recorded responses without delays."""
    return {
        "service": RecordedService(inputs.replies(), day),
        "policy": FetchPolicy(
            lanes=_get_concurrency(inputs.spark), wave_seconds=math.inf
        ),
        "clock": InstantClock(),
    }


def _run_until_quota_exceeded(job: FetchJob, selected_cities: DataFrame) -> None:
    """Run a fetch job, logging a quota error instead of raising it. Its outcome status is 'quota'."""
    try:
        job.run(selected_cities)
    except QuotaExceededError as exc:
        log.error("the fetch failed: %s", exc)


def _get_fetch_outcomes(job: FetchJob, selected_cities: DataFrame) -> DataFrame:
    return job.progress(selected_cities).selectExpr(
        "city_id", "status", "requests AS attempts", "body"
    )


def _fetch_for_run_day(inputs: InputTables) -> FetchJob:
    job = FetchJob(
        inputs.spark,
        new_workspace_path(inputs.spark, "fetch"),
        **build_playback_options(inputs, RUN_DAY),
    )
    _run_until_quota_exceeded(job, select_cities(inputs.catalog()))
    return job


def fetch_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch a forecast for every selected city and return each city's stored outcome."""
    inputs = InputTables(spark, folder)
    return _get_fetch_outcomes(
        _fetch_for_run_day(inputs), select_cities(inputs.catalog())
    )


# Valid only for days without quota errors: which cities an aborted run misses is unspecified.
FETCH_FORECASTS_SQL = f"""
    WITH decisive AS (
        SELECT * FROM ({REPLY_STATUSES_SQL})
        WHERE day = '{RUN_DAY}' AND request <= 3 AND status != 'gave_up'
        QUALIFY request = min(request) OVER (PARTITION BY city_id))
    SELECT city_id, coalesce(status, 'gave_up') AS status, coalesce(request, 3)::INT AS attempts,
        CASE status WHEN 'saved' THEN body END AS body
    FROM ({SELECTED_IDS_SQL}) LEFT JOIN decisive USING (city_id)
"""


def fetch_resume_after_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the previous day's fetch after each quota error until every city has a final status."""
    inputs = InputTables(spark, folder)
    selected_cities = select_cities(inputs.catalog())
    job = FetchJob(
        spark,
        new_workspace_path(spark, "fetch"),
        **build_playback_options(inputs, DAY_BEFORE_RUN.date()),
    )
    while True:
        with suppress(QuotaExceededError):
            job.run(selected_cities)
            break
    return job.progress(selected_cities).select(
        "city_id", "status", "requests", "quota_stops", "body"
    )


FETCH_RESUME_AFTER_QUOTA_SQL = f"""
    WITH RECURSIVE replies AS (
        SELECT * FROM ({REPLY_STATUSES_SQL}) WHERE day = '{DAY_BEFORE_RUN.date()}'),
    steps AS (
        SELECT city_id, 'quota' AS status, 0 AS requests, 0 AS quota_stops, NULL::TEXT AS body,
            0 AS failures
        FROM ({SELECTED_IDS_SQL})
        UNION ALL
        SELECT s.city_id, coalesce(r.status, 'gave_up'), s.requests + 1,
            s.quota_stops + CASE r.status WHEN 'quota' THEN 1 ELSE 0 END,
            CASE r.status WHEN 'saved' THEN r.body END,
            CASE r.status WHEN 'quota' THEN 0 ELSE s.failures + 1 END
        FROM steps s LEFT JOIN replies r ON r.city_id = s.city_id AND r.request = s.requests + 1
        WHERE s.status = 'quota' OR (s.status = 'gave_up' AND s.failures < 3))
    SELECT * EXCLUDE (failures) FROM steps
    QUALIFY requests = max(requests) OVER (PARTITION BY city_id)
"""


def fetch_live_service(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch all selected cities from the live service and return each city's stored outcome.

    Set the endpoint in `spark.gustline.service.url` and, optionally, the rate limit in
    `spark.gustline.service.citiesPerSecond`. Without a URL this is a dry run, to avoid consuming
    quota by accident: it lists the cities to fetch, all with status 'not_reached'.

    Progress is checkpointed in `spark.gustline.service.progressDir` (default: the shared folder),
    keyed by run date, URL and input folder. Later calls fetch only the remaining cities.
    """
    url = _get_service_setting(spark, "url")
    rate_limit = float(
        _get_service_setting(spark, "citiesPerSecond") or FetchPolicy.cities_per_second
    )
    checkpoint_dir = (
        _get_service_setting(spark, "progressDir") or f"{shared_folder(spark)}/gustline"
    )
    job_name = (
        f"fetch-{RUN_DAY}-{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {folder}').hex}"
    )
    policy = FetchPolicy(cities_per_second=rate_limit, lanes=_get_concurrency(spark))
    job = FetchJob(spark, f"{checkpoint_dir}/{job_name}", HttpService(url), policy)
    selected_cities = select_cities(InputTables(spark, folder).catalog())
    if url:
        _run_until_quota_exceeded(job, selected_cities)
    else:
        log.warning("spark.gustline.service.url is not set, so nothing is fetched")
    return _get_fetch_outcomes(job, selected_cities)


def archive_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the run date's responses and list every file with its action and content hash."""
    inputs = InputTables(spark, folder)
    outcomes_df = _fetch_for_run_day(inputs).outcomes.read()
    lake = Lake(spark, new_workspace_path(spark, "lake"))
    import_archive(lake, inputs.files())
    existing_df = lake.bronze.read([RUN_DAY]).selectExpr(
        "file_path", "'replaced' AS action"
    )
    archive_documents(lake, outcomes_df, RUN_DAY, LOAD_TIME)

    written_df = to_archive_files(outcomes_df, RUN_DAY, LOAD_TIME).select("file_path")
    actions_df = written_df.join(existing_df, "file_path", "left").fillna(
        {"action": "added"}
    )
    checksums_df = lake.bronze.read().select(
        "file_path", F.sha2("body", 256).alias("body_sha256")
    )
    return checksums_df.join(actions_df, "file_path", "left").selectExpr(
        "file_path", "coalesce(action, 'kept') AS action", "body_sha256"
    )


ARCHIVE_AFTER_FETCH_SQL = f"""
    SELECT file_path, coalesce(saved.body, kept.body) AS body,
        CASE WHEN saved.body IS NULL THEN 'kept' WHEN kept.body IS NULL THEN 'added'
            ELSE 'replaced' END AS action
    FROM weather_files kept FULL JOIN (
        SELECT 'bronze/weather_' || city_id || '_{RUN_DAY}.json' AS file_path, body
        FROM ({FETCH_FORECASTS_SQL}) WHERE status = 'saved') saved USING (file_path)
"""

ARCHIVE_BRONZE_SQL = f"""
    SELECT file_path, action, sha256(body) AS body_sha256 FROM ({ARCHIVE_AFTER_FETCH_SQL})
"""
