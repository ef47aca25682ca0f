"""Maintenance jobs: archive replay, incremental refresh, compaction and city ID merging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.dates import timestamp_ntz_literal
from gustline.operators.constraints import widen
from gustline.plans.history import compact_snapshots
from gustline.plans.incremental import LatestForecasts, with_upsert_actions
from gustline.plans.merge import MergedStore
from gustline.plans.replay import replay
from gustline.queries import DAY_BEFORE_RUN, FIRST_ARCHIVED_DAY, RUN_DAY
from gustline.queries.layers import (
    FLATTEN_BRONZE_SQL,
    MEASURE_COLUMNS_SQL,
    LATEST_WEATHER_SQL,
    SCORED_LATEST_WEATHER_SQL,
)
from gustline.queries.scoring import HISTORY_WITHOUT_NAN_SQL, WITH_RISK_SQL
from gustline.schemas import CITY_DATE_KEY
from gustline.sources.inputs import InputTables
from gustline.sources.workspace import new_workspace_path


def replay_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild stored risk scores by replaying ten daily runs from the archive."""
    files = InputTables(spark, data_dir).documents()
    return replay(
        files, new_workspace_path(spark, "replay"), FIRST_ARCHIVED_DAY, RUN_DAY
    ).read()


ROWS_OF_EACH_RUN_SQL = f"""
    SELECT * FROM (
        SELECT *, unnest(generate_series(
            DATE '{FIRST_ARCHIVED_DAY}', DATE '{RUN_DAY}', INTERVAL 1 DAY))::DATE AS run_day
        FROM ({FLATTEN_BRONZE_SQL}))
    WHERE run_day BETWEEN issue_date AND forecast_date
    QUALIFY row_number() OVER (PARTITION BY city_id, forecast_date, run_day
        ORDER BY issue_date DESC, file_path DESC, day_index DESC) = 1
"""

REPLAY_FROM_BRONZE_SQL = f"""
    SELECT city_id, forecast_date, run_day, issue_date, risk_score, risk_level,
        (forecast_date - run_day)::INT AS days_ahead
    FROM ({WITH_RISK_SQL.format(rows=ROWS_OF_EACH_RUN_SQL, top_gust=80)})
    WHERE risk_score IS NOT NULL
    QUALIFY run_day = max(run_day) OVER (PARTITION BY city_id, forecast_date)
"""


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two incremental refreshes and return each row's upsert action from the second.

    The first only sees files modified before DAY_BEFORE_RUN; the second sees all files.
    """
    files = InputTables(spark, data_dir).files()
    latest = LatestForecasts(spark, new_workspace_path(spark, "incremental"))
    latest.refresh(
        files.filter(F.col("modified_at") < timestamp_ntz_literal(DAY_BEFORE_RUN))
    )
    previous_snapshot = latest.table.read()
    latest.refresh(files)
    return with_upsert_actions(previous_snapshot, latest.table.read()).select(
        *CITY_DATE_KEY, "issue_date", "file_path", "risk_score", "risk_level", "action"
    )


INCREMENTAL_REFRESH_SQL = f"""
    WITH early AS (FROM weather_files WHERE modified_at < '{DAY_BEFORE_RUN}')
    SELECT city_id, forecast_date, now.issue_date, now.file_path, risk_score, risk_level,
        CASE WHEN earlier.file_path IS NULL THEN 'inserted'
            WHEN earlier.file_path = now.file_path THEN 'unchanged' ELSE 'updated' END AS action
    FROM ({SCORED_LATEST_WEATHER_SQL}) now
    LEFT JOIN (WITH weather_files AS (FROM early) FROM ({LATEST_WEATHER_SQL})) earlier
        USING (city_id, forecast_date)
"""


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all forecast snapshots into a single table and return it."""
    inputs = InputTables(spark, data_dir)
    path = new_workspace_path(spark, "snapshots")
    return compact_snapshots(inputs.history(), inputs.documents(), path).read()


UNION_SNAPSHOTS_SQL = f"""
    SELECT city_id, issue_date, forecast_date, fetch_id, fetched_at, file_path,
        {MEASURE_COLUMNS_SQL}
    FROM (({HISTORY_WITHOUT_NAN_SQL}) UNION ALL BY NAME ({FLATTEN_BRONZE_SQL}))
"""


def merge_city_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the forecast histories of cities stored under multiple IDs into new tables."""
    merged_store = MergedStore(spark, new_workspace_path(spark, "merged"))
    merged_store.rebuild(*InputTables(spark, data_dir).store())
    output_columns = ("id", "source_city_id", "risk_score", "risk_level", "merged_rows")
    return widen(merged_store.forecasts.read().select(*CITY_DATE_KEY, *output_columns))


MERGE_CITY_IDS_SQL = """
    WITH RECURSIVE places AS (
        SELECT id, trim(lower(strip_accents(city_ascii)), ' ') AS name,
            radians(lat::DOUBLE) AS north, radians(lng::DOUBLE) AS east
        FROM stored_cities WHERE abs(lat) <= 90 AND abs(lng) <= 180),
    matches AS (
        SELECT a.id AS here, b.id AS there FROM places a JOIN places b USING (name)
        WHERE sin((a.north - b.north) / 2) ** 2
            + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
            <= sin(5 / 6371 / 2) ** 2),
    reached AS (
        SELECT id, id AS here FROM stored_cities
        UNION SELECT id, there FROM reached JOIN matches USING (here)),
    runs AS (SELECT city_id AS here, max(run_date) AS last_run FROM stored_forecasts GROUP BY 1),
    survivors AS (
        SELECT id AS city_id, first(here ORDER BY last_run DESC NULLS LAST, here) AS survivor
        FROM reached LEFT JOIN runs USING (here) GROUP BY id)
    SELECT coalesce(survivor, f.city_id) AS city_id, forecast_date, id, f.city_id AS source_city_id,
        risk_score::DOUBLE AS risk_score, risk_level, count(*) OVER meeting AS merged_rows
    FROM stored_forecasts f LEFT JOIN survivors USING (city_id)
    WINDOW meeting AS (PARTITION BY coalesce(survivor, f.city_id), forecast_date)
    QUALIFY row_number() OVER (meeting ORDER BY run_date DESC, id DESC) = 1
"""
