"""Queries for forecast revision history and forecast accuracy by lead time."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import audits, history, verification
from gustline.plans.history import write_level_versions
from gustline.queries.layers import MEASURE_COLUMNS_SQL
from gustline.queries.reports import IS_HIGH_SQL
from gustline.queries.scoring import (
    HISTORY_WITHOUT_NAN_SQL,
    SCORED_HISTORY_SQL,
    WITH_RISK_SQL,
)
from gustline.schemas import CITY_DATE_KEY, MEASURE_COLUMNS
from gustline.sources.inputs import InputTables
from gustline.sources.workspace import new_workspace_path

ISSUES_SQL = f"""
    SELECT *, (forecast_date - issue_date)::INT AS lead_days FROM ({SCORED_HISTORY_SQL})
    QUALIFY row_number() OVER (PARTITION BY city_id, forecast_date, issue_date
        ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

EARLY_AND_FINAL_SQL = f"""
    WITH issues AS ({ISSUES_SQL})
    SELECT early.lead_days, early, final
    FROM issues early JOIN issues final USING (city_id, forecast_date)
    WHERE early.lead_days > 0 AND final.lead_days = 0
"""


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for each city and date."""
    latest = history.latest_forecasts(InputTables(spark, data_dir).history())
    return latest.selectExpr(
        *CITY_DATE_KEY, "fetch_id", "issue_date", "fetched_at", *MEASURE_COLUMNS
    )


LATEST_FORECASTS_SQL = f"""
    SELECT city_id, forecast_date, fetch_id, issue_date, fetched_at, {MEASURE_COLUMNS_SQL}
    FROM ({HISTORY_WITHOUT_NAN_SQL})
    QUALIFY row_number() OVER (PARTITION BY city_id, forecast_date
        ORDER BY issue_date DESC, fetched_at DESC, fetch_id DESC) = 1
"""


def rescued_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incomplete latest forecasts by backfilling missing measures from older forecasts."""
    return history.backfill_missing_scores(InputTables(spark, data_dir).history())


FILLED_FORECASTS_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY city_id, forecast_date
            ORDER BY issue_date DESC, fetched_at DESC, fetch_id DESC) AS age
        FROM ({SCORED_HISTORY_SQL}))
    SELECT city_id, forecast_date, max(weather_code) FILTER (age = 1) AS weather_code,
        least(max(issue_date) FILTER (n.temperature_2m_max IS NOT NULL),
            max(issue_date) FILTER (n.precipitation_sum IS NOT NULL),
            max(issue_date) FILTER (n.wind_gusts_10m_max IS NOT NULL)) AS oldest_issue_date,
        arg_min(temperature_2m_max, age) AS temperature_2m_max,
        arg_min(precipitation_sum, age) AS precipitation_sum,
        arg_min(wind_gusts_10m_max, age) AS wind_gusts_10m_max
    FROM numbered n
    GROUP BY city_id, forecast_date
    HAVING count(risk_score) FILTER (age = 1) = 0
"""

RESCUED_SCORES_SQL = f"""
    SELECT city_id, forecast_date, oldest_issue_date, risk_score, risk_level
    FROM ({WITH_RISK_SQL.format(rows=FILLED_FORECASTS_SQL, top_gust=80)})
"""


def repeated_forecast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate forecast keys per issue date and count their distinct sets of measures."""
    return audits.find_duplicate_forecast_keys(InputTables(spark, data_dir).history())


REPEATED_FORECAST_KEYS_SQL = f"""
    SELECT city_id, issue_date, forecast_date, count(*) AS row_count,
        count(DISTINCT fetch_id) AS fetches, count(DISTINCT row({MEASURE_COLUMNS_SQL})) AS versions
    FROM ({HISTORY_WITHOUT_NAN_SQL})
    GROUP BY ALL
    HAVING row_count > 1
"""


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast changes between successive issue dates for each city and date."""
    return history.compute_revisions(InputTables(spark, data_dir).history())


FORECAST_REVISIONS_SQL = f"""
    SELECT * EXCLUDE (temperature_change, precipitation_change, gust_change),
        if(isfinite(temperature_change), temperature_change, NULL) AS temperature_change,
        if(isfinite(precipitation_change), precipitation_change, NULL) AS precipitation_change,
        if(isfinite(gust_change), gust_change, NULL) AS gust_change
    FROM (
        SELECT city_id, forecast_date, issue_date,
            lag(issue_date) OVER series AS previous_issue_date,
            risk_score, risk_score - lag(risk_score) OVER series AS score_change,
            temperature_2m_max - lag(temperature_2m_max) OVER series AS temperature_change,
            precipitation_sum - lag(precipitation_sum) OVER series AS precipitation_change,
            wind_gusts_10m_max - lag(wind_gusts_10m_max) OVER series AS gust_change
        FROM ({ISSUES_SQL})
        WINDOW series AS (PARTITION BY city_id, forecast_date ORDER BY issue_date))
"""


def risk_level_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of risk levels for each city and date."""
    path = new_workspace_path(spark, "level-versions")
    return write_level_versions(InputTables(spark, data_dir).history(), path).read()


RISK_LEVEL_VERSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, risk_level IS DISTINCT FROM lag(risk_level) OVER series AS is_change,
            lead(issue_date) OVER series AS next_issue
        FROM ({ISSUES_SQL}) WHERE risk_score IS NOT NULL
        WINDOW series AS (PARTITION BY city_id, forecast_date ORDER BY issue_date))
    SELECT city_id, forecast_date, version_no, risk_level, min(issue_date) AS valid_from,
        last(next_issue ORDER BY issue_date) AS valid_to, count(*) AS issue_count
    FROM (
        SELECT *, sum(is_change::INT) OVER (
            PARTITION BY city_id, forecast_date ORDER BY issue_date)::INT AS version_no
        FROM marked)
    GROUP BY ALL
"""


def forecast_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast as of 05:30 on the day before each delivery date."""
    return history.forecast_at_cutoff(InputTables(spark, data_dir).history())


FORECAST_AT_CUTOFF_SQL = f"""
    SELECT city_id, forecast_date, fetch_id, fetched_at, risk_score, risk_level
    FROM (SELECT DISTINCT city_id, forecast_date FROM forecast_history) LEFT JOIN (
        SELECT * FROM ({SCORED_HISTORY_SQL})
        WHERE fetched_at <= forecast_date - 1 + TIME '05:30:00'
        QUALIFY row_number() OVER (PARTITION BY city_id, forecast_date
            ORDER BY fetched_at DESC, fetch_id DESC) = 1) USING (city_id, forecast_date)
"""


def lead_time_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, MAE and RMSE against the same-day forecast, by measure and lead time."""
    return verification.compute_lead_time_errors(InputTables(spark, data_dir).history())


LEAD_TIME_ERRORS_SQL = f"""
    SELECT measure_name, lead_days, count(*) AS pair_count, round(avg(miss), 9) AS bias,
        round(avg(abs(miss)), 9) AS mae, round(sqrt(avg(miss * miss)), 9) AS rmse
    FROM (
        SELECT lead_days,
            early.temperature_2m_max - final.temperature_2m_max AS temperature_2m_max,
            early.precipitation_sum - final.precipitation_sum AS precipitation_sum,
            early.wind_gusts_10m_max - final.wind_gusts_10m_max AS wind_gusts_10m_max
        FROM ({EARLY_AND_FINAL_SQL}))
    UNPIVOT (miss FOR measure_name IN (temperature_2m_max, precipitation_sum, wind_gusts_10m_max))
    WHERE isfinite(miss)
    GROUP BY ALL
"""


def risk_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition rates from early to same-day risk levels, by lead time."""
    return verification.compute_level_transitions(
        InputTables(spark, data_dir).history()
    )


RISK_LEVEL_TRANSITIONS_SQL = f"""
    SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY lead_days, early_level) AS share
    FROM (
        SELECT lead_days, early.risk_level AS early_level, final.risk_level AS final_level,
            count(*) AS pair_count
        FROM ({EARLY_AND_FINAL_SQL})
        WHERE early.risk_score IS NOT NULL AND final.risk_score IS NOT NULL
        GROUP BY ALL)
"""


def warning_threshold_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, misses and false alarms by warning threshold, to choose one per lead time."""
    return verification.compute_threshold_skill(InputTables(spark, data_dir).history())


WARNING_THRESHOLD_SKILL_SQL = f"""
    SELECT lead_days, threshold,
        count(*) FILTER (early.risk_score > threshold AND final.risk_score > 50) AS hits,
        count(*) FILTER (final.risk_score > 50) - hits AS misses,
        count(*) FILTER (early.risk_score > threshold) - hits AS false_alarms,
        hits / nullif(hits + misses + false_alarms, 0) AS threat_score
    FROM (SELECT *, unnest(range(30, 75, 5))::INT AS threshold FROM ({EARLY_AND_FINAL_SQL}))
    WHERE early.risk_score IS NOT NULL AND final.risk_score IS NOT NULL
    GROUP BY lead_days, threshold
"""


def warning_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute warning lead times for each city and date with a high-risk same-day forecast."""
    return verification.compute_warning_notice(InputTables(spark, data_dir).history())


WARNING_NOTICE_SQL = f"""
    SELECT city_id, forecast_date, arg_min(risk_score, lead_days) AS final_score,
        max(lead_days) AS first_notice_days,
        max(lead_days) FILTER (last_calm IS NULL OR lead_days < last_calm) AS steady_notice_days
    FROM (
        SELECT *, min(lead_days) FILTER (NOT {IS_HIGH_SQL})
            OVER (PARTITION BY city_id, forecast_date) AS last_calm
        FROM ({ISSUES_SQL}) WHERE risk_score IS NOT NULL AND lead_days >= 0)
    WHERE {IS_HIGH_SQL}
    GROUP BY ALL
    HAVING min(lead_days) = 0
"""


def rain_probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast rain probability with the frequency of rain in same-day forecasts."""
    return verification.compute_rain_reliability(InputTables(spark, data_dir).history())


RAIN_PAIRS_SQL = f"""
    SELECT lead_days, early.precipitation_probability_max AS stated_probability,
        (final.precipitation_sum > 0)::INT AS rained
    FROM ({EARLY_AND_FINAL_SQL})
    WHERE stated_probability BETWEEN 0 AND 100
        AND isfinite(final.precipitation_sum) AND final.precipitation_sum >= 0
"""

RAIN_PROBABILITY_RELIABILITY_SQL = f"""
    SELECT lead_days, least(stated_probability // 10, 9) * 10 AS bin_start, count(*) AS pair_count,
        avg(stated_probability / 100) AS stated_chance, avg(rained) AS rain_share,
        avg(pow(stated_probability / 100 - rained, 2)) AS brier_score
    FROM ({RAIN_PAIRS_SQL})
    GROUP BY ALL
"""
