"""Row-level risk scoring queries for the forecast history and stored forecasts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gustline.model import CODE_SEVERITIES, DEFAULT_MODEL, Ramp
from gustline.operators import gold
from gustline.schemas import CATEGORY_COLUMNS
from gustline.sources.inputs import InputTables

HISTORY_ROW_KEY = ("fetch_id", "city_id", "forecast_date")


def weather_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's four categories and calendar features relative to its issue date."""
    history = InputTables(spark, data_dir).history()
    enriched = gold.with_calendar(gold.with_categories(history), "issue_date")
    return enriched.selectExpr(
        *HISTORY_ROW_KEY, *CATEGORY_COLUMNS, "day_of_week", "is_weekend", "days_ahead"
    )


HISTORY_WITHOUT_NAN_SQL = """
    SELECT * REPLACE (
        if(isnan(temperature_2m_max), NULL, temperature_2m_max) AS temperature_2m_max,
        if(isnan(temperature_2m_min), NULL, temperature_2m_min) AS temperature_2m_min,
        if(isnan(precipitation_sum), NULL, precipitation_sum) AS precipitation_sum,
        if(isnan(wind_speed_10m_max), NULL, wind_speed_10m_max) AS wind_speed_10m_max,
        if(isnan(wind_gusts_10m_max), NULL, wind_gusts_10m_max) AS wind_gusts_10m_max)
    FROM forecast_history
"""

CATEGORY_COLUMNS_SQL = """
    CASE WHEN temperature_2m_max >= 45 THEN 'Extreme' WHEN temperature_2m_max >= 33 THEN 'Chaude'
        WHEN temperature_2m_max >= 20 THEN 'Moderee' ELSE 'Fraiche' END AS temperature_category,
    CASE WHEN precipitation_sum >= 35 THEN 'Forte' WHEN precipitation_sum >= 15 THEN 'Moderee'
        WHEN precipitation_sum > 0 THEN 'Faible' ELSE 'Aucune' END AS precipitation_category,
    CASE WHEN wind_gusts_10m_max >= 90 THEN 'Danger' WHEN wind_gusts_10m_max >= 30 THEN 'Fort'
        ELSE 'Normal' END AS wind_category,
    CASE WHEN weather_code = 0 THEN 'Ciel degage' WHEN weather_code BETWEEN 1 AND 3 THEN 'Nuageux'
        WHEN weather_code IN (45, 48) THEN 'Brouillard'
        WHEN weather_code BETWEEN 51 AND 67 THEN 'Pluie/Bruine'
        WHEN weather_code BETWEEN 71 AND 86 THEN 'Neige'
        WHEN weather_code IN (95, 96, 99) THEN 'Orage' ELSE 'Inconnu' END AS weather_category
"""

WEEKDAY_COLUMNS_SQL = """
    dayname(forecast_date) AS day_of_week, isodow(forecast_date) > 5 AS is_weekend
"""

WEATHER_CATEGORIES_SQL = f"""
    SELECT fetch_id, city_id, forecast_date, {CATEGORY_COLUMNS_SQL}, {WEEKDAY_COLUMNS_SQL},
        (forecast_date - issue_date)::INT AS days_ahead
    FROM ({HISTORY_WITHOUT_NAN_SQL})
"""


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's four sub-scores, overall risk score (0-100) and risk level."""
    score_columns = (
        "temp_score",
        "rain_score",
        "wind_score",
        "code_score",
        "risk_score",
        "risk_level",
    )
    return gold.with_risk(InputTables(spark, data_dir).history()).selectExpr(
        *HISTORY_ROW_KEY, *score_columns
    )


# Template: `rows` is a query returning the measures; `top_gust` is the wind ramp's upper bound.
WITH_RISK_SQL = f"""
    SELECT * EXCLUDE (mean),
        CASE WHEN mean IS NOT NULL THEN printf('%.1f', least(100, greatest(mean,
            0.6e0 * greatest(temp_score, rain_score, wind_score, code_score) + 0.4e0 * mean
        )))::DOUBLE END AS risk_score,
        CASE WHEN risk_score <= 25 THEN 'Faible' WHEN risk_score <= 50 THEN 'Modere'
            WHEN risk_score <= 75 THEN 'Eleve' ELSE 'Critique' END AS risk_level
    FROM (
        SELECT *,
            CASE WHEN temperature_2m_max IS NOT NULL THEN
                least(greatest((temperature_2m_max::DOUBLE - 33) / 12, 0), 1) * 100
            END AS temp_score,
            CASE WHEN precipitation_sum IS NOT NULL THEN
                least(greatest(precipitation_sum::DOUBLE / 35, 0), 1) * 100
            END AS rain_score,
            CASE WHEN wind_gusts_10m_max IS NOT NULL THEN
                least(greatest((wind_gusts_10m_max::DOUBLE - 30) / ({{top_gust}} - 30), 0), 1) * 100
            END AS wind_score,
            coalesce(
                map({[*CODE_SEVERITIES]}, {[*CODE_SEVERITIES.values()]})[weather_code], 10
            )::DOUBLE AS code_score,
            wind_score * 0.35e0 + rain_score * 0.35e0 + temp_score * 0.15e0 + code_score * 0.15e0
                AS mean
        FROM ({{rows}}))
"""

SCORED_HISTORY_SQL = WITH_RISK_SQL.format(rows=HISTORY_WITHOUT_NAN_SQL, top_gust=80)

RISK_SCORES_SQL = f"""
    SELECT fetch_id, city_id, forecast_date, temp_score, rain_score, wind_score, code_score,
        risk_score, risk_level
    FROM ({SCORED_HISTORY_SQL})
"""


def rescore_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore stored forecasts with the wind ramp extended to the 90 km/h danger threshold."""
    model = replace(DEFAULT_MODEL, wind_ramp=Ramp(30, 90))
    return gold.rescore_forecasts(InputTables(spark, data_dir).forecasts(), model)


STORED_WITH_OLD_RISK_SQL = """
    SELECT * EXCLUDE (risk_score, risk_level),
        risk_score::DOUBLE AS old_score, risk_level AS old_level
    FROM stored_forecasts
"""

RESCORE_WITH_MODEL_SQL = f"""
    SELECT city_id, forecast_date, old_score, old_level, risk_score AS new_score,
        risk_level AS new_level, risk_level != old_level AS level_changed
    FROM ({WITH_RISK_SQL.format(rows=STORED_WITH_OLD_RISK_SQL, top_gust=90)})
"""
