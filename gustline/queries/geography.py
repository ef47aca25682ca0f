"""Geospatial proximity queries."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import fetch_points, geography, networks, outliers
from gustline.queries import RUN_DAY
from gustline.queries.reports import IS_HIGH_SQL, IS_SAFE_SQL
from gustline.sources.inputs import InputTables

IS_ON_GLOBE_SQL = "abs(lat) <= 90 AND abs(lng) <= 180"

# Haversine distance in km between locations `a` and `b`.
DISTANCE_SQL = """
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2))))
"""

# Half a degree of latitude exceeds 50 km, so the range join cannot miss a match.
CITIES_WITHIN_50_KM_SQL = f"""
    WITH places AS (FROM stored_cities WHERE {IS_ON_GLOBE_SQL})
    SELECT a.id AS city_id, b.id AS other_id, {DISTANCE_SQL} AS km
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5
    WHERE a.id != b.id AND km <= 50
"""


def nearest_safe_city(spark: SparkSession, folder: str) -> DataFrame:
    """For each high-risk city-day, find the nearest safe city within 50 km to reroute deliveries."""
    return geography.find_nearest_safe_city(*InputTables(spark, folder).store())


NEAREST_SAFE_CITY_SQL = f"""
    SELECT city_id, forecast_date, other_id AS safe_city_id,
        round(km * 1000) / 1000 AS distance_km, safe_score
    FROM stored_forecasts LEFT JOIN (
        SELECT near.*, forecast_date, risk_score::DOUBLE AS safe_score
        FROM ({CITIES_WITHIN_50_KM_SQL}) near JOIN stored_forecasts f ON f.city_id = other_id
        WHERE {IS_SAFE_SQL}) USING (city_id, forecast_date)
    WHERE {IS_HIGH_SQL} AND city_id IN (SELECT id FROM stored_cities WHERE {IS_ON_GLOBE_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY city_id, forecast_date ORDER BY distance_km, other_id) = 1
"""


def small_town_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate upcoming risk for towns without forecasts from their three nearest cities."""
    inputs = InputTables(spark, folder)
    return geography.estimate_small_town_risk(
        inputs.catalog(), *inputs.store(), RUN_DAY
    )


SMALL_TOWN_RISK_SQL = f"""
    WITH towns AS (
        FROM city_catalog ANTI JOIN stored_cities USING (id)
        WHERE country = 'Morocco' AND {IS_ON_GLOBE_SQL}),
    used AS (
        SELECT src_order, forecast_date, a.city_ascii, risk_score, {DISTANCE_SQL} AS km
        FROM towns a
        JOIN (FROM stored_cities WHERE {IS_ON_GLOBE_SQL}) b
            ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5
        JOIN stored_forecasts ON city_id = b.id
        WHERE forecast_date >= '{RUN_DAY}' AND km <= 50
        QUALIFY row_number() OVER (
            PARTITION BY src_order, forecast_date ORDER BY round(km * 1000), b.id) <= 3)
    SELECT src_order, forecast_date, city_ascii, count(*)::INT AS cities_used,
        sum(risk_score / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS estimated_score
    FROM used
    GROUP BY ALL
"""


def neighbour_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find temperatures that deviate by over 8 degrees from the median of cities within 25 km."""
    return outliers.find_neighbour_outliers(*InputTables(spark, folder).store())


NEIGHBOUR_OUTLIERS_SQL = f"""
    SELECT * REPLACE (
        temperature_2m_max::DOUBLE AS temperature_2m_max,
        neighbour_median::DOUBLE AS neighbour_median)
    FROM (
        SELECT own.city_id, own.forecast_date, own.temperature_2m_max, count(*) AS neighbour_count,
            median(other.temperature_2m_max::DECIMAL(5, 2)) AS neighbour_median
        FROM stored_forecasts own
        JOIN ({CITIES_WITHIN_50_KM_SQL}) near ON near.city_id = own.city_id
        JOIN stored_forecasts other
            ON other.city_id = other_id AND other.forecast_date = own.forecast_date
        WHERE km <= 25 AND other.temperature_2m_max IS NOT NULL
        GROUP BY ALL)
    WHERE neighbour_count >= 3 AND abs(temperature_2m_max - neighbour_median) > 8
"""


def storm_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster high-risk city-days into storm systems by proximity in space and time."""
    return networks.find_storm_systems(*InputTables(spark, folder).store())


def storm_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each storm system's daily position, coverage and distance moved."""
    return networks.compute_storm_tracks(
        storm_systems(spark, folder), InputTables(spark, folder).cities()
    )


def safe_route_legs(spark: SparkSession, folder: str) -> DataFrame:
    """For each upcoming day, compute routes from a depot to safe cities, avoiding high-risk ones."""
    return networks.compute_safe_route_legs(
        *InputTables(spark, folder).store(), RUN_DAY
    )


def shared_fetch_points(spark: SparkSession, folder: str) -> DataFrame:
    """Map cities to a larger city within 10 km whose forecast they can reuse to save API quota."""
    return fetch_points.assign_fetch_points(InputTables(spark, folder).cities())
