"""Nearest-neighbour queries: safe cities to divert to, and risk estimates for towns without forecasts.

Distances are great-circle. Locations with invalid coordinates are excluded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.risk import is_high, is_safe
from gustline.operators.cities import COUNTRY, filter_by_country
from gustline.operators.gold import is_past
from gustline.operators.proximity import (
    DENSE_THRESHOLD,
    with_cartesian_coords,
    get_city_points,
    find_nearest_neighbours,
)
from gustline.schemas import CITY_DATE_KEY


def find_nearest_safe_city(
    forecasts: DataFrame,
    cities: DataFrame,
    radius_km: float = 50,
    crowd_size: int = DENSE_THRESHOLD,
) -> DataFrame:
    """For each high-risk city-day, find the nearest city safe that day, or null if none is in range."""
    city_days = forecasts.join(get_city_points(cities), "city_id")
    high_risk_days = city_days.filter(is_high()).select(*CITY_DATE_KEY, "x", "y", "z")
    safe_days = city_days.filter(is_safe()).selectExpr(
        "forecast_date", "city_id AS safe_city_id", "risk_score", "x", "y", "z"
    )
    nearest_safe = find_nearest_neighbours(
        high_risk_days,
        safe_days,
        radius_km,
        search_id="city_id",
        point_id="safe_city_id",
        keys=["forecast_date"],
        crowd_size=crowd_size,
    )
    return high_risk_days.join(nearest_safe, list(CITY_DATE_KEY), "left").selectExpr(
        *CITY_DATE_KEY,
        "safe_city_id",
        "metres / 1000 AS distance_km",
        "double(risk_score) AS safe_score",
    )


def estimate_small_town_risk(
    catalog: DataFrame,
    forecasts: DataFrame,
    cities: DataFrame,
    as_of: date,
    country: str = COUNTRY,
    radius_km: float = 50,
    cities_per_town: int = 3,
    crowd_size: int = DENSE_THRESHOLD,
) -> DataFrame:
    """Interpolate upcoming risk scores from nearby cities for catalog entries not in `cities`.

    Uses inverse squared distance weighting, with distances clamped to a minimum of 1 km.
    """
    catalog_points = with_cartesian_coords(filter_by_country(catalog, country))
    # Rows with a null id bypass the join, where they would all be shuffled to one partition.
    towns_with_id = catalog_points.filter("id IS NOT NULL").join(
        cities, "id", "left_anti"
    )
    towns = towns_with_id.unionByName(catalog_points.filter("id IS NULL"))
    upcoming = forecasts.filter(~is_past(as_of)).join(
        get_city_points(cities), "city_id"
    )
    neighbours = find_nearest_neighbours(
        towns.select("src_order", "city_ascii", "x", "y", "z").withColumn(
            "forecast_date", F.explode(_distinct_forecast_dates(upcoming))
        ),
        upcoming.select(*CITY_DATE_KEY, "risk_score", "x", "y", "z"),
        radius_km,
        search_id="src_order",
        point_id="city_id",
        keys=["forecast_date"],
        count=cities_per_town,
        crowd_size=crowd_size,
    )
    return (
        neighbours.withColumn("weight", F.expr("pow(greatest(distance_km, 1), -2)"))
        .groupBy("src_order", "forecast_date", "city_ascii")
        .agg(
            F.expr("int(count(*)) AS cities_used"),
            F.expr("sum(weight * risk_score) / sum(weight) AS estimated_score"),
        )
    )


def _distinct_forecast_dates(forecasts: DataFrame) -> Column:
    """Return the distinct forecast dates as one array, whose size is bounded by the date range."""
    return forecasts.agg(F.collect_set("forecast_date")).scalar()
