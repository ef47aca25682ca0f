"""The six standard reports over the stored tables.

Reports identify cities by name, so IDs that share a name are merged. Forecasts are reduced to one
row per city before joining to cities, so the join runs at city grain rather than city-day grain.
Every ranking has a full tie-break, which makes it deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import rounded_mean_of_tenths, tenths
from gustline.functions.risk import is_high
from gustline.operators.keyed import keep_first_per_key

TOP_N = 10


def with_city_attributes(
    df: DataFrame, cities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the stored city's name, coordinates and population by joining on `city_id`."""
    return df.join(cities.withColumnRenamed("id", "city_id"), "city_id", how)


def compute_city_totals(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate forecasts to one row per city, with totals that can be re-aggregated by name."""
    totals = forecasts.groupBy("city_id").agg(
        F.count("*").alias("days"),
        F.sum(tenths("risk_score")).alias("score_tenths"),
        F.count_if(is_high()).alias("high_days"),
        F.expr("double(max(temperature_2m_max)) AS hottest"),
        F.expr("min(forecast_date) AS first_date"),
        F.expr("max(forecast_date) AS last_date"),
    )
    return with_city_attributes(totals, cities)


def hottest_cities(
    forecasts: DataFrame, cities: DataFrame, top: int = TOP_N
) -> DataFrame:
    """Return the top city names by maximum temperature. Nulls sort first, as in SQL's DESC."""
    return (
        compute_city_totals(forecasts, cities)
        .groupBy("city_ascii")
        .agg(F.max("hottest").alias("temp_max_prevue"))
        .orderBy(F.desc_nulls_first("temp_max_prevue"), "city_ascii")
        .limit(top)
    )


def wettest_city_days(
    forecasts: DataFrame, cities: DataFrame, top: int = TOP_N
) -> DataFrame:
    """Return the top city-days by precipitation. A city may appear more than once."""
    return (
        with_city_attributes(forecasts.filter("precipitation_sum > 0"), cities)
        .orderBy(F.desc("precipitation_sum"), "city_ascii", "forecast_date", "city_id")
        .limit(top)
        .selectExpr(
            "city_ascii",
            "forecast_date AS date",
            "double(precipitation_sum) AS precipitation_sum",
        )
    )


def riskiest_cities(
    forecasts: DataFrame, cities: DataFrame, top: int = TOP_N
) -> DataFrame:
    """Return the top city names by mean risk score, which is rounded before ranking."""
    mean_score = rounded_mean_of_tenths(F.sum("score_tenths"), F.sum("days"))
    return (
        compute_city_totals(forecasts, cities)
        .groupBy("city_ascii")
        .agg(mean_score.alias("risk_score_moyen"))
        .orderBy(F.desc("risk_score_moyen"), "city_ascii")
        .limit(top)
    )


def riskiest_days(forecasts: DataFrame) -> DataFrame:
    """Return the mean score and high-risk city count per date and `days_ahead`, riskiest first.

    The stored `days_ahead` is as of each row's last load, so one date can have several rows.
    """
    mean_score = rounded_mean_of_tenths(F.sum(tenths("risk_score")), F.count("*"))
    return (
        forecasts.groupBy(
            F.expr("forecast_date AS date"), F.expr("int(days_ahead) AS days_ahead")
        )
        .agg(
            mean_score.alias("risk_score_moyen_du_jour"),
            F.count_if(is_high()).alias("nb_villes_a_risque"),
        )
        .orderBy(
            F.desc("risk_score_moyen_du_jour"), "date", F.asc_nulls_last("days_ahead")
        )
    )


def worst_day_per_city(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the highest-scoring day per city name, sorted by name. Ties go to the earliest day."""
    risk_order = [F.desc("risk_score"), "forecast_date"]
    worst_per_id = with_city_attributes(
        keep_first_per_key(forecasts, ["city_id"], risk_order), cities
    )
    return (
        keep_first_per_key(worst_per_id, ["city_ascii"], [*risk_order, "city_id"])
        .selectExpr(
            "city_ascii",
            "forecast_date AS date",
            "double(risk_score) AS risk_score",
            "risk_level",
        )
        .orderBy("city_ascii")
    )


def global_summary(forecasts: DataFrame) -> DataFrame:
    """Return one row with the distinct city count and the maximum temperature and precipitation."""
    return forecasts.selectExpr(
        "count(DISTINCT city_id) AS nombre_villes",
        "double(max(temperature_2m_max)) AS temp_max_globale",
        "double(max(precipitation_sum)) AS precipitation_max_globale",
    )
