"""Per-city planning metrics: high-risk spells, rolling rainfall, delivery windows and risk drivers.

The store holds one row per city and date, so the date range bounds each city's window partition.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.numbers import mean_of_tenths, tenths
from gustline.functions.risk import is_high, is_safe
from gustline.model import DEFAULT_MODEL, RiskModel
from gustline.operators.gold import SUB_SCORES, is_past, with_sub_scores
from gustline.operators.keyed import keep_first_per_key, with_global_row_number
from gustline.schemas import CITY_DATE_KEY


def _city_days_window(start: int, end: int) -> WindowSpec:
    """Return a per-city window from `start` to `end` calendar days relative to the current row."""
    by_day = Window.partitionBy("city_id").orderBy("day_number")
    return by_day.rangeBetween(start, end)


def _score_series(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumns(
        {"day_number": F.unix_date("forecast_date"), "score": tenths("risk_score")}
    )


def high_risk_spells(forecasts: DataFrame) -> DataFrame:
    """Return every maximal run of consecutive high-risk days per city, with its peak day."""
    row_number = F.row_number().over(
        Window.partitionBy("city_id").orderBy("forecast_date")
    )
    return (
        forecasts.filter(is_high())
        .withColumn("place", row_number)
        .groupBy("city_id", F.date_sub("forecast_date", "place").alias("spell"))
        .agg(
            F.min("forecast_date").alias("first_date"),
            F.max("forecast_date").alias("last_date"),
            F.expr("int(count(*)) AS spell_days"),
            F.expr("double(max(risk_score)) AS peak_score"),
            F.expr("max_by(forecast_date, (risk_score, -place)) AS peak_date"),
        )
        .drop("spell")
    )


def compute_rolling_rain(forecasts: DataFrame) -> DataFrame:
    """Compute rainfall over the trailing 3 and 7 calendar days, and the 7-day mean score."""
    window_3d = _city_days_window(-2, 0)
    window_7d = _city_days_window(-6, 0)
    rain = F.when(F.col("precipitation_sum") >= 0, tenths("precipitation_sum"))
    day_count = F.count("*").over(window_7d)
    return (
        _score_series(forecasts)
        .withColumn("rain", rain)
        .select(
            *CITY_DATE_KEY,
            (F.sum("rain").over(window_3d) / 10).alias("rain_3d"),
            (F.sum("rain").over(window_7d) / 10).alias("rain_7d"),
            mean_of_tenths(F.sum("score").over(window_7d), day_count).alias("score_7d"),
            day_count.cast("int").alias("days_7d"),
        )
    )


def best_delivery_window(forecasts: DataFrame, as_of: date, days: int = 3) -> DataFrame:
    """Return each city's lowest-risk run of `days` consecutive days on or after `as_of`.

    Candidates are ranked by peak score, then total score, then earliest start date.
    """
    forward_window = _city_days_window(0, days - 1)
    candidates = _score_series(forecasts.filter(~is_past(as_of))).select(
        "city_id",
        F.col("forecast_date").alias("first_date"),
        F.date_add("forecast_date", days - 1).alias("last_date"),
        (F.max("score").over(forward_window) / 10).alias("peak_score"),
        (F.sum("score").over(forward_window) / 10).alias("total_score"),
        F.count("*").over(forward_window).alias("days"),
    )
    complete = candidates.filter(f"days = {days}").drop("days")
    return keep_first_per_key(
        complete, ["city_id"], ["peak_score", "total_score", "first_date"]
    )


def find_next_safe_day(forecasts: DataFrame) -> DataFrame:
    """Return the next safe day for each high-risk city-day, or null if none is forecast.

    The window runs in descending date order and carries the last safe day seen, so each row is
    read once.
    """
    by_date_desc = Window.partitionBy("city_id").orderBy(F.desc("forecast_date"))
    safe_day = F.when(is_safe(), F.struct("forecast_date", "risk_score"))
    return (
        forecasts.withColumn(
            "safe", F.last(safe_day, ignorenulls=True).over(by_date_desc)
        )
        .filter(is_high())
        .selectExpr(
            *CITY_DATE_KEY,
            "safe.forecast_date AS safe_date",
            "double(safe.risk_score) AS safe_score",
            "datediff(safe.forecast_date, forecast_date) AS wait_days",
        )
    )


def compute_risk_drivers(
    forecasts: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Count each city's high-risk days by largest sub-score. Tie-break order: wind, rain, temp."""
    scores = F.array(*(F.round(name, 9) for name in SUB_SCORES))
    drivers = F.lit([name.removesuffix("_score") for name in SUB_SCORES])
    max_position = F.expr("int(array_position(scores, array_max(scores)))")
    counts = (
        with_sub_scores(forecasts.filter(is_high(model=model)), model)
        .withColumn("scores", scores)
        .groupBy("city_id", F.element_at(drivers, max_position).alias("driver"))
        .agg(
            F.count("*").alias("high_days"),
            F.expr("double(max(risk_score)) AS peak_score"),
        )
    )
    total_high_days = F.sum("high_days").over(Window.partitionBy("city_id"))
    return counts.withColumn("share", F.col("high_days") / total_high_days)


def compute_fetch_priority(
    forecasts: DataFrame, cities: DataFrame, as_of: date
) -> DataFrame:
    """Rank the stored cities for fetching when the quota will not cover them all.

    Cities with the fewest remaining forecast days come first. Ties are broken by highest
    upcoming risk score, then by largest population.
    """
    outlooks = (
        forecasts.filter(~is_past(as_of))
        .groupBy("city_id")
        .agg(
            F.count("*").alias("days_left"),
            F.expr("double(max(risk_score)) AS peak_score"),
        )
    )
    candidates = cities.selectExpr("id AS city_id", "population").join(
        outlooks, "city_id", "left"
    )
    order = [
        "days_left",
        F.desc("peak_score"),
        F.desc_nulls_last("population"),
        "city_id",
    ]
    return with_global_row_number(
        candidates.fillna({"days_left": 0}), order, "priority"
    )
