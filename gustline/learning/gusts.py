"""Impute gusts from the other measures, so that days with a missing gust can still be scored.

Gust speed is modeled as a multiple of sustained wind speed, larger in rain and thunderstorms.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import finite_or_null
from gustline.learning.models import clip_sql, fit_robust, predict_linear, save_model
from gustline.sources.workspace import materialize

# Physical upper bound in km/h. The wind feature is clipped here to keep estimates finite.
MAX_WIND_SPEED = 500

_WIND = clip_sql("wind_speed_10m_max", 0, MAX_WIND_SPEED)
_RAIN = clip_sql("precipitation_sum", 0, 50)
FEATURES = {
    "wind": _WIND,
    "rain": _RAIN,
    "wind_in_rain": f"{_WIND} * {_RAIN}",
    "wind_in_thunder": f"IF(weather_code BETWEEN 95 AND 99, {_WIND}, 0)",
}


def _non_negative_or_null(col_name: str) -> Column:
    value = finite_or_null(F.col(col_name))
    return F.when(value >= 0, value)


def build_examples(history: DataFrame) -> DataFrame:
    """Return distinct rows with a valid wind speed. `known_gust` is null for invalid gusts."""
    return (
        history.filter(_non_negative_or_null("wind_speed_10m_max").isNotNull())
        .select(
            "fetch_id",
            "forecast_date",
            "city_id",
            "issue_date",
            "wind_speed_10m_max",
            "precipitation_sum",
            "weather_code",
            _non_negative_or_null("wind_gusts_10m_max").alias("known_gust"),
        )
        .distinct()
    )


def estimate(weather_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add `estimated_gust`, predicted from the measure columns with fitted or loaded weights."""
    gust = F.greatest(predict_linear(weights, FEATURES), F.lit(0.0))
    return weather_df.withColumn("estimated_gust", gust)


def train_gust_model(history: DataFrame, split: date, model_path: str) -> DataFrame:
    """Train on known gusts issued before `split`, save the model and predict the remaining rows."""
    examples_df = materialize(build_examples(history))
    is_training = F.isnotnull("known_gust") & (F.col("issue_date") < split)
    train_df = examples_df.filter(is_training)
    weights = fit_robust(train_df, FEATURES, "known_gust")

    predictions_df = estimate(examples_df.filter(~is_training), weights)
    metrics_df = predictions_df.withColumn(
        "mean", train_df.agg(F.avg("known_gust")).scalar()
    ).selectExpr(
        "count(known_gust) AS held_out_rows",
        "avg(abs(mean - known_gust)) AS constant_mae",
        "avg(abs(estimated_gust - known_gust)) AS model_mae",
    )
    save_model(history.sparkSession, model_path, weights, metrics_df.first().asDict())
    return predictions_df.select(
        "fetch_id", "forecast_date", "city_id", "known_gust", "estimated_gust"
    )
