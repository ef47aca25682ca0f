"""Predict each city's risk for the second week ahead, beyond the service's seven-day horizon.

At that range, a city's historical risk is far more predictive than its current weather. The
model is each city's mean score, shrunk toward the overall mean for cities with little history.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import tenths
from gustline.learning.models import save_model
from gustline.schemas import CITY_DATE_KEY, DOUBLE, LONG, struct_of
from gustline.sources.tables import SnapshotTable

# Weight of the overall mean, as a pseudo-count of days added to each city's history.
PRIOR_DAYS = 10

CITY_HISTORY_SCHEMA = struct_of(city_id=LONG, days=LONG, tenths=LONG, last_score=DOUBLE)


def train_outlook_model(
    forecasts: DataFrame, split: date, model_path: str
) -> DataFrame:
    """Train on dates before `split` and predict the week that starts seven days after it.

    Each output row also has the city's last known score, used as the baseline, and the actual
    score for that date if available. Per-city aggregates are saved with the model.
    """
    city_stats_table = SnapshotTable(
        forecasts.sparkSession, f"{model_path}/cities", CITY_HISTORY_SCHEMA
    )
    city_stats_table.replace(
        forecasts.filter(F.col("forecast_date") < split)
        .groupBy("city_id")
        .agg(
            F.count("*").alias("days"),
            F.sum(tenths("risk_score")).alias("tenths"),
            F.expr("double(max_by(risk_score, forecast_date)) AS last_score"),
        )
    )
    city_stats_df = city_stats_table.read()
    overall_mean = (
        city_stats_df.selectExpr("sum(tenths) / sum(days) / 10").first()[0] or 0.0
    )
    smoothed_mean = (
        f"(tenths / 10 + {PRIOR_DAYS * overall_mean}D) / (days + {PRIOR_DAYS})"
    )

    start_date = split + timedelta(days=7)
    end_date = split + timedelta(days=13)
    actuals_df = forecasts.filter(F.col("forecast_date").between(start_date, end_date))
    predictions_df = (
        city_stats_df.withColumn(
            "forecast_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .join(actuals_df, list(CITY_DATE_KEY), "left")
        .selectExpr(
            *CITY_DATE_KEY,
            f"least(greatest({smoothed_mean}, 0), 100) AS expected_score",
            "last_score",
            "double(risk_score) AS actual_score",
        )
    )
    metrics_df = predictions_df.selectExpr(
        "count(actual_score) AS held_out_rows",
        "sqrt(avg(pow(expected_score - actual_score, 2))) AS model_rmse",
        "sqrt(avg(pow(last_score - actual_score, 2))) AS last_score_rmse",
    )
    model = {"overall_mean": overall_mean, "prior_days": PRIOR_DAYS}
    save_model(forecasts.sparkSession, model_path, model, metrics_df.first().asDict())
    return predictions_df
