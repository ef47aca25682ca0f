"""Correct early maximum temperature forecasts, using the same-day value as the target.

The correction is linear in the lead time, the forecast value and its difference from the mean of
the preceding issues, since averaging earlier issues partly cancels the noise in a single one.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.numbers import finite_or_null
from gustline.learning.models import clip_sql, fit_linear, predict_linear, save_model
from gustline.operators.history import issues
from gustline.schemas import CITY_DATE_KEY
from gustline.sources.workspace import materialize

EARLIER_ISSUES = 3

_CLIPPED_TEMPERATURE = clip_sql("raw_value", -50, 60)
_EARLIER_MEAN_DELTA = clip_sql("earlier_mean - raw_value", -10, 10)
FEATURES = {
    "lead": "lead_days",
    "warmth": _CLIPPED_TEMPERATURE,
    "warmth_by_lead": f"{_CLIPPED_TEMPERATURE} * lead_days",
    "pull": _EARLIER_MEAN_DELTA,
    "pull_by_lead": f"{_EARLIER_MEAN_DELTA} * lead_days",
}


def build_examples(history: DataFrame) -> DataFrame:
    """Return issues at lead days 1 to 6 with model inputs and the same-day `target`, if known."""
    window = Window.partitionBy(*CITY_DATE_KEY).orderBy("issue_date")
    same_day_value = F.expr("max(IF(lead_days = 0, raw_value, NULL))")
    return (
        issues(history)
        .withColumn("raw_value", finite_or_null(F.col("temperature_2m_max")))
        .filter("raw_value IS NOT NULL")
        .select(
            *CITY_DATE_KEY,
            "issue_date",
            "lead_days",
            "raw_value",
            F.avg("raw_value")
            .over(window.rowsBetween(-EARLIER_ISSUES, -1))
            .alias("earlier_mean"),
            same_day_value.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ).alias("target"),
        )
        .filter("lead_days BETWEEN 1 AND 6")
    )


def apply_correction(examples: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add `corrected_value` to the output of `build_examples`, using fitted or loaded weights."""
    correction = predict_linear(weights, FEATURES)
    return examples.withColumn("corrected_value", F.col("raw_value") + correction)


def learn_correction(history: DataFrame, split: date, model_path: str) -> DataFrame:
    """Train on dates before `split`, save the model and correct issues from `split` onward."""
    examples = materialize(build_examples(history))
    training = examples.filter((F.col("forecast_date") < split) & F.isnotnull("target"))
    weights = fit_linear(training, FEATURES, clip_sql("target - raw_value", -20, 20))
    held_out = apply_correction(examples.filter(F.col("issue_date") >= split), weights)
    metrics = held_out.selectExpr(
        "count(target) AS held_out_rows",
        "sqrt(avg(pow(raw_value - target, 2))) AS raw_rmse",
        "sqrt(avg(pow(corrected_value - target, 2))) AS corrected_rmse",
    )
    save_model(history.sparkSession, model_path, weights, metrics.first().asDict())
    return held_out.drop("earlier_mean", "target")
