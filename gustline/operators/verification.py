"""Forecast verification metrics, using the same-day forecast as a proxy for ground truth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.numbers import finite_or_null
from gustline.functions.risk import is_high
from gustline.model import DEFAULT_MODEL, RiskModel
from gustline.operators.gold import get_scored_rows
from gustline.operators.history import issues
from gustline.schemas import CITY_DATE_KEY, SCORED_MEASURES


def with_final_issue(
    forecasts: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join early forecasts to the same-day forecast by city and date, adding `final_<column>`.

    Both sides grow with the history and compress very well, so a sort-merge hint prevents an
    automatic broadcast join.
    """
    final_forecasts = forecasts.filter("lead_days = 0").selectExpr(
        *CITY_DATE_KEY, *(f"{name} AS final_{name}" for name in columns)
    )
    return forecasts.filter("lead_days > 0").join(
        final_forecasts.hint("merge"), list(CITY_DATE_KEY), how
    )


def compute_lead_time_errors(history: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE per scored measure and lead time."""
    errors = with_final_issue(issues(history), SCORED_MEASURES).select(
        "lead_days",
        *(
            (
                finite_or_null(F.col(name)) - finite_or_null(F.col(f"final_{name}"))
            ).alias(name)
            for name in SCORED_MEASURES
        ),
    )
    return (
        errors.unpivot("lead_days", list(SCORED_MEASURES), "measure_name", "error")
        .filter("error IS NOT NULL")
        .groupBy("measure_name", "lead_days")
        .agg(
            F.count("*").alias("pair_count"),
            F.expr("round(avg(error), 9) AS bias"),
            F.expr("round(avg(abs(error)), 9) AS mae"),
            F.expr("round(sqrt(avg(error * error)), 9) AS rmse"),
        )
    )


def compute_level_transitions(
    history: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute transition counts and shares from early to final risk level, per lead time."""
    counts = (
        with_final_issue(get_scored_rows(issues(history), model), ["risk_level"])
        .withColumnsRenamed(
            {"risk_level": "early_level", "final_risk_level": "final_level"}
        )
        .groupBy("lead_days", "early_level", "final_level")
        .agg(F.count("*").alias("pair_count"))
    )
    early_level_total = F.sum("pair_count").over(
        Window.partitionBy("lead_days", "early_level")
    )
    return counts.withColumn("share", F.col("pair_count") / early_level_total)


def compute_threshold_skill(
    history: DataFrame,
    thresholds: Sequence[int] = range(30, 75, 5),
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Evaluate warnings triggered by an early score above each threshold, per lead time.

    `threat_score` is hits / (hits + misses + false alarms), so it ignores the many true negatives
    and peaks at the best threshold. Pairs are pre-aggregated by score before they are compared
    with the thresholds.
    """
    pairs = with_final_issue(get_scored_rows(issues(history), model), ["risk_level"])
    return (
        pairs.groupBy(
            "lead_days", "risk_score", is_high("final_risk_level", model).alias("came")
        )
        .count()
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("lead_days", "threshold")
        .agg(
            F.expr("sum(IF(risk_score > threshold AND came, count, 0)) AS hits"),
            F.expr("sum(IF(risk_score <= threshold AND came, count, 0)) AS misses"),
            F.expr(
                "sum(IF(risk_score > threshold AND NOT came, count, 0)) AS false_alarms"
            ),
        )
        .withColumn(
            "threat_score", F.expr("try_divide(hits, hits + misses + false_alarms)")
        )
    )


def compute_warning_notice(
    history: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute first and uninterrupted warning lead times for city-days that ended up high risk."""
    scored = get_scored_rows(issues(history).filter("lead_days >= 0"), model)
    lead_time_window = Window.partitionBy(*CITY_DATE_KEY).orderBy("lead_days")
    return (
        scored.withColumn("high", is_high(model=model))
        .withColumn("steady", F.bool_and("high").over(lead_time_window))
        .groupBy(*CITY_DATE_KEY)
        .agg(
            F.expr(
                "max(risk_score) FILTER (WHERE high AND lead_days = 0) AS final_score"
            ),
            F.expr("max(lead_days) FILTER (WHERE high) AS first_notice_days"),
            F.expr("max(lead_days) FILTER (WHERE steady) AS steady_notice_days"),
        )
        .filter("final_score IS NOT NULL")
    )


def count_rain_outcomes(history: DataFrame) -> DataFrame:
    """Count forecasts and rainy outcomes per lead time and forecast probability."""
    return (
        with_final_issue(issues(history), ["precipitation_sum"])
        .withColumnRenamed("precipitation_probability_max", "stated_probability")
        .filter("stated_probability BETWEEN 0 AND 100")
        .filter(finite_or_null(F.col("final_precipitation_sum")) >= 0)
        .groupBy("lead_days", "stated_probability")
        .agg(
            F.count("*").alias("pair_count"),
            F.expr("count_if(final_precipitation_sum > 0) AS rain_count"),
        )
    )


def compute_rain_reliability(history: DataFrame) -> DataFrame:
    """Compare forecast probability with rain frequency, per lead time and ten-point bin."""
    outcomes = count_rain_outcomes(history).selectExpr(
        "*",
        "least(stated_probability - stated_probability % 10, 90) AS bin_start",
        "stated_probability / 100 AS chance",
    )
    squared_errors = (
        "rain_count * pow(1 - chance, 2) + (pair_count - rain_count) * pow(chance, 2)"
    )
    return outcomes.groupBy("lead_days", "bin_start").agg(
        F.sum("pair_count").alias("pair_count"),
        F.expr(
            "sum(stated_probability * pair_count) / (100 * sum(pair_count)) AS stated_chance"
        ),
        F.expr("sum(rain_count) / sum(pair_count) AS rain_share"),
        F.expr(f"sum({squared_errors}) / sum(pair_count) AS brier_score"),
    )
