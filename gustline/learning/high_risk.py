"""Estimate the probability of a high-risk day from an early forecast's score and lead time.

The model is a lookup table of observed rates by lead time and score band. Sparse cells are
smoothed toward the band's rate over all lead times, and sparse bands toward a logistic prior.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.learning.models import save_model
from gustline.operators.gold import get_scored_rows
from gustline.operators.history import issues
from gustline.operators.verification import with_final_issue
from gustline.schemas import CITY_DATE_KEY
from gustline.sources.workspace import materialize

HIGH_RISK_THRESHOLD = 50
MAX_LEAD_DAYS = 6
BAND_WIDTH = 5

# Pseudo-count given to the prior at each level of smoothing.
PRIOR_WEIGHT = 20

_NUM_BANDS = 100 // BAND_WIDTH + 1
_BAND_EXPR = f"int(ceil(risk_score / {BAND_WIDTH}))"


def build_examples(history: DataFrame) -> DataFrame:
    """Return scored forecasts 1-6 days ahead. `label` is 0 or 1 once the same-day issue exists."""
    return (
        with_final_issue(get_scored_rows(issues(history)), ["risk_score"], "left")
        .filter(f"lead_days <= {MAX_LEAD_DAYS}")
        .selectExpr(
            *CITY_DATE_KEY,
            "issue_date",
            "lead_days",
            "risk_score",
            f"int(final_risk_score > {HIGH_RISK_THRESHOLD}) AS label",
        )
    )


def _count_by_lead_and_band(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Count labeled and positive examples in fixed-size arrays indexed by lead time and band."""
    totals, positives = np.zeros((2, MAX_LEAD_DAYS, _NUM_BANDS))
    grouped = train_df.groupBy("lead_days", F.expr(_BAND_EXPR))
    for lead, band, *counts in grouped.agg(
        F.count("label"), F.expr("count_if(label = 1)")
    ).collect():
        totals[lead - 1, band], positives[lead - 1, band] = counts
    return totals, positives


def _smoothed_probabilities(
    totals: np.ndarray, positives: np.ndarray
) -> list[list[float]]:
    midpoints = (np.arange(_NUM_BANDS) - 0.5) * BAND_WIDTH
    prior = 1 / (1 + np.exp((HIGH_RISK_THRESHOLD - midpoints) / 8))
    band_rates = (positives.sum(axis=0) + PRIOR_WEIGHT * prior) / (
        totals.sum(axis=0) + PRIOR_WEIGHT
    )
    return ((positives + PRIOR_WEIGHT * band_rates) / (totals + PRIOR_WEIGHT)).tolist()


def predict(df: DataFrame, probabilities: Sequence[Sequence[float]]) -> DataFrame:
    """Add `high_chance`, looked up by `lead_days` and `risk_score` in a fitted or loaded table."""
    lookup_sql = ", ".join(
        f"array({', '.join(f'{p}D' for p in lead_probs)})"
        for lead_probs in probabilities
    )
    return df.withColumn(
        "high_chance", F.expr(f"array({lookup_sql})[lead_days - 1][{_BAND_EXPR}]")
    )


def learn_chances(history: DataFrame, split: date, model_path: str) -> DataFrame:
    """Train on dates before `split`, save the model and score forecasts issued on or after it."""
    examples_df = materialize(build_examples(history))
    totals, positives = _count_by_lead_and_band(
        examples_df.filter(F.col("forecast_date") < split)
    )
    probabilities = _smoothed_probabilities(totals, positives)
    predictions_df = predict(
        examples_df.filter(F.col("issue_date") >= split), probabilities
    )
    metrics_df = predictions_df.selectExpr(
        "count(label) AS held_out_rows",
        "avg(pow(high_chance - label, 2)) AS model_brier",
        f"avg(pow({positives.sum() / max(totals.sum(), 1)}D - label, 2)) AS constant_brier",
        f"avg(pow(int(risk_score > {HIGH_RISK_THRESHOLD}) - label, 2)) AS threshold_brier",
    )
    save_model(
        history.sparkSession, model_path, probabilities, metrics_df.first().asDict()
    )
    return predictions_df.drop("label")
