"""Model fitting and persistence. Models are saved as JSON and applied as native expressions."""

import logging
from collections.abc import Mapping
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.errors import MissingDataError
from gustline.sources.locations import CommitLog, Location

log = logging.getLogger(__name__)

INTERCEPT = "intercept"

# Minimal L2 regularization, so that rounding noise gives no weight to a constant feature.
_RIDGE = 1e-9


def save_model(
    spark: SparkSession, path: str, model: Any, report: Mapping[str, Any]
) -> None:
    """Save a model and its evaluation metrics under `path`."""
    CommitLog(Location(spark, path)).publish({"model": model, "report": dict(report)})
    log.info("model %s: %s", path, report)


def _stored(spark: SparkSession, path: str) -> dict[str, Any]:
    content = CommitLog(Location(spark, path)).latest().content
    if not content:
        raise MissingDataError(f"there is no model at {path}")
    return content


def load_model(spark: SparkSession, path: str) -> Any:
    """Load the latest model saved under `path`."""
    return _stored(spark, path)["model"]


def load_report(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the evaluation metrics of the latest model saved under `path`."""
    return _stored(spark, path)["report"]


def fit_linear(
    train_df: DataFrame,
    features: Mapping[str, str],
    target: str,
    residual_scale: str = "1",
) -> dict[str, float]:
    """Fit least-squares weights of named SQL expressions to `target`; all zero for empty input.

    Each row's residual is divided by its `residual_scale`. A single aggregation computes the
    sufficient statistics: the means of all terms and of their pairwise products.
    """
    terms = ["1", *features.values(), target]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    scaled_df = train_df.withColumn("_spread", F.expr(residual_scale)).selectExpr(
        *(f"double({term}) / _spread AS t{n}" for n, term in enumerate(terms))
    )
    moments_row = scaled_df.selectExpr(
        *(f"coalesce(avg(t{a} * t{b}), 0)" for a, b in pairs)
    ).first()
    moments = np.empty((len(terms), len(terms)))
    for (a, b), moment in zip(pairs, moments_row):
        moments[a, b] = moments[b, a] = moment / (moments_row[0] or 1)

    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    ridge = np.diag(_RIDGE * (1 + means[:-1] ** 2))
    weights = np.linalg.lstsq(covariance[:-1, :-1] + ridge, covariance[:-1, -1])[0]
    intercept = means[-1] - weights @ means[:-1]
    return dict(zip([INTERCEPT, *features], map(float, [intercept, *weights])))


def fit_robust(
    train_df: DataFrame,
    features: Mapping[str, str],
    target: str,
    max_iterations: int = 10,
) -> dict[str, float]:
    """Fit by iteratively reweighted least squares, using a Cauchy loss to downweight outliers.

    The fit starts from the target's median and scales residuals by its interquartile range.
    """
    quartiles = train_df.agg(F.percentile_approx(target, [0.25, 0.5, 0.75])).first()[0]
    q1, median, q3 = quartiles or (0, 0, 0)
    weights = {INTERCEPT: float(median), **dict.fromkeys(features, 0.0)}
    for _ in range(max_iterations):
        residual = f"({target} - ({_weighted_sum(weights, features)})) / {float(q3 - q1 or 1)}D"
        prev_weights = weights
        weights = fit_linear(train_df, features, target, f"hypot(1, {residual})")
        if np.allclose(
            [*prev_weights.values()], [*weights.values()], rtol=0.01, atol=0.01
        ):
            break
    return weights


def _weighted_sum(weights: Mapping[str, float], features: Mapping[str, str]) -> str:
    terms = (f"{weights[name]}D * ({feature})" for name, feature in features.items())
    return " + ".join([f"{weights[INTERCEPT]}D", *terms])


def predict_linear(weights: Mapping[str, float], features: Mapping[str, str]) -> Column:
    """Return the linear prediction: the intercept plus the weighted sum of the features."""
    return F.expr(_weighted_sum(weights, features))


def clip_sql(expr: str, lower: float, upper: float) -> str:
    """Build SQL that clips a feature to its bounds, so sentinel values cannot distort a model.

    Missing values are treated as zero.
    """
    return f"least(greatest(coalesce(nanvl({expr}, NULL), 0), {lower}), {upper})"
