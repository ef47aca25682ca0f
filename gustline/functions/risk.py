"""The risk model as native column expressions: categories, sub-scores, score and level."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.numbers import nan_to_null
from gustline.model import DEFAULT_MODEL, Bands, Ramp, RiskModel
from gustline.schemas import SCORED_MEASURES


def _first_match(rules: Iterable[tuple[Column, str]], default: str) -> Column:
    first_rule, *remaining_rules = rules
    case_expr = F.when(*first_rule)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def categorize(measure: Column | str, bands: Bands) -> Column:
    """Return a measure's band. Lower bounds are inclusive; missing values get the lowest band."""
    value = nan_to_null(measure)
    rules = [
        (value >= edge, label) for edge, label in zip(bands.edges, bands.labels[1:])
    ]
    return _first_match(reversed(rules), bands.labels[0])


def sky_category(code: Column, model: RiskModel) -> Column:
    """Map a WMO weather code to its category label."""
    rules = [(code.isin(*codes), label) for label, codes in model.sky_codes.items()]
    return _first_match(rules, model.unknown_sky)


def ramp_score(measure: Column | str, ramp: Ramp) -> Column:
    """Scale a measure linearly to 0-100, clipped at the ramp bounds; null if it is missing."""
    value = nan_to_null(measure)
    return (
        F.when(value <= ramp.low, 0.0)
        .when(value >= ramp.high, 100.0)
        .otherwise((value - ramp.low) / (ramp.high - ramp.low) * 100)
    )


def code_score(code: Column, model: RiskModel) -> Column:
    """Look up the severity of a WMO weather code. Unknown and missing codes share one default."""
    entries = (
        f"{int(key)}, {float(value)}D" for key, value in model.code_severities.items()
    )
    severities = F.expr(f"map({', '.join(entries)})")
    return F.coalesce(
        F.try_element_at(severities, code), F.lit(float(model.unknown_code_severity))
    )


def blended_score(
    wind: Column, rain: Column, temp: Column, code: Column, model: RiskModel
) -> Column:
    """Combine four sub-scores into an unrounded risk score; null if any sub-score is null.

    Do not reorder the operands: a last-bit floating-point difference can change the rounded score.
    """
    weights = model.weights
    mean = (
        wind * weights.wind
        + rain * weights.rain
        + temp * weights.temp
        + code * weights.code
    )
    blend = (
        F.greatest(wind, rain, temp, code) * model.worst_share + mean * model.mean_share
    )
    return F.when(mean.isNotNull(), F.least(F.greatest(mean, blend), F.lit(100.0)))


def risk_level(score: Column, levels: Bands) -> Column:
    """Return a score's level. Upper bounds are inclusive; missing scores get the highest level."""
    rules = [(score <= edge, label) for edge, label in zip(levels.edges, levels.labels)]
    return _first_match(rules, levels.labels[-1])


def is_scorable() -> Column:
    """Return true for scorable rows. Unlike a filter on the score, this pushes down to the scan."""
    return F.expr(
        " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in SCORED_MEASURES)
    )


def is_high(level_col: str = "risk_level", model: RiskModel = DEFAULT_MODEL) -> Column:
    """Return true for the model's high-risk levels, at which deliveries may be disrupted."""
    return F.col(level_col).isin(*model.high_levels)


def is_safe(level_col: str = "risk_level", model: RiskModel = DEFAULT_MODEL) -> Column:
    """Return true for the model's safe levels. An unknown label is neither safe nor high."""
    return F.col(level_col).isin(*model.safe_levels)
