"""Calibrate forecast rain probabilities against observed outcomes for each lead time."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.operators.verification import count_rain_outcomes
from gustline.schemas import DOUBLE, extend_schema
from gustline.shipping import register_module_by_value

register_module_by_value(__name__)


def fit_isotonic(hit_counts: Iterable[int], trial_counts: Iterable[int]) -> list[float]:
    """Return the non-decreasing least-squares fit of hit rates, using pool adjacent violators."""
    pools: list[tuple[int, int, int]] = []
    for hits, trials in zip(hit_counts, trial_counts):
        size = 1
        while pools and pools[-1][0] * trials > hits * pools[-1][1]:
            prev_hits, prev_trials, prev_size = pools.pop()
            hits, trials, size = (
                hits + prev_hits,
                trials + prev_trials,
                size + prev_size,
            )
        pools.append((hits, trials, size))
    return [hits / trials for hits, trials, size in pools for _ in range(size)]


def _calibrate_lead(outcomes: pa.Table) -> pa.Table:
    outcomes = outcomes.sort_by("stated_probability")
    rates = fit_isotonic(
        outcomes["rain_count"].to_pylist(), outcomes["pair_count"].to_pylist()
    )
    return outcomes.append_column("calibrated_chance", pa.array(rates))


def calibrate(history: DataFrame) -> DataFrame:
    """Fit an isotonic regression of rain outcomes on the stated probability, per lead time.

    Pairs are first aggregated by stated percentage, so each fit processes at most 101 rows.
    """
    outcomes = count_rain_outcomes(history)
    schema = extend_schema(outcomes.schema, calibrated_chance=DOUBLE)
    return outcomes.groupBy("lead_days").applyInArrow(_calibrate_lead, schema)
