"""Check that approximate results are within their stated error bounds of the exact results."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gustline.operators import similarity, sketches
from gustline.queries import estimates
from gustline.schemas import FORECASTS, SCORED_MEASURES
from tests.rows import make_forecast_row, make_df, values


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, folder):
    history = pd.read_parquet(f"{folder}/forecast_history.parquet")
    results = estimates.approx_measure_quantiles(spark, folder).collect()
    assert len(results) == 3 * len(SCORED_MEASURES) * (history.issue_date.nunique() + 1)
    for measure, issue_date, percentile, count, estimate in results:
        group = history[history.issue_date == issue_date] if issue_date else history
        finite_values = group[measure][np.isfinite(group[measure])]
        assert count == len(finite_values)
        assert 100 * (finite_values < estimate).mean() <= percentile + 0.5
        assert 100 * (finite_values <= estimate).mean() >= percentile - 0.5


def test_distinct_count_of_cities_at_risk_is_within_five_percent(spark, folder):
    forecasts = pd.read_parquet(f"{folder}/stored_forecasts.parquet")
    high_risk = forecasts[forecasts.risk_level.isin(["Eleve", "Critique"])]
    results = estimates.approx_cities_at_risk(spark, folder).collect()
    assert len(results) == 3 * forecasts.forecast_date.nunique()
    for end_date, window_days, row_count, estimate in results:
        ids = high_risk.city_id[
            high_risk.forecast_date.between(
                end_date - timedelta(days=window_days - 1), end_date
            )
        ]
        assert row_count == len(ids)
        assert estimate == pytest.approx(ids.nunique(), rel=0.05)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    city_id_expr = "IF(n < 100000, -1, IF(n < 103001, -2, IF(n < 105390, -3, n)))"
    df = spark.range(300_000, numPartitions=6).select(
        (F.col("id") * 7919 % 300_000).alias("n")
    )
    results = values(
        sketches.find_heavy_hitter_cities(df.selectExpr(f"{city_id_expr} AS city_id"))
    )
    assert results == [
        (-2, pytest.approx(3001, abs=300), 300_000),
        (-1, pytest.approx(100_000, abs=300), 300_000),
    ]


def assert_similar(neighbors, forecasts):
    scores = (
        forecasts.set_index(["city_id", "forecast_date"])
        .risk_score.astype(float)
        .unstack()
    )
    profiles = np.where(scores.isna(), scores.mean(axis=1).to_numpy()[:, None], scores)
    distances = np.array(
        [np.linalg.norm(profiles - profile, axis=1) for profile in profiles]
    )
    np.fill_diagonal(distances, np.inf)
    k = min(5, len(profiles) - 1)

    neighbors = neighbors.sort_values(
        ["city_id", "profile_distance", "similar_city_id"]
    )
    city_idx, neighbor_idx = (
        scores.index.get_indexer(neighbors[name])
        for name in ("city_id", "similar_city_id")
    )
    assert list(neighbors.similarity_rank) == list(range(1, k + 1)) * len(profiles)
    assert len(set(zip(city_idx, neighbor_idx))) == len(neighbors)
    np.testing.assert_allclose(
        neighbors.profile_distance, distances[city_idx, neighbor_idx]
    )
    in_top_k = distances[city_idx, neighbor_idx] <= np.sort(distances)[city_idx, k - 1]
    assert in_top_k.sum() >= 0.9 * len(neighbors)


def test_similar_cities_have_high_nearest_neighbor_recall(spark, folder):
    neighbors = estimates.approx_similar_cities(spark, folder).toPandas()
    assert_similar(neighbors, pd.read_parquet(f"{folder}/stored_forecasts.parquet"))


@pytest.mark.parametrize("cities, alike", [(1, 0), (3, 0), (900, 300)])
def test_similar_cities_on_small_inputs_and_random_data_with_duplicate_profiles(
    spark, cities, alike
):
    rng = random.Random(5)
    rows = [
        make_forecast_row(
            city_id,
            offset,
            50.0 if city_id < alike else math.floor(rng.uniform(0, 100)),
        )
        for city_id in range(cities)
        for offset in range(12)
    ]
    neighbors_df = similarity.find_similar_cities(
        make_df(spark, FORECASTS.schema, rows), block_cities=100
    )
    assert_similar(neighbors_df.toPandas(), pd.DataFrame(rows))
