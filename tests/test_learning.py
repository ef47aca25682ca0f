"""Test that trained models beat their baselines on holdout data without leaking future data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gustline.errors import MissingDataError
from gustline.learning import climate, gusts, high_risk, outlook, temperature
from gustline.learning.models import load_model, load_report
from gustline.learning.rain import fit_isotonic
from gustline.queries.estimates import HISTORY_SPLIT, STORE_SPLIT
from gustline.queries.history import ISSUES_SQL
from gustline.schemas import FORECASTS, HISTORY
from gustline.sources.inputs import InputTables
from tests.comparison import run_sql
from tests.rows import TODAY, make_history_row, make_forecast_row, make_df, values

ISSUE_KEY = ["city_id", "forecast_date", "issue_date"]


def rmse(errors):
    return np.sqrt((errors**2).mean())


def load_holdout_forecasts(data_dir, target_col):
    """Load the holdout forecasts, with `target_col` from the same-day issue as `truth`."""
    return run_sql(
        f"""
        WITH issues AS (SELECT *, {target_col} AS truth FROM ({ISSUES_SQL}) WHERE isfinite(truth))
        SELECT city_id, forecast_date, early.issue_date, final.truth
        FROM issues early LEFT JOIN (FROM issues WHERE lead_days = 0) final
            USING (city_id, forecast_date)
        WHERE early.lead_days BETWEEN 1 AND 6 AND early.issue_date >= '{HISTORY_SPLIT}'
        """,
        data_dir,
    ).to_pandas()


def join_ground_truth(predictions, data_dir, target_col):
    expected = load_holdout_forecasts(data_dir, target_col)
    merged = predictions.toPandas().merge(
        expected, on=ISSUE_KEY, how="outer", indicator=True
    )
    assert (merged["_merge"] == "both").all() and len(merged) == len(expected)
    return merged.dropna(subset="truth")


def test_temperature_correction_beats_raw_forecast(spark, sample, tmp_path):
    history = InputTables(spark, sample).history()
    corrected = temperature.learn_correction(history, HISTORY_SPLIT, str(tmp_path))
    pdf = join_ground_truth(corrected, sample, "temperature_2m_max")
    raw_rmse = rmse(pdf.raw_value - pdf.truth)
    corrected_rmse = rmse(pdf.corrected_value - pdf.truth)
    assert corrected_rmse <= 0.9 * raw_rmse
    assert load_report(spark, str(tmp_path)) == pytest.approx(
        {
            "held_out_rows": len(pdf),
            "raw_rmse": raw_rmse,
            "corrected_rmse": corrected_rmse,
        }
    )

    recomputed = temperature.apply_correction(
        temperature.build_examples(history), load_model(spark, str(tmp_path))
    )
    assert corrected.exceptAll(recomputed.select(corrected.columns)).isEmpty()


def test_high_risk_probability_beats_both_baselines(spark, sample, tmp_path):
    history = InputTables(spark, sample).history()
    predictions = high_risk.learn_chances(history, HISTORY_SPLIT, str(tmp_path))
    pdf = join_ground_truth(predictions, sample, "risk_score")
    label = (pdf.truth > 50).astype(int)
    report = load_report(spark, str(tmp_path))
    assert report["model_brier"] == pytest.approx(rmse(pdf.high_chance - label) ** 2)
    assert report["threshold_brier"] == pytest.approx(
        ((pdf.risk_score > 50) != label).mean()
    )
    assert report["model_brier"] < min(report["threshold_brier"], label.var(ddof=0))
    assert report["constant_brier"] >= label.var(ddof=0)

    recomputed = high_risk.predict(
        predictions.drop("high_chance"), load_model(spark, str(tmp_path))
    )
    assert predictions.exceptAll(recomputed).isEmpty()


@pytest.mark.parametrize(
    "learn, value, low, high",
    [
        (temperature.learn_correction, "temperature_2m_max", -1e5, 1e5),
        (high_risk.learn_chances, "risk_score", 0, 1),
    ],
)
def test_predictions_ignore_later_issues(
    spark, awkward, tmp_path, learn, value, low, high
):
    history = InputTables(spark, awkward).history()
    as_of_filter = F.col("issue_date") <= HISTORY_SPLIT + timedelta(days=1)
    predictions = learn(history, HISTORY_SPLIT, str(tmp_path))
    join_ground_truth(predictions, awkward, value)
    assert all(low <= row[-1] <= high for row in predictions.collect())

    as_of_rows = values(
        learn(history.where(as_of_filter), HISTORY_SPLIT, str(tmp_path))
    )
    assert as_of_rows
    assert values(predictions.where(as_of_filter)) == [
        (*r[:-1], pytest.approx(r[-1])) for r in as_of_rows
    ]


def test_gust_model_beats_training_mean_baseline(spark, sample, tmp_path):
    predictions = gusts.train_gust_model(
        InputTables(spark, sample).history(), HISTORY_SPLIT, str(tmp_path)
    )
    pdf = predictions.toPandas().dropna()
    mae = (pdf.estimated_gust - pdf.known_gust).abs().mean()
    assert mae <= 0.4 * (pdf.known_gust - pdf.known_gust.median()).abs().mean()
    report = load_report(spark, str(tmp_path))
    assert report["model_mae"] == pytest.approx(mae) and mae < report["constant_mae"]

    wind_only_row = make_history_row(
        1, 1, 0, 0, precipitation_sum=float("nan"), weather_code=None
    )
    result = gusts.estimate(
        make_df(spark, HISTORY, [wind_only_row]), load_model(spark, str(tmp_path))
    )
    assert wind_only_row["wind_speed_10m_max"] < result.first().estimated_gust < 40


def test_gust_predictions_cover_exactly_the_non_training_rows(spark, awkward, tmp_path):
    history = pd.read_parquet(f"{awkward}/forecast_history.parquet").drop_duplicates()
    valid_pdf = history[history.wind_speed_10m_max.between(0, 1e308)]
    train_mask = valid_pdf.wind_gusts_10m_max.between(0, 1e308) & (
        valid_pdf.issue_date < HISTORY_SPLIT
    )
    predictions = gusts.train_gust_model(
        InputTables(spark, awkward).history(), HISTORY_SPLIT, str(tmp_path)
    )
    assert values(predictions, "fetch_id", "forecast_date") == sorted(
        zip(valid_pdf.fetch_id[~train_mask], valid_pdf.forecast_date[~train_mask])
    )
    assert all(0 <= gust < np.inf for gust in values(predictions, "estimated_gust"))


def test_models_handle_empty_and_single_row_training_sets(spark, tmp_path):
    with pytest.raises(MissingDataError):
        load_model(spark, str(tmp_path))
    upcoming_rows = [make_history_row(1, 1, 0, 2)]
    corrected = temperature.learn_correction(
        make_df(spark, HISTORY, upcoming_rows), TODAY, str(tmp_path)
    )
    assert values(corrected, "raw_value", "corrected_value") == [(25.0, 25.0)]
    history = make_df(
        spark,
        HISTORY,
        [*upcoming_rows, make_history_row(2, 1, -1, -1, wind_gusts_10m_max=33.0)],
    )
    assert values(
        gusts.train_gust_model(history, TODAY, str(tmp_path)), "estimated_gust"
    ) == [33.0]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_climate_clusters_are_compact_and_converged(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    clusters = climate.train_climate_clusters(
        InputTables(spark, data_dir).forecasts(), str(tmp_path)
    ).toPandas()
    clusters = clusters.set_index("city_id").sort_index()
    forecasts_pdf = pd.read_parquet(f"{data_dir}/stored_forecasts.parquet").set_index(
        "city_id"
    )
    features = (
        forecasts_pdf[[*climate.CLIMATE_FEATURES.values()]]
        .astype(float)
        .groupby("city_id")
        .mean()
        .dropna()
    )
    np.testing.assert_allclose(clusters[[*climate.CLIMATE_FEATURES]], features)

    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(clusters.group_no).mean()
    distances = centroids.apply(
        lambda centroid: (standardized - centroid).pow(2).sum(axis=1), axis=1
    ).T
    assert set(clusters.group_no) <= set(range(1, 7))
    assert (distances.idxmin(axis=1) == clusters.group_no).mean() >= 0.95
    assert distances.min(axis=1).sum() <= 0.5 * standardized.pow(2).to_numpy().sum()

    features_df = climate.compute_climate_features(
        InputTables(spark, data_dir).forecasts()
    )
    recomputed = climate.assign_clusters(features_df, load_model(spark, str(tmp_path)))
    assert (
        dict(values(recomputed, "city_id", "group_no")) == clusters.group_no.to_dict()
    )


def test_identical_cities_form_one_climate_cluster(spark, tmp_path):
    rows = [make_forecast_row(n, 0, temperature_2m_max=25.3) for n in range(7)]
    clusters = climate.train_climate_clusters(
        make_df(spark, FORECASTS.schema, rows), str(tmp_path)
    )
    assert values(clusters, "group_no") == [1] * 7


def test_outlook_beats_last_score_baseline_without_leakage(spark, sample, tmp_path):
    forecasts = InputTables(spark, sample).forecasts()
    predictions = outlook.train_outlook_model(forecasts, STORE_SPLIT, str(tmp_path))
    pdf = predictions.toPandas()
    forecasts_pdf = pd.read_parquet(f"{sample}/stored_forecasts.parquet").sort_values(
        "forecast_date"
    )
    last_scores = (
        forecasts_pdf[forecasts_pdf.forecast_date < STORE_SPLIT]
        .groupby("city_id")
        .risk_score.last()
    )
    assert len(pdf) == 7 * len(last_scores) and pdf.expected_score.between(0, 100).all()
    assert (pdf.last_score == pdf.city_id.map(last_scores).astype(float)).all()

    model_rmse = rmse(pdf.expected_score - pdf.actual_score)
    baseline_rmse = rmse(pdf.last_score - pdf.actual_score)
    assert model_rmse <= 0.95 * baseline_rmse
    assert load_report(spark, str(tmp_path)) == pytest.approx(
        {
            "held_out_rows": pdf.actual_score.count(),
            "model_rmse": model_rmse,
            "last_score_rmse": baseline_rmse,
        }
    )

    train_df = forecasts.where(F.col("forecast_date") < STORE_SPLIT)
    assert values(predictions.drop("actual_score")) == values(
        outlook.train_outlook_model(train_df, STORE_SPLIT, str(tmp_path)).drop(
            "actual_score"
        )
    )


def test_isotonic_fit_pools_decreasing_rates_by_weight():
    assert fit_isotonic([1, 3, 1, 0, 5], [10, 4, 2, 4, 5]) == [0.1, 0.4, 0.4, 0.4, 1.0]


def test_gust_model_fits_large_values_and_is_robust_to_outliers(spark, tmp_path):
    def fit_coefficients(pairs):
        rows = [
            make_history_row(
                n, n, -30, -30, wind_speed_10m_max=wind, wind_gusts_10m_max=gust
            )
            for n, (wind, gust) in enumerate(pairs)
        ]
        gusts.train_gust_model(make_df(spark, HISTORY, rows), TODAY, str(tmp_path))
        return load_model(spark, str(tmp_path))

    large_value_fit = fit_coefficients(
        [(wind, 600.0 + wind) for wind in np.arange(50.0)]
    )
    assert large_value_fit["intercept"] == pytest.approx(600, abs=0.01)
    outliers = [(10.0, 9999.9), (9999.9, 20.0), (9999.9, 9999.9), (5.0, 1e308)]
    outlier_fit = fit_coefficients(
        [*((wind, 2 * wind) for wind in np.arange(0, 50, 0.25)), *outliers]
    )
    assert outlier_fit["wind"] == pytest.approx(2, abs=0.05)
