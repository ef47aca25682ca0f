import math
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.functions import risk
from gustline.functions.numbers import round_to_even_tenth, rounded_mean_of_tenths
from gustline.model import DEFAULT_MODEL, Bands, Ramp, RiskModel, Weights
from gustline.operators import gold
from gustline.schemas import GOLD, SILVER
from tests.rows import CALM_MEASURES, TODAY, day, make_df, values

SCORING_INPUT_SCHEMA = (
    "temperature_2m_max double, precipitation_sum double, wind_gusts_10m_max double,"
    " weather_code int"
)

# (max temperature in °C, rain in mm, gusts in km/h, weather code) -> hand-computed (score, level).
SCORE_TEST_CASES = [
    ((33, 0, 30, 0), (0.0, "Faible")),
    ((25, 0, 20, 3), (9.9, "Faible")),
    ((25, 0, 20, 4), (6.6, "Faible")),
    ((25, 0, 20, None), (6.6, "Faible")),
    ((34.5, 0, 20, 0), (8.2, "Faible")),
    ((25, 7, 20, 80), (32.5, "Modere")),
    ((39, 0, 20, 0), (33.0, "Modere")),
    ((39, 17.5, 55, 45), (50.0, "Modere")),
    ((45, 0, 20, 0), (66.0, "Eleve")),
    ((25, 0, 90, 0), (74.0, "Eleve")),
    ((-math.inf, -1, math.inf, 0), (74.0, "Eleve")),
    ((25, 35, 80, 0), (88.0, "Critique")),
    ((45, 35, 80, 99), (100.0, "Critique")),
    ((None, 0, 20, 0), (None, "Critique")),
    ((25, math.nan, 20, 0), (None, "Critique")),
]


def scores(spark, weather, model=DEFAULT_MODEL):
    scored = gold.with_risk(make_df(spark, SCORING_INPUT_SCHEMA, weather), model)
    return [tuple(row) for row in scored.select("risk_score", "risk_level").collect()]


def test_scores_at_boundary_values(spark):
    weather, expected = zip(*SCORE_TEST_CASES)
    assert scores(spark, weather) == list(expected)


@pytest.mark.parametrize(
    "label_of, expected",
    [
        (
            lambda value: risk.categorize(value, DEFAULT_MODEL.temperature_bands),
            {
                "Fraiche": [19.9, None, math.nan],
                "Moderee": [20, 32.9],
                "Chaude": [33, 44.9],
                "Extreme": [45, math.inf],
            },
        ),
        (
            lambda value: risk.categorize(value, DEFAULT_MODEL.rain_bands),
            {
                "Aucune": [-1, 0, None],
                "Faible": [1e-300, 14.9],
                "Moderee": [15, 34.9],
                "Forte": [35],
            },
        ),
        (
            lambda value: risk.categorize(value, DEFAULT_MODEL.wind_bands),
            {"Normal": [29.9, None], "Fort": [30, 80, 89.9], "Danger": [90]},
        ),
        (
            lambda value: risk.sky_category(value, DEFAULT_MODEL),
            {
                "Ciel degage": [0],
                "Nuageux": [1, 3],
                "Brouillard": [45, 48],
                "Pluie/Bruine": [51, 58, 67],
                "Neige": [71, 80, 86],
                "Orage": [95, 96, 99],
                "Inconnu": [4, 46, 68, 87, 97, None],
            },
        ),
        (
            lambda value: risk.risk_level(value, DEFAULT_MODEL.levels),
            {
                "Faible": [0, 25],
                "Modere": [25.1, 50],
                "Eleve": [50.1, 75],
                "Critique": [75.1, None],
            },
        ),
        (
            lambda value: risk.code_score(value.cast("int"), DEFAULT_MODEL),
            {
                0: [0],
                10: [2, 4, -1, None],
                45: [56, 80, 85],
                55: [48, 63, 81],
                75: [67],
                100: [99],
            },
        ),
    ],
    ids=["temperature", "rain", "wind", "sky", "level", "severity"],
)
def test_labels_at_boundary_values(spark, label_of, expected):
    cases = [(value, label) for label, inputs in expected.items() for value in inputs]
    labelled = make_df(spark, "value double", cases).select(label_of(F.col("value")))
    assert [label for (label,) in labelled.collect()] == [label for _, label in cases]


def test_rounding_matches_python_at_and_near_ties(spark):
    ties = [twentieths / 20 for twentieths in range(2001)]
    numbers = [
        math.nextafter(tie, towards) for tie in ties for towards in (0, tie, 101)
    ]
    rounded = make_df(spark, "x double", zip(numbers)).select(
        round_to_even_tenth(F.col("x"))
    )
    assert [x for (x,) in rounded.collect()] == [round(x, 1) for x in numbers]


def test_report_mean_is_rounded_once_half_away_from_zero(spark):
    just_below_tie = (1025 * 10**11 - 1, 10**12)
    totals = make_df(
        spark, "total long, count long", [(205, 2), (-205, 2), just_below_tie, (0, 0)]
    )
    means = totals.select(rounded_mean_of_tenths(F.col("total"), F.col("count")))
    assert [mean for (mean,) in means.collect()] == [10.3, -10.3, 10.2, None]


measure_values = st.floats(-100, 200)
increments = st.floats(0, 50)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            measure_values,
            measure_values,
            measure_values,
            st.integers(-1, 100),
            increments,
        ),
        min_size=20,
    )
)
def test_score_is_bounded_and_non_decreasing_as_weather_worsens(spark, cases):
    pairs = [
        [(t, r, g, code), (t + delta, r + delta, g + delta, code)]
        for t, r, g, code, delta in cases
    ]
    result = [
        score for score, _ in scores(spark, [row for pair in pairs for row in pair])
    ]
    assert all(
        0 <= baseline <= worse <= 100
        for baseline, worse in zip(result[::2], result[1::2])
    )


def test_model_from_settings_overrides_weights_severities_and_labels(spark):
    model = RiskModel.from_settings(
        {
            "wind_ramp": {"low": 0, "high": 100},
            "weights": {"wind": 1, "rain": 1, "temp": 0, "code": 1},
            "code_severities": {"7": 40},
            "unknown_code_severity": 0,
            "levels": {"edges": [60], "labels": ["go", "stop"]},
        }
    )
    weather = [(0, 0, 50, 99), (0, 0, 50, 7), (0, 35, 50, 7)]
    assert scores(spark, weather, model) == [
        (50.0, "go"),
        (90.0, "stop"),
        (100.0, "stop"),
    ]
    assert RiskModel.from_settings({"weights": {}}) == replace(
        DEFAULT_MODEL, weights=Weights()
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: Ramp(5, 5),
        lambda: Bands((2, 1), "abc"),
        lambda: Bands((1,), "a"),
        lambda: RiskModel.from_settings({"wind_rmap": {}}),
    ],
)
def test_invalid_configuration_raises(make):
    with pytest.raises((ValueError, TypeError)):
        make()


def test_gold_drops_past_dates_and_computes_days_ahead(spark):
    rows = [
        {"city_id": 1, "forecast_date": day(offset), **CALM_MEASURES}
        for offset in (-1, 0, 3, 4, 5)
    ]
    gold_df = gold.build_gold(make_df(spark, SILVER, rows), TODAY)
    assert gold_df.schema.simpleString() == GOLD.simpleString()
    assert values(gold_df, "days_ahead", "day_of_week", "is_weekend") == [
        (0, "Wednesday", False),
        (3, "Saturday", True),
        (4, "Sunday", True),
        (5, "Monday", False),
    ]
