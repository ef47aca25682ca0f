"""Test the planning operators against hand-computed results for one city's daily forecasts."""

import pytest

from gustline.operators import planning, rollups
from tests.rows import TODAY, city, day, make_forecast_row, store, values

# There is no forecast for day 3.
SCORES_BY_DAY = {
    0: 60.0,
    1: 80.0,
    2: 80.0,
    4: 55.0,
    5: 20.0,
    6: 10.0,
    7: 20.0,
    8: 15.0,
    9: 90.0,
}
RAIN_BY_DAY = {0: 0.1, 1: 0.2, 2: -1.0, 4: None, 7: 5.0}


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        make_forecast_row(
            1, offset, score, precipitation_sum=RAIN_BY_DAY.get(offset, 0.0)
        )
        for offset, score in SCORES_BY_DAY.items()
    ]
    return store(spark, rows, [city(1, lat=-0.01, lng=7.25), city(2)])


def test_spells_split_on_date_gaps_and_report_earliest_peak(tables):
    spells = planning.high_risk_spells(tables[0])
    assert values(spells, "first_date", "spell_days", "peak_date") == [
        (day(0), 3, day(1)),
        (day(4), 1, day(4)),
        (day(9), 1, day(9)),
    ]


def test_rolling_windows_use_calendar_days(tables):
    rolling_totals = values(
        planning.compute_rolling_rain(tables[0]).drop("city_id", "score_7d")
    )
    assert rolling_totals[2:4] == [(day(2), 0.3, 0.3, 3), (day(4), None, 0.3, 4)]
    assert rolling_totals[6] == (day(7), 5.0, 5.2, 6)


@pytest.mark.parametrize(
    "days, best", [(3, [(day(6), 20.0, 45.0)]), (2, [(day(5), 20.0, 30.0)]), (7, [])]
)
def test_delivery_windows_are_ranked_by_peak_then_total_then_start_date(
    tables, days, best
):
    result = planning.best_delivery_window(tables[0], TODAY, days)
    assert values(result, "first_date", "peak_score", "total_score") == best


def test_next_safe_day_skips_missing_days(tables):
    wait_days = values(
        planning.find_next_safe_day(tables[0]), "forecast_date", "wait_days"
    )
    assert wait_days == [
        (day(0), 5),
        (day(1), 4),
        (day(2), 3),
        (day(4), 1),
        (day(9), None),
    ]


def test_risk_driver_ties_prefer_wind_then_rain(spark):
    midpoint_measures = {
        "temperature_2m_max": 39.0,
        "precipitation_sum": 17.5,
        "weather_code": 45,
    }
    rows = [
        make_forecast_row(
            1, offset, 60.0, **midpoint_measures, wind_gusts_10m_max=gusts
        )
        for offset, gusts in enumerate([55.0, 54.9, None, None])
    ]
    risk_drivers = planning.compute_risk_drivers(store(spark, rows, [])[0])
    assert values(risk_drivers, "driver", "share") == [("rain", 0.75), ("wind", 0.25)]


def test_city_without_forecasts_is_fetched_first(tables):
    priorities = planning.compute_fetch_priority(*tables, TODAY)
    assert values(priorities, "priority", "city_id") == [(1, 2), (2, 1)]


def test_tiles_floor_negative_coordinates_and_require_nested_resolutions(tables):
    tiles = (
        rollups.build_map_tiles(*tables)
        .select("cells_per_degree", "cell_y", "cell_x")
        .distinct()
    )
    assert values(tiles) == [(1, -1, 7), (4, -1, 29), (16, -1, 116)]
    with pytest.raises(ValueError):
        rollups.build_map_tiles(*tables, cells_per_degree=(2, 3))
