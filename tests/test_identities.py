"""Test city deduplication: only nearby cities with matching names are merged, transitively."""

from gustline.plans.merge import MergedStore
from tests.rows import NOON, city, day, make_forecast_row, store, values


def test_duplicate_cities_merge_into_most_recently_loaded_id(spark, tmp_path):
    cities = [
        city(1, "Fès", 31.00),
        city(2, " FES", 31.04),
        city(3, "fès ", 31.08),
        city(4, "Fes", 31.13),
        city(5, "Fes\t", 31.00),
        city(6, "Edge", 0, 179.99),
        city(7, "Edge", 0, -179.99),
        city(8, "Off", 0, 200),
        city(9, "Off", 0, 200),
    ]
    forecasts = [
        make_forecast_row(1, 0, 10.0),
        make_forecast_row(1, 1, 11.0),
        make_forecast_row(2, 0, 20.0, run_date=NOON),
        make_forecast_row(3, 0, 30.0),
        make_forecast_row(3, 1, 31.0),
        make_forecast_row(4, 0, 40.0),
        make_forecast_row(99, 0, 99.0),
    ]
    merged = MergedStore(spark, str(tmp_path))
    assert merged.rebuild(*store(spark, forecasts, cities)) == {
        "stored_ids": 9,
        "cities": 6,
    }
    canonical_ids = {1: 2, 3: 2, 7: 6}
    assert values(merged.id_map.read()) == [
        (n, canonical_ids.get(n, n)) for n in range(1, 10)
    ]
    assert values(merged.cities.read(), "id") == [2, 4, 5, 6, 8, 9]
    columns = (
        "city_id",
        "forecast_date",
        "source_city_id",
        "risk_score",
        "merged_rows",
    )
    assert values(merged.forecasts.read(), *columns) == [
        (2, day(0), 2, 20, 3),
        (2, day(1), 3, 31, 2),
        (4, day(0), 4, 40, 1),
        (99, day(0), 99, 99, 1),
    ]
