import pytest

from gustline.errors import MissingDataError
from gustline.operators import dashboard, reports
from gustline.operators.dashboard import Selection
from gustline.plans.dashboard import PANELS, Dashboard
from tests.rows import TODAY, city, day, make_forecast_row, store, values


@pytest.fixture(scope="module")
def tables(spark):
    forecasts = [
        make_forecast_row(1, 0, 80.0, temperature_2m_max=None, precipitation_sum=2.0),
        make_forecast_row(2, 0, 60.0),
        make_forecast_row(2, 1, 60.0),
        make_forecast_row(3, 0, 10.2),
        make_forecast_row(4, 2, 10.3),
        make_forecast_row(5, 9, 100.0),
    ]
    return store(
        spark, forecasts, [city(1, "A"), city(2, "B"), city(3, "Twin"), city(4, "Twin")]
    )


def test_reports_group_by_city_name_and_break_ties(tables):
    assert reports.riskiest_cities(*tables).collect() == [
        ("A", 80.0),
        ("B", 60.0),
        ("Twin", 10.3),
    ]
    assert values(reports.worst_day_per_city(*tables), "city_ascii", "date") == [
        ("A", day(0)),
        ("B", day(0)),
        ("Twin", day(2)),
    ]


def test_null_temperature_sorts_first_in_report_and_last_in_chart(tables):
    assert reports.hottest_cities(*tables, top=2).collect() == [
        ("A", None),
        ("B", 25.0),
    ]
    assert dashboard.hottest(*tables, top=2).collect() == [("B", 25.0), ("Twin", 25.0)]


@pytest.mark.parametrize(
    "selection, city_ids",
    [
        (Selection(), [1, 2, 2, 3, 4]),
        (Selection(names=["Twin", "b"]), [3, 4]),
        (Selection(first_date=day(1), last_date=day(1)), [2]),
        (Selection(levels=["Critique"]), [1]),
        (Selection(names=[]), []),
        (Selection(levels=[]), []),
    ],
)
def test_selection_filters_by_name_date_and_risk_level(tables, selection, city_ids):
    assert (
        values(dashboard.select_city_days(*selection.narrow(*tables)), "city_id")
        == city_ids
    )


def test_sparse_heatmap_is_ordered_by_non_null_cells(tables):
    assert dashboard.heatmap_matrix(*tables, TODAY, days=2).collect() == [
        ("A", 80.0, None, 1),
        ("B", 60.0, 60.0, 2),
        ("Twin", 10.2, None, 3),
    ]


def test_refresh_overwrites_datasets_and_logs_empty_selection(
    spark, tables, tmp_path, caplog
):
    publisher = Dashboard(spark, str(tmp_path))
    with pytest.raises(MissingDataError):
        publisher.read("rain_events")
    publisher.refresh(*tables)
    assert values(publisher.read("rain_events")) == [("A", TODAY, 2.0)]
    assert "no forecast matches" not in caplog.text

    row_counts = publisher.refresh(*tables, Selection(names=[]))
    assert row_counts == {
        "serving_view": 5,
        "filter_options": 3,
        **dict.fromkeys(PANELS, 0),
    }
    assert publisher.read("rain_events").isEmpty()
    assert "no forecast matches" in caplog.text
