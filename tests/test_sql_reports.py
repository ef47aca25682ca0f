"""Test that published SQL reports preserve row order and that failures are reported by name."""

import pytest

from gustline.errors import GustlineError, MissingDataError, ReportsFailedError
from gustline.plans.sql_reports import PublishedReports, parse_named_queries
from tests.rows import city, day, make_forecast_row, store, values


def test_script_is_split_only_on_name_headers():
    script = "-- About.\n-- name: a\nSELECT ';'; -- done\n\n--name: b \r\nSELECT 2"
    reports = {name: sql.strip() for name, sql in parse_named_queries(script).items()}
    assert reports == {"a": "SELECT ';'", "b": "SELECT 2"}


@pytest.mark.parametrize(
    "script", ["", "SELECT 1;\n-- name: a", "-- name: a\n-- name: a"]
)
def test_missing_or_duplicate_report_name_raises(script):
    with pytest.raises(GustlineError):
        parse_named_queries(script)


def test_reports_preserve_columns_and_row_order_and_isolate_failures(spark, tmp_path):
    tables = store(
        spark,
        [make_forecast_row(1, 0, 10.0), make_forecast_row(1, 1, 30.0)],
        [city(1, "Ab")],
    )
    published = PublishedReports(spark, str(tmp_path))
    script = """
        -- name: days
        SELECT date, nullif(max(risk_score), 10) AS `row.no`, '{x}' AS place
        FROM forecasts GROUP BY date ORDER BY date DESC;
        -- name: nothing
        SELECT * FROM cities WHERE id < 0
    """
    published.run(script, *tables)
    assert values(published.cells()) == [
        ("days", 1, "date", None, day(1), None),
        ("days", 1, "place", "{x}", None, None),
        ("days", 1, "row.no", None, None, 30.0),
        ("days", 2, "date", None, day(0), None),
        ("days", 2, "place", "{x}", None, None),
        ("days", 2, "row.no", None, None, None),
    ]

    script = """
        -- name: days
        SELECT no_such_column FROM forecasts
        -- name: meddling
        INSERT INTO cities SELECT * FROM cities
        -- name: countdown
        SELECT 4999 - id AS left_over FROM range(0, 5000, 1, 12)
    """
    with pytest.raises(ReportsFailedError, match="days, meddling"):
        published.run(script, *tables)
    assert [n for (n,) in published.read("countdown").collect()] == [
        *reversed(range(5000))
    ]
    assert published.read("days").columns == ["date", "row.no", "place"]
    with pytest.raises(MissingDataError):
        published.read("nothing")
