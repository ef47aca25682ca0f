"""Test the history operators against hand-computed results for one city and forecast date."""

import math
from dataclasses import replace
from datetime import time, timedelta

import pytest

from gustline.model import DEFAULT_MODEL, Bands
from gustline.operators import bronze, history, verification
from gustline.plans.history import compact_snapshots
from gustline.plans.replay import compute_last_writes
from gustline.schemas import ARCHIVE_FILES, HISTORY
from tests.rows import NOON, day, make_document, make_history_row, file, make_df, values


@pytest.fixture(scope="module")
def series(spark):
    """Return the forecast history for today, including duplicates and a superseded fetch.

    Risk by issue date: high, low, (missing), high, unscored, high, then low issued a day late.
    """
    gusts_by_issue = {-5: 90.0, -4: 20.0, -2: 90.0, -1: math.nan, 0: 80.0, 1: 20.0}
    rows = [
        make_history_row(
            10 + issue_offset, 1, issue_offset, 0, wind_gusts_10m_max=gusts
        )
        for issue_offset, gusts in gusts_by_issue.items()
    ]
    superseded_row = make_history_row(
        99, 1, -2, 0, fetched_at=NOON - timedelta(days=2, hours=1)
    )
    return make_df(spark, HISTORY, [*rows, superseded_row, *rows])


def test_latest_is_idempotent_and_ignores_partitioning(series):
    latest = history.latest_forecasts(series)
    assert values(latest, "fetch_id") == [11]
    assert values(history.latest_forecasts(latest)) == values(latest)
    assert values(history.latest_forecasts(series.repartition(5))) == values(latest)


def test_revisions_compare_only_with_previous_issue(series):
    assert values(
        history.compute_revisions(series), "previous_issue_date", "gust_change"
    ) == [
        (None, None),
        (day(-5), -70),
        (day(-4), 70),
        (day(-2), None),
        (day(-1), None),
        (day(0), -60),
    ]


def test_level_versions_span_missing_and_unscored_issues(series):
    assert values(history.level_versions(series).drop("city_id", "forecast_date")) == [
        (1, "Eleve", day(-5), day(-4), 1),
        (2, "Faible", day(-4), day(-2), 1),
        (3, "Eleve", day(-2), day(1), 2),
        (4, "Faible", day(1), None, 1),
    ]


@pytest.mark.parametrize(
    "cutoff, days_before, fetch_id",
    [
        (time(5, 30), 1, 8),
        (time(12), 1, 9),
        (time(11, 59, 59), 2, 99),
        (time(0), 5, None),
    ],
)
def test_selects_latest_fetch_at_or_before_cutoff(
    series, cutoff, days_before, fetch_id
):
    assert values(
        history.forecast_at_cutoff(series, cutoff, days_before), "fetch_id"
    ) == [fetch_id]


def test_steady_notice_starts_after_last_low_risk_issue(series):
    assert values(verification.compute_warning_notice(series)) == [
        (1, day(0), 74.0, 5, 2)
    ]


def test_errors_and_skill_are_grouped_by_lead_time(series):
    errors = verification.compute_lead_time_errors(series).filter(
        "measure_name = 'wind_gusts_10m_max'"
    )
    assert values(errors, "lead_days", "bias", "mae") == [
        (2, 10, 10),
        (4, -60, 60),
        (5, 10, 10),
    ]
    skill = verification.compute_threshold_skill(series, [50])
    assert values(skill, "lead_days", "hits", "misses") == [
        (2, 1, 0),
        (4, 0, 1),
        (5, 1, 0),
    ]


def test_missing_gust_is_backfilled_from_latest_valid_value(series):
    as_of_yesterday = series.filter(series.issue_date < day(0))
    assert values(history.backfill_missing_scores(as_of_yesterday)) == [
        (1, day(0), day(-2), 74.0, "Eleve")
    ]
    assert history.backfill_missing_scores(series).isEmpty()


def test_replay_keeps_last_write_before_unscored_issue(spark):
    unscored = make_document(days=1, precipitation_sum=None)
    files = [
        file(1, -4, make_document(days=1)),
        file(1, -1, unscored),
        file(2, -9, make_document(days=1)),
    ]
    flattened = bronze.flatten_files(make_df(spark, ARCHIVE_FILES, files))
    columns = ("city_id", "run_day", "days_ahead")
    assert values(compute_last_writes(flattened, day(-5), day(3)), *columns) == [
        (1, day(-2), 2),
        (2, day(0), 0),
    ]
    assert values(compute_last_writes(flattened, day(-1), day(-1)), *columns) == [
        (2, day(-1), 1)
    ]


def test_compaction_is_idempotent_and_can_overwrite_one_partition(
    spark, series, tmp_path
):
    files = make_df(spark, ARCHIVE_FILES, [file(1, 2)])
    for _ in range(2):
        assert compact_snapshots(series, files, str(tmp_path)).read().count() == 15
    updated_files = make_df(spark, ARCHIVE_FILES, [file(1, 2, make_document(days=5))])
    table = compact_snapshots(series.limit(0), updated_files, str(tmp_path))
    assert (table.read().count(), table.read([day(2)]).count()) == (18, 5)


def test_renamed_levels_still_raise_alerts(spark):
    model = replace(
        DEFAULT_MODEL, levels=Bands((25, 50, 75), ("calm", "fair", "bad", "worst"))
    )
    high_risk_df = make_df(
        spark,
        HISTORY,
        [make_history_row(n, 1, -n, 0, wind_gusts_10m_max=95.0) for n in (0, 1)],
    )
    assert values(
        history.risk_alerts(history.score_fetches(high_risk_df, model)), "alert"
    ) == ["raised"]
    assert values(
        verification.compute_warning_notice(high_risk_df, model), "first_notice_days"
    ) == [1]
    assert values(
        verification.compute_threshold_skill(high_risk_df, [50], model), "hits"
    ) == [1]
