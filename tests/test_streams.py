"""Test streaming jobs and incremental refresh with late data, duplicates, replays and crashes."""

import json
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gustline.operators import history
from gustline.plans.incremental import LatestForecasts
from gustline.schemas import ARCHIVE_FILES, CITIES, HISTORY, SERVICE_RESPONSES
from gustline.sources import workspace
from gustline.streaming import forecasts, replies
from gustline.streaming.backfill import BackfillSource
from gustline.streaming.jobs import read_landing_stream
from tests.plans import get_query_plan
from tests.rows import (
    NOON,
    TODAY,
    city,
    day,
    make_document,
    make_history_row,
    file,
    make_df,
    reply,
    table,
    values,
)


class LandingZone:
    """A landing directory and the streaming DataFrame that reads from it."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_landing_stream(spark, str(folder), schema)

    def add(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(table(self.schema, rows), self.folder / f"{file_index}.parquet")


def process_available(job):
    job.start(availableNow=True).awaitTermination()
    return job.result()


def crash_and_recover(job):
    """Fail the job after it writes a micro-batch, then restart it so the batch is replayed."""

    def write_then_fail(batch_df):
        job.absorb(batch_df)
        raise RuntimeError("lost before the batch was acknowledged")

    with pytest.raises(StreamingQueryException):
        process_available(replace(job, absorb=write_then_fail))
    return process_available(job)


def test_upsert_keeps_latest_issue_and_does_not_duplicate_rejected_rows(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path / "in", HISTORY)
    cities_df = make_df(spark, CITIES.schema, [city(1)])
    job = forecasts.risk_upsert(landing.stream, lambda: cities_df, str(tmp_path))
    landing.add(make_history_row(2, 1, -1, 0))
    process_available(job)
    unscored_row = make_history_row(3, 1, 0, 0, wind_gusts_10m_max=None)
    landing.add(
        make_history_row(9, 1, -2, 0), unscored_row, make_history_row(4, 7, 0, 0)
    )
    assert values(crash_and_recover(job), "city_id", "fetch_id", "days_ahead") == [
        (1, 2, 1)
    ]
    assert values(job.rejected(), "fetch_id", "reason") == [
        (3, "no_score"),
        (4, "unknown_city"),
    ]


def test_history_deduplicates_rows_regardless_of_lateness(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "in", HISTORY)
    job = forecasts.distinct_history(landing.stream, str(tmp_path))
    old_row = make_history_row(1, 1, -900, -900, precipitation_sum=float("nan"))
    landing.add(old_row, old_row, make_history_row(2, 1, 0, 0))
    initial_files = set(process_available(job).inputFiles())
    landing.add(old_row, make_history_row(3, 1, 0, 0))
    result_df = crash_and_recover(job)
    assert values(result_df, "fetch_id", "precipitation_sum") == [
        (1, None),
        (2, 0),
        (3, 0),
    ]
    assert initial_files < set(result_df.inputFiles())


def test_late_forecast_retracts_an_alert(spark, tmp_path):
    def make_gust_row(fetch_id, issue_offset, speed, city_id=1):
        return make_history_row(
            fetch_id, city_id, issue_offset, 0, wind_gusts_10m_max=speed
        )

    landing = LandingZone(spark, tmp_path / "in", HISTORY)
    job = forecasts.risk_alerts(landing.stream, str(tmp_path))
    landing.add(
        make_gust_row(2, -2, 90.0),
        make_gust_row(4, 0, 10.0),
        make_gust_row(5, 0, 90.0, city_id=2),
    )
    alerts = values(process_available(job), "fetch_id", "alert")
    assert alerts == [(2, "raised"), (4, "cleared"), (5, "raised")]
    landing.add(make_gust_row(1, -3, 90.0), make_gust_row(3, -1, 10.0))
    alerts = values(crash_and_recover(job), "fetch_id", "alert")
    assert alerts == [(1, "raised"), (3, "cleared"), (5, "raised")]


def test_one_late_row_rewrites_one_bucket(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "in", HISTORY)
    job = forecasts.risk_alerts(landing.stream, str(tmp_path), buckets=5)
    landing.add(
        *(make_history_row(n, n, -1, 0, wind_gusts_10m_max=90.0) for n in range(40))
    )
    files_before = set(process_available(job).inputFiles())
    landing.add(make_history_row(99, 7, 0, 0))
    files_after = set(process_available(job).inputFiles())
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (5, 1, 1)
    assert job.result().count() == 41


def test_backfill_preserves_row_order_across_files(spark, tmp_path):
    source = LandingZone(spark, tmp_path / "stored", HISTORY)
    for start_id in (0, 3):
        source.add(*(make_history_row(start_id + n, 1, 0, 0) for n in range(3)))
    backfill = BackfillSource(
        spark.read.parquet(str(source.folder)), f"{tmp_path}/feed"
    )
    for batch_index in range(3):
        backfill.land(batch_index)
        batch_df = spark.read.parquet(f"{tmp_path}/feed/landing/{batch_index}")
        assert values(batch_df, "fetch_id") == [2 * batch_index, 2 * batch_index + 1]


@pytest.mark.parametrize("lengths", [(1, 0, 7, 2), (2,), (0,)])
def test_backfill_in_source_order_writes_batches_without_staging(
    spark, tmp_path, monkeypatch, lengths
):
    source, total_rows = LandingZone(spark, tmp_path / "stored 100% é", HISTORY), 0
    for row_count in lengths:
        source.add(
            *(make_history_row(total_rows + n, 1, 0, 0) for n in range(row_count))
        )
        total_rows += row_count
    monkeypatch.setattr(workspace, "shared_folder", lambda _: f"{tmp_path}/scratch")
    backfill = BackfillSource(
        spark.read.parquet(str(source.folder)), f"{tmp_path}/feed"
    )
    assert not (tmp_path / "scratch").exists()
    for batch_index in range(3):
        backfill.land(batch_index)
        files = (tmp_path / "feed" / "landing").glob(f"{batch_index}/*.parquet")
        batch_rows = [row for path in files for row in pq.read_table(path).to_pylist()]
        assert all([*row] == HISTORY.names for row in batch_rows)
        expected_ids = [
            n for n in range(total_rows) if n * 3 // total_rows == batch_index
        ]
        assert sorted(row["fetch_id"] for row in batch_rows) == expected_ids


@pytest.mark.parametrize("long_series", [0, 5, 100])
def test_alerts_do_not_depend_on_which_series_are_partitioned_by_minute(
    spark, long_series
):
    levels_by_city = {1: "-++-+++++--+", 2: "++-", 3: "--", None: "+-++++-"}
    rows, expected = [], set()
    for city_id, levels in levels_by_city.items():
        for n, (previous_level, level) in enumerate(zip(f"-{levels}", levels)):
            rows.append(
                (city_id, TODAY, n, NOON + timedelta(seconds=25 * n), 1.0, level == "+")
            )
            if level != previous_level:
                expected.add((city_id, n, "raised" if level == "+" else "cleared"))
    alerts_df = history.risk_alerts(
        spark.createDataFrame(rows, forecasts.SCORED_FETCHES), long_series
    )
    actual = alerts_df.select("city_id", "fetch_id", "alert").collect()
    assert len(actual) == len(expected) and set(actual) == expected


def test_logged_events_are_not_joined_before_alerts_are_derived(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_risk_alerts = history.risk_alerts

    def risk_alerts_spy(events_df):
        plans.append(get_query_plan(events_df))
        return original_risk_alerts(events_df)

    monkeypatch.setattr(history, "risk_alerts", risk_alerts_spy)
    landing = LandingZone(spark, tmp_path / "in", HISTORY)
    landing.add(make_history_row(1, 1, 0, 0, wind_gusts_10m_max=90.0))
    job = forecasts.risk_alerts(landing.stream, str(tmp_path))
    assert values(process_available(job), "alert") == ["raised"]
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_late_response_merges_two_sessions_across_midnight(spark, tmp_path):
    def make_response_at(offset_seconds, status):
        return reply(
            offset_seconds,
            1,
            status,
            requested_at=NOON + timedelta(hours=12, seconds=offset_seconds),
        )

    landing = LandingZone(spark, tmp_path / "in", SERVICE_RESPONSES)
    job = replies.retry_sessions(landing.stream, str(tmp_path))
    landing.add(
        make_response_at(-70, "timeout"),
        make_response_at(50, 200),
        make_response_at(111, 500),
    )
    assert values(process_available(job), "requests", "recovered") == [
        (1, False),
        (1, False),
    ]
    landing.add(make_response_at(-10, None), make_response_at(50, 200))
    sessions = values(crash_and_recover(job), "requests", "failures", "recovered")
    assert sessions == [(1, 1, False), (3, 2, True)]


def test_monitor_counts_duplicate_response_once(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "in", SERVICE_RESPONSES)
    job = replies.fetch_monitor(landing.stream, str(tmp_path))
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 39, 59, 999_999)
    landing.add(reply(1, 1, 429))
    process_available(job)
    late_response = reply(3, 1, requested_at=dst_gap_timestamp)
    landing.add(reply(1, 1, 429), reply(2, 2, 503), late_response)
    assert values(
        crash_and_recover(job), "window_start", "requests", "quota_refusals"
    ) == [
        (datetime(2025, 3, 9, 2, 30), 1, 0),
        (NOON, 2, 1),
    ]


def test_reconciliation_matches_files_and_responses_in_either_arrival_order(
    spark, tmp_path
):
    response_landing = LandingZone(spark, tmp_path / "answers", SERVICE_RESPONSES)
    file_landing = LandingZone(spark, tmp_path / "files", ARCHIVE_FILES)
    job = replies.archive_reconciliation(
        response_landing.stream, file_landing.stream, str(tmp_path)
    )
    response_landing.add(reply(1, 1))
    file_landing.add(file(2), file(3))
    assert values(process_available(job)) == [(1, TODAY, 1, 0, False)]
    response_landing.add(reply(1, 1), reply(2, 2))
    file_landing.add(file(1), file(1, folder="bronze/copy"))
    assert values(crash_and_recover(job)) == [
        (1, TODAY, 1, 2, True),
        (2, TODAY, 1, 1, True),
    ]


def test_malformed_file_is_quarantined_once_without_blocking_ingestion(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "in", ARCHIVE_FILES)
    job = forecasts.bronze_ingest(landing.stream, str(tmp_path))
    landing.add(file(1), file(2, body="made-up rubbish"))
    assert values(crash_and_recover(job), "city_id") == [1, 1]
    assert values(job.rejected(), "reason") == ["bad_json"]


def test_refresh_reads_only_new_files_regardless_of_arrival_time(spark, tmp_path):
    latest_forecasts = LatestForecasts(spark, str(tmp_path))
    files = [file(1), file(2)]
    assert latest_forecasts.refresh(make_df(spark, ARCHIVE_FILES, files)) == 2
    initial_files = latest_forecasts.table.read().inputFiles()
    assert latest_forecasts.refresh(make_df(spark, ARCHIVE_FILES, files)) == 0
    assert latest_forecasts.table.read().inputFiles() == initial_files

    storm_document = make_document(weather_code=[95, 95])
    same_mtime_file = file(1, body=storm_document)
    newer_mtime_file = file(
        2, body=storm_document, modified_at=NOON + timedelta(hours=1)
    )
    files = [same_mtime_file, newer_mtime_file, file(1, -1)]
    assert latest_forecasts.refresh(make_df(spark, ARCHIVE_FILES, files)) == 2
    result_df = latest_forecasts.table.read()
    assert values(
        result_df, "city_id", "forecast_date", "issue_date", "weather_code"
    ) == [
        (1, day(-1), day(-1), 0),
        (1, day(0), day(0), 0),
        (1, day(1), day(0), 0),
        (2, day(0), day(0), 95),
        (2, day(1), day(0), 95),
    ]
