import io
import json
import math
import subprocess
import sys
from itertools import repeat
from urllib.parse import parse_qs, urlparse

import pytest
import requests
from pyspark import cloudpickle

from gustline.errors import QuotaExceededError
from gustline.operators.fetching import FetchPolicy, InstantClock, FetchWorker
from gustline.plans.fetch import FetchJob
from gustline.queries.fetching import fetch_live_service
from gustline.schemas import MEASURE_COLUMNS, SELECTED_CITIES, SERVICE_RESPONSES
from gustline.shipping import register_module_by_value
from gustline.sources.locations import Location
from gustline.sources.service import HttpService, RecordedService, Response, Request
from gustline.sources.task_files import SharedFlag, to_serializable_location
from tests import awkward_tables
from tests.rows import TODAY, make_document, make_df, line, reply, values
from tests.sessions import settings

register_module_by_value(__name__)

CITY = {"city_id": 1, "lat": 31.5, "lng": -7.25, "requests": 0}
OK = Response("http", 200, "{}")
TIMEOUT = Response("timeout")


def make_scripted_worker(responses, policy=FetchPolicy(lanes=1), index=0, refused=None):
    """Return a worker that receives `responses` in order, and a list recording its request times."""
    clock = InstantClock()
    request_times = []
    response_iter = iter(responses)

    def send(request):
        request_times.append(clock.now)
        return next(response_iter)

    return FetchWorker(send, policy, clock, index, refused), request_times


# The malformed response bodies are synthetic.
@pytest.mark.parametrize(
    "replies, status, times",
    [
        ([OK], "saved", [0]),
        ([Response("http", 304, "null")], "saved", [0]),
        ([TIMEOUT, Response("connection"), OK], "saved", [0, 2, 6]),
        ([TIMEOUT] * 3, "gave_up", [0, 2, 6]),
        ([Response("http", 500, "{}")], "skipped", [0]),
        ([Response("http", None, "{}")], "skipped", [0]),
        ([Response("http", 200, '{"cut": ')], "skipped", [0]),
        ([Response("http", 200, "NaN")], "skipped", [0]),
        ([Response("http", 200, None)], "skipped", [0]),
        ([TIMEOUT, Response("other", 429)], "skipped", [0, 2]),
        ([TIMEOUT, Response("http", 429)], "quota", [0, 2]),
    ],
)
def test_retry_skip_and_abort_policy(replies, status, times):
    worker, request_times = make_scripted_worker(replies)
    body = replies[-1].body if status == "saved" else None
    expected = {"city_id": 1, "status": status, "attempts": len(times), "body": body}
    assert worker.fetch(CITY) == expected
    assert request_times == times


def test_worker_stops_sending_requests_after_quota_error():
    worker, request_times = make_scripted_worker([Response("http", 429)])
    worker.fetch(CITY)
    assert worker.fetch(CITY) == {"city_id": 1, "status": "not_reached", "attempts": 0}
    assert len(request_times) == 1


def test_shared_quota_flag_blocks_new_fetches_in_other_workers(spark, tmp_path):
    marker = to_serializable_location(Location(spark, f"{tmp_path}/stops/first"))
    throttled_worker, _ = make_scripted_worker(
        [Response("http", 429)], refused=SharedFlag(marker)
    )
    other_worker, request_times = make_scripted_worker(
        repeat(OK), refused=SharedFlag(marker)
    )
    statuses = [
        worker.fetch(CITY)["status"]
        for worker in (other_worker, throttled_worker, other_worker)
    ]
    assert (statuses, len(request_times)) == (["saved", "quota", "not_reached"], 1)


def test_worker_and_shared_flag_unpickle_without_package_installed(spark, tmp_path):
    payload = cloudpickle.dumps(
        [FetchWorker, SharedFlag, to_serializable_location(Location(spark, tmp_path))]
    )
    script = "import pickle, sys; sys.modules['gustline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_quota_error_stops_workers_in_other_tasks(spark, tmp_path):
    cities_df = make_df(spark, SELECTED_CITIES, [line(n, f"C{n}") for n in range(400)])
    responses = [reply(n, n, 200 if n else 429) for n in range(400)]
    service = RecordedService(make_df(spark, SERVICE_RESPONSES, responses), TODAY)
    job = FetchJob(
        spark, str(tmp_path), service, FetchPolicy(cities_per_second=5, lanes=4)
    )
    with pytest.raises(QuotaExceededError):
        job.run(cities_df)
    assert job.outcomes.read().count() < 100


def test_runs_one_task_per_worker_when_worker_count_equals_shuffle_partitions(
    spark, tmp_path
):
    n_workers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cities_df = make_df(spark, SELECTED_CITIES, [line(n, f"C{n}") for n in range(60)])
    service = RecordedService(make_df(spark, SERVICE_RESPONSES, [reply(1, 1)]), TODAY)
    policy = FetchPolicy(lanes=n_workers, wave_seconds=math.inf)
    job = FetchJob(spark, str(tmp_path), service, policy, InstantClock())
    job.run(cities_df)
    assert len(job.outcomes.read().inputFiles()) == n_workers


def test_workers_respect_global_rate_limit():
    policy = FetchPolicy(cities_per_second=2, lanes=4)
    all_request_times = []
    for index in range(policy.lanes):
        worker, request_times = make_scripted_worker([OK] * 3, policy, index)
        for _ in range(3):
            worker.fetch(CITY)
        all_request_times += request_times
    assert sorted(all_request_times) == [slot / 2 for slot in range(12)]


class StubAdapter(requests.adapters.BaseAdapter):
    """Stub HTTP transport that raises an error selected by latitude or echoes the request as JSON."""

    def send(self, request, timeout, **_):
        query = {
            name: value
            for name, (value,) in parse_qs(urlparse(request.url).query).items()
        }
        errors = [
            requests.ReadTimeout,
            requests.ConnectionError,
            requests.TooManyRedirects,
        ]
        if (latitude := float(query["latitude"])) < len(errors):
            raise errors[int(latitude)]
        response = requests.Response()
        response.status_code = 200
        response.raw = io.BytesIO(json.dumps({**query, "timeout": timeout}).encode())
        return response

    def close(self):
        pass


def stub_session():
    session = requests.Session()
    session.mount("https://", StubAdapter())
    return session


def test_http_service_requests_seven_days_of_all_measures():
    with HttpService(new_session=stub_session).connector()() as send:
        response = send(Request(CITY, 0, FetchPolicy().timeout_seconds))
        failures = [
            send(Request({**CITY, "lat": lat}, 0, 1)).outcome for lat in range(3)
        ]
    assert json.loads(response.body) == {
        "latitude": "31.5",
        "longitude": "-7.25",
        "forecast_days": "7",
        "timezone": "auto",
        "daily": ",".join(MEASURE_COLUMNS),
        "timeout": 10,
    }
    assert failures == ["timeout", "connection", "other"]


def test_http_service_and_real_clock_run_on_executors(spark, tmp_path):
    cities_df = make_df(
        spark, SELECTED_CITIES, [line(n, f"C{n}", lat=float(n)) for n in range(5)]
    )
    service = HttpService(new_session=stub_session)
    fast_policy = FetchPolicy(retry_waits=(0.01, 0.02), cities_per_second=100, lanes=2)
    job = FetchJob(spark, str(tmp_path), service, fast_policy)
    assert job.run(cities_df) == {"gave_up": 2, "skipped": 1, "saved": 2}


def test_live_query_sends_requests_only_when_service_url_is_configured(spark, tmp_path):
    input_dir = awkward_tables.write(
        tmp_path, {"city_catalog": [line(1, "A"), line(2, "B")]}
    )
    dry_run_df = fetch_live_service(spark, input_dir)
    assert values(dry_run_df, "status", "attempts") == [("not_reached", 0)] * 2

    # The HTTP client rejects this unsupported URL scheme without making a network call.
    service_conf = {
        "service.url": "nowhere://forecast",
        "service.citiesPerSecond": "100",
    }
    with settings(spark, service_conf, prefix="spark.gustline"):
        result_df = fetch_live_service(spark, input_dir)
    assert values(result_df, "status", "attempts") == [("skipped", 1)] * 2


def test_live_query_rerun_does_not_refetch_completed_cities(
    spark, tmp_path, monkeypatch
):
    input_dir = awkward_tables.write(
        tmp_path, {"city_catalog": [line(1, "A"), line(2, "B")]}
    )
    service_conf = {
        "service.url": "https://made-up.invalid",
        "service.citiesPerSecond": "100",
    }

    def run_fetch(session_factory):
        service = HttpService(new_session=session_factory)
        monkeypatch.setattr(
            "gustline.queries.fetching.HttpService", lambda url: service
        )
        with settings(spark, service_conf, prefix="spark.gustline"):
            return values(fetch_live_service(spark, input_dir), "status", "attempts")

    assert run_fetch(stub_session) == run_fetch(lambda: 1 / 0) == [("saved", 1)] * 2


def test_aborted_fetch_persists_outcomes_and_resumes_without_duplicate_requests(
    spark, tmp_path
):
    cities_df = make_df(spark, SELECTED_CITIES, [line(n, f"C{n}") for n in range(12)])
    responses = [reply(0, 5, "timeout"), reply(1, 5, 429)]
    responses += [reply(10 + n, n) for n in range(12)] + [
        reply(30 + n, n, 500) for n in range(12)
    ]

    def make_job():
        service = RecordedService(
            make_df(spark, SERVICE_RESPONSES, responses * 2), TODAY
        )
        two_batch_policy = FetchPolicy(lanes=1, wave_seconds=6)
        return FetchJob(spark, str(tmp_path), service, two_batch_policy, InstantClock())

    with pytest.raises(QuotaExceededError):
        make_job().run(cities_df)
    partial_progress = values(make_job().progress(cities_df), "status", "requests")
    assert len(partial_progress) == 12
    assert set(partial_progress) == {("saved", 1), ("quota", 2), ("not_reached", 0)}

    for _ in range(2):
        assert make_job().run(cities_df) == {"saved": 12, "quota": 1}
    assert values(
        make_job().progress(cities_df), "city_id", "requests", "quota_stops", "body"
    ) == [(n, 3 if n == 5 else 1, int(n == 5), make_document()) for n in range(12)]
