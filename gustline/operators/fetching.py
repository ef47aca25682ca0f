"""Fetch forecasts for many cities in parallel under a shared rate limit.

This is the only transformation with a side effect. Materialize its result before reading it,
as `gustline.plans.fetch` does, or every action will call the weather service again.
"""

import json
import math
import threading
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gustline.schemas import INT, LONG, STRING, struct_of
from gustline.shipping import register_module_by_value
from gustline.sources.service import Response, Request, RequestSender, ForecastService
from gustline.sources.task_files import SerializableLocation, SharedFlag

register_module_by_value(__name__)

OUTCOME_SCHEMA = struct_of(city_id=LONG, status=STRING, attempts=INT, body=STRING)

# A city with one of these statuses is never requested again.
TERMINAL_STATUSES = ("saved", "skipped", "gave_up")


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, retry and rate limit settings for a fetch.

    `cities_per_second` applies to the whole job and is split evenly across `lanes` workers, each
    a single task with one connection. Cities are fetched in waves of about `wave_seconds` and
    checkpointed after each, which limits the requests repeated after executor loss or a killed job.
    """

    timeout_seconds: float = 10
    retry_waits: tuple[float, ...] = (2, 4)
    cities_per_second: float = 1
    lanes: int = 8
    wave_seconds: float = 900

    @property
    def attempts(self) -> int:
        return len(self.retry_waits) + 1

    def waves(self, cities: DataFrame) -> int:
        if math.isinf(self.wave_seconds):
            return 1
        return math.ceil(cities.count() / (self.cities_per_second * self.wave_seconds))


class Clock(Protocol):
    """Time source for a fetch. The `time` module is the production implementation."""

    def monotonic(self) -> float: ...

    def sleep(self, seconds: float, /) -> None: ...


@dataclass
class InstantClock:
    """A simulated clock that advances without blocking, for services that need no throttling."""

    now: float = 0.0

    def monotonic(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


def _is_json(body: str | None) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        json.loads(
            body or "", parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (ValueError, RecursionError):
        return False
    return True


def classify_response(response: Response) -> str:
    """Map a response to the city's fetch status, assuming no retry follows."""
    match response:
        case Response("timeout" | "connection"):
            return "gave_up"
        case Response("http", 429):
            return "quota"
        case Response("http", int(code), body) if code < 400 and _is_json(body):
            return "saved"
        case _:
            return "skipped"


class FetchWorker:
    """Fetches one task's cities sequentially, within its share of the rate limit.

    Workers that share the `refused` flag all stop when any of them gets a quota error.
    """

    def __init__(
        self,
        send: RequestSender,
        policy: FetchPolicy,
        clock: Clock,
        worker_index: int,
        refused: SharedFlag | None = None,
    ):
        self._send = send
        self._policy = policy
        self._clock = clock
        self._next_turn = clock.monotonic() + worker_index / policy.cities_per_second
        self._refused = refused or threading.Event()

    def _wait_for_turn(self) -> None:
        delay = self._next_turn - self._clock.monotonic()
        if delay > 0:
            self._clock.sleep(delay)
        interval = self._policy.lanes / self._policy.cities_per_second
        self._next_turn = self._clock.monotonic() + interval

    def fetch(self, city: Mapping[str, Any]) -> dict[str, Any]:
        """Fetch one city and return its outcome. No new city is started after a quota error."""
        outcome = {"city_id": city["city_id"], "status": "not_reached", "attempts": 0}
        if not self._refused.is_set():
            self._wait_for_turn()
        if self._refused.is_set():
            return outcome
        for retry_delay in (*self._policy.retry_waits, None):
            request_number = city["requests"] + outcome["attempts"]
            response = self._send(
                Request(city, request_number, self._policy.timeout_seconds)
            )
            outcome.update(
                status=classify_response(response), attempts=outcome["attempts"] + 1
            )
            if outcome["status"] != "gave_up" or retry_delay is None:
                break
            self._clock.sleep(retry_delay)
        if outcome["status"] == "quota":
            self._refused.set()
        return {
            **outcome,
            "body": response.body if outcome["status"] == "saved" else None,
        }


def fetch_cities(
    cities: DataFrame,
    service: ForecastService,
    stop_marker: SerializableLocation,
    policy: FetchPolicy = FetchPolicy(),
    clock: Clock = time,
    max_prior_requests: int = 0,
) -> DataFrame:
    """Fetch each city and return its outcome: saved, skipped, gave_up, quota or not_reached.

    `cities` has `city_id`, `lat`, `lng` and `requests`, the city's request count so far, which
    is at most `max_prior_requests`. A quota error is returned as an outcome rather than raised,
    because an exception would make Spark retry the task. The worker that hits the quota creates
    the `stop_marker` file, which every worker checks for before starting a city.
    """
    connect = service.connector()
    schema = to_arrow_schema(OUTCOME_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect() as send:
            partition_id = TaskContext.get().partitionId()
            worker = FetchWorker(
                send, policy, clock, partition_id, SharedFlag(stop_marker)
            )
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(map(worker.fetch, batch.to_pylist())), schema
                )

    # Spark may drop or merge a plain repartition, but preserves one with explicit partition ids.
    target_partition = F.pmod(F.xxhash64("city_id"), F.lit(policy.lanes)).cast("int")
    return (
        service.prepare(cities, max_prior_requests + policy.attempts)
        .repartitionById(policy.lanes, target_partition)
        .sortWithinPartitions("city_id")
        .mapInArrow(fetch_partition, OUTCOME_SCHEMA)
    )
