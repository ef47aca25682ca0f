"""Weather service clients that call the live HTTP API or replay recorded responses."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.keyed import keep_first_per_key
from gustline.schemas import MEASURE_COLUMNS
from gustline.shipping import register_module_by_value

register_module_by_value(__name__)

# The public forecast endpoint and the forecast horizon to request.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
FORECAST_DAYS = 7


class Request(NamedTuple):
    """A request for one city. `number` is the city's zero-based attempt index within the run."""

    city: Mapping[str, Any]
    number: int
    timeout_seconds: float

    @property
    def parameters(self) -> dict[str, Any]:
        """Query parameters for a week of all measures at the city's coordinates, in local time."""
        return {
            "latitude": self.city["lat"],
            "longitude": self.city["lng"],
            "forecast_days": FORECAST_DAYS,
            "timezone": "auto",
            "daily": ",".join(MEASURE_COLUMNS),
        }


class Response(NamedTuple):
    """`outcome` is 'http' if the service responded, otherwise 'timeout', 'connection' or 'other'."""

    outcome: str
    http_status: int | None = None
    body: str | None = None


RequestSender = Callable[[Request], Response]
ConnectionFactory = Callable[[], AbstractContextManager[RequestSender]]


class ForecastService(Protocol):
    """Interface for the forecast sources used by the fetch step."""

    def prepare(self, cities_df: DataFrame, max_requests: int) -> DataFrame:
        """Add any columns needed to serve the first `max_requests` requests for each city."""

    def connector(self) -> ConnectionFactory:
        """Return a connection factory that is serialized to executors and called once per task."""


@dataclass(frozen=True)
class HttpService:
    """Live API client with one pooled HTTP session per task. Requires `requests` on executors.

    `new_session` is an optional session factory for configuring a proxy, API key or adapter.
    """

    url: str = FORECAST_URL
    new_session: Callable[[], Any] | None = None

    def prepare(self, cities_df: DataFrame, max_requests: int) -> DataFrame:
        return cities_df

    def connector(self) -> ConnectionFactory:
        return self._connect

    @contextmanager
    def _connect(self) -> Iterator[RequestSender]:
        import requests

        error_outcomes = {
            requests.Timeout: "timeout",
            requests.ConnectionError: "connection",
        }

        def send(request: Request) -> Response:
            try:
                response = session.get(
                    self.url, params=request.parameters, timeout=request.timeout_seconds
                )
            except requests.RequestException as error:
                outcomes = (
                    outcome
                    for error_type, outcome in error_outcomes.items()
                    if isinstance(error, error_type)
                )
                return Response(next(outcomes, "other"))
            return Response(
                "http", response.status_code, response.content.decode(errors="replace")
            )

        with (self.new_session or requests.Session)() as session:
            yield send


def _replay_response(request: Request) -> Response:
    remaining = (request.city["replies"] or [])[request.number :]
    return Response(**remaining[0]["reply"]) if remaining else Response("timeout")


@dataclass(frozen=True)
class RecordedService:
    """Replays one day of recorded responses, for dry runs or to reproduce a past run.

    Each city's responses are replayed in order, and requests time out once they are exhausted.
    At most `max_requests` responses are joined to each city, however many were recorded.
    """

    replies: DataFrame
    day: date

    def prepare(self, cities_df: DataFrame, max_requests: int) -> DataFrame:
        day_responses_df = self.replies.filter(
            F.to_date("requested_at") == self.day
        ).distinct()
        first_responses_df = keep_first_per_key(
            day_responses_df, ["city_id"], ["requested_at", "reply_id"], max_requests
        )
        sortable_struct = "struct(requested_at, reply_id, struct(outcome, http_status, body) AS reply)"
        city_responses_df = first_responses_df.groupBy("city_id").agg(
            F.expr(f"sort_array(collect_list({sortable_struct})) AS replies")
        )
        return cities_df.join(city_responses_df, "city_id", "left")

    def connector(self) -> ConnectionFactory:
        return lambda: nullcontext(_replay_response)
