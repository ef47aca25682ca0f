"""Fetch a day's forecasts in a resumable job that does not repeat completed requests."""

import logging
import time
import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.errors import QuotaExceededError
from gustline.operators.cities import deduplicate_by_id
from gustline.operators.fetching import (
    OUTCOME_SCHEMA,
    TERMINAL_STATUSES,
    Clock,
    FetchPolicy,
    fetch_cities,
)
from gustline.sources.locations import Location
from gustline.sources.service import ForecastService
from gustline.sources.tables import AppendOnlyTable
from gustline.sources.task_files import to_serializable_location
from gustline.sources.workspace import ScratchTables, observe_counts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FetchJob:
    """Fetch forecasts for all selected cities. All progress is stored in the log at `path`."""

    spark: SparkSession
    path: str
    service: ForecastService
    policy: FetchPolicy = FetchPolicy()
    clock: Clock = time

    @property
    def outcomes(self) -> AppendOnlyTable:
        """Log with one row per city fetch: any quota rejections, then the terminal outcome."""
        return AppendOnlyTable(self.spark, self.path, OUTCOME_SCHEMA)

    def progress(self, selected_cities: DataFrame) -> DataFrame:
        """Return each selected city's `status`, `requests`, `quota_stops` and saved `body`."""
        outcomes_by_city = (
            self.outcomes.read()
            .groupBy("city_id")
            .agg(
                F.expr("max_by(status, status != 'quota') AS status"),
                F.expr("int(sum(attempts)) AS requests"),
                F.expr("int(count_if(status = 'quota')) AS quota_stops"),
                F.max("body").alias("body"),
            )
        )
        return (
            deduplicate_by_id(selected_cities)
            .join(outcomes_by_city, "city_id", "left")
            .fillna({"status": "not_reached", "requests": 0, "quota_stops": 0})
        )

    def run(self, selected_cities: DataFrame) -> dict[str, int]:
        """Fetch the cities without a terminal status and return outcome counts by status.

        Raises `QuotaExceededError` on a quota rejection, after saving all responses received.
        """
        counts = self._counts()
        prior_rejections = counts["quota"]
        max_prior_requests = (
            min(prior_rejections, self.outcomes.appends()) * self.policy.attempts
        )
        stop_marker = to_serializable_location(
            Location(self.spark, self.path) / "stops" / uuid.uuid4().hex
        )
        status_conditions = {
            status: F.col("status") == status
            for status in (*TERMINAL_STATUSES, "quota")
        }
        with ScratchTables(self.spark) as scratch:
            for cities in self._waves(selected_cities, scratch):
                fetched = fetch_cities(
                    cities,
                    self.service,
                    stop_marker,
                    self.policy,
                    self.clock,
                    max_prior_requests,
                )
                attempted, get_status_counts = observe_counts(
                    fetched.filter("attempts > 0"), status_conditions
                )
                self.outcomes.append(attempted)
                counts += Counter(get_status_counts())
                if counts["quota"] > prior_rejections:
                    raise QuotaExceededError(
                        f"the quota is used up; outcomes so far: {dict(counts)}"
                    )
        if missing_count := counts["skipped"] + counts["gave_up"]:
            log.warning("%d cities have no new forecast", missing_count)
        return dict(counts)

    def _waves(
        self, selected_cities: DataFrame, scratch: ScratchTables
    ) -> list[DataFrame]:
        """Split the pending cities into batches (waves).

        Multiple batches are materialized in sorted order, so each reads only its own rows.
        """
        pending = (
            self.progress(selected_cities)
            .filter(~F.col("status").isin(*TERMINAL_STATUSES))
            .select("city_id", "lat", "lng", "requests")
        )
        batch_count = self.policy.waves(pending)
        if batch_count <= 1:
            return [pending] * batch_count
        # Use a different hash from lane assignment, or a batch would use only some of the lanes.
        batched = pending.withColumn(
            "wave", F.pmod(F.hash("city_id"), F.lit(batch_count))
        )
        materialized = scratch.table(batched.orderBy("wave"))
        return [
            materialized.filter(F.col("wave") == batch_id).drop("wave")
            for batch_id in range(batch_count)
        ]

    def _counts(self) -> Counter[str]:
        return Counter(dict(self.outcomes.read().groupBy("status").count().collect()))
