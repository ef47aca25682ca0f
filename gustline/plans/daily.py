"""The daily pipeline, from the city catalog to the target tables."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from gustline.errors import ConcurrentWriteError, QuotaExceededError, StageFailedError
from gustline.model import DEFAULT_MODEL, RiskModel
from gustline.operators.cities import COUNTRY, POPULATION_THRESHOLD
from gustline.operators.fetching import Clock, FetchPolicy
from gustline.plans import layers, load
from gustline.plans.fetch import FetchJob
from gustline.plans.silver_refresh import refresh_silver
from gustline.sources.database import Database
from gustline.sources.lake import Lake
from gustline.sources.locations import CommitLog, Location
from gustline.sources.service import ForecastService

log = logging.getLogger(__name__)

Counts = dict[str, int]


@dataclass(frozen=True)
class DailyRun:
    """Select cities, fetch, archive, build silver and gold, and load both target tables.

    A run is identified by `as_of` and `load_time`. Each completed stage is checkpointed, so
    restarting the same run resumes after the last one, while a later load time starts a new run.
    Every stage is safe to retry, in case the job fails before its checkpoint is written.

    Silver covers the whole archive, but a run parses only the issue dates that have changed.
    If `database` is set, two final stages apply the same load to it.
    """

    lake: Lake
    catalog: DataFrame
    service: ForecastService
    as_of: date
    load_time: datetime
    country: str = COUNTRY
    population_threshold: float = POPULATION_THRESHOLD
    model: RiskModel = DEFAULT_MODEL
    policy: FetchPolicy = FetchPolicy()
    clock: Clock = time
    strict: bool = False
    layer_format: str = "parquet"
    database: Database | None = None

    @property
    def name(self) -> str:
        return f"{self.as_of}_{self.load_time:%Y%m%dT%H%M%S%f}"

    @property
    def folder(self) -> str:
        return f"{self.lake.path}/runs/{self.name}"

    @property
    def fetch(self) -> FetchJob:
        return FetchJob(
            self.lake.spark,
            f"{self.folder}/fetch",
            self.service,
            self.policy,
            self.clock,
        )

    def run(self, until: str | None = None) -> dict[str, Counts]:
        """Run the pending stages in order, up to and including `until` if it is given.

        Returns the counts of all completed stages. Raises `StageFailedError` on the first failure.
        """
        stages = self._stages()
        if until is not None and until not in stages:
            raise ValueError(f"{until!r} is not one of the stages {list(stages)}")
        checkpoint_log = CommitLog(Location(self.lake.spark, self.folder) / "stages")
        completed = checkpoint_log.latest().content
        if stages.keys() - completed.keys():
            self._claim_layers(resuming=bool(completed))
        for name, stage in stages.items():
            if name not in completed:
                try:
                    completed[name] = stage()
                except Exception as error:
                    raise StageFailedError(name, error) from error
                checkpoint_log.publish(completed)
                log.info("finished %s: %s", name, completed[name])
            if name == until:
                break
        return completed

    def _claim_layers(self, resuming: bool) -> None:
        """Record this run as the owner of the layers.

        A superseded run cannot resume, because it would load another run's rows.
        """
        ownership_log = CommitLog(
            Location(self.lake.spark, self.lake.path) / "runs" / "current"
        )
        latest_commit = ownership_log.latest()
        if latest_commit.content.get("run") == self.name:
            return
        if resuming:
            raise ConcurrentWriteError(
                f"another run has overtaken {self.name}; start a new run instead"
            )
        ownership_log.publish({"run": self.name}, latest_commit)

    def _stages(self) -> dict[str, Callable[[], Counts]]:
        lake, database = self.lake, self.database
        stages = {
            "select_cities": lambda: layers.write_selected_cities(
                lake, self.catalog, self.country, self.population_threshold
            ),
            "fetch": self._fetch,
            "archive": self._archive,
            "silver": lambda: refresh_silver(lake, self.strict, self.layer_format),
            "gold": lambda: layers.write_gold(
                lake, self.as_of, self.model, self.layer_format
            ),
            "load_cities": lambda: load.load_cities(lake, self.strict),
            "load_forecasts": lambda: load.load_forecasts(
                lake, self.load_time, self.strict
            ),
        }
        if database:
            stages["publish_cities"] = lambda: load.publish_cities(
                lake, database, self.strict
            )
            stages["publish_forecasts"] = lambda: load.publish_forecasts(
                lake, database, self.load_time, self.strict
            )
        return stages

    def _fetch(self) -> Counts:
        """Fetch forecasts. If the quota is exceeded, archive the saved responses and re-raise."""
        try:
            return self.fetch.run(self.lake.selected.read())
        except QuotaExceededError:
            self._archive()
            raise

    def _archive(self) -> Counts:
        outcomes = self.fetch.outcomes.read()
        return layers.archive_documents(self.lake, outcomes, self.as_of, self.load_time)
