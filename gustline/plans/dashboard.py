"""Publish the dashboard's datasets atomically to keep its panels consistent."""

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gustline.concurrency import together
from gustline.errors import MissingDataError
from gustline.operators import dashboard
from gustline.operators.dashboard import Selection
from gustline.sources.locations import CommitLog, Location
from gustline.sources.workspace import observe_count

log = logging.getLogger(__name__)

# The serving view and filter options cover all data; the panels are filtered by the selection.
UNFILTERED_DATASETS = {
    "serving_view": dashboard.serving_view,
    "filter_options": dashboard.filter_options,
}
PANELS = {
    "selection_kpis": dashboard.kpis,
    "city_risk_map": dashboard.city_risk_map,
    "selection_hottest": dashboard.hottest,
    "rain_events": dashboard.rain_events,
    "risk_heatmap_cells": dashboard.heatmap_cells,
}


class Dashboard:
    """Versioned datasets under `path`. A refresh writes all of them, then commits atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._ledger = CommitLog(Location(spark, path) / "ledger")

    def refresh(
        self,
        forecasts: DataFrame,
        cities: DataFrame,
        selection: Selection = Selection(),
    ) -> dict[str, int]:
        """Replace every dataset and return the row count of each.

        A DataFrame read from a stored table is pinned to its source files, so all datasets
        reflect the same snapshot even if a load is published concurrently.
        """
        version_id = uuid.uuid4().hex

        def write_dataset(
            name: str, build: Callable[..., DataFrame], *tables: DataFrame
        ) -> int:
            df, get_row_count = observe_count(build(*tables))
            df.write.parquet(f"{self.path}/data/{version_id}/{name}")
            return get_row_count()

        filtered_tables = selection.narrow(forecasts, cities)
        row_counts = together(
            self.spark,
            *(
                partial(write_dataset, *dataset, forecasts, cities)
                for dataset in UNFILTERED_DATASETS.items()
            ),
            *(
                partial(write_dataset, *dataset, *filtered_tables)
                for dataset in PANELS.items()
            ),
        )
        counts = dict(zip([*UNFILTERED_DATASETS, *PANELS], row_counts))
        self._ledger.publish({"edition": version_id, "row_counts": counts})
        if not counts["selection_kpis"]:
            log.warning("no forecast matches the dashboard's selection")
        return counts

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset from the latest refresh."""
        manifest = self._ledger.latest().content
        if dataset not in manifest.get("row_counts", ()):
            raise MissingDataError(f"{self.path} holds no dataset {dataset}")
        return self.spark.read.parquet(
            f"{self.path}/data/{manifest['edition']}/{dataset}"
        )
