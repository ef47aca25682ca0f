"""Incrementally update scored forecasts from the files that have landed since the last run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline import schemas
from gustline.concurrency import together
from gustline.model import DEFAULT_MODEL, RiskModel
from gustline.operators import bronze
from gustline.operators.gold import with_risk
from gustline.operators.keyed import keep_latest_per_key
from gustline.schemas import (
    CITY_DATE_KEY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    struct_of,
)
from gustline.sources.archive import repartition_if_skewed
from gustline.sources.locations import CommitLog, Location
from gustline.sources.tables import BucketSpec, DatePartitionedTable
from gustline.sources.workspace import ScratchTables

# The key includes the modification time, so a rewritten file is ingested again.
FILE_VERSION_KEY = ["file_path", "modified_at"]
PROCESSED_FILES_SCHEMA = struct_of(
    file_path=STRING, modified_at=TIMESTAMP, landed_on=DATE
)
QUARANTINED_FILES_SCHEMA = schemas.extend_schema(schemas.REJECTED_FILES, landed_on=DATE)

LATEST_FORECASTS_SCHEMA = struct_of(
    city_id=LONG,
    forecast_date=DATE,
    issue_date=DATE,
    file_path=STRING,
    modified_at=TIMESTAMP,
    day_index=INT,
    **schemas.MEASURE_TYPES,
    risk_score=DOUBLE,
    risk_level=STRING,
)


def _with_landing_day(files: DataFrame) -> DataFrame:
    return files.withColumn("landed_on", F.to_date("modified_at"))


def _compute_daily_fingerprints(files: DataFrame) -> dict[str, list[int]]:
    """Return the file count and a checksum of paths and modification times per landing day."""
    files_by_day = _with_landing_day(files).groupBy(F.col("landed_on").cast("string"))
    fingerprints = files_by_day.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*FILE_VERSION_KEY))
    )
    return {day: fingerprint for day, *fingerprint in fingerprints.collect()}


class LatestForecasts:
    """The latest scored forecast for each city and date, stored under `path`.

    The latest row per key is chosen by a deterministic ordering, so late files, duplicate files
    and different batching all produce the same table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: RiskModel = DEFAULT_MODEL,
        buckets: int = 1,
    ):
        self.spark = spark
        self.model = model
        bucket_spec = BucketSpec("city_id", buckets)
        self.table = DatePartitionedTable(
            spark,
            f"{path}/forecasts",
            LATEST_FORECASTS_SCHEMA,
            "forecast_date",
            bucket_spec,
        )
        self.quarantine = DatePartitionedTable(
            spark, f"{path}/quarantine", QUARANTINED_FILES_SCHEMA, "landed_on"
        )
        self._processed = DatePartitionedTable(
            spark, f"{path}/processed", PROCESSED_FILES_SCHEMA, "landed_on"
        )
        self._progress = CommitLog(Location(spark, path) / "progress")

    def absorb(self, files: DataFrame) -> int:
        """Parse `files` once, quarantine invalid ones, merge the rest and return the file count."""
        with ScratchTables(self.spark) as scratch:
            latest, rejected, file_count = bronze.digest(files, scratch)
            together(
                self.spark,
                lambda: self.table.merge(latest, self._newest),
                lambda: self.quarantine.append_new(
                    _with_landing_day(rejected), FILE_VERSION_KEY
                ),
            )
        return file_count

    def refresh(self, files: DataFrame) -> int:
        """Ingest the files that no earlier run has processed, and return their count.

        Fingerprints identify changed landing days without reading file contents or shuffling
        files. Only those days are anti-joined with the processed files, which also detects files
        with old timestamps. The checkpoint is written last, so a failed run is reprocessed.
        """
        checkpoint = self._progress.latest()
        fingerprints = _compute_daily_fingerprints(files)
        changed_days = {
            day
            for day, fingerprint in fingerprints.items()
            if fingerprint != checkpoint.content.get(day)
        }
        if not changed_days:
            return 0
        recent_files = files.filter(
            f"modified_at >= TIMESTAMP_NTZ '{min(changed_days)}'"
        )
        candidate_files = _with_landing_day(recent_files).filter(
            F.col("landed_on").isin(*changed_days)
        )
        new_files = repartition_if_skewed(candidate_files).join(
            self._processed.read(changed_days), FILE_VERSION_KEY, "left_anti"
        )
        file_count = self.absorb(new_files)
        self._processed.append_new(candidate_files, FILE_VERSION_KEY, changed_days)
        self._progress.publish(checkpoint.content | fingerprints, checkpoint)
        return file_count

    def _newest(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        candidates = batch.unionByName(existing.drop("risk_score", "risk_level"))
        return with_risk(
            keep_latest_per_key(candidates, CITY_DATE_KEY, bronze.LANDING_ORDER),
            self.model,
        )


def with_upsert_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add an `action` column marking each row of `after` as inserted, updated or unchanged."""
    previous_sources = before.selectExpr(
        *CITY_DATE_KEY, "struct(file_path, modified_at) AS earlier_source"
    )
    action = (
        F.when(F.isnull("earlier_source"), "inserted")
        .when(F.expr("earlier_source = struct(file_path, modified_at)"), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(previous_sources, list(CITY_DATE_KEY), "left")
    return joined.withColumn("action", action).drop("earlier_source")
