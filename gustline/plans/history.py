"""Jobs that retain what the daily upsert overwrites: forecast snapshots and risk level versions."""

from pyspark.sql import DataFrame

from gustline.model import DEFAULT_MODEL, RiskModel
from gustline.operators.bronze import flatten_files
from gustline.operators.history import level_versions, union_snapshots
from gustline.schemas import (
    DATE,
    INT,
    LONG,
    MEASURE_TYPES,
    STRING,
    TIMESTAMP,
    struct_of,
)
from gustline.sources.tables import DatePartitionedTable, SnapshotTable

SNAPSHOTS_SCHEMA = struct_of(
    city_id=LONG,
    issue_date=DATE,
    forecast_date=DATE,
    fetch_id=LONG,
    fetched_at=TIMESTAMP,
    file_path=STRING,
    **MEASURE_TYPES,
)

LEVEL_VERSIONS_SCHEMA = struct_of(
    city_id=LONG,
    forecast_date=DATE,
    version_no=INT,
    risk_level=STRING,
    valid_from=DATE,
    valid_to=DATE,
    issue_count=LONG,
)


def compact_snapshots(
    history: DataFrame, files: DataFrame, path: str
) -> DatePartitionedTable:
    """Compact the flat history and small archive files into one table partitioned by issue date.

    Only partitions present in the inputs are overwritten, so reruns are idempotent and a single
    day can be reprocessed by passing only that day.
    """
    table = DatePartitionedTable(
        history.sparkSession, path, SNAPSHOTS_SCHEMA, "issue_date"
    )
    table.replace_days(union_snapshots(history, flatten_files(files)))
    return table


def write_level_versions(
    history: DataFrame, path: str, model: RiskModel = DEFAULT_MODEL
) -> SnapshotTable:
    """Overwrite the SCD Type 2 table of risk levels and their validity periods per city-day."""
    table = SnapshotTable(history.sparkSession, path, LEVEL_VERSIONS_SCHEMA)
    table.replace(level_versions(history, model))
    return table
