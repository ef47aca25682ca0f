"""Shared components for streaming jobs: landing folder sources and idempotent sinks.

No job drops late rows, so none can rely on a watermark to bound Spark's state store.
Each keeps its state in tables partitioned by day and by key bucket instead, and a batch reads and
writes only the buckets that it touches. Spark replays an interrupted batch; every sink is
idempotent, which gives the jobs exactly-once semantics.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gustline.sources.tables import DatePartitionedTable

# Buckets per day. A late row reprocesses one bucket, so raise this until each is under a gigabyte.
NUM_BUCKETS = 4


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land under `folder`, including its subfolders."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files that are a week older than the latest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A source stream, its micro-batch sink, and readers for its result and quarantine tables."""

    stream: DataFrame
    absorb: Callable[[DataFrame], None]
    result: Callable[[], DataFrame]
    path: str
    rejected: Callable[[], DataFrame] | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume. `availableNow=True` catches up and stops; see Spark's `trigger`."""
        writer = self.stream.writeStream.foreachBatch(self._absorb_cached)
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def _absorb_cached(self, batch: DataFrame, _: int) -> None:
        """Run the sink on a cached batch, so that multiple actions read its files only once."""
        try:
            self.absorb(batch.persist())
        finally:
            batch.unpersist()


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate that computes each group from all of its events, including late arrivals.

    A batch appends its new events to the log. Only the affected buckets are recomputed and
    overwritten, so a late event can also retract a row. Filtering those buckets to individual
    groups would cost one more shuffle of their events. Both tables must have the same date
    partitioning and bucketing, and a group's events and result rows must all be in one partition.
    """

    events: DatePartitionedTable
    table: DatePartitionedTable
    event_key: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]

    def absorb(self, batch: DataFrame) -> None:
        partitions = self.events.parts_of(batch)
        self.events.append_new(batch, self.event_key, partitions)
        if partitions:
            self.table.replace_days(
                self.derive(self.events.read(partitions)), also=partitions
            )
