"""Replay stored tables through a streaming job, to backfill its tables or to test a restart."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.keyed import with_global_row_number
from gustline.sources.locations import Location
from gustline.streaming.jobs import StreamJob, read_landing_stream

NUM_BATCHES = 3
STORED_ORDER = ("_metadata.file_path", "_metadata.row_index")


class BackfillSource:
    """A table split into batches, which are moved one at a time into a streamed landing folder.

    Rows are replayed unchanged in `order`. The default is the storage order of a Parquet table,
    file by file, which reproduces late rows and duplicates. Only a custom order requires a sort.
    """

    def __init__(
        self,
        table: DataFrame,
        path: str,
        num_batches: int = NUM_BATCHES,
        order: Sequence[str] = STORED_ORDER,
    ):
        spark = table.sparkSession
        self.deliveries = num_batches
        self._waiting = Location(spark, path) / "waiting"
        self._landing = Location(spark, path) / "landing"

        if tuple(order) == STORED_ORDER:
            for batch_id, batch in _split_in_stored_order(table, num_batches):
                batch.write.parquet((self._waiting / f"delivery={batch_id}").path)
        else:
            sort_keys = {f"order_{i}": F.col(name) for i, name in enumerate(order)}
            numbered = with_global_row_number(
                table.withColumns(sort_keys), list(sort_keys), "place"
            )
            batch_col = F.expr(
                f"(place - 1) * {num_batches} DIV {max(numbered.count(), 1)}"
            )
            numbered = numbered.select(*table.columns, batch_col.alias("delivery"))
            numbered.write.partitionBy("delivery").parquet(self._waiting.path)
        self._landing.make_folder()
        self.stream = read_landing_stream(spark, self._landing.path, table.schema)

    def land(self, batch_id: int) -> None:
        """Move all files of one batch into the landing folder at once."""
        batch_folder = self._waiting / f"delivery={batch_id}"
        if batch_folder.exists():
            batch_folder.move_to(self._landing / str(batch_id))


def _split_in_stored_order(
    table: DataFrame, num_batches: int
) -> Iterator[tuple[int, DataFrame]]:
    """Split a Parquet table evenly into numbered, contiguous batches, skipping empty ones.

    Per-file row counts determine the file and row at which each batch starts and ends.
    """
    file, row = map(F.col, STORED_ORDER)
    positions = table.select(file.alias("file"), row.alias("row"))
    files = sorted(positions.groupBy("file").agg(F.max("row") + 1).collect())
    *file_offsets, total_rows = accumulate(
        (row_count for _, row_count in files), initial=0
    )

    def locate(offset: int) -> tuple[str, int]:
        index = bisect_right(file_offsets, offset) - 1
        return files[index].file, offset - file_offsets[index]

    bounds = (
        -(-batch_id * total_rows // num_batches) for batch_id in range(num_batches + 1)
    )
    for batch_id, (start, stop) in enumerate(pairwise(bounds)):
        if start < stop:
            (first_file, first_row), (last_file, last_row) = locate(start), locate(
                stop - 1
            )
            start_filter = (file > first_file) | (row >= first_row)
            end_filter = (file < last_file) | (row <= last_row)
            yield batch_id, table.filter(
                file.between(first_file, last_file) & start_filter & end_filter
            )


def backfill(job: StreamJob, sources: Sequence[BackfillSource]) -> DataFrame:
    """Run `job` over all source batches, one micro-batch each, and return its result.

    The job is stopped halfway through and restarted from its checkpoint.
    """
    num_batches = max(source.deliveries for source in sources)
    midpoint = (num_batches + 1) // 2
    for batch_ids in (range(midpoint), range(midpoint, num_batches)):
        query = job.start()
        try:
            for batch_id in batch_ids:
                for source in sources:
                    source.land(batch_id)
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()
