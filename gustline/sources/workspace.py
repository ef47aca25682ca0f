"""Scratch space for intermediate results, in the folder that all executors share."""

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gustline.errors import GustlineError
from gustline.sources.locations import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may go without."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise GustlineError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gustline-"))
    return context.getCheckpointDir()


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/gustline/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read them back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the files also
    give the optimizer accurate size statistics and allow column pruning in later steps.
    """
    spark = rows.sparkSession
    path = new_workspace_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchTables:
    """A job's intermediate tables in the shared folder, deleted when the `with` block exits.

    A step's shuffle files are freed as soon as its table is written, so the job needs disk for
    its largest step and not for the sum of all of them.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[DataFrame, Location] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def table(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize `rows` as Parquet, passing any extra `options` to the writer."""
        folder = Location(self.spark, new_workspace_path(self.spark, "step"))
        previous_setting = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            rows.write.options(**{"compression": "zstd", **(options or {})}).parquet(
                folder.path
            )
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        materialized_df = self.spark.read.schema(rows.schema).parquet(folder.path)
        self._folders[materialized_df] = folder
        return materialized_df

    def result(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Like `table`, but keep the files after the block exits so the job's result can use them."""
        materialized_df = self.table(rows, options)
        del self._folders[materialized_df]
        return materialized_df

    def drop(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables. No later step may read them."""
        for table in tables:
            self._folders.pop(table).delete()


def observe_counts(
    rows: DataFrame, conditions: Mapping[str, Column]
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return the observed `rows` and a getter for per-condition counts, to call after writing."""
    observation = Observation()
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return rows.observe(observation, *counts), lambda: observation.get


def observe_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, Callable[[], int]]:
    """Like `observe_counts`, for a single SQL condition. Counts all rows by default."""
    observed_df, get_counts = observe_counts(rows, {"matches": F.expr(condition)})
    return observed_df, lambda: get_counts()["matches"]


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `condition` in the same pass."""
    observed_df, get_count = observe_count(rows, condition)
    return materialize(observed_df), get_count()
