"""Tables of plain Parquet or CSV files with atomic commits.

Spark cannot overwrite a folder that is being read, and a failed overwrite loses the old rows.
So every change is written to a new folder, and a small commit log entry then lists the folders
that make up the table. A DataFrame read before a commit keeps showing the earlier snapshot.
Nothing is ever deleted; `unused_folders` tells a retention job what it may remove.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.errors import GustlineError, MissingDataError
from gustline.sources.csv_files import read_csv, write_csv
from gustline.sources.locations import CommitLogEntry, CommitLog, Location
from gustline.sources.workspace import observe_count

# The name that Spark gives to the partition of null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition is compacted once appends have spread it over more folders than this.
MAX_WRITE_FOLDERS = 8


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer knows to be empty."""
    return spark.createDataFrame([], schema).limit(0)


class _VersionedTable:
    """Base class for tables that keep a commit log and use a new folder for each write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._data = Location(spark, path) / "data"
        self._ledger = CommitLog(Location(spark, path) / "ledger")

    def exists(self) -> bool:
        return self._ledger.latest().number > 0

    def _new_folder(self) -> str:
        return f"write=w{uuid.uuid4().hex}"

    def _in_column_order(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names)

    def _as_declared(self, df: DataFrame) -> DataFrame:
        df = self._in_column_order(df)
        actual = df.schema.simpleString()
        expected = self.schema.simpleString()
        if actual != expected:
            raise TypeError(f"{self.path} holds {expected}, not {actual}")
        return df


class _ImportableTable(_VersionedTable):
    """A table that can be initialized from externally written files."""

    def adopt(self, parquet_path: str) -> None:
        """Initialize the table from existing Parquet files without copying or modifying them."""
        entry = self._ledger.latest()
        if entry.number:
            raise GustlineError(f"{self.path} already holds a table")
        self._ledger.publish(self._describe_adopted(parquet_path), entry)

    def _describe_adopted(self, parquet_path: str) -> dict:
        return {"adopted": Location(self.spark, parquet_path).absolute()}


class SnapshotTable(_ImportableTable):
    """A table that is fully replaced on each write."""

    def read(self) -> DataFrame:
        metadata = self._ledger.latest().content
        if metadata.get("format") == "csv":
            return read_csv(self.spark, self._folder_of(metadata), self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder_of(metadata))

    def read_or_empty(self) -> DataFrame:
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.schema)
        )

    def current_folder(self) -> str:
        """Return the folder of the current snapshot, for external readers."""
        return self._folder_of(self._ledger.latest().content)

    def replace(self, df: DataFrame, file_format: str = "parquet") -> int:
        """Commit `df` as Parquet or as CSV with a header, and return the row count."""
        entry = self._ledger.latest()
        folder = self._new_folder()
        df, get_row_count = observe_count(self._as_declared(df))
        if file_format == "csv":
            write_csv(df, (self._data / folder).path)
        elif file_format == "parquet":
            df.write.parquet((self._data / folder).path)
        else:
            raise ValueError(f"a layer is 'parquet' or 'csv', not {file_format!r}")
        self._ledger.publish({"folder": folder, "format": file_format}, entry)
        return get_row_count()

    def unused_folders(self) -> list[str]:
        """List the folders left by earlier snapshots and uncommitted writes."""
        folders = self._data.children() if self._data.exists() else []
        current = self._ledger.latest().content.get("folder")
        return [(self._data / name).path for name in folders if name != current]

    def _folder_of(self, metadata: dict) -> str:
        if not metadata:
            raise MissingDataError(f"nothing has been written to {self.path}")
        return metadata.get("adopted") or (self._data / metadata["folder"]).path


class AppendOnlyTable(_VersionedTable):
    """An append-only Parquet table. It is empty until its first write."""

    def read(self) -> DataFrame:
        names = self._ledger.latest().content.get("all", ())
        folders = [(self._data / name).path for name in names]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def appends(self) -> int:
        return self._ledger.latest().number

    def append(self, df: DataFrame) -> None:
        entry = self._ledger.latest()
        folder = self._new_folder()
        self._as_declared(df).write.parquet((self._data / folder).path)
        self._ledger.publish({"all": [*entry.content.get("all", ()), folder]}, entry)


class BucketSpec(NamedTuple):
    """Splits each day into `count` buckets by the hash of a column that is part of every key."""

    column: str
    count: int


class DatePartitionedTable(_ImportableTable):
    """A Parquet table partitioned by date, so that a change writes only the affected partitions.

    A partition is a day, or with `buckets` one bucket of a day. The table is empty until its first
    write, which fixes its bucketing. `serial` names a column whose high-water mark is stored with
    each commit, so that new ids can be assigned without scanning the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str,
        buckets: BucketSpec | None = None,
        serial: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.day = day
        self._buckets = buckets if buckets and buckets.count > 1 else None
        self._serial = serial

    def highest_serial(self) -> int:
        """Return the highest value that the `serial` column has ever held, with a minimum of 0."""
        return self._ledger.latest().content.get("highest", 0)

    def read(self, days: Iterable[date | str] | None = None) -> DataFrame:
        """Read the current rows. `days` (dates or partition names) limits the folders listed."""
        return self._read(
            self._ledger.latest(), None if days is None else set(map(str, days))
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Collect the partition names of `df`. The result size is bounded by days times buckets."""
        return {
            partition for (partition,) in df.select(self.part()).distinct().collect()
        }

    def part(self) -> Column:
        """Return an expression for each row's partition name."""
        day = F.expr(f"coalesce(string({self.day}), '{_NULL_PARTITION}')")
        return F.concat_ws("/bucket=", day, self._bucket()) if self._buckets else day

    def versions(self) -> dict[str, list[str]]:
        """Map each partition to a version that changes whenever the partition is written."""
        metadata = self._ledger.latest().content
        if "adopted" in metadata:
            raise GustlineError(
                f"{self.path} has adopted files, which have no versions"
            )
        return metadata.get("days", {})

    def append_new(
        self, df: DataFrame, keys: Sequence[str], partitions: set[str] | None = None
    ) -> None:
        """Deduplicate and append rows with new keys. Rows with equal keys must be identical."""
        entry = self._ledger.latest()
        partitions = self.parts_of(df) if partitions is None else partitions
        if partitions:
            new_df = df.dropDuplicates([*keys]).join(
                self._read(entry, partitions), [*keys], "left_anti"
            )
            self._publish(entry, new_df)
            self.compact(MAX_WRITE_FOLDERS)

    def replace_days(self, df: DataFrame, also: Iterable[str] = ()) -> None:
        """Overwrite the partitions in `df`, clear those in `also`, and keep all others."""
        self._publish(self._ledger.latest(), df, replacing=set(also))

    def replace(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._publish(self._ledger.latest()._replace(content={}), df)

    def merge(
        self,
        batch: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: set[str] | None = None,
    ) -> None:
        """Overwrite the partitions in `batch` with `combine(their existing rows, batch)`.

        `batch` is read twice unless `partitions` is given, so it should be materialized or cached.
        """
        entry = self._ledger.latest()
        partitions = self.parts_of(batch) if partitions is None else partitions
        if partitions:
            self._publish(
                entry,
                combine(self._read(entry, partitions), batch),
                replacing=partitions,
            )

    def compact(self, max_folders: int = 1) -> None:
        """Compact the partitions that appends have spread over more than `max_folders` folders."""
        entry = self._ledger.latest()
        writes = entry.content.get("days", {})
        if partitions := {name for name in writes if len(writes[name]) > max_folders}:
            self._publish(entry, self._read(entry, partitions), replacing=partitions)

    def unused_folders(self) -> list[str]:
        """List the partition folders left by earlier snapshots and uncommitted writes."""
        entry = self._ledger.latest()
        self._check_buckets(entry)
        active_paths = set(self._folders(entry, None))
        writes = self._data.children() if self._data.exists() else []
        folders = (
            self._folder(write, name)
            for write in writes
            for name in self._parts_in(write)
        )
        return [folder.path for folder in folders if folder.path not in active_paths]

    def _describe_adopted(self, parquet_path: str) -> dict:
        metadata = super()._describe_adopted(parquet_path)
        if self._serial:
            df = self.spark.read.schema(self.schema).parquet(parquet_path)
            metadata["highest"] = max(df.agg(F.max(self._serial)).first()[0] or 0, 0)
        return metadata

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._buckets.column), F.lit(self._buckets.count))

    def _check_buckets(self, entry: CommitLogEntry) -> None:
        stored = entry.content.get("buckets", [])
        if entry.content and stored != list(self._buckets or ()):
            raise GustlineError(
                f"{self.path} was written with other buckets: {stored or 'none'}"
            )

    def _is_one_of(self, days: Iterable[str]) -> str:
        dates = ", ".join(
            f"DATE '{day}'" for day in sorted(days) if day != _NULL_PARTITION
        )
        clause = (
            f"{self.day} IS NOT NULL AND {self.day} IN ({dates})" if dates else "false"
        )
        return (
            f"({self.day} IS NULL OR {clause})"
            if _NULL_PARTITION in days
            else f"({clause})"
        )

    def _folder(self, write_folder: str, partition: str) -> Location:
        return self._data / write_folder / f"{self.day}={partition}"

    def _folders(self, entry: CommitLogEntry, partitions: set[str] | None) -> list[str]:
        return [
            self._folder(write_folder, name).path
            for name, write_folders in entry.content.get("days", {}).items()
            if partitions is None
            or name in partitions
            or name.partition("/")[0] in partitions
            for write_folder in write_folders
        ]

    def _parts_in(self, write: str) -> list[str]:
        names = (self._data / write).children()
        days = [
            name.partition("=")[2] for name in names if name.startswith(f"{self.day}=")
        ]
        if not self._buckets:
            return days
        return [
            f"{day}/{bucket}"
            for day in days
            for bucket in self._folder(write, day).children()
        ]

    def _read(self, entry: CommitLogEntry, partitions: set[str] | None) -> DataFrame:
        sources = []
        if folders := self._folders(entry, partitions):
            reader = self.spark.read.schema(self.schema).option(
                "basePath", self._data.path
            )
            sources.append(self._in_column_order(reader.parquet(*folders)))
        if "adopted" in entry.content:
            imported_df = self.spark.read.schema(self.schema).parquet(
                entry.content["adopted"]
            )
            replaced = set(entry.content.get("replaced", ()))
            if partitions is None:
                sources.append(imported_df.filter(f"NOT {self._is_one_of(replaced)}"))
            else:
                sources.append(
                    imported_df.filter(self._is_one_of(partitions - replaced))
                )
        if not sources:
            return create_empty_df(self.spark, self.schema)
        return sources[0] if len(sources) == 1 else sources[0].unionByName(sources[1])

    def _publish(
        self, entry: CommitLogEntry, df: DataFrame, replacing: set[str] | None = None
    ) -> None:
        """Commit `df` on top of the snapshot `entry`, appending by default.

        If `replacing` is given, those partitions and the partitions in `df` are cleared first.
        Rebalancing gives a small partition one file and spreads a large one over many tasks.
        """
        self._check_buckets(entry)
        metadata = dict(entry.content)
        write_folder = self._new_folder()
        observation = Observation()
        df = self._as_declared(df)
        partition_cols = [self.day]
        if self._buckets:
            df = df.withColumn("bucket", self._bucket())
            partition_cols = [self.day, "bucket"]
            metadata["buckets"] = self._buckets
        df = df.hint("rebalance", *partition_cols)
        if self._serial:
            df = df.observe(observation, F.max(self._serial).alias("highest"))
        df.write.partitionBy(*partition_cols).parquet((self._data / write_folder).path)

        written = self._parts_in(write_folder)
        cleared = set() if replacing is None else {*replacing, *written}
        retained = {
            name: folders
            for name, folders in metadata.get("days", {}).items()
            if name not in cleared
        }
        metadata["days"] = retained | {
            name: [*retained.get(name, ()), write_folder] for name in written
        }
        if "adopted" in metadata:
            metadata["replaced"] = sorted({*metadata.get("replaced", ()), *cleared})
        if self._serial:
            metadata["highest"] = max(
                metadata.get("highest", 0), observation.get["highest"] or 0
            )
        self._ledger.publish(metadata, entry)
