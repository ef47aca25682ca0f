"""Read and write the bronze archive as a directory tree of JSON documents or as a table."""

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gustline import schemas
from gustline.errors import MissingDataError
from gustline.shipping import register_module_by_value
from gustline.sources.locations import Location
from gustline.sources.task_files import SerializableLocation, to_serializable_location
from gustline.sources.workspace import materialize_with_count

register_module_by_value(__name__)

FILES_PER_TASK = 10_000
FOLDERS_PER_TASK = 100
ENTRIES_PER_PAGE = 2_000
BYTES_PER_BATCH = 1 << 19

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per archive file from a `.parquet` table, or otherwise a directory tree."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.ARCHIVE_FILES).parquet(path)
    return read_archive_tree(spark, path)


def read_archive_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each `.json` file under `folder` as one row with its full contents.

    `file_path` starts with the root directory's name. Files are read only if `body` is used.
    """
    tree = DirectoryTree(spark, folder)
    files_df = tree.files(".json")
    return tree.with_bodies(files_df, files_df.count()).select(
        F.concat(F.lit(f"{tree.name}/"), "file_path").alias("file_path"),
        "modified_at",
        "body",
    )


class DirectoryTree:
    """A directory tree that is listed breadth-first and read on the executors.

    Spark's built-in listing would keep every file entry on the driver, and would skip empty
    files and names that start with a dot or underscore.
    """

    def __init__(self, spark: SparkSession, folder: str):
        root = Location(spark, folder)
        if not root.exists():
            raise MissingDataError(f"there is no archive at {folder}")
        self.spark = spark
        self.name = posixpath.basename(root.absolute())
        self._address = to_serializable_location(root)
        self._cores = spark.sparkContext.defaultParallelism

    def files(self, ending: str = "") -> DataFrame:
        """List files with the suffix `ending`: relative `file_path`, `size_bytes`, `modified_ns`."""
        dirs_df = self.spark.sql("SELECT '' AS file_path")
        num_dirs = 1
        level_dfs = []
        while num_dirs:
            num_partitions = max(
                min(self._cores, num_dirs), num_dirs // FOLDERS_PER_TASK
            )
            listing_df = dirs_df.repartition(num_partitions).mapInArrow(
                partial(_list_folders, self._address, ending),
                from_arrow_schema(_LISTING_SCHEMA),
            )
            level_df, num_dirs = materialize_with_count(listing_df, "is_folder")
            dirs_df = level_df.where("is_folder")
            level_dfs.append(level_df)
        return (
            reduce(DataFrame.union, level_dfs).where("NOT is_folder").drop("is_folder")
        )

    def with_bodies(self, files_df: DataFrame, num_files: int) -> DataFrame:
        """Add `modified_at` and `body` to a listing of `num_files` files, preserving raw bytes."""
        location = self._address

        @F.arrow_udf("binary")
        def read_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            fs, root_path = location.open()
            for paths in batches:
                yield from _read_files(
                    fs, (f"{root_path}/{path.as_py()}" for path in paths)
                )

        modified_at = F.expr("timestamp_micros(modified_ns DIV 1000)").cast(
            schemas.TIMESTAMP
        )
        repartitioned_df = files_df.repartition(
            max(self._cores, num_files // FILES_PER_TASK), F.hash("file_path")
        )
        return repartitioned_df.withColumns(
            {
                "modified_at": modified_at,
                "body": read_bodies("file_path").cast("string"),
            }
        )


def _list_folders(
    root: SerializableLocation, ending: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each directory's immediate subdirectories and matching files, relative to `root`."""
    fs, root_path = root.open()
    dir_paths = (path for batch in batches for path in batch["file_path"].to_pylist())
    for page in (
        page
        for path in dir_paths
        for page in _iter_listing_pages(fs, f"{root_path}/{path}".rstrip("/"))
    ):
        entries = [
            (
                info.path.removeprefix(f"{root_path}/"),
                not info.is_file,
                info.size,
                info.mtime_ns or 0,
            )
            for info in page
            if info.type == FileType.Directory
            or info.is_file
            and info.path.endswith(ending)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(_LISTING_SCHEMA))
        )


def _iter_listing_pages(fs: FileSystem, folder: str) -> Iterator[Sequence[FileInfo]]:
    """Yield directory entries in pages, since a single directory can contain millions.

    PyArrow only returns complete listings, so local directories are streamed with `os.scandir`.
    """
    if isinstance(fs, LocalFileSystem):
        with os.scandir(folder) as entries:
            for page in batched(entries, ENTRIES_PER_PAGE):
                yield fs.get_file_info([entry.path for entry in page])
    else:
        yield from batched(fs.get_file_info(FileSelector(folder)), ENTRIES_PER_PAGE)


def _read_files(fs: FileSystem, paths: Iterable[str]) -> Iterator[pa.Array]:
    """Yield full file contents in batches, flushing each once it reaches `BYTES_PER_BATCH`."""
    bodies, batch_bytes = [], 0
    for path in paths:
        bodies.append(_read_file(fs, path))
        batch_bytes += len(bodies[-1])
        if batch_bytes >= BYTES_PER_BATCH:
            yield pa.array(bodies, "binary")
            bodies, batch_bytes = [], 0
    if bodies:
        yield pa.array(bodies, "binary")


def _read_file(fs: FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.readall()


def repartition_if_skewed(files_df: DataFrame) -> DataFrame:
    """Repartition a skewed or under-partitioned archive scan so that parsing uses every core.

    JSON compresses so well that a small archive can fit almost entirely in one input split, and
    so needs a shuffle. A large archive has many splits per core and is returned unchanged.
    """
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_splits = files_df.rdd.getNumPartitions()
    if num_splits > 4 * cores or (
        2 * num_splits > cores and _largest_split_fraction(files_df) <= 2 / cores
    ):
        return files_df
    return files_df.repartition(cores, "file_path")


def _largest_split_fraction(files_df: DataFrame) -> float:
    row_counts = [
        count for _, count in files_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts) if row_counts else 0.0


def _write_document(fs: FileSystem, root: str, file_path: str, body: str) -> None:
    path = posixpath.normpath(f"{root}/{file_path}")
    if not path.startswith(f"{root}/"):
        raise ValueError(f"{file_path} would lie outside the exported archive")
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(body.encode())
    fs.move(temp_path, path)


def export_archive_tree(files_df: DataFrame, folder: str) -> int:
    """Export to a new `folder` with `write_documents`, for tools that need individual files."""
    target = Location(files_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    (target / "bronze").make_folder()
    return write_documents(files_df, folder)


def write_documents(files_df: DataFrame, folder: str) -> int:
    """Write each row to its `file_path` under `folder` and return the number of files written.

    Executors write in parallel. Each document is written to a temporary file and then renamed,
    so a failed task never leaves a partial document at its final path.
    """
    location = to_serializable_location(Location(files_df.sparkSession, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = location.open()
        for batch in batches:
            for file_path, body in zip(batch["file_path"], batch["body"]):
                _write_document(fs, root_path, file_path.as_py(), body.as_py())
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = repartition_if_skewed(files_df.select("file_path", "body")).mapInArrow(
        write_partition, "files long"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0
