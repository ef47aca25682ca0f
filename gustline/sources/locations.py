"""Utilities for small files and directories on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from typing import Any, NamedTuple, Self

from pyspark.sql import SparkSession

from gustline.errors import ConcurrentWriteError


class Location:
    """A path on the cluster's file system, for metadata files. Use Spark for data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark file sources report it."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def children(self) -> list[str]:
        fs, path = self._resolve()
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Self) -> None:
        """Rename this path to `target`, which must not already exist."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(target.path)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def delete(self) -> None:
        """Recursively delete the directory. Use only on directories that the caller created."""
        fs, path = self._resolve()
        fs.delete(path, True)


class CommitLogEntry(NamedTuple):
    """One version in a commit log. Version 0 is the empty state before the first commit."""

    number: int
    content: dict[str, Any]


class CommitLog:
    """A directory of versioned JSON files, where the highest version is the current state.

    Each commit is written to a temporary file and then renamed, which makes it atomic.
    Tables, dashboards, models and run progress are all published through this rename.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"

    def latest(self) -> CommitLogEntry:
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        next_version = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not self._file(n).exists(),
        )
        version = next_version - 1
        return CommitLogEntry(
            version, json.loads(self._file(version).read_text()) if version else {}
        )

    def publish(
        self, content: dict[str, Any], after: CommitLogEntry | None = None
    ) -> None:
        """Commit `content` as the next version. Fail if another writer committed since `after`."""
        version = (after or self.latest()).number + 1
        temp_file = self.folder / f"draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(content, indent=1))
        try:
            temp_file.move_to(self._file(version))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder.path} was changed by another writer"
            ) from error
