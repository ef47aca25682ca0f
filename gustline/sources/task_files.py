"""File access from inside executor tasks, where Spark's file system layer is unavailable."""

import posixpath
import re
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow.fs import FileSystem, FileType

from gustline.shipping import register_module_by_value
from gustline.sources.locations import Location

register_module_by_value(__name__)


@dataclass(frozen=True)
class SerializableLocation:
    """A `Location` in a form that can be sent to executors and opened there with PyArrow."""

    uri: str

    def open(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)


def to_serializable_location(location: Location) -> SerializableLocation:
    return SerializableLocation(
        re.sub("^s3a:", "s3:", quote(location.absolute(), safe="/:@"))
    )


class SharedFlag:
    """Like a `threading.Event`, but shared between the tasks of a job through a marker file."""

    def __init__(self, location: SerializableLocation):
        self._system, self._path = location.open()
        self._seen = False

    def is_set(self) -> bool:
        self._seen = (
            self._seen or self._system.get_file_info(self._path).type == FileType.File
        )
        return self._seen

    def set(self) -> None:
        try:
            self._system.create_dir(posixpath.dirname(self._path))
            self._system.open_output_stream(self._path).close()
        except OSError:
            # Some file systems raise an error if another task is creating the file concurrently.
            if not self.is_set():
                raise
