"""Directory and metadata file utilities for any file system that Spark supports."""

from __future__ import annotations

import posixpath
import re
import uuid
from functools import cached_property
from pathlib import PurePosixPath
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

# Spark writes both nulls and empty strings to this partition.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Paths that this process created and is therefore allowed to delete.
_made_here: set[PurePosixPath] = set()


def format_partition_name(column: str, value: str) -> str:
    """Build a ``column=value`` directory name, URL-encoding the value to prevent path traversal."""
    return f"{column}={quote(value, safe='')}"


def parse_partition_value(name: str) -> str:
    """Decode the partition value from a ``column=value`` directory name."""
    value = name.partition("=")[2]
    return "" if value == _DEFAULT_PARTITION else unquote(value)


def literal_path(path: str) -> str:
    """Escape glob characters, since Spark treats paths as globs and data-derived names can contain anything."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A path on local disk, HDFS or an object store. This class never reads or writes row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self._normalized.name

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._location)
        return self

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """List sorted entry names, excluding hidden ones that Spark ignores. Empty if the directory is missing."""
        entries = self._file_system.listStatus(self._location) if self.exists() else []
        names = [entries[index].getPath().getName() for index in range(len(entries))]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def descendants(self, depth: int) -> list[Folder]:
        """List the paths exactly ``depth`` levels below this directory."""
        if depth == 0:
            return [self]
        return [
            descendant
            for name in self.names()
            for descendant in (self / name).descendants(depth - 1)
        ]

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this directory, or return ``None`` if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._file_system.open(file._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, content: str | bytes) -> None:
        """Atomically write a small file to this directory. Raises if it already exists."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._location, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        self.rename(temp_file.name, name)
        _made_here.add((self / name)._normalized)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory. Raises if ``new_name`` already exists."""
        target = self / new_name
        if target.exists() or not self._file_system.rename(
            (self / name)._location, target._location
        ):
            raise FileExistsError(f"{target.path} has been written by someone else.")

    def new_child(self, prefix: str) -> Folder:
        """Return a unique subdirectory path for the caller to write to."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        _made_here.add(child._normalized)
        return child

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._file_system.deleteOnExit(child._location)
        return child

    def discard_if_made_here(self) -> None:
        """Delete this path if this process created it with :meth:`write_note` or within a :meth:`new_child`.

        Any other path is ignored, so a bad argument or setting cannot delete unrelated data.
        """
        if _made_here.intersection([self._normalized, *self._normalized.parents]):
            self._file_system.delete(self._location, True)
            _made_here.discard(self._normalized)

    @cached_property
    def _normalized(self) -> PurePosixPath:
        return PurePosixPath(posixpath.normpath(self.path))

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
