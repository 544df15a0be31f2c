"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import SparkSession

Result = TypeVar("Result")


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def names(self, pattern: str) -> Iterator[str]:
        """Iterate over names matching a glob in reverse order, fetched lazily from the JVM."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return (status.getPath().getName() for status in reversed(statuses))

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def modified_millis(self, uri: str) -> int:
        """Return the modification time of a file on this file system, in epoch milliseconds."""
        return self._files.getFileStatus(
            self._path_class(unquote(uri))
        ).getModificationTime()

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return ``None`` if it does not exist."""
        file_path = self._child(name)
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        stream = self._files.create(self._child(f"{name}.draft"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._move(f"{name}.draft", name)

    def swap_in(self, name: str, write_fn: Callable[[str], Result]) -> Result:
        """Call ``write_fn`` with a staging directory, then rename that directory to ``name``.

        A failed write leaves the existing subdirectory untouched. On success, it is archived under
        ``_replaced``. The swap is not atomic: ``name`` is briefly missing between the two renames.
        """
        version = f"{name}-{uuid.uuid4().hex}"
        result = write_fn(f"{self.path}/_drafts/{version}")
        if self.has(name):
            self._files.mkdirs(self._child("_replaced"))
            self._move(name, f"_replaced/{version}")
        self._move(f"_drafts/{version}", name)
        return result

    def _move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not create {self.path}/{new_name}")

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        child = self._child(name)
        if self._files.exists(child) or not self._files.mkdirs(child):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.deleteOnExit(child)
        return f"{self.path}/{name}"
