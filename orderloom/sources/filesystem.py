"""Directory listings and small metadata files, accessed through Spark's Hadoop file systems and credentials."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

_EPOCH = datetime(1970, 1, 1)


class FileStatus(NamedTuple):
    """A file or folder in a listing. `modified_at` is in UTC."""

    name: str
    modified_at: datetime


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on any file system that the session can access. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._child("")).toString()

    def address_of(self, name: str) -> str:
        """Return the fully qualified, percent-encoded URI of an entry."""
        return self._fs.makeQualified(self._child(name)).toUri().toString()

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def exists(self) -> bool:
        return self.holds("")

    def _statuses(self) -> list:
        return list(self._fs.listStatus(self._child(""))) if self.exists() else []

    def names(self) -> list[str]:
        return [status.getPath().getName() for status in self._statuses()]

    def last_name(self, suffix: str) -> str | None:
        """Return the lexicographically last name ending in `suffix`, without fetching the others from the JVM."""
        sorted_statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/*{suffix}")
        )
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def entries(self) -> list[FileStatus]:
        return [
            FileStatus(
                status.getPath().getName(),
                _EPOCH + timedelta(milliseconds=status.getModificationTime()),
            )
            for status in self._statuses()
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raises FileExistsError if `name` already exists."""
        with self.temporary_name() as temp_name:
            self.write_text(temp_name, text)
            self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a temporary file or folder to its final name. Raises FileExistsError if `name` already exists."""
        if self.holds(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._child(""))

    @contextmanager
    def temporary_name(self) -> Iterator[str]:
        """Yield a unique temporary name in this folder, and delete anything created under it on exit.

        This is the only place where the library deletes files.
        """
        name = f"orderloom-tmp-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._child(name), True)
