"""Read and write small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._as_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden files and subfolders."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def read(self, name: str) -> str:
        with closing(self._files.open(self._as_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, text: str) -> None:
        """Write a new file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._as_path(self._path, f".{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.holds(name) or not self._files.rename(
            temp_path, self._as_path(self._path, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
