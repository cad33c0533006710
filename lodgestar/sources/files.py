"""Read and write small control files through the Hadoop FileSystem API."""

import json
import re
import uuid
from datetime import date
from typing import Any

from pyspark.sql import SparkSession


def to_json(value: Any) -> str:
    """Serialize ``value`` to single-line JSON, with dates and timestamps in ISO 8601 format."""
    return json.dumps(value, default=_json_default)


def _json_default(value: Any) -> str:
    return value.isoformat() if isinstance(value, date) else str(value)


class Folder:
    """A directory on HDFS, an object store or local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the basename of each path that matches a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def file_sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        return [status.getLen() for status in self._matches(pattern)]

    def highest_number(self, pattern: str) -> int:
        """Return the largest zero-padded numeric prefix among matching file names, or 0 if none match."""
        statuses = self._matches(pattern)
        return (
            int(re.match(r"\d+", statuses[-1].getPath().getName())[0])
            if statuses
            else 0
        )

    def _matches(self, pattern: str) -> Any:
        """Return the ``FileStatus`` of each glob match. Hadoop sorts them by path."""
        return self._files.globStatus(self._at(pattern)) or ()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if it already exists."""
        temp_name = f"_unfinished/{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> bool:
        """Rename a file or directory. Return False without making changes if the target exists."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.exists(target) and self._files.rename(
            self._at(name), target
        ):
            return True
        if not self._files.exists(target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
        return False

    def delete(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current job."""
        self._files.delete(self._hadoop_path(self.path), True)
