"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, with file system operations that Spark's readers don't provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or `[]` if the directory is missing."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self) -> Any:
        # Py4J transfers a string from the JVM in bulk, whereas bytes are converted one by one.
        read_text = getattr(self._spark._jvm, "org.apache.commons.io.IOUtils").toString
        stream = self._fs.open(self._path)
        try:
            return json.loads(read_text(stream, "UTF-8"))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Atomically create a JSON file. Raise `FileExistsError` if it already exists."""
        temp_file = Location(
            self._spark, f"{self.uri.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            temp_file.discard()
            raise (
                FileExistsError(self.uri)
                if self.exists()
                else OSError(f"cannot make {self.uri}")
            )

    def remember(self, compute: Callable[[], Any]) -> Any:
        """Return the value cached in this file, computing and writing it if the file is missing."""
        if not self.exists():
            self.create_json(compute())
        return self.read_json()

    def discard(self) -> None:
        """Recursively delete this path. Intended for output that the caller has just created."""
        self._fs.delete(self._path, True)
