"""File metadata and small-file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from aftercare.session import new_scratch_path

SUCCESS_MARKER = "_SUCCESS"


class DataFile(NamedTuple):
    path: str
    size: int
    modified: int


class Files:
    """A wrapper around the Hadoop FileSystem API that uses a Spark session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_complete(self, directory: str) -> bool:
        """Return whether ``directory`` contains the success marker of a completed write."""
        return self.exists(f"{directory}/{SUCCESS_MARKER}")

    def glob(self, pattern: str) -> list[str]:
        fs, hadoop_path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def data_files(self, path: str) -> list[DataFile]:
        """List the files Spark would read at ``path`` (a file or directory), sorted by name."""
        fs, hadoop_path = self._resolve(path)
        files = (
            DataFile(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in fs.listStatus(hadoop_path)
            if status.isFile()
        )
        return sorted(
            file
            for file in files
            if not file.path.rpartition("/")[2].startswith(("_", "."))
        )

    def new_temporary_folder(self) -> str:
        """Create a temporary directory under the shared scratch directory. It is deleted on application exit."""
        temp_dir = new_scratch_path(self._spark, "temporary")
        fs, hadoop_path = self._resolve(temp_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return temp_dir

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Parse the JSON file at ``path``. Return None if it is missing or only partially written."""
        try:
            return json.loads(self.read_text(path)) if self.exists(path) else None
        except json.JSONDecodeError:
            return None

    def write_json(self, path: str, document: Any) -> None:
        """Write ``document`` as single-line JSON so that ``spark.read.json`` can also read it."""
        self.write_text(path, json.dumps(document, default=str) + "\n")

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
