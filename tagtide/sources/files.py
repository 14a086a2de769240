"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Spark 4 ships the Avro file source, but only the separate spark-avro package registers its short name.
_AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"


def resolve_data_source(file_format: str) -> str:
    """Return the Spark data source name for a file format."""
    return _AVRO_SOURCE if file_format == "avro" else file_format


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern, sorted by name."""
    return [
        status.getPath().toString() for status in _glob_statuses(spark, folder, pattern)
    ]


def glob_last_path(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last matching path by name, without fetching the others from the JVM."""
    matches = _glob_statuses(spark, folder, pattern)
    return matches[-1].getPath().toString() if matches else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    create_file(spark, path, json.dumps(content).encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Raises FileExistsError if the path exists."""
    fs, target_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(
        spark, f"{target_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class TemporaryFolder:
    """A uniquely named temporary folder, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/tagtide-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, folder: str, pattern: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []
