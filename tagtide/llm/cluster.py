"""Utilities for distributing code and files to executors and for streaming file I/O within tasks."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tagtide.scratch import create_scratch_folder
from tagtide.sources import files

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's code on executors.

    Lowers the Arrow batch size unless it is already set. Spark's default 64 MB batches are held off-heap, with
    several copies on both the JVM and Python sides of each task, and the allocators do not release that memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _sources(resources.files("tagtide"), "tagtide"):
            archive.writestr(name, source)
    path = f"{create_scratch_folder(spark)}/tagtide-{uuid.uuid4().hex}.zip"
    files.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def _sources(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to all current and future executors and return its name for `SparkFiles.get`."""
    name = uuid.uuid4().hex + suffix
    path = f"{create_scratch_folder(spark)}/{name}"
    files.create_file(spark, path, content)
    spark.sparkContext.addFile(path)
    return name


def resolve_new_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a new output folder. Raise FileExistsError if the path already exists."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    return files.qualify_path(spark, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on a mounted disk, HDFS or an object store for random-access reads within a task."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically within a task.

    Each task attempt writes its own hidden temporary file and renames it. The last attempt overwrites
    earlier ones, so all attempts must write identical bytes.
    """
    file_system, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
