"""Versioned output tables with atomic commits: data folders plus a manifest listing the active ones.

Spark writes every change to a new folder under `data/`. The change is committed when the next
numbered manifest in `versions/` lists that folder. Readers therefore never see a partial write, an
interrupted job leaves the table unchanged, and a job can read the rows it is about to replace.
The manifest also stores the job's progress metadata, or *marks* (the last batch applied, how far a
source has been merged), so progress and data stay consistent.

Nothing is overwritten or deleted; `unused_folders` lists what a retention policy can remove.
A table supports one writer at a time. A concurrent writer fails with FileExistsError and can be retried.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.sources import files

# Manifests are grouped into subfolders so that finding the latest stays cheap for long-running streams.
_VERSIONS_PER_SHELF = 1000


def partition_value(folder: str, column: str) -> str:
    """Parse a partition column's value from a data folder path."""
    return unquote(dict(part.split("=", 1) for part in folder.split("/"))[column])


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the topmost folders that contain no current data. Call only while no job is writing to the table."""
    active = {
        PurePosixPath(folder) for folder in _read_latest_state(spark, path)["folders"]
    }
    ancestors = {parent for folder in active for parent in folder.parents} | {
        PurePosixPath()
    }
    existing = {
        parent / child.rpartition("/")[2]
        for parent in ancestors
        for child in files.glob_paths(
            spark, f"{path}/data/{parent}", "*=*" if parent.parts else "write=*"
        )
    }
    return [f"{path}/data/{folder}" for folder in sorted(existing - active - ancestors)]


def _read_latest_state(spark: SparkSession, path: str) -> dict[str, Any]:
    for manifest_folder in reversed(files.glob_paths(spark, f"{path}/versions", "*")):
        if manifest_path := files.glob_last_path(spark, manifest_folder, "*.json"):
            return files.read_json(spark, manifest_path)
    return {"number": 0, "folders": [], "marks": {}}


@dataclass(frozen=True)
class Table:
    """A table under `path` with a declared schema, which includes the partition columns."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"

    def current(self) -> "Version":
        """Return the latest version, or an empty version 0 if nothing has been committed yet."""
        return Version(self, **_read_latest_state(self.spark, self.path))

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the given folders, defaulting to those of the latest version."""
        folders = self.current().folders if folders is None else folders
        paths = [files.escape_glob(f"{self.path}/data/{folder}") for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema).where(F.lit(False))
        reader = self.spark.read.format(
            files.resolve_data_source(self.file_format)
        ).schema(self.schema)
        return (
            reader.option("basePath", f"{self.path}/data")
            .load(paths)
            .select(*self.columns)
        )

    def replace(
        self, df: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> "Version":
        """Replace the table's entire contents with `df`."""
        version = self.current()
        return version.publish(df, replacing=version.folders, marks=marks)

    def stage(self, df: DataFrame) -> list[str]:
        """Write `df` to new folders and return them. They are invisible to readers until committed."""
        write_folder = f"write=w{uuid.uuid4().hex}"
        writer = df.select(*self.columns).write.format(
            files.resolve_data_source(self.file_format)
        )
        writer.partitionBy(*self.partition_by).save(f"{self.path}/data/{write_folder}")
        glob_parts = [write_folder, *(f"{column}=*" for column in self.partition_by)]
        staged_paths = files.glob_paths(
            self.spark, f"{self.path}/data", "/".join(glob_parts)
        )
        return [
            "/".join(folder.split("/")[-len(glob_parts) :]) for folder in staged_paths
        ]

    def unused_folders(self) -> list[str]:
        """List the paths of superseded or uncommitted data."""
        return unused_folders(self.spark, self.path)

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


@dataclass(frozen=True)
class Version:
    """A snapshot of a table, and the base for the next commit."""

    table: Table
    number: int
    folders: Sequence[str]
    marks: Mapping[str, Any]

    def read(self) -> DataFrame:
        """Read this snapshot. It remains readable after later versions are committed."""
        return self.table.read(self.folders)

    def with_marks(self, **marks: Any) -> "Version":
        """Return a copy with updated marks, which are persisted by the next commit based on it."""
        return Version(self.table, self.number, self.folders, {**self.marks, **marks})

    def folders_of(self, column: str, values: Iterable[str]) -> list[str]:
        """Return the folders whose partition value for `column` is in `values`."""
        value_set = set(values)
        return [
            folder
            for folder in self.folders
            if partition_value(folder, column) in value_set
        ]

    def folders_between(self, column: str, lower: str, upper: str) -> list[str]:
        """Return the folders whose partition value for `column` is between the bounds, inclusive."""
        return [
            folder
            for folder in self.folders
            if lower <= partition_value(folder, column) <= upper
        ]

    def publish(
        self,
        df: DataFrame,
        replacing: Iterable[str] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> "Version":
        """Atomically add rows, drop the replaced folders from the manifest and update marks."""
        return self.commit(self.table.stage(df), replacing, marks)

    def commit(
        self,
        staged: Iterable[str],
        replacing: Iterable[str] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> "Version":
        """Commit staged folders. Use with `Table.stage` to validate data before it is visible to readers."""
        replaced = set(replacing)
        next_number = self.number + 1
        manifest = {
            "number": next_number,
            "folders": [
                *(folder for folder in self.folders if folder not in replaced),
                *staged,
            ],
            "marks": {**self.marks, **(marks or {})},
        }
        manifest_name = (
            f"{next_number // _VERSIONS_PER_SHELF:09d}/{next_number:012d}.json"
        )
        files.create_json(
            self.table.spark, f"{self.table.path}/versions/{manifest_name}", manifest
        )
        return Version(self.table, **manifest)
