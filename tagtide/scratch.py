"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tagtide.sources.files import TemporaryFolder

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8

_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar(
    "results stored in the current scope"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagtide-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark)).path


@dataclass(frozen=True)
class Stored:
    """A materialized or cached DataFrame with its row count, estimated size and collected metrics."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)
    _scratch: TemporaryFolder | None = None

    def select(self, *columns: Column | str) -> "Stored":
        """Select or rename columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> "Stored":
        """Filter rows. The measured row count and size remain upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def discard(self) -> None:
        """Delete the scratch files early. No action that depends on `frame` may run afterwards."""
        if self._scratch:
            self._scratch.remove()


def materialize(frame: DataFrame, **metrics: Column) -> Stored:
    """Write a DataFrame to scratch storage, truncating its lineage and collecting metrics in a single pass.

    `metrics` are aggregate expressions evaluated during the write.
    """
    spark = frame.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _SCOPE.get([]).append(folder)
    path = f"{folder.path}/rows"
    observation = Observation()
    frame.observe(observation, *_metric_columns(frame, metrics)).write.parquet(path)
    return _build_stored(
        spark.read.schema(frame.schema).parquet(path), observation.get, folder
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything that `materialize` wrote within this context."""
    folders: list[TemporaryFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(frame: DataFrame, **metrics: Column) -> Iterator[Stored]:
    """Cache a DataFrame within this context and collect metrics. Lineage is kept, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield measure_frame(frame, **metrics)
    finally:
        frame.unpersist()


def measure_frame(frame: DataFrame, **metrics: Column) -> Stored:
    """Collect the row count, estimated size and `metrics` of a DataFrame that is cheap to rescan."""
    return _build_stored(
        frame, frame.agg(*_metric_columns(frame, metrics)).first().asDict()
    )


def _metric_columns(frame: DataFrame, metrics: Mapping[str, Column]) -> list[Column]:
    agg_exprs = {
        "_rows": F.count("*"),
        "_bytes": F.sum(estimate_row_bytes(frame)),
        **metrics,
    }
    return [expr.alias(name) for name, expr in agg_exprs.items()]


def _build_stored(
    frame: DataFrame, stats: Mapping[str, Any], folder: TemporaryFolder | None = None
) -> Stored:
    metrics = dict(stats)
    return Stored(
        frame, metrics.pop("_rows"), metrics.pop("_bytes") or 0, metrics, folder
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate the uncompressed in-memory size of each row in bytes."""
    size = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(frame.columns)).cast("long")
    for column in frame.schema:
        payload_size = _payload_bytes(quoted_col(column.name), column.dataType)
        if payload_size is not None:
            size += F.greatest(payload_size, F.lit(0))
    return size


def _payload_bytes(value: Column, data_type: DataType) -> Column | None:
    """Estimate a value's size in bytes beyond its fixed-width slot. Return None for fixed-width types."""
    match data_type:
        case StringType() | BinaryType():
            return F.octet_length(value)
        case ArrayType(elementType=NumericType()):
            return _FIELD_BYTES * F.size(value)
        case ArrayType(elementType=StringType()):
            return 2 * _FIELD_BYTES * F.size(value) + F.octet_length(
                F.array_join(value, "")
            )
        case ArrayType() | StructType() | MapType():
            return 2 * F.octet_length(F.to_json(value))
    return None
