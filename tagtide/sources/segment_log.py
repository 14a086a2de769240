"""Log-structured tables that a stream can append or upsert to without rewriting existing data.

Each batch appends a *segment*. In a keyed log, a segment has one row per key that the batch
changed, and the rows for each key are merged on read. Compaction does that merge ahead of time for
a range of segments; in a log without keys it only combines their files.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.table import Table, Version, partition_value

FAN_IN = 16
# Sentinel batch id for rows that were bulk loaded rather than streamed.
LOADED = -1


class SegmentLog:
    """A table partitioned by segment. `schema` describes the incoming batches, including key columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        folds: Mapping[str, Column] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """`folds` maps each non-key column to the associative aggregate that merges its values per key."""
        table_schema = f"{schema}, batch_id bigint, segment bigint"
        self.table = Table(spark, path, table_schema, ["segment", *partition_by])
        self._keys = keys
        self._folds = folds or {}
        self._partition_by = partition_by

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Return the log's rows, each with the `batch_id` that last changed it."""
        rows = self.table.read(folders)
        return (
            self.fold(rows, F.max("batch_id").alias("batch_id"))
            if self._keys
            else rows.drop("segment")
        )

    def fold(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per key."""
        merge_exprs = (expr.alias(name) for name, expr in self._folds.items())
        return rows.groupBy(*self._keys).agg(*merge_exprs, *aggregates)

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        version: Version,
        replacing: Iterable[str] = (),
    ) -> None:
        """Commit a batch as a new segment, compacting periodically to keep the segment count logarithmic.

        Every 16th batch compacts the last 16, every 256th the last 256, and so on. This keeps write
        amplification low: a row is rewritten only a few times, however long the stream runs.
        """
        batch_id_col = F.lit(batch_id).cast("long")
        version.publish(
            rows.withColumns({"batch_id": batch_id_col, "segment": batch_id_col}),
            replacing,
        )
        num_batches, end_batch = 1, batch_id + 1
        while end_batch > 0 and end_batch % (num_batches * FAN_IN) == 0:
            num_batches *= FAN_IN
        if num_batches > 1:
            self.compact(before_batch=end_batch, from_batch=end_batch - num_batches)

    def compact(self, before_batch: int, from_batch: int = LOADED) -> None:
        """Merge the segments in [from_batch, before_batch) into one. Readers see the same data throughout."""
        version = self.table.current()
        by_partition = defaultdict(list)
        for folder in version.folders:
            if from_batch <= _parse_segment_id(folder) < before_batch:
                partition = tuple(
                    partition_value(folder, column) for column in self._partition_by
                )
                by_partition[partition].append(folder)
        to_compact = [
            folder
            for folders in by_partition.values()
            if len(folders) > 1
            for folder in folders
        ]
        if to_compact:
            last_segment = F.lit(max(map(_parse_segment_id, to_compact))).cast("long")
            version.publish(
                self.read(to_compact).withColumn("segment", last_segment),
                replacing=to_compact,
            )


def _parse_segment_id(folder: str) -> int:
    return int(partition_value(folder, "segment"))
