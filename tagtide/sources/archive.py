"""Archive of all consumed records, partitioned by event day."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.functions.event_time import (
    MAX_EVENT_TIME_MS,
    HOUR_MS,
    day_name,
    day_partition_name,
    to_ms,
    to_utc,
    utc_now,
)
from tagtide.sources import files
from tagtide.sources.sinks import file_sink
from tagtide.sources.table import Table, Version

# A record's lineage is either its topic partition and offset, or its load ID and record ID within that load.
_LINEAGE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, load_id bigint, record_id bigint"
)
_SCHEMA = f"{schemas.ARCHIVE_RECORDS}, {_LINEAGE_SCHEMA}, stated_ms bigint, repair_rule string, day string"
_CLOCK_DRIFT_MS = HOUR_MS

Bookmark = Mapping[str, int | None]


@dataclass(frozen=True)
class ArchiveChanges:
    """Archive changes since a job's previous bookmark, with the bookmark for its next incremental read.

    `revised_days` lists the days where a repair added or removed historical records. `covers` is a
    predicate that matches records preceding the new bookmark.
    """

    records: DataFrame
    revised_days: list[str]
    bookmark: Bookmark
    covers: Column


class Archive:
    """Appended and compacted records under one path, read as a single dataset.

    The consumer appends small files to day partitions directly under the path. Batch loads and
    compaction write large files to the nested `packed` table. An unpartitioned table of records
    can also be read as an archive.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.packed = Table(
            spark, f"{self.path}/_packed", _SCHEMA, ["day"], file_format
        )

    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once append writer that sets `written_at` to the micro-batch timestamp."""
        archive_df = _to_archive_rows(df.withColumn("written_at", utc_now()))
        return file_sink(archive_df, self.path, ["day"], self.file_format)

    def load(self, df: DataFrame, source: str = "initial") -> None:
        """Append records from a named source. Loading is idempotent per source.

        Raises ValueError if a loaded source's record count has changed, since new records cannot be identified.
        """
        current = self.packed.current()
        loaded_counts = current.marks.get("loaded", {})
        if source in loaded_counts:
            if (count := df.count()) != loaded_counts[source]:
                raise ValueError(
                    f"{source} had {loaded_counts[source]} records when it was loaded, and now has {count}"
                )
            return
        observation = Observation()
        archive_df = _to_archive_rows(
            df.withColumn("load_id", F.lit(current.number + 1))
        ).hint("rebalance", "day")
        staged = self.packed.stage(
            archive_df.observe(observation, F.count("*").alias("records"))
        )
        current.commit(
            staged,
            marks={"loaded": {**loaded_counts, source: observation.get["records"]}},
        )

    def repack(
        self,
        current: Version,
        appended_df: DataFrame,
        folders: Iterable[str],
        new_df: DataFrame,
    ) -> None:
        """Atomically replace the given packed folders and all records from `appended_after` with `new_df`."""
        until_ms = appended_df.agg(write_time_upper_bound()).first()[0]
        marks = {} if until_ms is None else {"packed_until_ms": until_ms}
        current.publish(
            _to_archive_rows(new_df).hint("rebalance", "day"), folders, marks
        )

    def complete_from_ms(self) -> int:
        """Return the retention cutoff: no record at or after this event time has expired."""
        return self.packed.current().marks.get("expired_before_ms", 0)

    def news(
        self, bookmark: Bookmark | None, until_ms: int | None = None
    ) -> ArchiveChanges | None:
        """Return the changes since `bookmark` (all records without one), or None if there are no changes.

        Records streamed at or after `until_ms` are deferred to the next call.
        """
        snapshot = self.packed.current()
        load_id = F.col("load_id")
        from_ms, last_version = (
            (bookmark["until_ms"], bookmark["version"]) if bookmark else (None, 0)
        )
        is_new = (load_id.isNull() & written_between(from_ms, until_ms)) | (
            load_id > last_version
        )
        new_df = (
            self.appended_after(snapshot, from_ms)
            .unionByName(snapshot.read())
            .where(is_new)
        )
        upper_bounds = dict(
            new_df.groupBy(load_id.isNull()).agg(write_time_upper_bound()).collect()
        )
        revised_days = [
            day
            for day, version in snapshot.marks.get("revised_days", {}).items()
            if bookmark and version > last_version
        ]
        if not upper_bounds and not revised_days:
            return None
        high_watermark_ms = upper_bounds.get(True, from_ms)
        is_streamed_before = (
            F.lit(False)
            if high_watermark_ms is None
            else written_between(None, high_watermark_ms)
        )
        is_covered = F.coalesce(load_id <= snapshot.number, is_streamed_before)
        return ArchiveChanges(
            new_df,
            revised_days,
            {"until_ms": high_watermark_ms, "version": snapshot.number},
            is_covered,
        )

    def unused_paths(self) -> Iterator[str]:
        """Yield superseded packed folders and appended files whose records are all compacted or expired.

        Call only while no job is rewriting the archive. Streamed files are yielded only once readers prune them.
        """
        yield from self.packed.unused_folders()
        until_ms = self.packed.current().marks.get("packed_until_ms")
        if until_ms is None:
            return
        by_file = self._appended().groupBy(
            "_metadata.file_path", "_metadata.file_modification_time"
        )
        obsolete_df = by_file.agg(write_time_upper_bound().alias("end_ms")).where(
            F.col("end_ms") <= until_ms
        )
        if self._is_streamed():
            obsolete_df = obsolete_df.where(
                F.unix_millis("file_modification_time") < until_ms - _CLOCK_DRIFT_MS
            )
        yield from (unquote(row["file_path"]) for row in obsolete_df.toLocalIterator())

    def read(self, since_ms: int | None = None) -> DataFrame:
        """Read all records, or those with a valid event time at or after `since_ms`, pruning earlier partitions."""
        if since_ms is None:
            snapshot = self.packed.current()
            appended_df = self.appended_after(snapshot)
            return (
                appended_df.unionByName(snapshot.read())
                if snapshot.folders
                else appended_df
            )
        partition_filter = F.col("day").between(
            day_partition_name(since_ms), day_partition_name(MAX_EVENT_TIME_MS)
        )
        return self._in_folders(partition_filter).where(dated_since(since_ms))

    def read_days(self, days: Iterable[str]) -> DataFrame:
        """Read records for the given event days, pruning all other partitions."""
        days = sorted(days)
        return self._in_folders(F.col("day").isin(days)).where(
            day_name(F.col("timestamp_ms")).isin(days)
        )

    def appended_after(
        self, snapshot: Version, from_ms: int | None = None
    ) -> DataFrame:
        """Read appended records not yet compacted in `snapshot`, optionally starting at write time `from_ms`."""
        appended_df = self._appended()
        lower_bounds = [
            ms
            for ms in (snapshot.marks.get("packed_until_ms"), from_ms)
            if ms is not None
        ]
        if lower_bounds and self._is_streamed():
            # A streamed file is never older than its micro-batch, so prune files by modification time.
            min_mtime = F.timestamp_millis(F.lit(max(lower_bounds) - _CLOCK_DRIFT_MS))
            appended_df = appended_df.where(
                F.col("_metadata.file_modification_time") >= min_mtime
            )
        return appended_df.where(
            written_between(max(lower_bounds, default=None), None)
        ).select(*self.packed.columns)

    def _appended(self) -> DataFrame:
        return (
            self.spark.read.format(files.resolve_data_source(self.file_format))
            .schema(_SCHEMA)
            .load(self.path)
        )

    def _is_streamed(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def _in_folders(self, partition_filter: Column) -> DataFrame:
        """Apply a partition filter. Rows from an unpartitioned table have a null `day` and are always kept."""
        return self.read().where(F.col("day").isNull() | partition_filter)


def dated_since(since_ms: int) -> Column:
    """Return a predicate for records with a valid event time at or after `since_ms`."""
    return F.col("timestamp_ms").between(max(since_ms, 0), MAX_EVENT_TIME_MS - 1)


def written_between(from_ms: int | None, until_ms: int | None) -> Column:
    """Return a predicate for records archived in [from_ms, until_ms). Migrated records precede all others."""
    written_at = F.col("written_at")
    from_filter = F.lit(True) if from_ms is None else written_at >= to_utc(from_ms)
    return (
        from_filter
        if until_ms is None
        else from_filter & (written_at.isNull() | (written_at < to_utc(until_ms)))
    )


def write_time_upper_bound() -> Column:
    """Return an aggregate for the exclusive upper bound of `written_at` in epoch ms; null for empty input."""
    return F.when(
        F.count("*") > 0, F.coalesce(to_ms(F.max("written_at")) + 1, F.lit(0))
    )


def _to_archive_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_name(F.col("timestamp_ms"))).to(
        StructType.fromDDL(_SCHEMA)
    )
