"""Removes records past their retention period from the archive, preserving their daily hashtag counts."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.event_time import (
    UNDATED,
    day_name,
    day_partition_name,
    valid_event_time_or_null,
)
from tagtide.operators.trends import uses
from tagtide.sources.archive import Archive, written_between
from tagtide.sources.table import Table


class ArchiveRetention:
    """Expires archive records and stores their hashtag counts in the archive's `_expired` table.

    Each run first writes its counts under a unique run id. They become visible in the same atomic commit
    that drops the records and registers that id, so a crash or rerun never loses or duplicates counts.
    """

    def __init__(self, archive: Archive) -> None:
        self.archive = archive
        schema = "day string, hashtag string, n bigint, run string"
        self.counts = Table(archive.spark, f"{archive.path}/_expired", schema, ["run"])

    def expire(self, cutoff_ms: int) -> None:
        """Drop the records whose event time, or arrival time if they are undated, is before the cutoff.

        Compacted partitions after the cutoff day are not scanned. Dropped records are no longer visible to
        readers, but their files still need to be deleted; `Archive.unused_paths` lists them.
        """
        archive = self.archive
        snapshot = self.archive.packed.current()
        partitions = snapshot.folders_between(
            "day", "", day_partition_name(cutoff_ms)
        ) + snapshot.folders_of("day", [UNDATED])
        appended = archive.appended_after(snapshot)
        records = appended.unionByName(archive.packed.read(partitions))
        is_expired = F.coalesce(
            valid_event_time_or_null(F.col("timestamp_ms")) < cutoff_ms,
            written_between(None, cutoff_ms),
        )
        if records.where(is_expired).isEmpty():
            return
        run_id = uuid.uuid4().hex
        committed_runs = snapshot.marks.get("expiries", [])
        counts_snapshot = self.counts.current()
        orphaned = set(counts_snapshot.folders) - set(
            counts_snapshot.folders_of("run", committed_runs)
        )
        counts_snapshot.publish(
            _count_by_day(records.where(is_expired)).withColumn("run", F.lit(run_id)),
            replacing=orphaned,
        )
        updated_snapshot = snapshot.with_marks(
            expiries=[*committed_runs, run_id],
            expired_before_ms=max(
                cutoff_ms, snapshot.marks.get("expired_before_ms", 0)
            ),
        )
        archive.repack(
            updated_snapshot, appended, partitions, records.where(~is_expired)
        )

    def history(self) -> DataFrame:
        """Return daily hashtag counts for expired and retained records as (day, hashtag, expired_n, kept_n)."""
        snapshot = self.archive.packed.current()
        zero = F.lit(0)
        expired = self.counts.read(
            self.counts.current().folders_of("run", snapshot.marks.get("expiries", []))
        )
        retained = _count_by_day(
            self.archive.appended_after(snapshot).unionByName(snapshot.read())
        )
        return (
            expired.select(
                "day", "hashtag", F.col("n").alias("expired_n"), zero.alias("kept_n")
            )
            .union(retained.select("day", "hashtag", zero, "n"))
            .groupBy("day", "hashtag")
            .agg(F.sum("expired_n").alias("expired_n"), F.sum("kept_n").alias("kept_n"))
        )


def _count_by_day(records: DataFrame) -> DataFrame:
    records_with_day = records.select(
        day_name(F.col("timestamp_ms")).alias("day"), "hashtags"
    )
    return uses(records_with_day).groupBy("day", "hashtag").agg(F.count("*").alias("n"))
