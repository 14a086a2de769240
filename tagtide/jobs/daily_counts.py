"""A table of daily hashtag counts, updated incrementally from new archive records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.event_time import DAY_MS, UNDATED, day_name, epoch_ms
from tagtide.operators.trends import window_counts, with_window_start
from tagtide.scratch import cached
from tagtide.sources.archive import Archive
from tagtide.sources.table import Table

DAILY_COUNTS_SCHEMA = "window_start timestamp_ntz, hashtag string, n bigint, day string"
DAILY_KEYS = ("day", "window_start", "hashtag")


def count_by_day(records: DataFrame) -> DataFrame:
    """Count hashtags per day and add the `day` partition column."""
    return with_window_start(
        window_counts(records, DAY_MS).withColumn("day", day_name(F.col("start_ms")))
    )


class MergedCounts:
    """Hashtag counts per event day, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, DAILY_COUNTS_SCHEMA, ["day"])

    def read(self) -> DataFrame:
        """Return the counts as (window_start, hashtag, n)."""
        return self.table.read().drop("day")

    def merge(self, archive: Archive, until_ms: int | None = None) -> None:
        """Merge in the records archived or migrated since the last merge, up to `until_ms` if given.

        Records are counted by event day, and only the affected partitions are rewritten. A day with repaired
        timestamps is fully recomputed, unless part of it has expired. The archive bookmark is committed
        atomically with the counts, so a rerun or crash never double-counts a record.
        """
        snapshot = self.table.current()
        changes = archive.news(snapshot.marks.get("bookmark"), until_ms)
        if not changes:
            return
        records = changes.records
        complete_from_ms = archive.complete_from_ms()
        if stale_days := [
            day
            for day in changes.revised_days
            if day != UNDATED and epoch_ms(day) >= complete_from_ms
        ]:
            incremental_records = records.where(
                ~day_name(F.col("timestamp_ms")).isin(stale_days)
            )
            records = incremental_records.unionByName(
                archive.read_days(stale_days).where(changes.covers)
            )
        with cached(count_by_day(records), days=F.collect_set("day")) as new_counts:
            stored = self.table.read(
                snapshot.folders_of(
                    "day", set(new_counts.metrics["days"]) - set(stale_days)
                )
            )
            merged = (
                new_counts.frame.unionByName(stored)
                .groupBy(*DAILY_KEYS)
                .agg(F.sum("n").alias("n"))
            )
            affected_partitions = snapshot.folders_of(
                "day", [*new_counts.metrics["days"], *stale_days]
            )
            snapshot.publish(
                merged,
                replacing=affected_partitions,
                marks={"bookmark": changes.bookmark},
            )


def diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each count in `after` as 'inserted', 'updated' or 'unchanged', with its previous value in `first_n`."""
    previous_n = F.col("first_n")
    change = (
        F.when(previous_n == 0, "inserted")
        .when(previous_n == F.col("n"), "unchanged")
        .otherwise("updated")
    )
    return (
        after.join(
            before.withColumnRenamed("n", "first_n"),
            ["window_start", "hashtag"],
            "left",
        )
        .fillna({"first_n": 0})
        .withColumn("change", change)
    )
