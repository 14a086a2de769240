"""Streaming counts that accept arbitrarily late messages.

A watermark could never evict their state, so they do not use the state store. Each batch is
aggregated independently and merged into the output table exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.event_time import (
    MAX_EVENT_TIME_MS,
    day_partition_name,
    valid_event_time_or_null,
    to_utc,
)
from tagtide.jobs.daily_counts import DAILY_COUNTS_SCHEMA, DAILY_KEYS, count_by_day
from tagtide.operators import sketches
from tagtide.operators.messages import decode
from tagtide.operators.ranking import top_k
from tagtide.operators.skew import fits_broadcast
from tagtide.operators.trends import uses
from tagtide.scratch import cached
from tagtide.sources.archive import written_between
from tagtide.sources.segment_log import LOADED, SegmentLog
from tagtide.sources.sinks import table_sink
from tagtide.sources.table import Table, Version
from tagtide.streaming.runner import Sinks


def _decode_records(messages: DataFrame) -> DataFrame:
    return decode(messages).select("timestamp_ms", "hashtags")


class DailyCounts:
    """Hashtag counts per event day. Each batch appends a new version of every count it changes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        merge_exprs = {"n": F.max_by("n", "batch_id")}
        self.log = SegmentLog(
            spark,
            path,
            DAILY_COUNTS_SCHEMA,
            DAILY_KEYS,
            merge_exprs,
            partition_by=["day"],
        )

    def sinks(self, messages: DataFrame) -> Sinks:
        """Return a single sink that upserts each batch."""
        return {
            "daily_counts": table_sink(
                _decode_records(messages), self.log.table, self.upsert
            )
        }

    def upsert(self, records: DataFrame, batch_id: int, version: Version) -> None:
        """Add a batch to the stored counts, reading only the affected day partitions."""
        with cached(count_by_day(records), days=F.collect_set("day")) as batch_counts:
            stored_counts = self.log.table.read(
                version.folders_of("day", batch_counts.metrics["days"])
            )
            if fits_broadcast(batch_counts):
                # Filter to the batch's keys with a broadcast semi-join to avoid shuffling whole day partitions.
                stored_counts = stored_counts.join(
                    F.broadcast(batch_counts.frame), list(DAILY_KEYS), "left_semi"
                )
            previous_count = F.coalesce(F.max_by("n", "batch_id"), F.lit(0))
            updated_counts = (
                batch_counts.frame.withColumnRenamed("n", "added")
                .unionByName(stored_counts, allowMissingColumns=True)
                .groupBy(*DAILY_KEYS)
                .agg((previous_count + F.sum("added")).alias("n"))
                .where(F.col("n").isNotNull())
            )
            self.log.append(updated_counts, batch_id, version)

    def read(self, since_ms: int = 0, until_ms: int = MAX_EVENT_TIME_MS) -> DataFrame:
        """Return the latest (window_start, hashtag, n), reading only the days that overlap the time range."""
        folders = self.log.table.current().folders_between(
            "day", day_partition_name(since_ms), day_partition_name(until_ms - 1)
        )
        return self.log.read(folders).select("window_start", "hashtag", "n")

    def trends(
        self, k: int = 3, since_ms: int = 0, until_ms: int = MAX_EVENT_TIME_MS
    ) -> DataFrame:
        """Return the top `k` hashtags for each day that overlaps the time range, using only stored counts."""
        return top_k(self.read(since_ms, until_ms), k, within=["window_start"])


class AllTimeTotals:
    """All-time hashtag counts, taken from the archive before a cutover and from the topic after it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "hashtag string, history_n bigint, live_n bigint, last_ms bigint"
        merge_exprs = {
            "history_n": F.sum("history_n"),
            "live_n": F.sum("live_n"),
            "last_ms": F.max("last_ms"),
        }
        self.log = SegmentLog(spark, path, schema, ["hashtag"], merge_exprs)

    def seed(self, archive_df: DataFrame, cutover_ms: int) -> None:
        """Backfill from migrated records and those archived before the cutover. No-op if totals already exist."""
        version = self.log.table.current()
        if not version.number:
            history_totals = self._totals(
                archive_df.where(written_between(None, cutover_ms)), "history_n"
            )
            self.log.append(
                history_totals, LOADED, version.with_marks(cutover_ms=cutover_ms)
            )

    def sinks(self, messages: DataFrame) -> Sinks:
        """Return a sink that counts messages sent since the cutover, or all messages if the table was not seeded."""
        cutover_ms = self.log.table.current().marks.get("cutover_ms")
        if cutover_ms is not None:
            messages = messages.where(F.col("sent_at") >= to_utc(cutover_ms))
        return {
            "totals": table_sink(_decode_records(messages), self.log.table, self._add)
        }

    def read(self) -> DataFrame:
        """Return the totals as (hashtag, history_n, live_n, n, last_ms)."""
        total = F.col("history_n") + F.col("live_n")
        return self.log.read().select(
            "hashtag", "history_n", "live_n", total.alias("n"), "last_ms"
        )

    def _add(self, records: DataFrame, batch_id: int, version: Version) -> None:
        self.log.append(self._totals(records, "live_n"), batch_id, version)

    @staticmethod
    def _totals(records: DataFrame, count_column: str) -> DataFrame:
        last_ms = F.max(valid_event_time_or_null(F.col("timestamp_ms")))
        zero = F.lit(0).cast("long")
        counts = (
            uses(records)
            .groupBy("hashtag")
            .agg(F.count("*").alias("n"), last_ms.alias("last_ms"))
        )
        return counts.withColumns(
            {"history_n": zero, "live_n": zero, count_column: F.col("n")}
        )


class HeavyHitters:
    """The stream's most frequent hashtags, estimated from a sketch of at most `capacity` entries.

    Estimates undercount by less than total / capacity. Every hashtag with a share of at least
    `min_share` + 1 / capacity is therefore reported, and none with a share below `min_share`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        capacity: int = 2000,
        min_share: float = 0.0025,
    ) -> None:
        self.table = Table(spark, path, sketches.HEAVY_HITTER_SUMMARY_SCHEMA)
        self.capacity = capacity
        self.min_share = min_share

    def sinks(self, messages: DataFrame) -> Sinks:
        """Return a single sink that merges each batch into the stored sketch."""
        return {
            "heavy_hitters": table_sink(
                decode(messages).select("hashtags"), self.table, self._add
            )
        }

    def read(self) -> DataFrame:
        """Return the heavy hitters as (hashtag, estimate, total)."""
        return sketches.heavy_hitters(self.table.read(), self.min_share)

    def _add(self, records: DataFrame, batch_id: int, version: Version) -> None:
        summary = sketches.update_heavy_hitters(version.read(), records, self.capacity)
        version.publish(summary, replacing=version.folders)
