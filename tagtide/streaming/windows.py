"""Streaming event-time window aggregations whose results do not depend on micro-batch boundaries.

A message is accepted only if its event time is within a tolerance of its send time, so a single
future-dated message cannot close every window. An accepted message's event time therefore lags that
of any earlier-sent one by at most twice the tolerance.

However, a backlog is not read in send order: a size-limited batch may contain days of one partition and
nothing from another, so a Spark watermark would advance too far and drop the rest. Instead, batches only add
to open counts in a table, and windows close once the job has caught up on every partition. Messages that are
out of tolerance or arrive after their window has closed go to a dead-letter table, so none are lost.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions.event_time import (
    HOUR_MS,
    MINUTE_MS,
    day_name,
    day_partition_name,
    valid_event_time_or_null,
    to_utc,
)
from tagtide.jobs.trend_table import TREND_LISTS
from tagtide.operators.history import compute_activity_spans, merge_spans
from tagtide.operators.messages import decode
from tagtide.operators.ranking import top_k
from tagtide.operators.trends import sum_slide_counts, window_counts, with_window_start
from tagtide.scratch import cached
from tagtide.sources.segment_log import SegmentLog
from tagtide.sources.sinks import make_idempotent
from tagtide.sources.table import Table, Version
from tagtide.streaming.runner import FinalizingSink, Sinks

_COUNTS_SCHEMA = "start_ms bigint, hashtag string, n bigint"
_OPEN, _CLOSED = "open", "closed"


@dataclass(frozen=True)
class LatenessPolicy:
    """Limits on late data. `disorder_ms` is how long after a later-sent message one may still reach the topic."""

    tolerance_ms: int = 30 * MINUTE_MS
    disorder_ms: int = 0

    @property
    def delay_ms(self) -> int:
        """The watermark delay: the maximum event-time lag of an accepted message behind any earlier arrival."""
        return 2 * self.tolerance_ms + self.disorder_ms

    def accepts(self) -> Column:
        """Return whether a decoded message's event time is within tolerance of its send time; never null."""
        event_ms = valid_event_time_or_null(F.col("timestamp_ms"))
        in_range = F.col("sent_at").between(
            to_utc(event_ms - self.tolerance_ms), to_utc(event_ms + self.tolerance_ms)
        )
        return in_range.eqNullSafe(True)


@dataclass(frozen=True)
class WindowTracker(ABC):
    """Base class for window aggregations. Each batch appends to open windows; closed windows are written once.

    The table's marks store the maximum accepted event time and the cutoff before which all windows are closed.
    """

    spark: SparkSession
    path: str
    timeliness: LatenessPolicy = LatenessPolicy()

    _schema = _COUNTS_SCHEMA

    @property
    def log(self) -> SegmentLog:
        return SegmentLog(
            self.spark,
            f"{self.path}/windows",
            f"{self._schema}, state string",
            partition_by=["state"],
        )

    @property
    def _set_aside(self) -> SegmentLog:
        return SegmentLog(
            self.spark,
            f"{self.path}/set_aside",
            f"{schemas.TOPIC_MESSAGES}, reason string",
        )

    def sinks(self, messages: DataFrame) -> Sinks:
        """Return a single sink, so each message is decoded only once."""
        writer = (
            decode(messages).drop("defect").writeStream.foreachBatch(self._add_batch)
        )
        return {type(self).__name__: FinalizingSink(writer, self.settle)}

    def settle(self) -> None:
        """Close the windows behind the watermark. Call only when no older messages remain unread in the topic."""
        version = self.log.table.current()
        if "newest_ms" not in version.marks:
            return
        closed_ms = version.marks.get("closed_ms", 0)
        until_ms = self._closing_time(
            version.marks["newest_ms"] - self.timeliness.delay_ms
        )
        if until_ms > closed_ms:
            open_folders = version.folders_of("state", [_OPEN])
            updated_df = self._close(self.log.read(open_folders), closed_ms, until_ms)
            self.log.append(
                updated_df,
                version.marks["batch_id"],
                version.with_marks(closed_ms=until_ms),
                open_folders,
            )

    def read_open(self) -> DataFrame:
        """Return the stored state of the open windows."""
        return self._read(_OPEN)

    def read_set_aside(self) -> DataFrame:
        """Return the dead-lettered messages as received, with a `reason` of 'untimely' or 'closed'."""
        return self._set_aside.read().drop("batch_id")

    def _read(self, state: str) -> DataFrame:
        return self.log.read(
            self.log.table.current().folders_of("state", [state])
        ).drop("state", "batch_id")

    def _add_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Route a batch to the window and dead-letter tables. A replay writes only to tables that lack the batch."""
        event_ms = F.col("timestamp_ms")
        closed_ms = self.log.table.current().marks.get("closed_ms", 0)
        reason = F.when(~self.timeliness.accepts(), "untimely").when(
            event_ms < closed_ms, "closed"
        )
        is_valid = F.col("reason").isNull()
        classified_df = messages.withColumn("reason", reason).withColumn(
            "msg_value", F.when(~is_valid, F.col("msg_value"))
        )
        time_range = F.array(
            F.min(F.when(is_valid, event_ms)), F.max(F.when(is_valid, event_ms))
        )
        with cached(
            classified_df, span=time_range, counted=F.count_if(is_valid)
        ) as batch:
            if batch.metrics["counted"] < batch.rows:
                make_idempotent(self._set_aside.table, self._set_aside.append)(
                    batch.frame.where(~is_valid), batch_id
                )
            if batch.metrics["counted"]:
                self._add_records(
                    batch.frame.where(is_valid).select(event_ms, "hashtags"),
                    batch_id,
                    *batch.metrics["span"],
                )

    def _add_records(
        self, records: DataFrame, batch_id: int, min_event_ms: int, max_event_ms: int
    ) -> None:
        def append_open_rows(df: DataFrame, batch_id: int, version: Version) -> None:
            updated_version = version.with_marks(
                newest_ms=max(max_event_ms, version.marks.get("newest_ms", 0))
            )
            self.log.append(
                df.withColumn("state", F.lit(_OPEN)), batch_id, updated_version
            )

        make_idempotent(self.log.table, append_open_rows)(
            self._reduce(records), batch_id
        )

    @abstractmethod
    def _reduce(self, records: DataFrame) -> DataFrame:
        """Aggregate a batch's records into partial results to append to the open state."""

    @abstractmethod
    def _closing_time(self, watermark_ms: int) -> int:
        """Return the cutoff for closing windows, given that no new message can precede `watermark_ms`."""

    @abstractmethod
    def _close(self, open_df: DataFrame, from_ms: int, until_ms: int) -> DataFrame:
        """Return the rows that replace `open_df` when [from_ms, until_ms) closes, each with its `state`."""


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("start_ms", "hashtag").agg(F.sum("n").alias("n"))


def _window_state(is_closed: Column) -> Column:
    return F.when(is_closed, _CLOSED).otherwise(_OPEN)


@dataclass(frozen=True)
class ClosedWindows(WindowTracker):
    """Hashtag counts per tumbling window, written once when the window closes."""

    width_ms: int = HOUR_MS

    def read(self) -> DataFrame:
        """Return (window_start, hashtag, n) for all closed windows."""
        return with_window_start(self._read(_CLOSED))

    def _reduce(self, records: DataFrame) -> DataFrame:
        return window_counts(records, self.width_ms)

    def _closing_time(self, watermark_ms: int) -> int:
        return watermark_ms - watermark_ms % self.width_ms

    def _close(self, open_df: DataFrame, from_ms: int, until_ms: int) -> DataFrame:
        return _sum_counts(open_df).withColumn(
            "state", _window_state(F.col("start_ms") < until_ms)
        )


@dataclass(frozen=True)
class SpikeAlerts(WindowTracker):
    """One alert per closed hour in which a hashtag's count reaches `min_uses` and `factor` times the prior hour's."""

    factor: int = 3
    min_uses: int = 3

    _schema = f"{_COUNTS_SCHEMA}, previous_n bigint"

    def read(self) -> DataFrame:
        """Return all alerts as (window_start, hashtag, n, previous_n)."""
        return with_window_start(self._read(_CLOSED))

    def _reduce(self, records: DataFrame) -> DataFrame:
        return window_counts(records, HOUR_MS).withColumn(
            "previous_n", F.lit(None).cast("long")
        )

    def _closing_time(self, watermark_ms: int) -> int:
        return watermark_ms - watermark_ms % HOUR_MS

    def _close(self, open_df: DataFrame, from_ms: int, until_ms: int) -> DataFrame:
        """Emit alerts for newly closed hours, keeping the last one in state as the next hour's baseline."""
        start, n = F.col("start_ms"), F.col("n")
        previous_hour = (
            Window.partitionBy("hashtag")
            .orderBy(start)
            .rangeBetween(-HOUR_MS, -HOUR_MS)
        )
        is_spike = (n >= self.min_uses) & (n >= self.factor * F.col("previous_n"))
        is_alert = is_spike & start.between(from_ms, until_ms - 1)
        states = F.array_compact(
            F.array(
                F.when(is_alert, _CLOSED), F.when(start >= until_ms - HOUR_MS, _OPEN)
            )
        )
        counts = _sum_counts(open_df).withColumn(
            "previous_n", F.coalesce(F.sum(n).over(previous_hour), F.lit(0))
        )
        return counts.withColumn("state", F.explode(states))


@dataclass(frozen=True)
class SlidingLists(WindowTracker):
    """The top hashtags per sliding window, including open windows, updated with each batch.

    The state holds counts per slide interval, retained for as long as an open window covers them.
    """

    width_ms: int = HOUR_MS
    slide_ms: int = 15 * MINUTE_MS
    length: int = 5

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.path}/lists", TREND_LISTS, ["day"])

    def read(self) -> DataFrame:
        """Return the rankings as (window_start, hashtag, n, rank)."""
        return self.table.read().drop("day")

    def _reduce(self, records: DataFrame) -> DataFrame:
        return window_counts(records, self.slide_ms)

    def _add_records(
        self, records: DataFrame, batch_id: int, min_event_ms: int, max_event_ms: int
    ) -> None:
        """Append the counts, then recompute the rankings of all windows that overlap the batch's time range."""
        super()._add_records(records, batch_id, min_event_ms, max_event_ms)
        start = F.col("start_ms")
        min_start_ms = min_event_ms - self.width_ms + 1
        slide_counts = self.read_open().where(
            start.between(min_start_ms, max_event_ms + self.width_ms)
        )
        counts = sum_slide_counts(slide_counts, self.width_ms, self.slide_ms).where(
            start.between(min_start_ms, max_event_ms)
        )
        rankings = with_window_start(
            top_k(counts, self.length).withColumn(
                "day", day_name(F.greatest(start, F.lit(0)))
            )
        )
        version = self.table.current()
        affected_folders = version.folders_between(
            "day", day_partition_name(min_start_ms), day_partition_name(max_event_ms)
        )
        unchanged_df = self.table.read(affected_folders).where(
            ~F.col("window_start").between(to_utc(min_start_ms), to_utc(max_event_ms))
        )
        version.publish(
            rankings.unionByName(unchanged_df).hint("rebalance", "day"),
            replacing=affected_folders,
        )

    def _closing_time(self, watermark_ms: int) -> int:
        return watermark_ms - watermark_ms % self.slide_ms

    def _close(self, open_df: DataFrame, from_ms: int, until_ms: int) -> DataFrame:
        return _sum_counts(
            open_df.where(F.col("start_ms") > until_ms - self.width_ms)
        ).withColumn("state", F.lit(_OPEN))


@dataclass(frozen=True)
class Sessions(WindowTracker):
    """Activity sessions per hashtag, split at gaps longer than `gap_ms`. Includes open sessions.

    Spark's session windows would shuffle all occurrences of a hashtag to one task and would not expose
    open sessions. Instead, each batch is pre-aggregated into a few spans per hashtag. Sessions that no
    accepted message can extend are appended once and never reprocessed.
    """

    gap_ms: int = 30 * MINUTE_MS

    _schema = "hashtag string, first_ms bigint, last_ms bigint, n bigint"

    def read(self) -> DataFrame:
        """Return open and closed sessions as (hashtag, first_ms, last_ms, n)."""
        version = self.log.table.current()
        open_df, closed_df = (
            self.log.read(version.folders_of("state", [state]))
            for state in (_OPEN, _CLOSED)
        )
        return merge_spans(open_df, self.gap_ms).unionByName(
            closed_df.drop("state", "batch_id")
        )

    def _reduce(self, records: DataFrame) -> DataFrame:
        return compute_activity_spans(records, self.gap_ms)

    def _closing_time(self, watermark_ms: int) -> int:
        return watermark_ms

    def _close(self, open_df: DataFrame, from_ms: int, until_ms: int) -> DataFrame:
        return merge_spans(open_df, self.gap_ms).withColumn(
            "state", _window_state(F.col("last_ms") + self.gap_ms < until_ms)
        )
