"""Delivery audits from producer to sinks: failed sends, message loss, duplicates and consumer lag."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.event_time import HOUR_MS, floor_ms, to_ms, to_utc
from tagtide.operators.messages import decode
from tagtide.operators.skew import lookup_join, with_row_index
from tagtide.operators.trends import with_window_start
from tagtide.scratch import materialize

MESSAGE_KEY_COLUMNS = ("topic", "msg_partition", "msg_offset")

# Gap detection compares offsets within blocks of 2^16, then blocks of 2^40, then across the partition.
_BLOCK_BITS = (16, 40)


def delivery_summary(reports: DataFrame) -> DataFrame:
    """Return the hourly count and share of distinct delivery reports by outcome (success or error type)."""
    counts = _hourly_outcomes(reports)
    totals = counts.groupBy("start_ms").agg(F.sum("reports").alias("total"))
    return with_window_start(
        counts.join(
            F.broadcast(totals), "start_ms"
        )  # Safe to broadcast: one row per hour of producer activity.
        .withColumn("share", F.col("reports") / F.col("total"))
        .drop("total")
    )


def detect_outages(
    reports: DataFrame, min_percent: int = 10, min_failures: int = 3
) -> DataFrame:
    """Find runs of consecutive hours that each reach `min_failures` failed sends and a `min_percent` failure rate."""
    failures = F.col("failures")
    total = F.col("reports")
    outage_hours = (
        _hourly_outcomes(reports)
        .groupBy("start_ms")
        .agg(
            F.sum(total).alias("reports"),
            F.sum(F.when(F.col("failed"), total)).alias("failures"),
        )
        .where((failures >= min_failures) & (100 * failures >= min_percent * total))
    )
    return (
        with_row_index(outage_hours, "position", within=[], order_by="start_ms")
        # Gaps and islands: the hour minus its row index is constant across consecutive hours.
        .groupBy((F.col("start_ms") - F.col("position") * HOUR_MS).alias("run"))
        .agg(
            to_utc(F.min("start_ms")).alias("first_hour"),
            F.count("*").alias("hours"),
            F.sum(total).alias("reports"),
            F.sum(failures).alias("failures"),
            F.max(failures / total).alias("worst_share"),
        )
        .drop("run")
    )


def _hourly_outcomes(reports: DataFrame) -> DataFrame:
    """Count deduplicated reports by hour and outcome, returning (start_ms, failed, kind, reports)."""
    failed = ~F.col("outcome").eqNullSafe("success")
    error_kind = F.nullif(F.trim(F.substring_index("error_text", ":", 1)), F.lit(""))
    return (
        reports.distinct()
        .groupBy(
            floor_ms(to_ms(F.col("logged_at")), HOUR_MS).alias("start_ms"),
            failed.alias("failed"),
            F.when(failed, F.coalesce(error_kind, F.lit("unknown")))
            .otherwise("success")
            .alias("kind"),
        )
        .agg(F.count("*").alias("reports"))
    )


def audit_message_loss(reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Find offsets that were acknowledged but are missing from the log ('lost'), or vice versa ('unreported')."""
    acknowledged = reports.where(F.col("outcome") == "success").dropna(
        subset=list(MESSAGE_KEY_COLUMNS)
    )
    acks_and_messages = acknowledged.select(
        *MESSAGE_KEY_COLUMNS, "logged_at"
    ).unionByName(
        messages.select(*MESSAGE_KEY_COLUMNS, "sent_at"), allowMissingColumns=True
    )
    logged_at = F.col("logged_at")
    sent_at = F.col("sent_at")
    return (
        acks_and_messages.groupBy(*MESSAGE_KEY_COLUMNS)
        .agg(F.min(logged_at).alias("logged_at"), F.min(sent_at).alias("sent_at"))
        .where(logged_at.isNull() | sent_at.isNull())
        .select(
            *MESSAGE_KEY_COLUMNS,
            F.when(sent_at.isNull(), "lost").otherwise("unreported").alias("finding"),
            F.coalesce(logged_at, sent_at).alias("seen_at"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between messages in each topic partition.

    One partition can hold most of the log, so this avoids sorting it in full. Gaps are detected
    within blocks of offsets first, then between the boundary messages of adjacent blocks.
    """
    partition_cols = ["topic", "msg_partition"]
    offset = F.col("msg_offset")
    sent = F.col("sent_at")
    ranges = messages.select(
        *partition_cols,
        offset.alias("first"),
        sent.alias("first_at"),
        offset.alias("last"),
        sent.alias("last_at"),
    )
    gaps = []
    for bits in _BLOCK_BITS:
        bucketed = ranges.withColumn("block", F.shiftright("first", bits))
        gaps.append(_find_range_gaps(bucketed, [*partition_cols, "block"]))
        ranges = bucketed.groupBy(*partition_cols, "block").agg(
            F.min("first").alias("first"),
            F.min_by("first_at", "first").alias("first_at"),
            F.max("last").alias("last"),
            F.max_by("last_at", "last").alias("last_at"),
        )
    return reduce(DataFrame.union, gaps, _find_range_gaps(ranges, partition_cols))


def _find_range_gaps(ranges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("first")
    prev_end = F.col("below")
    next_start = F.col("first")
    return (
        ranges.withColumns(
            {
                "below": F.lag("last").over(window),
                "before_at": F.lag("last_at").over(window),
            }
        )
        .where(prev_end + 1 < next_start)
        .select(
            "topic",
            "msg_partition",
            (prev_end + 1).alias("gap_start"),
            (next_start - 1).alias("gap_end"),
            (next_start - 1 - prev_end).alias("missing"),
            "before_at",
            F.col("first_at").alias("after_at"),
        )
    )


def find_resent_messages(messages: DataFrame) -> DataFrame:
    """Find valid, timestamped messages with byte-identical duplicates in a topic, and their first and last send times.

    Messages have no ID, so the consumer counts every copy. Only duplicated payloads are decoded.
    """
    duplicates = (
        messages.groupBy("topic", "msg_value")
        .agg(
            F.count("*").alias("copies"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
        )
        .where(F.col("copies") > 1)
    )
    valid_duplicates = decode(duplicates).where(
        F.col("defect").isNull() & F.col("timestamp_ms").isNotNull()
    )
    return valid_duplicates.select(
        "topic", "timestamp_ms", "hashtags", "copies", "first_at", "last_at"
    )


def compute_consumer_lag(
    messages: DataFrame, sinks: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the last consumed offset and pending message count per sink and partition of one topic.

    Each sink is given as (msg_partition, msg_offset) rows that include its latest offsets. Lag counts messages, not
    offsets, so gaps in the log do not inflate it. Topic files that all sinks have moved past are pruned.
    """
    consumed = reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("sink"), "msg_partition", "msg_offset")
            for name, df in sinks.items()
        ),
    )
    offset = F.col("msg_offset")
    max_offsets = (F.max(F.when(F.col("sink") == name, offset)) for name in sinks)
    positions = materialize(
        consumed.groupBy("msg_partition").agg(F.array(*max_offsets).alias("positions"))
    )
    recent = messages.where(_pending_offsets_filter(positions.frame)).select(
        "msg_partition", offset, "sent_at"
    )
    sink_positions = (
        F.struct(F.lit(name).alias("sink"), F.get("positions", index).alias("position"))
        for index, name in enumerate(sinks)
    )
    is_pending = F.col("position").isNull() | (offset > F.col("position"))
    return (
        lookup_join(recent, positions, ["msg_partition"], "left")
        .select("*", F.inline(F.array(*sink_positions)))
        .groupBy("sink", "msg_partition", "position")
        .agg(
            F.max(offset).alias("end_offset"),
            F.count_if(is_pending).alias("waiting"),
            F.min(F.when(is_pending, F.col("sent_at"))).alias("waiting_since"),
        )
    )


def _pending_offsets_filter(positions: DataFrame) -> Column:
    """Build a pushdown predicate that prunes already consumed offsets.

    Matches every row unless the partitions that all sinks have started consuming form a contiguous range.
    """
    partition = F.col("msg_partition")
    started_partitions = positions.where(F.forall("positions", F.isnotnull))
    count, min_partition, max_partition, min_offset = started_partitions.agg(
        F.count(partition),
        F.min(partition),
        F.max(partition),
        F.min(F.array_min("positions")),
    ).first()
    if not count or count != max_partition - min_partition + 1:
        return F.lit(True)
    return (
        (F.col("msg_offset") >= min_offset)
        | (partition < min_partition)
        | (partition > max_partition)
    )
