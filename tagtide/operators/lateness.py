"""Metrics on late-arriving archive records and their effect on results, for tuning watermarks and schedules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.event_time import HOUR_MS, MINUTE_MS, floor_ms, to_ms, utc_date
from tagtide.operators.ranking import collect_in_rank_order, top_k
from tagtide.operators.skew import lookup_join, with_preceding_max
from tagtide.operators.trends import DEFAULT_TOP_K, filter_dated, uses

DELAYS_MINUTES = (0, 1, 10, 60, 360, 1440)


def lateness_profile(
    records: DataFrame,
    delays_minutes: Sequence[int] = DELAYS_MINUTES,
    max_lead_ms: int = 5 * MINUTE_MS,
) -> DataFrame:
    """Count the archived records that would have been late under each watermark delay.

    A batch's watermark is the maximum event time of all earlier batches, minus the delay. Records dated more
    than `max_lead_ms` after their write time are excluded, since a single one would make all others late.
    """
    event_ms = F.col("timestamp_ms")
    valid = records.where(
        event_ms.between(0, to_ms(F.col("written_at")) + max_lead_ms)
    ).select("written_at", event_ms)
    batches = valid.groupBy("written_at").agg(
        F.max(event_ms).alias("newest"), F.count("*").alias("size")
    )
    watermarks = with_preceding_max(
        batches, "mark", value="newest", order_by="written_at"
    )
    late_counts = [
        F.struct(
            F.lit(minutes).cast("long").alias("delay_minutes"),
            F.count_if(event_ms < F.col("mark") - minutes * MINUTE_MS).alias(
                "late_records"
            ),
        )
        for minutes in delays_minutes
    ]
    return (
        lookup_join(valid, watermarks, ["written_at"], weight="size")
        .agg(F.count("*").alias("records"), F.array(*late_counts).alias("late"))
        .select("records", F.inline("late"))
        .select(
            "delay_minutes",
            "records",
            "late_records",
            F.try_divide("late_records", "records").alias("late_share"),
        )
    )


def list_stability(
    records: DataFrame,
    delays_minutes: Sequence[int] = DELAYS_MINUTES,
    width_ms: int = HOUR_MS,
    length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compare top-k snapshots taken at each delay after the window end with the final top-k, per day and delay.

    `settled_lists` counts snapshots that match the final tags and order. `entries` counts the entries in
    the final lists, and `known_entries` counts those already in the snapshot at any rank.
    """
    final_stage = len(delays_minutes)
    lateness_ms = to_ms(F.col("written_at")) - F.col("start_ms") - width_ms
    counts = [
        F.count_if(F.col("overdue_ms") <= minutes * MINUTE_MS)
        for minutes in delays_minutes
    ]
    # Count each tag as of every delay in a single shuffle, then explode by stage for top-k selection.
    staged_counts = (
        filter_dated(records)
        .withColumn("start_ms", floor_ms(F.col("timestamp_ms"), width_ms))
        .withColumn("overdue_ms", lateness_ms)
        .transform(uses)
        .groupBy("start_ms", "hashtag")
        .agg(F.array(*counts, F.count("*")).alias("counts"))
        .select("start_ms", "hashtag", F.posexplode("counts").alias("stage", "n"))
        .where(F.col("n") > 0)
    )

    def collect_top_tags(stage: int) -> Column:
        return collect_in_rank_order(F.when(F.col("stage") == stage, F.col("hashtag")))

    snapshots = (
        F.struct(
            F.lit(minutes).cast("long").alias("delay_minutes"),
            collect_top_tags(stage).alias("early"),
        )
        for stage, minutes in enumerate(delays_minutes)
    )
    return (
        top_k(staged_counts, length, within=["start_ms", "stage"])
        .groupBy("start_ms")
        .agg(
            F.array(*snapshots).alias("early_lists"),
            collect_top_tags(final_stage).alias("final"),
        )
        .select(
            utc_date(F.col("start_ms")).alias("day"), F.inline("early_lists"), "final"
        )
        .groupBy("day", "delay_minutes")
        .agg(
            F.count("*").alias("lists"),
            F.count_if(F.col("early") == F.col("final")).alias("settled_lists"),
            F.sum(F.size("final")).alias("entries"),
            F.sum(F.size(F.array_intersect("early", "final"))).alias("known_entries"),
        )
    )
