"""Repairs archived event times that are missing, in the wrong unit or implausible, so the records can be windowed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.event_time import DAY_MS, MINUTE_MS, day_name, to_ms
from tagtide.sources.archive import Archive


def repair_times(
    archive: Archive, max_delay_ms: int = 7 * DAY_MS, max_lead_ms: int = 5 * MINUTE_MS
) -> None:
    """Replace event times that are missing, more than `max_delay_ms` before arrival, or more than `max_lead_ms` after.

    The time is reinterpreted as 'seconds' or 'microseconds' if that makes it plausible, and otherwise falls back
    to the 'arrival' time. A repaired record moves to its new day partition and stores `stated_ms` and `repair_rule`.
    Migrated records have no arrival time and are left unchanged. Compacted partitions with no repairs are not
    rewritten. The commit is atomic and records the changed days for incremental jobs.
    """
    snapshot = archive.packed.current()
    appended = archive.appended_after(snapshot)
    repair = _repair_timestamp(max_delay_ms, max_lead_ms)
    invalid = (
        appended.unionByName(snapshot.read())
        .withColumn("repair", repair)
        .where(F.col("repair").isNotNull())
    )
    day_sets = (
        F.collect_set(day_name(F.col(column)))
        for column in ("timestamp_ms", "repair.ms")
    )
    old_days, new_days = invalid.agg(
        *day_sets
    ).first()  # The valid event time range bounds both sets.
    if not old_days:
        return

    def apply_repairs(records: DataFrame) -> DataFrame:
        is_repaired = F.col("repair").isNotNull()
        return records.withColumn("repair", repair).withColumns(
            {
                "stated_ms": F.when(is_repaired, F.col("timestamp_ms")).otherwise(
                    F.col("stated_ms")
                ),
                "repair_rule": F.coalesce("repair.rule", "repair_rule"),
                "timestamp_ms": F.coalesce("repair.ms", "timestamp_ms"),
            }
        )

    revised_days = snapshot.marks.get("revised_days", {}) | dict.fromkeys(
        [*old_days, *new_days], snapshot.number + 1
    )
    partitions = snapshot.folders_of("day", old_days)
    repaired = apply_repairs(appended.unionByName(archive.packed.read(partitions)))
    archive.repack(
        snapshot.with_marks(revised_days=revised_days), appended, partitions, repaired
    )


def repaired_records(archive: Archive) -> DataFrame:
    """Return (written_at, stated_ms, timestamp_ms, rule, hashtags) for records whose event time was repaired."""
    repaired = archive.read().where(F.col("repair_rule").isNotNull())
    return repaired.select(
        "written_at",
        "stated_ms",
        "timestamp_ms",
        F.col("repair_rule").alias("rule"),
        "hashtags",
    )


def _repair_timestamp(max_delay_ms: int, max_lead_ms: int) -> Column:
    """Return a (rule, ms) struct, or null if no repair is needed. Uses decimals to avoid 64-bit overflow."""
    original_ms = F.col("timestamp_ms").cast("decimal(19,0)")
    arrival_ms = to_ms(F.col("written_at"))

    def is_plausible(ms: Column) -> Column:
        return ms.between(arrival_ms - max_delay_ms, arrival_ms + max_lead_ms)

    def build_repair(rule: str, ms: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), ms.try_cast("long").alias("ms"))

    ms_from_seconds = original_ms * 1000
    ms_from_micros = F.floor(original_ms / 1000)
    return (
        F.when(arrival_ms.isNull() | is_plausible(F.col("timestamp_ms")), None)
        .when(is_plausible(ms_from_seconds), build_repair("seconds", ms_from_seconds))
        .when(
            is_plausible(ms_from_micros), build_repair("microseconds", ms_from_micros)
        )
        .otherwise(build_repair("arrival", arrival_ms))
    )
