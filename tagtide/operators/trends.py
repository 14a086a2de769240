"""Hashtag counts and trend rankings over records (timestamp_ms, hashtags).

Each non-null array element is one occurrence of a tag; duplicates count, and tags are compared exactly.
Windows are aligned to the epoch in UTC. Intermediate results identify a window by `start_ms`; final
results expose it as `window_start`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.event_time import (
    DAY_MS,
    HOUR_MS,
    floor_ms,
    valid_event_time_or_null,
    is_valid_event_time,
    explode_periods,
    to_utc,
)
from tagtide.functions.text import lower_case
from tagtide.operators.ranking import most_frequent, top_k

DEFAULT_TOP_K = 10


def filter_dated(records: DataFrame) -> DataFrame:
    """Return the records with a valid event time."""
    return records.where(is_valid_event_time(F.col("timestamp_ms")))


def uses(records: DataFrame) -> DataFrame:
    """Explode `hashtags` into one row per non-null `hashtag`, keeping the other columns."""
    exploded = records.withColumn("hashtag", F.explode("hashtags")).drop("hashtags")
    return exploded.where(F.col("hashtag").isNotNull())


def with_window_start(df: DataFrame, width_ms: int | None = None) -> DataFrame:
    """Replace `start_ms` with a `window_start` timestamp, followed by `window_end` if a width is given."""
    bounds = [to_utc(F.col("start_ms")).alias("window_start")]
    if width_ms:
        bounds.append(to_utc(F.col("start_ms") + width_ms).alias("window_end"))
    col_index = df.columns.index("start_ms")
    return df.select(*df.columns[:col_index], *bounds, *df.columns[col_index + 1 :])


def explode_occurrences(records: DataFrame) -> DataFrame:
    """Return one row per tag occurrence, with its event time (null if invalid) and array position."""
    timestamp_ms = F.col("timestamp_ms")
    return (
        records.select(
            timestamp_ms,
            to_utc(valid_event_time_or_null(timestamp_ms)).alias("event_time"),
            F.posexplode("hashtags").alias("position", "hashtag"),
        )
        .where(F.col("hashtag").isNotNull())
        .withColumn("position", F.col("position").cast("long"))
    )


def total_counts(records: DataFrame, caseless: bool = False) -> DataFrame:
    """Return (hashtag, n) over all records, regardless of event time validity. `caseless` lowercases tags first."""
    tag = lower_case(F.col("hashtag")).alias("hashtag") if caseless else "hashtag"
    return uses(records).groupBy(tag).agg(F.count("*").alias("n"))


def total_and_record_counts(records: DataFrame) -> DataFrame:
    """Return (hashtag, n, records): each tag's occurrence count and the number of records containing it."""
    # Append the array's distinct elements to it so both counts are computed in one pass.
    exploded_tags = F.posexplode(
        F.concat("hashtags", F.array_distinct("hashtags"))
    ).alias("position", "hashtag")
    is_occurrence = F.col("position") < F.col("length")
    return (
        records.select(F.size("hashtags").alias("length"), exploded_tags)
        .where(F.col("hashtag").isNotNull())
        .groupBy("hashtag")
        .agg(
            F.count_if(is_occurrence).alias("n"),
            F.count_if(~is_occurrence).alias("records"),
        )
    )


def top_overall(records: DataFrame, length: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the most frequent tags overall, with their rank and share of all occurrences."""
    counts = total_counts(records)
    sort_cols = (F.desc("n"), "hashtag")
    top_tags = counts.orderBy(*sort_cols).limit(length)
    return top_tags.select(
        "hashtag",
        "n",
        F.row_number().over(Window.orderBy(*sort_cols)).cast("long").alias("rank"),
        (F.col("n") / counts.agg(F.sum("n")).scalar()).alias("share"),
    )


def window_counts(records: DataFrame, width_ms: int, *group_cols: str) -> DataFrame:
    """Return (*group_cols, start_ms, hashtag, n) for tumbling windows, partially aggregated before the shuffle."""
    if width_ms < 1:
        raise ValueError(f"a window must have a positive width, not {width_ms} ms")
    windowed = filter_dated(records).select(
        *group_cols,
        floor_ms(F.col("timestamp_ms"), width_ms).alias("start_ms"),
        "hashtags",
    )
    return (
        uses(windowed)
        .groupBy(*group_cols, "start_ms", "hashtag")
        .agg(F.count("*").alias("n"))
    )


def sliding_counts(records: DataFrame, width_ms: int, slide_ms: int) -> DataFrame:
    """Return (start_ms, hashtag, n) for sliding windows."""
    return sum_slide_counts(window_counts(records, slide_ms), width_ms, slide_ms)


def sum_slide_counts(
    slide_counts: DataFrame, width_ms: int, slide_ms: int
) -> DataFrame:
    """Sum per-slide counts into sliding window counts."""
    if width_ms < slide_ms or width_ms % slide_ms:
        raise ValueError("a sliding window must be a whole number of slides wide")
    slide_start = F.col("start_ms")
    window_starts = F.explode(
        F.sequence(slide_start - (width_ms - slide_ms), slide_start, F.lit(slide_ms))
    )
    return (
        slide_counts.withColumn("start_ms", window_starts)
        .groupBy("start_ms", "hashtag")
        .agg(F.sum("n").alias("n"))
    )


def rank_trends(
    records: DataFrame, width_ms: int, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return (start_ms, hashtag, n, rank) for each window's most frequent tags, breaking ties in code point order."""
    return top_k(window_counts(records, width_ms), length)


def rank_deduplicated_trends(
    records: DataFrame, width_ms: int, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank trends after deduplicating records on (timestamp_ms, hashtags)."""
    return rank_trends(
        records.select("timestamp_ms", "hashtags").distinct(), width_ms, length
    )


def caseless_trend_lists(
    records: DataFrame, width_ms: int = DAY_MS, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank trends by lowercased tag, with each trend's number of spellings and its most frequent spelling."""
    # Lowercase after aggregating so each spelling is converted once per window, not once per occurrence.
    spelling_counts = window_counts(records, width_ms).select(
        "start_ms",
        lower_case(F.col("hashtag")).alias("hashtag"),
        F.col("hashtag").alias("spelling"),
        F.col("n").alias("spelling_n"),
    )
    normalized_counts = spelling_counts.groupBy("start_ms", "hashtag").agg(
        F.sum("spelling_n").alias("n"),
        F.count("*").alias("spellings"),
        most_frequent("spelling", "spelling_n").alias("display"),
    )
    trends = top_k(normalized_counts, length).select(
        "start_ms", "hashtag", "n", "rank", "spellings", "display"
    )
    return with_window_start(trends)


def velocity(records: DataFrame, width_ms: int = DAY_MS) -> DataFrame:
    """Compute each tag's count per window and its change from the immediately preceding window."""
    previous_window = (
        Window.partitionBy("hashtag")
        .orderBy("start_ms")
        .rangeBetween(-width_ms, -width_ms)
    )
    return with_window_start(
        window_counts(records, width_ms)
        .withColumn(
            "previous_n", F.coalesce(F.sum("n").over(previous_window), F.lit(0))
        )
        .withColumn("velocity", F.col("n") - F.col("previous_n"))
    )


def rollup(records: DataFrame) -> DataFrame:
    """Compute each tag's count and share of all occurrences per hour, day and week in one pass."""
    hourly_counts = window_counts(records, HOUR_MS)
    exploded = hourly_counts.select(explode_periods(F.col("start_ms")), "hashtag", "n")
    counts = exploded.groupBy("grain", "start_ms", "hashtag").agg(F.sum("n").alias("n"))
    totals = exploded.groupBy("grain", "start_ms").agg(F.sum("n").alias("total"))
    return with_window_start(
        counts.join(
            F.broadcast(totals), ["grain", "start_ms"]
        )  # Safe to broadcast: one row per calendar period.
        .withColumn("share", F.col("n") / F.col("total"))
        .drop("total")
    )
