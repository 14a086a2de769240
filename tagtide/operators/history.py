"""Time series analysis of hashtag usage.

Window functions here run over counts pre-aggregated by period, never over individual uses. This
limits their input to one row per tag and hour, regardless of the tag's volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.event_time import (
    DAY_MS,
    HOUR_MS,
    floor_ms,
    to_utc,
    utc_date,
    whole,
)
from tagtide.operators.ranking import top_k
from tagtide.operators.skew import lookup_join
from tagtide.operators.trends import (
    DEFAULT_TOP_K,
    filter_dated,
    rank_trends,
    uses,
    window_counts,
    with_window_start,
)
from tagtide.scratch import materialize

_NEGLIGIBLE_SCORE = 1e-300


def bursts(
    records: DataFrame, baseline_hours: int = 24, min_score: int = 3
) -> DataFrame:
    """Find the hours in which a tag's z-score against its trailing baseline is at least `min_score`.

    Hours without the tag count as 0, and the standard deviation is floored at 1. The threshold check uses
    integer arithmetic (scaled by `baseline_hours`), so rounding never drops a score exactly at the threshold.
    """
    baseline = (
        Window.partitionBy("hashtag")
        .orderBy("start_ms")
        .rangeBetween(-baseline_hours * HOUR_MS, -1)
    )
    with_baseline = window_counts(records, HOUR_MS).withColumns(
        {
            "total": F.coalesce(F.sum("n").over(baseline), F.lit(0)),
            "squares": F.coalesce(F.sum(_squared(F.col("n"))).over(baseline), F.lit(0)),
        }
    )
    excess = baseline_hours * F.col("n") - F.col("total")
    variance = baseline_hours * F.col("squares") - _squared(F.col("total"))
    is_burst = (excess >= min_score * baseline_hours) & (
        _squared(excess) >= min_score**2 * variance
    )
    return with_window_start(
        with_baseline.where(is_burst).select(
            "start_ms",
            "hashtag",
            "n",
            (F.col("total") / baseline_hours).alias("mean"),
            (excess / F.greatest(F.sqrt(variance), F.lit(baseline_hours))).alias(
                "score"
            ),
        )
    )


def _squared(count: Column) -> Column:
    """Square a count using exact decimal arithmetic to avoid 64-bit overflow."""
    return count.cast("decimal(18,0)") * count.cast("decimal(18,0)")


def compute_decayed_scores(
    records: DataFrame, as_of_ms: int, half_life_ms: int = 6 * HOUR_MS
) -> DataFrame:
    """Score each tag by its uses up to `as_of_ms`, weighted by exponential decay with the given half-life."""
    event_ms = F.col("timestamp_ms")
    weighted = records.where(event_ms.between(0, as_of_ms)).withColumn(
        "weight", F.pow(F.lit(0.5), (as_of_ms - event_ms) / half_life_ms)
    )
    score = F.when(F.sum("weight") >= _NEGLIGIBLE_SCORE, F.sum("weight")).otherwise(0.0)
    return (
        uses(weighted)
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("n"),
            F.max(event_ms).alias("last_ms"),
            score.alias("score"),
        )
    )


def rank_moves(
    records: DataFrame, width_ms: int = DAY_MS, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Classify top-k rank changes from the preceding window as 'new', 'up', 'same', 'down' or 'dropped'."""
    rank = F.col("rank")
    prev_rank = F.col("previous_rank")
    shift = F.col("shift")
    ranks = (
        rank_trends(records, width_ms, length)
        .withColumn("shift", F.explode(F.array(F.lit(0), F.lit(width_ms))))
        .groupBy((F.col("start_ms") + shift).alias("start_ms"), "hashtag")
        .agg(
            F.min(F.when(shift == 0, rank)).alias("rank"),
            F.min(F.when(shift > 0, rank)).alias("previous_rank"),
        )
    )
    move = (
        F.when(prev_rank.isNull(), "new")
        .when(rank.isNull(), "dropped")
        .when(rank < prev_rank, "up")
        .when(rank > prev_rank, "down")
        .otherwise("same")
    )
    with_ranked_count = ranks.withColumn(
        "listed", F.count(rank).over(Window.partitionBy("start_ms"))
    )
    return with_window_start(
        with_ranked_count.where(F.col("listed") > 0)
        .drop("listed")
        .withColumn("move", move)
    )


def streaks(records: DataFrame, length: int = DEFAULT_TOP_K) -> DataFrame:
    """Find each run of consecutive hours in which a tag stays in the hourly top-k."""
    # Gaps and islands: the hour minus the tag's row number is constant across consecutive hours.
    row_number = F.row_number().over(Window.partitionBy("hashtag").orderBy("start_ms"))
    return (
        rank_trends(records, HOUR_MS, length)
        .withColumn("run", whole(F.col("start_ms"), HOUR_MS) - row_number)
        .groupBy("hashtag", "run")
        .agg(
            to_utc(F.min("start_ms")).alias("first_hour"),
            F.count("*").alias("hours"),
            F.min("rank").alias("best_rank"),
            F.sum("n").alias("n"),
        )
        .drop("run")
    )


def timelines(
    records: DataFrame, length: int = DEFAULT_TOP_K, mean_hours: int = 6
) -> DataFrame:
    """Return 24 rows per daily top-k tag, with the hourly count, daily running total and moving average."""
    hour, day = F.col("hour_ms"), F.col("day_ms")
    lookback_ms = (mean_hours - 1) * HOUR_MS
    # Assign each hour to its own day and to any later day whose moving average lookback includes it.
    days = F.explode(
        F.sequence(
            floor_ms(hour, DAY_MS), floor_ms(hour + lookback_ms, DAY_MS), F.lit(DAY_MS)
        )
    )
    series = (
        window_counts(records, HOUR_MS)
        .withColumnsRenamed({"start_ms": "hour_ms", "n": "hour_n"})
        .withColumn("day_ms", days)
        .groupBy("day_ms", "hashtag")
        .agg(
            F.sum(F.when(hour >= day, F.col("hour_n"))).alias("n"),
            F.collect_list(F.struct("hour_ms", "hour_n")).alias("hours"),
        )
        .where(F.col("n") > 0)
    )
    start = F.col("start_ms")

    def count_uses_since(first_ms: Column) -> Column:
        in_range = F.filter(
            "hours", lambda entry: entry["hour_ms"].between(first_ms, start)
        )
        return F.aggregate(
            in_range,
            F.lit(0).cast("long"),
            lambda total, entry: total + entry["hour_n"],
        )

    return with_window_start(
        top_k(series, length, within=["day_ms"])
        .withColumn(
            "start_ms",
            F.explode(F.sequence(day, day + (DAY_MS - HOUR_MS), F.lit(HOUR_MS))),
        )
        .select(
            start,
            "hashtag",
            count_uses_since(start).alias("n"),
            count_uses_since(day).alias("day_n"),
            (count_uses_since(start - lookback_ms) / mean_hours).alias("moving_mean"),
        )
    )


def lifecycles(records: DataFrame) -> DataFrame:
    """Return each tag's first, last and exact median event time, along with its peak hour.

    Hourly counts locate the hour containing the median. A second pass aggregates only that hour by
    millisecond, which avoids sorting all of a tag's uses.
    """
    event_ms = F.col("timestamp_ms")
    tag_uses = uses(
        filter_dated(records).select(
            event_ms, floor_ms(event_ms, HOUR_MS).alias("start_ms"), "hashtags"
        )
    )
    profiles = materialize(_find_median_hours(tag_uses))

    # The median is already known if it is the first or last use in its hour, as it is for most rare tags.
    boundary_median = F.when(F.col("place") == 1, F.col("hour_first")).when(
        F.col("place") == F.col("hour_n"), F.col("hour_last")
    )
    unresolved_hours = profiles.frame.where(boundary_median.isNull()).select(
        "hashtag", "start_ms", "place", "hour_n"
    )
    running_count = F.sum("count").over(Window.partitionBy("hashtag").orderBy(event_ms))
    interior_medians = (
        lookup_join(
            tag_uses, unresolved_hours, ["hashtag", "start_ms"], weight="hour_n"
        )
        .groupBy("hashtag", "place", event_ms)
        .count()
        .withColumn("so_far", running_count)
        .where(F.col("so_far") >= F.col("place"))
        .groupBy("hashtag")
        .agg(F.min(event_ms).alias("inside_ms"))
    )
    return profiles.frame.join(interior_medians, "hashtag", "left").select(
        "hashtag",
        "n",
        "first_ms",
        "last_ms",
        F.coalesce(boundary_median, "inside_ms").alias("half_ms"),
        "active_hours",
        to_utc(-F.col("peak.earliness")).alias("peak_hour"),
        F.col("peak.hour_n").alias("peak_n"),
    )


def _find_median_hours(tag_uses: DataFrame) -> DataFrame:
    """Return each tag's totals, the hour of its median use, and that use's 1-based position in the hour (`place`)."""
    hourly = tag_uses.groupBy("hashtag", "start_ms").agg(
        F.count("*").alias("hour_n"),
        F.min("timestamp_ms").alias("hour_first"),
        F.max("timestamp_ms").alias("hour_last"),
    )
    running_window = Window.partitionBy("hashtag").orderBy("start_ms")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        hourly.withColumns(
            {
                "n": F.sum("hour_n").over(full_window),
                "first_ms": F.min("hour_first").over(full_window),
                "last_ms": F.max("hour_last").over(full_window),
                "active_hours": F.count("*").over(full_window),
                "peak": F.max(
                    F.struct("hour_n", (-F.col("start_ms")).alias("earliness"))
                ).over(full_window),
                "before": F.sum("hour_n").over(running_window) - F.col("hour_n"),
            }
        )
        .withColumn("place", whole(F.col("n") + 1, 2) - F.col("before"))
        .where(F.col("place").between(1, F.col("hour_n")))
    )


def retention(records: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of tags grouped by first-seen date."""
    day = F.col("start_ms")
    cohort_day = F.col("first_ms")
    cohorts = (
        window_counts(records, DAY_MS)
        .withColumn("first_ms", F.min(day).over(Window.partitionBy("hashtag")))
        .groupBy(
            utc_date(cohort_day).alias("first_day"),
            whole(day - cohort_day, DAY_MS).alias("age_days"),
        )
        .agg(F.count("*").alias("active_tags"))
        .withColumn(
            "new_tags", F.max("active_tags").over(Window.partitionBy("first_day"))
        )
    )
    share = F.col("active_tags") / F.col("new_tags")
    return cohorts.select(
        "first_day", "age_days", "new_tags", "active_tags", share.alias("share")
    )


def compute_activity_spans(records: DataFrame, gap_ms: int) -> DataFrame:
    """Return (hashtag, first_ms, last_ms, n) per `gap_ms` bucket. A bucket is too short to contain a session gap."""
    event_ms = F.col("timestamp_ms")
    return (
        uses(records)
        .groupBy("hashtag", floor_ms(event_ms, gap_ms).alias("stretch"))
        .agg(
            F.min(event_ms).alias("first_ms"),
            F.max(event_ms).alias("last_ms"),
            F.count("*").alias("n"),
        )
        .drop("stretch")
    )


def merge_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each tag's spans into sessions, starting a new session after an inactivity gap longer than `gap_ms`."""
    window = Window.partitionBy("hashtag").orderBy("first_ms", "last_ms")
    prev_max_end = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_pause", F.col("first_ms") - prev_max_end > gap_ms)
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy("hashtag", "session")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("n").alias("n"),
        )
        .drop("session")
    )
