"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.event_time import (
    DAY_MS,
    HOUR_MS,
    floor_ms,
    explode_periods,
    to_ms,
)
from tagtide.operators.posts import get_dated_posts
from tagtide.operators.trends import filter_dated, uses, with_window_start

HOURLY_SKETCHES_SCHEMA = "start_ms bigint, n bigint, tags binary"
FREQUENCY_SKETCH_SCHEMA = "cell bigint, n bigint"
HEAVY_HITTER_SUMMARY_SCHEMA = "hashtag string, n bigint"

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
_REGISTER_BITS = 14

# Count-min sketch (Cormode and Muthukrishnan, 2005). The probability of overestimating by more than
# 0.01% of all occurrences is below (10,000 / width)^depth, which is 0.06%.
_SKETCH_DEPTH, _SKETCH_WIDTH = 4, 1 << 16

# The rank error is at most 1/accuracy of the row count.
_QUANTILE_ACCURACY = 2000


def build_hourly_tag_sketches(records: DataFrame) -> DataFrame:
    """Compute the exact occurrence count and a HyperLogLog sketch of the distinct tags for each hour."""
    # Hash the tags first because the sketch would ignore the empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("hashtag"), _REGISTER_BITS)
    return (
        uses(filter_dated(records))
        .groupBy(floor_ms(F.col("timestamp_ms"), HOUR_MS).alias("start_ms"))
        .agg(F.count("*").alias("n"), sketch.alias("tags"))
    )


def distinct_tags(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into occurrence counts and approximate distinct tag counts per hour, day and week."""
    return with_window_start(
        hourly_sketches.select(explode_periods(F.col("start_ms")), "n", "tags")
        .groupBy("grain", "start_ms")
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("tags")).alias("distinct_tags"),
        )
    )


def reach(posts: DataFrame, window_days: int = 7) -> DataFrame:
    """Count posts per day and tag, and estimate the tag's distinct authors over the trailing `window_days`."""
    daily_sketches = (
        uses(get_dated_posts(posts, "author_id"))
        .groupBy(floor_ms(F.col("timestamp_ms"), DAY_MS).alias("start_ms"), "hashtag")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("author_id", _REGISTER_BITS).alias("authors"),
        )
    )
    trailing_window = (
        Window.partitionBy("hashtag")
        .orderBy("start_ms")
        .rangeBetween(-(window_days - 1) * DAY_MS, 0)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("authors").over(trailing_window))
    return with_window_start(
        daily_sketches.withColumn("reach", estimate).drop("authors")
    )


def build_frequency_sketch(records: DataFrame) -> DataFrame:
    """Build a count-min sketch of all tag occurrences, with one row per non-empty cell (at most 262,144 rows)."""
    return (
        uses(records)
        .select(_explode_sketch_cells(F.col("hashtag")))
        .groupBy("cell")
        .agg(F.count("*").alias("n"))
    )


def estimate_frequencies(tags: DataFrame, sketch: DataFrame) -> DataFrame:
    """Return an upper-bound `estimate` of each distinct `hashtag`'s count, along with the overall `total`."""
    total = sketch.where(F.col("cell") < _SKETCH_WIDTH).agg(
        F.coalesce(F.sum("n"), F.lit(0))
    )
    return (
        tags.select("hashtag")
        .distinct()
        .select("hashtag", _explode_sketch_cells(F.col("hashtag")))
        .join(F.broadcast(sketch), "cell", "left")
        .groupBy("hashtag")
        .agg(F.min(F.coalesce("n", F.lit(0))).alias("estimate"))
        .withColumn("total", total.scalar())
    )


def _explode_sketch_cells(tag: Column) -> Column:
    cells = (
        row * _SKETCH_WIDTH + F.pmod(F.xxhash64(F.lit(row), tag), F.lit(_SKETCH_WIDTH))
        for row in range(_SKETCH_DEPTH)
    )
    return F.explode(F.array(*cells)).alias("cell")


def lag_quantiles(
    records: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of the lag from event time to archive write time, per write date."""
    lag = to_ms(F.col("written_at")) - F.col("timestamp_ms")
    quantiles = F.percentile_approx(
        lag, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        filter_dated(records)
        .groupBy(F.col("written_at").cast("date").alias("day"))
        .agg(F.count("*").alias("records"), quantiles.alias("lag_ms"))
        .withColumn("percent", F.lit(list(percents)).cast("array<bigint>"))
        .select("day", "records", F.inline(F.arrays_zip("percent", "lag_ms")))
        .select("day", "percent", "records", "lag_ms")
    )


def update_heavy_hitters(
    summary: DataFrame, records: DataFrame, capacity: int
) -> DataFrame:
    """Merge records into a Misra-Gries summary of at most `capacity` tags (Agarwal et al., 2012).

    The row with a null tag holds the exact total. When capacity is exceeded, every tag count is
    decremented by the highest count beyond capacity. Counts are therefore underestimated by at most
    total / (capacity + 1), regardless of how the records are batched.
    """
    batch_counts = uses(records).rollup("hashtag").agg(F.count("*").alias("n"))
    is_total = F.col("hashtag").isNull()
    row_limit = (
        capacity + 2
    )  # The total row, `capacity` tags, and the first tag beyond capacity.
    top_counts = (
        batch_counts.unionByName(summary)
        .groupBy("hashtag")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("hashtag"))
        .limit(row_limit)
    )
    window = Window.partitionBy()
    decrement = F.when(
        ~is_total & (F.count("*").over(window) == row_limit), F.min("n").over(window)
    ).otherwise(0)
    return top_counts.withColumn("n", F.col("n") - decrement).where(F.col("n") > 0)


def heavy_hitters(summary: DataFrame, min_share: float) -> DataFrame:
    """Return the tags in a summary whose lower-bound estimate is at least `min_share` of the total."""
    is_total = F.col("hashtag").isNull()
    total = summary.where(is_total).agg(F.max("n")).scalar()
    return (
        summary.where(~is_total)
        .select("hashtag", F.col("n").alias("estimate"), total.alias("total"))
        .where(F.col("estimate") / F.col("total") >= min_share)
    )
