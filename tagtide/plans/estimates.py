"""Sketch-based approximate aggregations over the captured archive and posts."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.text import extract_entity_hashtags
from tagtide.operators import sketches
from tagtide.operators.trends import uses
from tagtide.scratch import create_scratch_folder
from tagtide.sources.captures import read_capture
from tagtide.sources.table import Table


def approx_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches and use them to estimate distinct hashtag counts per hour, day and week.

    `n` is the period's exact occurrence count, and `distinct_tags` has a standard error of 0.8%.
    """
    sketch_table = Table(
        spark, create_scratch_folder(spark), sketches.HOURLY_SKETCHES_SCHEMA
    )
    sketch_table.replace(
        sketches.build_hourly_tag_sketches(
            read_capture(spark, data_dir, "archive_records")
        )
    )
    return sketches.distinct_tags(sketch_table.read())


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per hashtag and day over a trailing seven-day window.

    `n` is the day's exact post count, and `reach` has a standard error of 0.8%.
    """
    return sketches.reach(read_capture(spark, data_dir, "posts"))


def approx_hashtag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a frequency sketch of the archive and query it for the hashtags found in the posts.

    `estimate` never undercounts and, with high probability, overcounts by at most 0.01% of all occurrences (`total`).
    """
    sketch_table = Table(
        spark, create_scratch_folder(spark), sketches.FREQUENCY_SKETCH_SCHEMA
    )
    sketch_table.replace(
        sketches.build_frequency_sketch(
            read_capture(spark, data_dir, "archive_records")
        )
    )
    post_hashtags = uses(
        read_capture(spark, data_dir, "posts").select(
            extract_entity_hashtags().alias("hashtags")
        )
    )
    return sketches.estimate_frequencies(post_hashtags, sketch_table.read())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of ingestion lag, the time from posting to archiving.

    Returns one row per ingestion day and `percent` (50, 90, 95 and 99). `lag_ms` is an observed value with a rank
    error of at most 0.05% of the day's `records`.
    """
    return sketches.lag_quantiles(read_capture(spark, data_dir, "archive_records"))
