"""Queries for hashtag spelling variants and misspellings in the captured archive."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import spellings
from tagtide.sources.captures import read_capture


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hashtag variants that differ in case, accent encoding or character width to a preferred spelling.

    Variants are grouped by their normalized form, `folded` (NFKC, then lowercase). `group_n` is the
    group's total occurrence count, and `preferred` is its most frequent spelling.
    """
    return spellings.preferred_spellings(
        read_capture(spark, data_dir, "archive_records")
    )


def hashtag_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare hashtags that are likely typos of a much more frequent one and split its count.

    Only tags of at least five characters are compared, in lowercase. `intended` is the most frequent tag
    at edit distance 1 with at least five times as many occurrences.
    """
    return spellings.misspellings(read_capture(spark, data_dir, "archive_records"))


def trending_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily hashtags after merging spelling variants and typos into the intended hashtag.

    One row per day and rank, using the preferred spelling: total occurrences (`n`), distinct `spellings`
    and corrected occurrences (`corrected_n`).
    """
    return spellings.corrected_trend_lists(
        read_capture(spark, data_dir, "archive_records")
    )
