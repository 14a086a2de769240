"""Author-level trend metrics: distinct authors, first-time authors and automated accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.event_time import DAY_MS
from tagtide.operators.posts import get_dated_posts, posts_by_day
from tagtide.operators.ranking import top_k
from tagtide.operators.skew import lookup_join
from tagtide.operators.trends import (
    DEFAULT_TOP_K,
    uses,
    window_counts,
    with_window_start,
)
from tagtide.scratch import materialize

# Common threshold for classifying an account as highly automated (Kollanyi et al., 2016).
AUTOMATED_DAILY_POSTS = 50


def trends_by_authors(posts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each day's top `k` tags by post count or by distinct authors, with their exact rank on both metrics.

    A tag driven by a single account can rank in the millions by author count. Ranks are computed by
    counting the tags ahead of each of the few top tags, which avoids sorting a full day of data.
    """
    tag_stats = materialize(
        window_counts(get_dated_posts(posts, "author_id"), DAY_MS, "author_id")
        .groupBy("start_ms", "hashtag")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("authors"),
            (F.max("n") / F.sum("n")).alias("top_author_share"),
        )
    ).frame
    top_tags = (
        top_k(tag_stats, k)
        .union(top_k(tag_stats, k, by="authors"))
        .drop("rank")
        .distinct()
    )
    comparison_tags = tag_stats.select(
        "start_ms", F.struct("hashtag", "n", "authors").alias("rival")
    )

    def rank_by(metric: str) -> Column:
        value = F.col(metric)
        other_value = F.col("rival")[metric]
        return F.count_if(
            (other_value > value)
            | ((other_value == value) & (F.col("rival.hashtag") <= F.col("hashtag")))
        )

    return with_window_start(
        lookup_join(comparison_tags, top_tags, ["start_ms"])
        .groupBy(*tag_stats.columns)
        .agg(rank_by("authors").alias("author_rank"), rank_by("n").alias("post_rank"))
    )


def trends_without_automation(
    posts: DataFrame,
    daily_post_threshold: int = AUTOMATED_DAILY_POSTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each day's top `k` tags, excluding accounts with at least `daily_post_threshold` posts that day.

    Untagged posts count towards the threshold. `automated_n` is the number of excluded posts for the tag.
    """
    daily_posts = materialize(posts_by_day(posts, "author_id")).frame
    join_keys = ["start_ms", "author_id"]
    automated_accounts = (
        daily_posts.groupBy(*join_keys)
        .count()
        .where(F.col("count") >= daily_post_threshold)
    )
    tag_counts = (
        lookup_join(
            uses(daily_posts), automated_accounts, join_keys, "left", weight="count"
        )
        .groupBy("start_ms", "hashtag")
        .agg(
            F.count_if(F.col("count").isNull()).alias("n"),
            F.count("count").alias("automated_n"),
        )
    )
    return with_window_start(top_k(tag_counts.where(F.col("n") > 0), k))


def daily_tag_adoption(posts: DataFrame) -> DataFrame:
    """Return distinct, first-time and cumulative author counts per day and tag."""
    day = F.col("start_ms")
    # Partitions of both windows hold at most one row per day, regardless of author or tag volume.
    first_day = F.min(day).over(Window.partitionBy("hashtag", "author_id"))
    return with_window_start(
        uses(posts_by_day(posts, "author_id"))
        .select(day, "hashtag", "author_id")
        .distinct()
        .withColumn("is_new", day == first_day)
        .groupBy(day, "hashtag")
        .agg(F.count("*").alias("authors"), F.count_if("is_new").alias("new_authors"))
        .withColumn(
            "total_authors",
            F.sum("new_authors").over(Window.partitionBy("hashtag").orderBy(day)),
        )
    )
