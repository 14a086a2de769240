"""Trend analysis over full posts, which unlike records include the id, author, language and text.

Duplicate deliveries of a post count once, as do repeated tags within a post.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.event_time import DAY_MS, floor_ms, ms_from_digits
from tagtide.functions.text import (
    append_null,
    extract_entity_hashtags,
    language_or_unknown,
    plain_words,
    present,
    tag_set,
    text_tags,
)
from tagtide.operators.forests import find_roots
from tagtide.operators.ranking import most_frequent, top_k
from tagtide.operators.skew import with_join_hint, lookup_join, deduplicate_by_key
from tagtide.operators.trends import (
    DEFAULT_TOP_K,
    rank_trends,
    uses,
    window_counts,
    with_window_start,
)
from tagtide.scratch import materialize


def tagged(posts: DataFrame) -> DataFrame:
    """Return posts with at least one tag, adding a `hashtags` column that preserves order and duplicates."""
    return posts.withColumn("hashtags", present(extract_entity_hashtags())).where(
        F.size("hashtags") > 0
    )


def get_dated_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per post with a parseable timestamp: post_id, timestamp_ms, distinct hashtags and `columns`.

    Duplicates are rare and text is large, so when `post_text` is requested only rows with duplicate ids are shuffled.
    """
    projected = posts.select(
        "post_id",
        ms_from_digits(F.col("timestamp_ms")).alias("timestamp_ms"),
        tag_set(extract_entity_hashtags()).alias("hashtags"),
        *columns,
    )
    dated = projected.where(F.col("timestamp_ms").isNotNull())
    return (
        deduplicate_by_key(dated, "post_id")
        if "post_text" in columns
        else dated.distinct()
    )


def posts_by_day(posts: DataFrame, *columns: str) -> DataFrame:
    """Return dated posts with `timestamp_ms` replaced by the start of their day, `start_ms`."""
    day_start = floor_ms(F.col("timestamp_ms"), DAY_MS)
    return (
        get_dated_posts(posts, *columns)
        .withColumn("start_ms", day_start)
        .drop("timestamp_ms")
    )


def trends_by_language(posts: DataFrame, length: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank the top daily trends for each language."""
    records = get_dated_posts(
        posts.withColumn("lang", language_or_unknown(F.col("lang"))), "lang"
    )
    return with_window_start(
        top_k(
            window_counts(records, DAY_MS, "lang"), length, within=["lang", "start_ms"]
        )
    )


def count_posts_after_deletes(parsed_lines: DataFrame) -> DataFrame:
    """Count the total, deleted and remaining posts in a parsed feed, per day and tag."""
    is_notice = F.col("route") == "control"
    day_start = floor_ms(ms_from_digits(F.col("timestamp_ms")), DAY_MS)
    is_occurrence = F.col("start_ms").isNotNull() & F.col("hashtag").isNotNull()
    # Materialize posts and delete notices together so the feed is parsed only once.
    events = materialize(
        parsed_lines.select(
            F.when(is_notice, F.col("deleted_id")).otherwise(F.col("id")).alias("id"),
            is_notice.alias("notice"),
            F.when(~is_notice, day_start).alias("start_ms"),
            F.explode_outer(F.when(~is_notice, F.col("hashtags"))).alias("hashtag"),
        )
        .where(F.col("id").isNotNull() & (F.col("notice") | is_occurrence))
        .distinct()
    )
    post_events = events.frame.where(~F.col("notice")).drop("notice")
    return with_window_start(
        lookup_join(
            post_events,
            events.where(F.col("notice")).select("id", "notice"),
            ["id"],
            "left",
        )
        .groupBy("start_ms", "hashtag")
        .agg(F.count("*").alias("posted"), F.count("notice").alias("deleted"))
        .withColumn("n", F.col("posted") - F.col("deleted"))
    )


def find_entity_mismatches(posts: DataFrame) -> DataFrame:
    """Find tags that appear in a post's text or in its entities, but not in both."""
    tags_by_source = posts.select(
        "post_id",
        text_tags(F.col("post_text")).alias("text"),
        tag_set(extract_entity_hashtags()).alias("entities"),
    )
    mismatches = F.create_map(
        F.lit("text"),
        F.array_except("text", "entities"),
        F.lit("entities"),
        F.array_except("entities", "text"),
    )
    # Deduplicate last: the few mismatches are far smaller than the post text.
    return (
        tags_by_source.select(
            "post_id", F.explode(mismatches).alias("found_in", "hashtags")
        )
        .select("post_id", F.explode("hashtags").alias("hashtag"), "found_in")
        .distinct()
    )


def extract_keywords(
    posts: DataFrame, length: int = DEFAULT_TOP_K, num_keywords: int = 5
) -> DataFrame:
    """Return the top keywords for each daily trend: words that are frequent in its posts and rare elsewhere."""
    trends = (
        rank_trends(get_dated_posts(posts), DAY_MS, length)
        .groupBy("start_ms")
        .agg(F.collect_list("hashtag").alias("trends"), F.sum("n").alias("posts"))
    )
    # Also count each word under a null tag to get its daily post count in the same pass.
    grouping_tags = append_null(F.array_intersect("hashtags", "trends"))
    counts = (
        lookup_join(
            posts_by_day(posts, "post_text"), trends, ["start_ms"], weight="posts"
        )
        .select("start_ms", grouping_tags.alias("hashtags"), "post_text")
        .select(
            "start_ms",
            "hashtags",
            F.explode(plain_words(F.col("post_text"))).alias("word"),
        )
        .select("start_ms", F.explode("hashtags").alias("hashtag"), "word")
        .groupBy("start_ms", "hashtag", "word")
        .agg(F.count("*").alias("together"))
    )
    cooccurrences = F.col("together").cast("double")
    scored = (
        counts.withColumn(
            "word_posts", F.max("together").over(Window.partitionBy("start_ms", "word"))
        )
        .where(F.col("hashtag").isNotNull())
        .withColumn("score", cooccurrences * cooccurrences / F.col("word_posts"))
    )
    return with_window_start(
        top_k(
            scored,
            num_keywords,
            within=["start_ms", "hashtag"],
            by="score",
            ties="word",
        )
    )


def get_top_posts(posts: DataFrame, length: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the most reposted post for each daily trend. Text is joined only for the selected posts."""
    occurrences = materialize(uses(posts_by_day(posts))).frame
    trends = top_k(
        occurrences.groupBy("start_ms", "hashtag").agg(F.count("*").alias("n")), length
    ).drop("rank")
    repost_counts = (
        posts.where(F.col("repost_of").isNotNull())
        .groupBy("repost_of")
        .agg(F.count_distinct("post_id").alias("reposts"))
        .withColumnRenamed("repost_of", "post_id")
    )
    top_posts = (
        lookup_join(occurrences, trends, ["start_ms", "hashtag"], weight="n")
        .join(repost_counts, "post_id", "left")
        .fillna({"reposts": 0})
        .groupBy("start_ms", "hashtag", "n")
        .agg(
            most_frequent("post_id", "reposts").alias("post_id"),
            F.max("reposts").alias("reposts"),
        )
    )
    return with_window_start(
        lookup_join(
            posts.select("post_id", "author_id", "post_text"), top_posts, ["post_id"]
        )
        .select(
            "start_ms", "hashtag", "n", "post_id", "author_id", "post_text", "reposts"
        )
        .distinct()
    )


def resolve_threads(posts: DataFrame) -> DataFrame:
    """Return each post's thread root, its depth and the root's tags, or nulls if the replies form a cycle.

    A post is a root if its `reply_to` is null or references an unknown post.
    """
    nodes = materialize(
        posts.select(
            "post_id", "reply_to", tag_set(extract_entity_hashtags()).alias("tags")
        ).distinct()
    )
    post_id = F.col("post_id")
    reply_edges = nodes.frame.where(F.col("reply_to").isNotNull()).select(
        post_id.alias("node"), F.col("reply_to").alias("parent")
    )
    root_mapping = find_roots(
        lookup_join(
            reply_edges, nodes.select(post_id.alias("parent")), ["parent"], "left_semi"
        )
    )
    resolved_replies = lookup_join(
        root_mapping.frame.select(
            F.col("node").alias("post_id"), F.col("root").alias("root_id"), "depth"
        ),
        nodes.select(post_id.alias("root_id"), F.col("tags").alias("root_hashtags")),
        ["root_id"],
        "left",
    )
    roots = nodes.frame.join(
        root_mapping.frame.select(F.col("node").alias("post_id")),
        "post_id",
        "left_anti",
    )
    return roots.select(
        post_id,
        post_id.alias("root_id"),
        F.lit(0).cast("long").alias("depth"),
        F.col("tags").alias("root_hashtags"),
    ).unionByName(resolved_replies)


def rank_trends_with_replies(
    posts: DataFrame, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank daily trends, with untagged replies inheriting their thread root's tags and counting on the reply date."""
    tagged_thread_replies = resolve_threads(posts).where(
        (F.col("depth") > 0) & (F.size("root_hashtags") > 0)
    )
    inherits_tags = F.size("hashtags") == 0
    attributed_posts = (
        posts_by_day(posts)
        .join(
            with_join_hint(
                materialize(tagged_thread_replies.select("post_id", "root_hashtags"))
            ),
            "post_id",
            "left",
        )
        .select(
            "start_ms",
            inherits_tags.alias("inherits"),
            F.when(inherits_tags, F.col("root_hashtags"))
            .otherwise(F.col("hashtags"))
            .alias("hashtags"),
        )
    )
    agg_exprs = F.count("*").alias("n"), F.count_if("inherits").alias("replies_n")
    return with_window_start(
        top_k(
            uses(attributed_posts).groupBy("start_ms", "hashtag").agg(*agg_exprs),
            length,
        )
    )
