"""Streaming plans that run until the captured topic and posts are fully processed.

Window and session aggregations accept a message only if its event time is within 30 minutes of
its send time.
"""

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.event_time import epoch_ms
from tagtide.plans import sql
from tagtide.plans.consumption import (
    REPLAY_BATCHES,
    select_message_fields,
    captured_topic,
)
from tagtide.scratch import create_scratch_folder
from tagtide.sources.captures import read_capture, stream_capture
from tagtide.sources.topic import FileTopic
from tagtide.streaming.counts import AllTimeTotals, DailyCounts, HeavyHitters
from tagtide.streaming.posts import LivePosts, DeduplicatedPosts
from tagtide.streaming.runner import Sinks, StreamRun
from tagtide.streaming.windows import ClosedWindows, Sessions, SlidingLists, SpikeAlerts

CUTOVER_MS = epoch_ms("2024-01-15")


def _run_sinks(spark: SparkSession, sinks: Sinks) -> None:
    StreamRun(create_scratch_folder(spark)).execute(sinks)


def _build_daily_counts(spark: SparkSession, topic: FileTopic) -> DailyCounts:
    counts = DailyCounts(spark, create_scratch_folder(spark))
    _run_sinks(spark, counts.sinks(topic.subscribe(spark)))
    return counts


def stream_trends_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily hashtag counts from the topic and return the final table.

    Returns one row per event day and hashtag. Late messages are always counted, and batch replays are idempotent.
    """
    return _build_daily_counts(spark, captured_topic(data_dir)).read()


STREAM_TRENDS_UPSERT_SQL = f"FROM {sql.counts(sql.DAY, sql.TWEETS)}"


def serve_trends(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return each day's top hashtags (three by default) from the count table maintained by the stream.

    The reader depends only on the table and sees only the latest version of each count.
    """
    return _build_daily_counts(
        spark, captured_topic(data_dir).in_batches(spark, REPLAY_BATCHES)
    ).trends(top_n)


SERVE_TRENDS_SQL = f"FROM {sql.top(sql.counts(sql.DAY, sql.TWEETS), 3)}"


def stream_trends_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit hashtag counts once per hourly window, when the window closes.

    A window closes when the latest accepted event time is an hour past its end, and is never updated afterwards.
    Rejected messages go to a side output.
    """
    windows = ClosedWindows(spark, create_scratch_folder(spark))
    _run_sinks(spark, windows.sinks(captured_topic(data_dir).subscribe(spark)))
    return windows.read()


STREAM_TRENDS_CLOSED_SQL = f"""
    WITH accepted AS {sql.ACCEPTED}
    FROM {sql.counts(sql.HOUR, "accepted")}
    WHERE window_start + INTERVAL 2 HOUR <= (SELECT epoch_ms(max(timestamp_ms)) FROM accepted)"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each closed hourly window in which a hashtag's count at least tripled.

    The count `n` must be at least 3 and at least three times the previous hour's (`previous_n`). Only closed
    windows are evaluated, so alerts are never retracted.
    """
    alerts = SpikeAlerts(spark, create_scratch_folder(spark))
    _run_sinks(spark, alerts.sinks(captured_topic(data_dir).subscribe(spark)))
    return alerts.read()


STREAM_SPIKE_ALERTS_SQL = f"""
    WITH closed AS ({STREAM_TRENDS_CLOSED_SQL})
    SELECT now.*, coalesce(past.n, 0) AS previous_n
    FROM closed AS now LEFT JOIN closed AS past
        ON past.hashtag = now.hashtag AND past.window_start = now.window_start - INTERVAL 1 HOUR
    WHERE now.n >= 3 AND now.n >= 3 * previous_n"""


def stream_trends_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five hashtags in one-hour event-time windows that slide every fifteen minutes.

    Returns one row per window and rank, including open windows. Hashtags that fall out of the top five are removed.
    """
    rankings = SlidingLists(spark, create_scratch_folder(spark))
    _run_sinks(spark, rankings.sinks(captured_topic(data_dir).subscribe(spark)))
    return rankings.read()


STREAM_TRENDS_SLIDING_SQL = f"""
    WITH counted AS (
        SELECT epoch_ms((timestamp_ms // 900000 - back) * 900000) AS window_start, hashtag, count(*) AS n
        FROM (SELECT *, unnest(range(4)) AS back FROM {sql.unnest_tags(sql.ACCEPTED)}) GROUP BY ALL)
    FROM {sql.top("counted", 5)}"""


def stream_hashtag_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each hashtag's activity, starting a new session after a gap of more than 30 minutes.

    Returns one row per session, including open ones, with its first and last event time and its count `n`. An
    out-of-order message can merge two sessions.
    """
    sessions = Sessions(spark, create_scratch_folder(spark))
    _run_sinks(spark, sessions.sinks(captured_topic(data_dir).subscribe(spark)))
    return sessions.read()


STREAM_HASHTAG_SESSIONS_SQL = f"""
    WITH paused AS (
        SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY hashtag ORDER BY timestamp_ms) AS pause
        FROM {sql.unnest_tags(sql.ACCEPTED)})
    SELECT hashtag, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms, count(*) AS n
    FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY hashtag ORDER BY timestamp_ms) AS session
          FROM paused)
    GROUP BY hashtag, session"""


def stream_warm_start(
    spark: SparkSession, data_dir: str, cutover_ms: int = CUTOVER_MS
) -> DataFrame:
    """Bootstrap all-time hashtag totals from the archive, then update them from the topic.

    `history_n` counts occurrences archived before the cutover, `live_n` those sent at or after it, and `n` is the sum.
    """
    totals = AllTimeTotals(spark, create_scratch_folder(spark))
    totals.seed(read_capture(spark, data_dir, "archive_records"), cutover_ms)
    _run_sinks(spark, totals.sinks(captured_topic(data_dir).subscribe(spark)))
    return totals.read()


STREAM_WARM_START_SQL = f"""
    SELECT hashtag, count(written_at) AS history_n, count(sent_at) AS live_n, count(*) AS n,
        max(timestamp_ms) FILTER ({sql.IS_DATED}) AS last_ms
    FROM ({sql.unnest_tags(where=f"written_at < epoch_ms({CUTOVER_MS})")}
          UNION ALL BY NAME {sql.unnest_tags(sql.TWEETS, f"sent_at >= epoch_ms({CUTOVER_MS})")})
    GROUP BY ALL"""


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stream's most frequent hashtags, keeping state bounded regardless of hashtag cardinality.

    Includes every hashtag with at least 0.3% of all occurrences (`total`) and none with less than 0.25%. `estimate`
    undercounts by at most 0.05% of the total.
    """
    heavy_hitters = HeavyHitters(spark, create_scratch_folder(spark))
    _run_sinks(spark, heavy_hitters.sinks(captured_topic(data_dir).subscribe(spark)))
    return heavy_hitters.read()


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered posts and return one record per post with hashtags.

    Deduplication is keyed on post ID, has no time limit and persists across restarts.
    """
    deduplicated_posts = DeduplicatedPosts(spark, create_scratch_folder(spark))
    _run_sinks(
        spark, deduplicated_posts.sinks(stream_capture(spark, data_dir, "posts"))
    )
    return select_message_fields(deduplicated_posts.read(), "post_id")


STREAM_DEDUP_POSTS_SQL = f"""
    SELECT DISTINCT post_id, {sql.POST_TIME} AS timestamp, {sql.POST_TAGS} AS hashtags
    FROM posts WHERE len(hashtags) > 0"""


def stream_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of delete notices to the post stream and return the remaining posts with hashtags.

    Deletes are permanent, whether the notice arrives before the post, after it or between duplicate deliveries.
    """
    posts = LivePosts(spark, create_scratch_folder(spark))
    _run_sinks(
        spark,
        posts.sinks(
            stream_capture(spark, data_dir, "posts"),
            stream_capture(spark, data_dir, "delete_notices"),
        ),
    )
    return posts.read()


STREAM_APPLY_DELETES_SQL = f"""
    SELECT DISTINCT post_id, author_id, timestamp_ms, {sql.POST_TAGS} AS hashtags
    FROM posts ANTI JOIN delete_notices USING (post_id) WHERE len(hashtags) > 0"""
