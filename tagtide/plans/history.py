"""Time series analysis of the hashtags in the captured archive."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.event_time import epoch_ms
from tagtide.operators import history
from tagtide.plans import sql
from tagtide.sources.captures import read_capture

SCORES_AS_OF_MS = epoch_ms("2024-01-22")


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a hashtag's count spikes above its trailing 24-hour baseline.

    `score` is the z-score of `n` against the baseline `mean`, and is at least 3. Unlike a top-N ranking, this
    surfaces fast-growing, low-volume hashtags and ignores consistently popular ones.
    """
    return history.bursts(read_capture(spark, data_dir, "archive_records"))


HASHTAG_BURSTS_SQL = f"""
    WITH hourly AS {sql.counts(sql.HOUR)},
    sums AS (
        SELECT now.*, coalesce(sum(past.n), 0) AS total, coalesce(sum(past.n * past.n), 0) AS squares
        FROM hourly AS now LEFT JOIN hourly AS past ON past.hashtag = now.hashtag
            AND date_diff('hour', past.window_start, now.window_start) BETWEEN 1 AND 24
        GROUP BY ALL)
    SELECT window_start, hashtag, n, total / 24 AS mean,
        (n - mean) / greatest(1, sqrt(24 * squares - total * total) / 24) AS score
    FROM sums
    WHERE 24 * n - total >= 72 AND (24 * n - total) * (24 * n - total) >= 9 * (24 * squares - total * total)"""


def decayed_trend_scores(
    spark: SparkSession, data_dir: str, as_of_ms: int = SCORES_AS_OF_MS
) -> DataFrame:
    """Score each hashtag as of `as_of_ms`, using exponential decay with a six-hour half-life.

    Unlike windowed counts, scores change smoothly. Returns one row per hashtag seen by that time, with its count
    `n`, latest event time and `score`.
    """
    return history.compute_decayed_scores(
        read_capture(spark, data_dir, "archive_records"), as_of_ms
    )


DECAYED_TREND_SCORES_SQL = f"""
    SELECT hashtag, count(*) AS n, max(timestamp_ms) AS last_ms, if(sum(weight) < 1e-300, 0, sum(weight)) AS score
    FROM (SELECT *, pow(0.5, ({SCORES_AS_OF_MS} - timestamp_ms) / {6 * sql.HOUR}) AS weight
          FROM {sql.unnest_tags(where=f"timestamp_ms BETWEEN 0 AND {SCORES_AS_OF_MS}")})
    GROUP BY ALL"""


def trend_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day rank changes for the top ten hashtags.

    Returns one row per hashtag in either day's ranking, with `rank`, `previous_rank` and the change type (`move`).
    """
    return history.rank_moves(read_capture(spark, data_dir, "archive_records"))


TREND_RANK_MOVES_SQL = f"""
    WITH lists AS {sql.top(sql.counts(sql.DAY))},
    earlier AS (SELECT window_start + INTERVAL 1 DAY AS window_start, hashtag, rank AS previous_rank FROM lists)
    SELECT window_start, hashtag, rank, previous_rank,
        CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'dropped'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS move
    FROM lists FULL JOIN earlier USING (window_start, hashtag)
    WHERE window_start IN (SELECT window_start FROM lists)"""


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive hours in which a hashtag stays in the hourly trend ranking.

    Returns one row per streak with its `first_hour`, duration in `hours`, `best_rank` and occurrence count `n`.
    """
    return history.streaks(read_capture(spark, data_dir, "archive_records"))


TREND_STREAKS_SQL = f"""
    WITH marked AS (
        SELECT *, lag(window_start) OVER (PARTITION BY hashtag ORDER BY window_start)
            IS DISTINCT FROM window_start - INTERVAL 1 HOUR AS begins
        FROM {sql.top(sql.counts(sql.HOUR))})
    SELECT hashtag, first_hour, count(*) AS hours, min(rank) AS best_rank, sum(n)::BIGINT AS n
    FROM (SELECT *, max(window_start) FILTER (begins) OVER (PARTITION BY hashtag ORDER BY window_start) AS first_hour
          FROM marked)
    GROUP BY ALL"""


def trend_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled hourly time series for charting each day's top ten hashtags.

    Returns 24 rows per day and hashtag, with the hourly count `n`, the day's running total `day_n`, and a six-hour
    moving average that can extend into the previous day.
    """
    return history.timelines(read_capture(spark, data_dir, "archive_records"))


TREND_TIMELINES_SQL = f"""
    WITH grid AS (
        SELECT hashtag, window_start AS midnight, window_start + to_hours(unnest(range(24))) AS hour
        FROM {sql.top(sql.counts(sql.DAY))})
    SELECT hour AS window_start, hashtag,
        coalesce(sum(uses) FILTER (used = hour), 0)::BIGINT AS n,
        coalesce(sum(uses) FILTER (used BETWEEN midnight AND hour), 0)::BIGINT AS day_n,
        coalesce(sum(uses) FILTER (used BETWEEN hour - INTERVAL 5 HOUR AND hour), 0) / 6 AS moving_mean
    FROM grid JOIN {sql.counts(sql.HOUR)} AS hourly(used, hashtag, uses) USING (hashtag) GROUP BY ALL"""


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's first, last and median event time, and its peak hour.

    A median (`half_ms`) close to `first_ms` indicates a short-lived spike; one near the midpoint indicates sustained
    use. `active_hours` counts the hours with at least one occurrence.
    """
    return history.lifecycles(read_capture(spark, data_dir, "archive_records"))


HASHTAG_LIFECYCLE_SQL = f"""
    FROM (SELECT hashtag, count(*) AS n, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
              list(timestamp_ms ORDER BY timestamp_ms)[(count(*) + 1) // 2] AS half_ms
          FROM {sql.unnest_tags(where=sql.IS_DATED)} GROUP BY ALL)
    JOIN (SELECT hashtag, count(*) AS active_hours, first(window_start ORDER BY n DESC, window_start) AS peak_hour,
              max(n) AS peak_n
          FROM {sql.counts(sql.HOUR)} GROUP BY ALL) USING (hashtag)"""


def hashtag_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention for hashtags, grouped by the day they first appeared.

    Returns one row per `first_day` and `age_days`, with the cohort size (`new_tags`), the number active at that
    age (`active_tags`) and the retention rate.
    """
    return history.retention(read_capture(spark, data_dir, "archive_records"))


HASHTAG_RETENTION_SQL = f"""
    WITH daily AS {sql.counts(sql.DAY)},
    firsts AS (
        SELECT hashtag, min(window_start)::DATE AS first_day, count(*) OVER (PARTITION BY first_day) AS new_tags
        FROM daily GROUP BY hashtag)
    SELECT first_day, window_start::DATE - first_day AS age_days, new_tags, count(*) AS active_tags,
        active_tags / new_tags AS share
    FROM daily JOIN firsts USING (hashtag) GROUP BY first_day, age_days, new_tags"""
