"""Hashtag counts and rankings from the captured archive and document store.

Each non-null element of `hashtags` is one occurrence, and tags are compared exactly. Windows use UTC
event time and exclude records without a valid timestamp. Ties are broken by code point order.
"""

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.event_time import DAY_MS, HOUR_MS
from tagtide.jobs.trend_documents import publish_trends
from tagtide.jobs.trend_table import TrendTable
from tagtide.operators import trends
from tagtide.plans import sql
from tagtide.scratch import create_scratch_folder
from tagtide.sources.archive import Archive
from tagtide.sources.captures import capture_path, read_capture
from tagtide.sources.documents import FileListCollection


def trending_topk(
    spark: SparkSession,
    data_dir: str,
    width_ms: int = HOUR_MS,
    top_k: int = trends.DEFAULT_TOP_K,
) -> DataFrame:
    """Write the top hashtags per window (ten per hour by default) to the trend table and return it.

    This is the main job. One row per window and rank: `window_start`, `hashtag`, occurrence count `n` and
    1-based `rank`. Reruns produce the same table.
    """
    table = TrendTable(spark, create_scratch_folder(spark), width_ms, top_k)
    table.compute(Archive(spark, capture_path(data_dir, "archive_records")))
    return table.read()


TRENDING_TOPK_SQL = f"FROM {sql.top(sql.counts(sql.HOUR))}"


def trend_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly rankings to the document store and return the documents, one per hour.

    Each document holds the window start as `doc_id` and `start_ms`, plus `hashtags` and `counts` in rank
    order, so an application can fetch a full ranking with one lookup.
    """
    folder = create_scratch_folder(spark)
    table = TrendTable(spark, f"{folder}/trends")
    collection = FileListCollection(spark, f"{folder}/store")
    table.compute(Archive(spark, capture_path(data_dir, "archive_records")))
    publish_trends(table, collection)
    return collection.read()


TREND_DOCUMENTS_SQL = f"""
    SELECT strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS doc_id, epoch_ms(window_start) AS start_ms,
        list(hashtag ORDER BY rank) AS hashtags, list(n ORDER BY rank) AS counts
    FROM ({TRENDING_TOPK_SQL}) GROUP BY ALL"""


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode records into one row per hashtag occurrence, the basis for all trend metrics.

    `position` is the 0-based index in the record's array, and `event_time` is null for undated records.
    """
    return trends.explode_occurrences(read_capture(spark, data_dir, "archive_records"))


HASHTAG_OCCURRENCES_SQL = f"""
    FROM (SELECT timestamp_ms, CASE WHEN {sql.IS_DATED} THEN epoch_ms(timestamp_ms) END AS event_time,
              generate_subscripts(hashtags, 1) - 1 AS position, unnest(hashtags) AS hashtag
          FROM archive_records)
    WHERE hashtag IS NOT NULL"""


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and records per hashtag across the archive.

    Includes undated records. `n` counts repeats within a record, and `records` does not.
    """
    return trends.total_and_record_counts(
        read_capture(spark, data_dir, "archive_records")
    )


HASHTAG_COUNTS_SQL = f"""
    SELECT hashtag, count(*) AS n, count(DISTINCT record) AS records
    FROM {sql.unnest_tags("(SELECT *, row_number() OVER () AS record FROM archive_records)")} GROUP BY ALL"""


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags in the archive with their share of all occurrences.

    Includes undated records. One row per `rank`, with occurrence count `n`.
    """
    return trends.top_overall(read_capture(spark, data_dir, "archive_records"))


TOP_HASHTAGS_SQL = f"""
    SELECT hashtag, count(*) AS n, row_number() OVER (ORDER BY n DESC, hashtag) AS rank, n / sum(n) OVER () AS share
    FROM {sql.unnest_tags()} GROUP BY hashtag QUALIFY rank <= 10"""


def trend_counts_tumbling(
    spark: SparkSession, data_dir: str, width_ms: int = DAY_MS
) -> DataFrame:
    """Count hashtag occurrences in tumbling event-time windows (daily by default).

    One row per window and hashtag that occurs in it. Late records are assigned by their event time.
    """
    counts_df = trends.window_counts(
        read_capture(spark, data_dir, "archive_records"), width_ms
    )
    return trends.with_window_start(counts_df, width_ms)


TREND_COUNTS_TUMBLING_SQL = f"""
    SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, hashtag, n FROM {sql.counts(sql.DAY)}"""


def trend_counts_sliding(
    spark: SparkSession,
    data_dir: str,
    width_ms: int = 2 * DAY_MS,
    slide_ms: int = DAY_MS,
) -> DataFrame:
    """Count hashtag occurrences in sliding windows (two days wide with a one-day slide by default).

    With the defaults, each occurrence falls in two windows, so a peak around midnight is not split.
    """
    counts_df = trends.sliding_counts(
        read_capture(spark, data_dir, "archive_records"), width_ms, slide_ms
    )
    return trends.with_window_start(counts_df, width_ms)


TREND_COUNTS_SLIDING_SQL = f"""
    SELECT start AS window_start, start + INTERVAL 2 DAY AS window_end, hashtag, sum(n)::BIGINT AS n
    FROM (SELECT *, unnest([window_start, window_start - INTERVAL 1 DAY]) AS start FROM {sql.counts(sql.DAY)})
    GROUP BY ALL"""


def trend_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in each hashtag's count.

    `previous_n` is the previous calendar day's count (0 if absent), and `velocity` is `n - previous_n`.
    """
    return trends.velocity(read_capture(spark, data_dir, "archive_records"))


TREND_VELOCITY_SQL = f"""
    WITH daily AS {sql.counts(sql.DAY)}
    SELECT today.*, coalesce(earlier.n, 0) AS previous_n, today.n - previous_n AS velocity
    FROM daily AS today LEFT JOIN daily AS earlier
        ON earlier.hashtag = today.hashtag AND earlier.window_start = today.window_start - INTERVAL 1 DAY"""


def trending_caseless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily hashtags case-insensitively, displaying each in its most frequent spelling.

    `hashtag` is lowercase. `spellings` counts that day's distinct variants, and `display` is the most frequent.
    """
    return trends.caseless_trend_lists(read_capture(spark, data_dir, "archive_records"))


TRENDING_CASELESS_SQL = f"""
    WITH folded AS (
        SELECT window_start, {sql.lower("spelling")} AS hashtag, sum(uses)::BIGINT AS n, count(*) AS spellings,
            first(spelling ORDER BY uses DESC, spelling) AS display
        FROM {sql.counts(sql.DAY)} AS daily(window_start, spelling, uses) GROUP BY ALL)
    SELECT window_start, hashtag, n, rank, spellings, display FROM {sql.top("folded")}"""


def store_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily hashtags directly from the document store, dropping duplicates caused by retries.

    Documents are deduplicated on `timestamp_ms` and `hashtags`, regardless of their IDs.
    """
    documents_df = read_capture(spark, data_dir, "store_documents")
    return trends.with_window_start(
        trends.rank_deduplicated_trends(documents_df, DAY_MS)
    )


STORE_TRENDS_SQL = f"""
    FROM {sql.top(sql.counts(sql.DAY, "(SELECT DISTINCT timestamp_ms, hashtags FROM store_documents)"))}"""


def trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each hashtag's count and share of traffic by hour, day and week into one table.

    One row per `grain`, period and hashtag. Weeks start on Monday, and shares sum to 1 within each period.
    """
    return trends.rollup(read_capture(spark, data_dir, "archive_records"))


TREND_ROLLUP_SQL = f"""
    SELECT grain, date_trunc(grain, epoch_ms(timestamp_ms)) AS window_start, hashtag, count(*) AS n,
        n / sum(n) OVER (PARTITION BY grain, window_start) AS share
    FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM {sql.unnest_tags(where=sql.IS_DATED)})
    GROUP BY grain, window_start, hashtag"""
