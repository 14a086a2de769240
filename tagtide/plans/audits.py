"""Audits of the captured delivery reports, topic, archive and document store."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs.store_repair import repair_store
from tagtide.operators import delivery, lateness, reconcile
from tagtide.plans import sql
from tagtide.scratch import create_scratch_folder
from tagtide.sources.captures import read_capture
from tagtide.sources.documents import FileCollection


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate producer delivery reports by hour, outcome and error type.

    An error's `kind` is its text up to the first colon. Duplicate reports are counted once.
    """
    return delivery.delivery_summary(read_capture(spark, data_dir, "delivery_reports"))


DELIVERY_SUMMARY_SQL = """
    SELECT date_trunc('hour', logged_at) AS window_start, outcome <> 'success' AS failed,
        if(outcome = 'success', outcome, coalesce(nullif(trim(split_part(error_text, ':', 1), ' '), ''), 'unknown'))
            AS kind,
        count(*) AS reports, reports / sum(reports) OVER (PARTITION BY window_start) AS share
    FROM (SELECT DISTINCT * FROM delivery_reports) GROUP BY window_start, failed, kind"""


def delivery_outages(
    spark: SparkSession, data_dir: str, min_percent: int = 10
) -> DataFrame:
    """Find consecutive hours in which at least `min_percent` percent of sends failed, leaving trends undercounted.

    Returns one row per outage with its `first_hour`, duration in `hours`, `reports`, `failures` and peak hourly
    failure rate.
    """
    return delivery.detect_outages(
        read_capture(spark, data_dir, "delivery_reports"), min_percent
    )


DELIVERY_OUTAGES_SQL = """
    WITH bad AS (
        SELECT date_trunc('hour', logged_at) AS hour, count(*) AS sends,
            count(*) FILTER (outcome <> 'success') AS failed
        FROM (SELECT DISTINCT * FROM delivery_reports) GROUP BY ALL HAVING failed >= 3 AND 10 * failed >= sends),
    starts AS (SELECT hour AS first_hour FROM bad WHERE hour - INTERVAL 1 HOUR NOT IN (SELECT hour FROM bad))
    SELECT first_hour, count(*) AS hours, sum(sends)::BIGINT AS reports, sum(failed)::BIGINT AS failures,
        max(failed / sends) AS worst_share
    FROM bad ASOF JOIN starts ON hour >= first_hour GROUP BY ALL"""


def delivery_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acknowledged messages missing from the log, and logged messages with no acknowledgement.

    Returns one row per unmatched (topic, partition, offset). `finding` is 'lost' or 'unreported', and `seen_at` is
    the acknowledgement time or the send time, respectively.
    """
    reports = read_capture(spark, data_dir, "delivery_reports")
    return delivery.audit_message_loss(
        reports, read_capture(spark, data_dir, "topic_messages")
    )


DELIVERY_LOSS_AUDIT_SQL = """
    WITH acknowledged AS (
        SELECT topic, msg_partition, msg_offset, min(logged_at) AS logged_at FROM delivery_reports
        WHERE outcome = 'success' AND topic IS NOT NULL AND msg_partition IS NOT NULL AND msg_offset IS NOT NULL
        GROUP BY ALL)
    SELECT topic, msg_partition, msg_offset, 'lost' AS finding, logged_at AS seen_at
    FROM acknowledged ANTI JOIN topic_messages USING (topic, msg_partition, msg_offset)
    UNION ALL
    SELECT topic, msg_partition, msg_offset, 'unreported', sent_at
    FROM topic_messages ANTI JOIN acknowledged USING (topic, msg_partition, msg_offset)"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition of the message log.

    Returns one row per gap with its first and last offset, the `missing` count, and the send times of the adjacent
    messages, which indicate when the loss occurred.
    """
    return delivery.find_offset_gaps(read_capture(spark, data_dir, "topic_messages"))


TOPIC_OFFSET_GAPS_SQL = """
    SELECT topic, msg_partition, lag(msg_offset) OVER log + 1 AS gap_start, msg_offset - 1 AS gap_end,
        msg_offset - gap_start AS missing, lag(sent_at) OVER log AS before_at, sent_at AS after_at
    FROM topic_messages WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
    QUALIFY missing > 0"""


def topic_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages, which inflate trend counts.

    Returns one row per duplicated payload that has a valid event time and at least one hashtag, with the number of
    `copies` and the first and last send times.
    """
    return delivery.find_resent_messages(
        read_capture(spark, data_dir, "topic_messages")
    )


TOPIC_RESENDS_SQL = f"""
    SELECT topic, timestamp_ms, hashtags, count(*) AS copies, min(sent_at) AS first_at, max(sent_at) AS last_at
    FROM {sql.MESSAGES} WHERE {sql.IS_DATED} AND list_count(hashtags) > 0
    GROUP BY topic, msg_value, timestamp_ms, hashtags HAVING copies > 1"""


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late records for each candidate watermark delay, to help tune the streaming watermark.

    Returns one row per delay, from 0 minutes to a day, with total `records`, `late_records` and the late fraction.
    """
    return lateness.lateness_profile(read_capture(spark, data_dir, "archive_records"))


LATENESS_PROFILE_SQL = """
    WITH marked AS (
        SELECT timestamp_ms, max(timestamp_ms) OVER (
            ORDER BY written_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mark
        FROM archive_records WHERE timestamp_ms BETWEEN 0 AND epoch_us(written_at) // 1000 + 300000)
    SELECT delay_minutes, (SELECT count(*) FROM marked) AS records, count(timestamp_ms) AS late_records,
        late_records / nullif((SELECT count(*) FROM marked), 0) AS late_share
    FROM (SELECT unnest([0, 1, 10, 60, 360, 1440])::BIGINT AS delay_minutes)
    LEFT JOIN marked ON mark - timestamp_ms > delay_minutes * 60000 GROUP BY delay_minutes"""


def trend_list_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late records change hourly trend rankings, to help decide when to publish and recompute.

    Returns one row per day and delay after the window end, with the number of rankings (`lists`) and how many were
    already final, and the number of final `entries` and how many were already ranked.
    """
    return lateness.list_stability(read_capture(spark, data_dir, "archive_records"))


TREND_LIST_STABILITY_SQL = f"""
    WITH waited AS (
        SELECT epoch_ms(timestamp_ms // {sql.HOUR} * {sql.HOUR}) AS window_start, hashtag, written_at,
            unnest([0, 1, 10, 60, 360, 1440])::BIGINT AS delay_minutes
        FROM {sql.unnest_tags(where=sql.IS_DATED)}),
    counted AS (
        SELECT window_start, delay_minutes, hashtag, count(*) AS n,
            count(*) FILTER (date_trunc('ms', written_at) <= window_start + to_minutes(60 + delay_minutes)) AS early_n
        FROM waited GROUP BY window_start, delay_minutes, hashtag),
    listed AS (
        SELECT window_start, delay_minutes, list(hashtag ORDER BY n DESC, hashtag)[:10] AS final,
            coalesce((list(hashtag ORDER BY early_n DESC, hashtag) FILTER (early_n > 0))[:10], []) AS early
        FROM counted GROUP BY window_start, delay_minutes)
    SELECT window_start::DATE AS day, delay_minutes, count(*) AS lists,
        count(*) FILTER (early = final) AS settled_lists, sum(len(final))::BIGINT AS entries,
        sum(len(list_intersect(early, final)))::BIGINT AS known_entries
    FROM listed GROUP BY ALL"""


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the consumer's document store against its archive by day.

    Records are matched by content. Returns one row per event day with each sink's row count and the number of
    `missing` and `surplus` rows in the store.
    """
    records = read_capture(spark, data_dir, "archive_records")
    return reconcile.compute_daily_differences(
        records, read_capture(spark, data_dir, "store_documents")
    )


_CONTENT_COUNTS = """(
    SELECT timestamp_ms, hashtags, count(written_at) AS archived, count(doc_id) AS stored,
        list(doc_id ORDER BY doc_id) FILTER (doc_id IS NOT NULL) AS ids
    FROM (FROM archive_records UNION ALL BY NAME FROM store_documents) GROUP BY ALL)"""
SINK_RECONCILIATION_SQL = f"""
    SELECT {sql.DAY_NAME} AS day, sum(archived)::BIGINT AS archive_rows, sum(stored)::BIGINT AS store_rows,
        sum(greatest(archived - stored, 0))::BIGINT AS missing, sum(greatest(stored - archived, 0))::BIGINT AS surplus
    FROM {_CONTENT_COUNTS} GROUP BY ALL"""


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the document store using the archive as the source of truth, and return the changes.

    Returns one row per inserted or deleted document. Records found only in the store are deduplicated and kept.
    The repair is idempotent.
    """
    records = read_capture(spark, data_dir, "archive_records")
    documents = read_capture(spark, data_dir, "store_documents")
    return repair_store(
        records, FileCollection(spark, create_scratch_folder(spark)), documents
    )


STORE_REPAIR_SQL = f"""
    SELECT 'delete' AS action, unnest(ids[greatest(archived, 1) + 1:]) AS doc_id, timestamp_ms, hashtags FROM {_CONTENT_COUNTS}
    UNION ALL
    SELECT 'insert', NULL, timestamp_ms, hashtags FROM (SELECT *, unnest(range(archived - stored)) FROM {_CONTENT_COUNTS})"""
