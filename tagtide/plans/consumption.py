"""Consumer plans: parse the captured topic into typed records and write them to sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.event_time import epoch_ms
from tagtide.operators.messages import decode, decode_legacy_messages
from tagtide.plans import sql
from tagtide.scratch import create_scratch_folder
from tagtide.sources.archive import Archive
from tagtide.sources.captures import capture_path, read_capture, read_for_parsing
from tagtide.sources.documents import FileCollection
from tagtide.sources.topic import FileTopic
from tagtide.streaming import consumer
from tagtide.streaming.runner import StreamRun

FIRST_START_MS = epoch_ms("2024-01-15")
REPLAY_BATCHES = 2


def captured_topic(data_dir: str) -> FileTopic:
    """Return the captured message log as the 'tweets' topic."""
    return FileTopic(capture_path(data_dir, "topic_messages"))


def select_message_fields(records: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, followed by `timestamp` and `hashtags` as named in the message schema."""
    return records.select(
        *columns, F.col("timestamp_ms").alias("timestamp"), "hashtags"
    )


class ConsumerPaths:
    """Checkpoint and sink locations for a consumer, under a new scratch directory."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = create_scratch_folder(spark)
        self.run = StreamRun(f"{self.path}/checkpoints")
        self.archive = Archive(spark, f"{self.path}/{consumer.ARCHIVE_FOLDER}")
        self.store = FileCollection(spark, f"{self.path}/store")

    def read_sinks(self) -> DataFrame:
        """Return the union of both sinks, with a `sink` column identifying each row's origin."""
        archive_df = self.archive.read().withColumn("sink", F.lit("archive"))
        return archive_df.unionByName(
            self.store.read().withColumn("sink", F.lit("store")),
            allowMissingColumns=True,
        )


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages from all topics into typed records, with nulls for unparseable fields.

    Returns one row per message with its topic, partition, offset, `timestamp` and `hashtags`. The two payload
    fields are parsed independently, so an invalid timestamp does not affect the hashtags.
    """
    messages = read_for_parsing(spark, data_dir, "topic_messages", "msg_offset")
    return select_message_fields(
        decode(messages), "topic", "msg_partition", "msg_offset"
    )


PARSE_RECORDS_SQL = f"""
    SELECT topic, msg_partition, msg_offset, timestamp_ms AS timestamp, hashtags FROM {sql.MESSAGES}"""


def legacy_string_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hashtags from legacy messages, whose payload is a bracketed list instead of a record.

    Strips brackets, quotes and spaces, then splits on commas. Returns one row per legacy message.
    """
    legacy_df = decode_legacy_messages(read_capture(spark, data_dir, "topic_messages"))
    return legacy_df.select("topic", "msg_partition", "msg_offset", "hashtags")


LEGACY_STRING_ARRAY_SQL = r"""
    SELECT topic, msg_partition, msg_offset,
        regexp_extract_all(regexp_replace(text, '[\[\]" ]', '', 'g'), '[^,]+') AS hashtags
    FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
    WHERE starts_with(text, '[') AND NOT contains(text, '{')"""


def consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic into the archive and the document store, and return the contents of both.

    Returns one row per `sink` and message. Nothing is filtered or deduplicated, so the sinks match row for row.
    """
    paths = ConsumerPaths(spark)
    messages = consumer.subscribe(
        spark, captured_topic(data_dir), paths.run, "earliest"
    )
    paths.run.execute(consumer.consumer_sinks(messages, paths.archive, paths.store))
    return select_message_fields(paths.read_sinks(), "sink")


CONSUMER_JOB_SQL = f"""
    SELECT unnest(['archive', 'store']) AS sink, timestamp_ms AS timestamp, hashtags FROM {sql.TWEETS}"""


def consumer_first_start(
    spark: SparkSession, data_dir: str, now_ms: int = FIRST_START_MS
) -> DataFrame:
    """Start a new consumer from the latest offsets as of `now_ms` and return the archived records.

    Each partition's backlog ends at the last offset sent before `now_ms`. All later offsets are consumed,
    regardless of their timestamps.
    """
    paths = ConsumerPaths(spark)
    messages = consumer.subscribe(
        spark, captured_topic(data_dir), paths.run, "latest", now_ms
    )
    paths.run.execute(consumer.consumer_sinks(messages, paths.archive))
    return select_message_fields(paths.archive.read(), "msg_partition", "msg_offset")


CONSUMER_FIRST_START_SQL = f"""
    SELECT msg_partition, msg_offset, timestamp_ms AS timestamp, hashtags FROM {sql.TWEETS}
    QUALIFY min(sent_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset DESC) >= epoch_ms({FIRST_START_MS})"""


def stream_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the archive and return each record with its day partition.

    Records without a valid event time go to the 'undated' partition. Each message is written exactly once.
    """
    paths = ConsumerPaths(spark)
    paths.run.execute(
        consumer.consumer_sinks(
            captured_topic(data_dir).subscribe(spark), paths.archive
        )
    )
    return select_message_fields(paths.archive.read(), "day")


STREAM_PERSIST_SQL = f"SELECT {sql.DAY_NAME} AS day, timestamp_ms AS timestamp, hashtags FROM {sql.TWEETS}"


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's valid messages and return the quarantined ones with their rejection reason.

    `reason` is 'empty', 'not_object', 'no_hashtags' or 'bad_timestamp'; `value_hex` is the raw payload as hex.
    Every message is either archived or quarantined, never both.
    """
    paths = ConsumerPaths(spark)
    quarantine = f"{paths.path}/quarantine"
    messages = captured_topic(data_dir).subscribe(spark)
    paths.run.execute(
        consumer.consumer_sinks(messages, paths.archive, quarantine_path=quarantine)
    )
    invalid_df = consumer.read_quarantine(spark, quarantine)
    return invalid_df.select(
        "msg_partition", "msg_offset", "reason", F.hex("msg_value").alias("value_hex")
    )


MESSAGE_QUARANTINE_SQL = f"""
    SELECT msg_partition, msg_offset,
        CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN object IS NULL THEN 'not_object'
            WHEN coalesce(list_count(hashtags), 0) = 0 THEN 'no_hashtags'
            WHEN json_type(object, '$.timestamp') <> 'NULL' AND ({sql.IS_DATED}) IS NOT TRUE THEN 'bad_timestamp'
        END AS reason,
        hex(msg_value) AS value_hex
    FROM {sql.TWEETS} WHERE reason IS NOT NULL"""


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover legacy messages from quarantine and return the republished records.

    Their hashtags would otherwise be missing from all trends. Returns one row per message with at least one
    hashtag, using its send time as the event time.
    """
    paths = ConsumerPaths(spark)
    quarantine = f"{paths.path}/quarantine"
    recovery_topic = FileTopic(f"{paths.path}/recovered")
    paths.run.execute(
        consumer.consumer_sinks(
            captured_topic(data_dir).subscribe(spark), quarantine_path=quarantine
        )
    )
    paths.run.execute(consumer.recovery_sinks(spark, quarantine, recovery_topic))
    return select_message_fields(decode(recovery_topic.read(spark)))


QUARANTINE_RECOVERY_SQL = f"""
    WITH old_form AS (
        SELECT sent_at, try(decode(msg_value)) AS text, hashtags AS pieces
        FROM ({LEGACY_STRING_ARRAY_SQL}) JOIN topic_messages USING (topic, msg_partition, msg_offset)
        WHERE topic = 'tweets')
    SELECT epoch_ms(date_trunc('ms', sent_at)) AS timestamp,
        CASE WHEN json_valid(text) THEN json_extract_string(text, '$[*]') ELSE pieces END AS hashtags
    FROM old_form WHERE list_count(hashtags) > 0"""


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the store in offset order and return each micro-batch's offset ranges.

    Returns one row per batch and partition with the first and last offset, `input_rows` and the latest send time.
    Useful for tracing a problem message back to its batch.
    """
    paths = ConsumerPaths(spark)
    progress = f"{paths.path}/progress"
    for topic in captured_topic(data_dir).replay(spark, REPLAY_BATCHES):
        paths.run.execute(
            consumer.consumer_sinks(
                topic.subscribe(spark), store=paths.store, progress_path=progress
            )
        )
    return consumer.read_progress(spark, progress)
