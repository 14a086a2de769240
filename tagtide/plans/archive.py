"""Archive plans: partitioned reads, republishing, and the legacy Avro layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.event_time import DAY_MS, epoch_ms
from tagtide.jobs import avro_layout
from tagtide.jobs.messages import republish
from tagtide.jobs.trend_table import TrendTable
from tagtide.operators.messages import decode
from tagtide.plans import sql
from tagtide.plans.consumption import (
    ConsumerPaths,
    select_message_fields,
    captured_topic,
)
from tagtide.scratch import create_scratch_folder
from tagtide.sources.archive import Archive
from tagtide.sources.captures import read_capture
from tagtide.sources.old_archive import OldArchive
from tagtide.sources.topic import FileTopic
from tagtide.streaming.consumer import ARCHIVE_FOLDER, consumer_sinks

SCAN_SINCE_MS = epoch_ms("2024-01-15 10:30")


def persisted_scan(
    spark: SparkSession, data_dir: str, since_ms: int = SCAN_SINCE_MS
) -> DataFrame:
    """Write the records partitioned by day and read those at or after `since_ms`, pruning earlier partitions.

    Returns `day`, `timestamp_ms` and `hashtags` for records with a valid event time. The bound is not rounded.
    """
    archive = Archive(spark, create_scratch_folder(spark))
    archive.load(read_capture(spark, data_dir, "archive_records"))
    return archive.read(since_ms).select(
        F.col("day").try_cast("date").alias("day"), "timestamp_ms", "hashtags"
    )


PERSISTED_SCAN_SQL = f"""
    SELECT epoch_ms(timestamp_ms)::DATE AS day, timestamp_ms, hashtags FROM archive_records
    WHERE {sql.IS_DATED} AND timestamp_ms >= {SCAN_SINCE_MS}"""


def wire_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive to a topic and return each message with its decoded fields.

    Records with an empty or null hashtag list are skipped. For all others, `timestamp` and `hashtags` round-trip
    unchanged through the JSON payload in `value`.
    """
    topic = FileTopic(f"{create_scratch_folder(spark)}/topic")
    republish(read_capture(spark, data_dir, "archive_records"), topic)
    return select_message_fields(
        decode(topic.read(spark)).withColumn(
            "value", F.col("msg_value").cast("string")
        ),
        "value",
    )


WIRE_ROUNDTRIP_SQL = """
    SELECT json_object('timestamp', timestamp_ms::VARCHAR, 'hashtags', hashtags)::VARCHAR AS value,
        timestamp_ms AS timestamp, hashtags
    FROM archive_records WHERE len(hashtags) > 0"""


def avro_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive in the legacy Avro layout and return the written datums as hex.

    Returns one row per record. Null fields stay null instead of being encoded as datums.
    """
    legacy_archive = OldArchive(
        spark, f"{create_scratch_folder(spark)}/{ARCHIVE_FOLDER}"
    )
    legacy_archive.export(read_capture(spark, data_dir, "archive_records"))
    return legacy_archive.read().select(
        "written_at",
        "timestamp_ms",
        F.hex("timestamp").alias("timestamp_hex"),
        F.hex("hashtags").alias("hashtags_hex"),
    )


def stream_avro_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into Avro files in the legacy layout and return the decoded records."""
    paths = ConsumerPaths(spark)
    archive = OldArchive(spark, paths.archive.path)
    paths.run.execute(
        consumer_sinks(captured_topic(data_dir).subscribe(spark), archive)
    )
    return select_message_fields(
        avro_layout.decode_legacy_layout(archive.read_datums())
    )


STREAM_AVRO_ARCHIVE_SQL = (
    f"SELECT timestamp_ms AS timestamp, hashtags FROM {sql.TWEETS}"
)


def avro_archive_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy layout and return the typed records along with the IDs of corrupt rows.

    A row is `corrupt` if either datum is incomplete or invalid. Corrupt rows are quarantined with their raw bytes,
    and both of their fields are null in the result.
    """
    folder = create_scratch_folder(spark)
    archive = Archive(spark, f"{folder}/archive")
    quarantine = avro_layout.get_quarantine_table(spark, f"{folder}/corrupt")
    avro_layout.migrate_legacy_layout(
        read_capture(spark, data_dir, "avro_records"),
        archive,
        quarantine,
        "avro_records",
    )
    valid_df = select_message_fields(archive.read(), "record_id").withColumn(
        "corrupt", F.lit(False)
    )
    corrupt_df = quarantine.read().select("record_id", F.lit(True).alias("corrupt"))
    return valid_df.unionByName(corrupt_df, allowMissingColumns=True)


def avro_archive_trends(
    spark: SparkSession, data_dir: str, width_ms: int = DAY_MS
) -> DataFrame:
    """Compute, store and return daily trend rankings from a legacy archive without migrating it.

    Returns one row per day and rank in the top ten. Corrupt rows are excluded.
    """
    table = TrendTable(spark, create_scratch_folder(spark), width_ms)
    table.compute(
        avro_layout.DecodedArchive(read_capture(spark, data_dir, "avro_records"))
    )
    return table.read()
