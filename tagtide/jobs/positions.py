"""Looks up the latest offsets written to the consumer's sinks without a full scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.archive import Archive
from tagtide.sources.table import Table
from tagtide.streaming.consumer import read_progress

_OFFSETS_SCHEMA = "msg_partition bigint, msg_offset bigint"


def get_archive_offsets(archive: Archive) -> DataFrame:
    """Return each partition's latest archived offset. Offsets persist in the archive, so only new records are read."""
    snapshot = Table(
        archive.spark, f"{archive.path}/_positions", _OFFSETS_SCHEMA
    ).current()
    if changes := archive.news(snapshot.marks.get("bookmark")):
        offsets = (
            changes.records.select("msg_partition", "msg_offset")
            .dropna()
            .union(snapshot.read())
        )
        latest_offsets = offsets.groupBy("msg_partition").agg(
            F.max("msg_offset").alias("msg_offset")
        )
        snapshot = snapshot.publish(
            latest_offsets,
            replacing=snapshot.folders,
            marks={"bookmark": changes.bookmark},
        )
    return snapshot.read()


def get_store_offsets(spark: SparkSession, progress_path: str) -> DataFrame:
    """Return the document store's last offset per batch and partition, from the consumer's progress log."""
    return read_progress(spark, progress_path).select(
        "msg_partition", F.col("last_offset").alias("msg_offset")
    )
