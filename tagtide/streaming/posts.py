"""Streaming jobs that handle duplicates and deletes in the stream of decoded posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions.event_time import ms_from_digits
from tagtide.operators.posts import tagged
from tagtide.operators.skew import deduplicate_within_batches
from tagtide.sources.segment_log import SegmentLog
from tagtide.sources.sinks import file_sink, table_sink
from tagtide.sources.table import Version
from tagtide.streaming.runner import Sinks


class DeduplicatedPosts:
    """Tagged posts deduplicated by id, regardless of how far apart the duplicates arrive.

    Posts may lack an event time, so a watermark cannot evict their ids. They stay in the state store indefinitely.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def sinks(self, posts: DataFrame) -> Sinks:
        """Return a single sink that appends a record for each post not seen before."""
        event_ms = ms_from_digits(F.col("timestamp_ms"))
        records = tagged(posts).select(
            "post_id", event_ms.alias("timestamp_ms"), "hashtags"
        )
        deduplicated_df = deduplicate_within_batches(records, "post_id").dropDuplicates(
            ["post_id"]
        )
        return {"unique_posts": file_sink(deduplicated_df, self.path)}

    def read(self) -> DataFrame:
        """Return the deduplicated posts as (post_id, timestamp_ms, hashtags)."""
        return self.spark.read.schema(f"post_id bigint, {schemas.RECORD}").parquet(
            self.path
        )


class LivePosts:
    """Tagged posts that have not been deleted.

    A delete notice writes a tombstone for the post id, which overrides every copy of the post regardless
    of arrival order. Compaction keeps the tombstone and drops the post's content, but the content remains
    in superseded folders. It is physically erased only when those folders (see `list-unused`) are deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "post_id bigint, deleted boolean,"
            " post struct<author_id:bigint, timestamp_ms:string, hashtags:array<string>>"
        )
        is_deleted = F.bool_or("deleted")
        merge_exprs = {
            "deleted": is_deleted,
            "post": F.when(~is_deleted, F.any_value("post", True)),
        }
        self.log = SegmentLog(spark, path, schema, ["post_id"], merge_exprs)

    def sinks(self, posts: DataFrame, delete_notices: DataFrame) -> Sinks:
        """Return a single sink over both streams, so that a batch's inserts and deletes are applied atomically."""
        inserts = tagged(posts).select(
            "post_id",
            F.lit(False).alias("deleted"),
            F.struct("author_id", "timestamp_ms", "hashtags").alias("post"),
        )
        tombstones = delete_notices.select("post_id", F.lit(True).alias("deleted"))
        changes = inserts.unionByName(tombstones, allowMissingColumns=True)
        return {"live_posts": table_sink(changes, self.log.table, self._apply)}

    def read(self) -> DataFrame:
        """Return the non-deleted posts as (post_id, author_id, timestamp_ms, hashtags)."""
        return self.log.read().where(~F.col("deleted")).select("post_id", "post.*")

    def _apply(self, changes: DataFrame, batch_id: int, version: Version) -> None:
        self.log.append(self.log.fold(changes), batch_id, version)
