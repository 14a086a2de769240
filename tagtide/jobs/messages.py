"""Batch counterparts of the producer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions.json_text import to_message_json
from tagtide.functions.text import language_or_unknown
from tagtide.operators import feed
from tagtide.operators.messages import encode
from tagtide.operators.posts import tagged
from tagtide.scratch import materialize
from tagtide.sources.table import Table
from tagtide.sources.topic import Topic


class Backfill:
    """Messages extracted from captured posts, stored as JSON lines partitioned by language."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark, path, "value string, lang string", ["lang"], file_format="text"
        )

    def write(self, posts: DataFrame, language: str | None = None) -> None:
        """Overwrite one language partition, or all of them, with one message per tagged post."""
        messages = tagged(posts).select(
            to_message_json(F.col("timestamp_ms"), F.col("hashtags")).alias("value"),
            language_or_unknown(F.col("lang")).alias("lang"),
        )
        snapshot = self.table.current()
        partitions = (
            snapshot.folders
            if language is None
            else snapshot.folders_of("lang", [language])
        )
        snapshot.publish(
            messages.where(feed.in_language(language)), replacing=partitions
        )

    def read(self) -> DataFrame:
        """Return (lang, timestamp, hashtags), where `timestamp` is the post's original timestamp string."""
        message = F.from_json("value", schemas.MESSAGE_JSON_SCHEMA)
        return (
            self.table.read()
            .select("lang", message.alias("message"))
            .select("lang", "message.*")
        )


class FeedQuarantine:
    """The lines rejected by the latest validation of a captured feed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark, path, "line_id bigint, reason string, raw_line string"
        )

    def validate(self, lines: DataFrame) -> DataFrame:
        """Store the rejected lines unchanged, and return (line_id, route, reason) for every line."""
        rejected_line = F.when(F.col("route") == "reject", F.col("raw_line")).alias(
            "raw_line"
        )
        routed = materialize(
            feed.parse_lines(lines).select("line_id", "route", "reason", rejected_line)
        ).frame
        self.table.replace(feed.rejects(routed))
        return routed.drop("raw_line")

    def read(self) -> DataFrame:
        """Return the rejected lines as (line_id, reason, raw_line)."""
        return self.table.read()


def republish(records: DataFrame, topic: Topic) -> None:
    """Replay archived records to a topic, for a consumer that missed the original messages."""
    topic.publish(encode(records, topic.name))
