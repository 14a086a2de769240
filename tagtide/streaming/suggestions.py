"""Streaming hashtag suggestions for untagged posts, using a model trained in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.text import extract_entity_hashtags, has_tag
from tagtide.learning.suggestion import TagSuggester
from tagtide.learning.words import worded_posts
from tagtide.scratch import cached
from tagtide.sources.segment_log import SegmentLog
from tagtide.sources.sinks import table_sink
from tagtide.sources.table import Version
from tagtide.streaming.runner import Sinks


class SuggestedTags:
    """Suggestions for each untagged post with an event time. A duplicate post keeps its original suggestions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "post_id bigint, timestamp_ms bigint, suggestions array<string>"
        merge_exprs = {"suggestions": F.min_by("suggestions", "batch_id")}
        self.log = SegmentLog(
            spark, path, schema, ["post_id", "timestamp_ms"], merge_exprs
        )

    def sinks(self, posts: DataFrame, model_path: str) -> Sinks:
        """Return a single sink that loads the latest saved model for each batch, so retraining needs no restart."""

        def score_batch(batch_df: DataFrame, batch_id: int, version: Version) -> None:
            model = TagSuggester.load(batch_df.sparkSession, model_path)
            with cached(worded_posts(batch_df)) as tokenized:
                self.log.append(model.suggest(tokenized.frame), batch_id, version)

        untagged = posts.where(~has_tag(extract_entity_hashtags())).select(
            "post_id", "timestamp_ms", "post_text", "entities"
        )
        return {"suggestions": table_sink(untagged, self.log.table, score_batch)}

    def read(self) -> DataFrame:
        """Return the stored suggestions as (post_id, timestamp_ms, suggestions)."""
        return self.log.read().drop("batch_id")
