"""Suggest hashtags for untagged posts based on word-tag co-occurrence in tagged posts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.text import empty_tags
from tagtide.learning.words import word_tag_counts, worded_posts
from tagtide.operators.ranking import collect_in_rank_order, top_k
from tagtide.operators.skew import repartition_for_expansion, lookup_join
from tagtide.operators.trends import total_counts
from tagtide.scratch import Stored, materialize
from tagtide.sources.table import Table

NUM_SUGGESTIONS = 5

_VOTES_SCHEMA = "word string, hashtag string, vote bigint"

# Store votes as fixed-point integers (millionths) so sums do not depend on aggregation order.
_VOTE_SCALE = 1_000_000
# Smoothing pseudo-count added to each word's post count to down-weight rare words.
_PRIOR_POSTS = 10


@dataclass(frozen=True)
class TagSuggester:
    """Hashtag suggestion model. `votes` holds (word, hashtag, vote); `popular` tags pad short suggestion lists."""

    votes: Stored
    popular: list[str]

    @classmethod
    def fit(
        cls, posts: DataFrame, min_posts: int = 2, min_share: float = 0.025
    ) -> "TagSuggester":
        """Fit on (hashtags, words). A word's vote for a tag is the smoothed share of its tagged posts with that tag.

        Word-tag pairs seen in fewer than `min_posts` posts, or with a share below `min_share`, are dropped as noise.
        """
        share = F.col("posts") / (F.col("word_posts") + _PRIOR_POSTS)
        votes = (
            word_tag_counts(posts, min_posts)
            .where(share >= min_share)
            .select("word", "hashtag", (share * _VOTE_SCALE).cast("long").alias("vote"))
        )
        popular = (
            total_counts(posts)
            .orderBy(F.desc("n"), "hashtag")
            .limit(NUM_SUGGESTIONS)
            .collect()
        )
        return cls(materialize(votes), [row["hashtag"] for row in popular])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TagSuggester":
        """Load the latest model saved at `path`."""
        snapshot = Table(spark, path, _VOTES_SCHEMA).current()
        if not snapshot.number:
            raise FileNotFoundError(f"no model has been saved under {path}")
        return cls(
            Stored(
                snapshot.read(), snapshot.marks["rows"], snapshot.marks["size_bytes"]
            ),
            snapshot.marks["popular"],
        )

    def save(self, path: str) -> None:
        """Atomically replace the model at `path`, recording its measured size for broadcast join decisions."""
        metadata = {
            "popular": self.popular,
            "rows": self.votes.rows,
            "size_bytes": self.votes.size_bytes,
        }
        Table(self.votes.frame.sparkSession, path, _VOTES_SCHEMA).replace(
            self.votes.frame, metadata
        )

    def suggest(self, posts: DataFrame) -> DataFrame:
        """Add a `suggestions` column, ranked best first. Input rows need a unique `post_id` and `words`."""
        # Repartition by post first so votes from a broadcast model are aggregated without a shuffle.
        posts = repartition_for_expansion(posts, "post_id")
        vote_totals = (
            lookup_join(
                posts.select("post_id", F.explode("words").alias("word")),
                self.votes,
                ["word"],
            )
            .groupBy("post_id", "hashtag")
            .agg(F.sum("vote").alias("votes"))
        )
        top_tags = (
            top_k(vote_totals, NUM_SUGGESTIONS, within=["post_id"], by="votes")
            .groupBy("post_id")
            .agg(collect_in_rank_order(F.col("hashtag")).alias("voted"))
        )
        candidates = F.array_union(
            F.coalesce("voted", empty_tags()), F.lit(self.popular).cast("array<string>")
        )
        return (
            posts.join(top_tags, "post_id", "left")
            .withColumn("suggestions", F.slice(candidates, 1, NUM_SUGGESTIONS))
            .drop("voted")
        )


def evaluate_suggestions(posts: DataFrame, split_ms: int) -> DataFrame:
    """Train on the posts before `split_ms`, suggest tags for the rest, and flag the hits."""
    tokenized_posts = materialize(worded_posts(posts)).frame
    is_train = F.col("timestamp_ms") < split_ms
    return (
        TagSuggester.fit(tokenized_posts.where(is_train))
        .suggest(tokenized_posts.where(~is_train))
        .select(
            "post_id",
            (F.size("hashtags") > 0).alias("tagged"),
            "suggestions",
            F.arrays_overlap("suggestions", "hashtags").alias("hit"),
        )
    )
