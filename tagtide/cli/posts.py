"""Commands that process decoded posts, which still include their ID and text."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tagtide import schemas
from tagtide.cli import options as shared
from tagtide.learning.suggestion import TagSuggester
from tagtide.learning.words import worded_posts
from tagtide.operators.posts import tagged
from tagtide.sources.captures import stream_files
from tagtide.streaming.posts import LivePosts, DeduplicatedPosts
from tagtide.streaming.suggestions import SuggestedTags


def add_commands(subparsers) -> None:
    parser = shared.add_command(subparsers, "dedup-posts", _dedup_posts)
    parser.add_argument(
        "--posts", required=True, help="file or folder of decoded posts"
    )
    parser.add_argument("--path", required=True, help="where the records go")
    shared.add_stream_options(parser)

    parser = shared.add_command(subparsers, "apply-deletes", _apply_deletes)
    parser.add_argument(
        "--posts", required=True, help="file or folder of decoded posts"
    )
    parser.add_argument(
        "--notices", required=True, help="file or folder of delete notices"
    )
    parser.add_argument(
        "--path", required=True, help="where the surviving posts are kept"
    )
    shared.add_stream_options(parser)

    parser = shared.add_command(subparsers, "train-suggester", _train_suggester)
    parser.add_argument("--posts", required=True, help="table of decoded posts")
    parser.add_argument("--model", required=True, help="where the model is saved")

    parser = shared.add_command(subparsers, "suggest-tags", _suggest_tags)
    parser.add_argument(
        "--posts", required=True, help="file or folder of decoded posts"
    )
    parser.add_argument(
        "--model", required=True, help="what 'train-suggester' has saved"
    )
    parser.add_argument("--path", required=True, help="where the suggestions are kept")
    shared.add_stream_options(parser)


def _dedup_posts(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate a stream of posts, writing one record per tagged post."""
    posts_df = stream_files(spark, options.posts, schemas.POSTS)
    shared.build_stream_run(options).execute(
        DeduplicatedPosts(spark, options.path).sinks(posts_df)
    )


def _apply_deletes(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of tagged posts, permanently removing those with a delete notice."""
    posts_df = stream_files(spark, options.posts, schemas.POSTS)
    deletes_df = stream_files(spark, options.notices, schemas.DELETE_NOTICES)
    shared.build_stream_run(options).execute(
        LivePosts(spark, options.path).sinks(posts_df, deletes_df)
    )


def _train_suggester(spark: SparkSession, options: Namespace) -> None:
    """Train a hashtag suggestion model on the words in tagged posts and save it."""
    posts_df = spark.read.schema(schemas.POSTS).parquet(options.posts)
    TagSuggester.fit(worded_posts(tagged(posts_df))).save(options.model)


def _suggest_tags(spark: SparkSession, options: Namespace) -> None:
    """Suggest hashtags for a stream's untagged posts, which the producer drops."""
    posts_df = stream_files(spark, options.posts, schemas.POSTS)
    shared.build_stream_run(options).execute(
        SuggestedTags(spark, options.path).sinks(posts_df, options.model)
    )
