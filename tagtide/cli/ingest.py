"""Commands that ingest feed data into the archive."""

import json
from argparse import Namespace

from pyspark.sql import SparkSession

from tagtide import schemas
from tagtide.cli import options as shared
from tagtide.jobs.messages import Backfill, FeedQuarantine, republish
from tagtide.jobs.trend_table import TrendTable
from tagtide.sources.archive import Archive
from tagtide.sources.captures import stream_feed
from tagtide.sources.documents import open_collection
from tagtide.sources.old_archive import OldArchive
from tagtide.streaming.chain import Chain
from tagtide.streaming.consumer import (
    ARCHIVE_FOLDER,
    consumer_sinks,
    recovery_sinks,
    subscribe,
)
from tagtide.streaming.producer import run_producer


def add_commands(subparsers) -> None:
    parser = shared.add_command(subparsers, "produce", _produce)
    shared.add_feed_options(parser)
    shared.add_topic_options(parser)
    shared.add_stream_options(parser)
    shared.add_logs_option(parser)

    parser = shared.add_command(subparsers, "consume", _consume)
    shared.add_topic_options(parser)
    shared.add_start_option(parser, "latest")
    parser.add_argument(
        "--archive-root", help=f"records go to the folder '{ARCHIVE_FOLDER}' in it"
    )
    shared.add_archive_format_option(parser)
    shared.add_legacy_layout_option(parser)
    shared.add_store_options(parser)
    parser.add_argument(
        "--quarantine",
        help="set broken messages aside here instead of keeping them as nulls",
    )
    parser.add_argument(
        "--progress", help="record here which offsets each of the store's batches took"
    )
    shared.add_stream_options(parser)
    shared.add_logs_option(parser)
    shared.add_recompute_option(parser)
    parser.add_argument("--trend-table", help="the table that --recompute works on")
    shared.add_trend_list_options(parser, window="1h")

    parser = shared.add_command(subparsers, "chain", _run_pipeline)
    shared.add_feed_options(parser)
    parser.add_argument(
        "--folder",
        required=True,
        help="holds topic, archive, trend table and checkpoints",
    )
    shared.add_trend_list_options(parser, window="1d")
    shared.add_logs_option(parser)

    parser = shared.add_command(subparsers, "backfill", _backfill)
    parser.add_argument("--posts", required=True, help="table of decoded posts")
    parser.add_argument("--messages", required=True, help="table to write")
    parser.add_argument("--language", help="only this language (default: all)")

    parser = shared.add_command(subparsers, "validate-feed", _validate_feed)
    parser.add_argument("--feed", required=True, help="table of feed lines")
    parser.add_argument(
        "--quarantine", required=True, help="table for the rejected lines"
    )

    parser = shared.add_command(subparsers, "republish", _republish)
    shared.add_archive_options(parser)
    parser.add_argument(
        "--since", type=shared.moment, help="only records from this event time on"
    )
    shared.add_topic_options(parser)

    parser = shared.add_command(subparsers, "recover", _recover_legacy_messages)
    parser.add_argument(
        "--quarantine", required=True, help="the quarantine of a consumer"
    )
    shared.add_topic_options(parser)
    shared.add_stream_options(parser)


def _produce(spark: SparkSession, options: Namespace) -> None:
    """Publish the feed's tagged posts to a topic; rejected lines go to TOPIC.rejects."""
    feed_df = stream_feed(spark, options.feed, options.feed_format)
    counters = run_producer(
        feed_df,
        shared.topic(options),
        shared.build_stream_run(options),
        options.language,
        options.logs,
    )
    print(json.dumps(counters))


def _consume(spark: SparkSession, options: Namespace) -> None:
    """Consume messages from a topic and write them to the archive and the document store."""
    if not options.store or options.old_layout or options.recompute is not None:
        shared.require_options(options, "archive_root")
    if options.progress:
        shared.require_options(options, "store")
    root = options.archive_root
    archive = (
        Archive(spark, f"{root.rstrip('/')}/{ARCHIVE_FOLDER}", options.archive_format)
        if root
        else None
    )
    if options.recompute is not None:
        shared.require_options(options, "trend_table")
        trend_table = TrendTable(
            spark, options.trend_table, options.window, options.length
        )
        trend_table.recompute(
            shared.get_record_source(archive, options), options.recompute
        )
        return
    if options.old_layout:
        archive = OldArchive(spark, archive.path)
    stream_run = shared.build_stream_run(options)
    messages_df = subscribe(spark, shared.topic(options), stream_run, options.start)
    store = open_collection(spark, options.store) if options.store else None
    stream_run.execute(
        consumer_sinks(
            messages_df,
            archive,
            store,
            options.quarantine,
            options.progress,
            options.logs,
        )
    )


def _run_pipeline(spark: SparkSession, options: Namespace) -> None:
    """Process new feed data end to end: publish it, archive it and update the trend table."""
    pipeline = Chain(spark, options.folder, options.window, options.length)
    print(
        json.dumps(
            pipeline.run(
                stream_feed(spark, options.feed, options.feed_format),
                options.language,
                options.logs,
            )
        )
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill messages from captured posts, partitioned by language."""
    posts_df = spark.read.schema(schemas.POSTS).parquet(options.posts)
    Backfill(spark, options.messages).write(posts_df, options.language)


def _validate_feed(spark: SparkSession, options: Namespace) -> None:
    """Count a captured feed's lines by route and quarantine the rejected ones."""
    feed_df = spark.read.schema(schemas.FEED_LINES).parquet(options.feed)
    routes_df = FeedQuarantine(spark, options.quarantine).validate(feed_df)
    routes_df.groupBy("route", "reason").count().orderBy("route", "reason").show()


def _republish(spark: SparkSession, options: Namespace) -> None:
    """Replay archived records to a topic for a new consumer."""
    republish(shared.archive(spark, options).read(options.since), shared.topic(options))


def _recover_legacy_messages(spark: SparkSession, options: Namespace) -> None:
    """Convert a consumer's quarantined legacy messages to the current format and publish them to a topic."""
    shared.build_stream_run(options).execute(
        recovery_sinks(spark, options.quarantine, shared.topic(options))
    )
