"""Commands that compute, track and show trends."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tagtide.cli import options as shared
from tagtide.functions.event_time import MAX_EVENT_TIME_MS
from tagtide.jobs.daily_counts import MergedCounts
from tagtide.jobs.trend_documents import publish_trends
from tagtide.jobs.trend_table import TrendTable
from tagtide.sources.documents import FileListCollection, open_list_collection
from tagtide.streaming.consumer import subscribe
from tagtide.streaming.counts import AllTimeTotals, DailyCounts, HeavyHitters
from tagtide.streaming.posts import LivePosts, DeduplicatedPosts
from tagtide.streaming.suggestions import SuggestedTags
from tagtide.streaming.windows import (
    ClosedWindows,
    Sessions,
    SlidingLists,
    SpikeAlerts,
    LatenessPolicy,
)

_COUNT_TRACKERS = {
    "daily-counts": DailyCounts,
    "totals": AllTimeTotals,
    "heavy-hitters": HeavyHitters,
}
_WINDOW_TRACKERS = {
    "closed-hours": ClosedWindows,
    "spikes": SpikeAlerts,
    "sliding": SlidingLists,
    "sessions": Sessions,
}
_STORED_RESULTS = {
    "trends": TrendTable,
    "trend-documents": FileListCollection,
    "merged-counts": MergedCounts,
    **_COUNT_TRACKERS,
    **_WINDOW_TRACKERS,
    "unique-posts": DeduplicatedPosts,
    "live-posts": LivePosts,
    "suggested-tags": SuggestedTags,
}


def add_commands(subparsers) -> None:
    parser = shared.add_command(subparsers, "trends", _trends)
    shared.add_archive_options(parser)
    shared.add_legacy_layout_option(parser)
    parser.add_argument("--trend-table", required=True, help="table to write")
    shared.add_trend_list_options(parser, window="1h")
    scope_group = parser.add_mutually_exclusive_group()
    shared.add_recompute_option(scope_group)
    scope_group.add_argument(
        "--as-of",
        type=shared.moment,
        help="use only what had been archived before this time",
    )
    scope_group.add_argument(
        "--refresh",
        action="store_true",
        help="only recompute the days that have gained records",
    )

    parser = shared.add_command(subparsers, "publish-trends", _publish_trends)
    parser.add_argument(
        "--trend-table", required=True, help="the table that 'trends' writes"
    )
    shared.add_store_options(parser, required=True)
    parser.add_argument(
        "--since",
        type=shared.moment,
        default=0,
        help="only windows that start at this time or later",
    )

    parser = shared.add_command(subparsers, "merge-counts", _merge_counts)
    shared.add_archive_options(parser)
    parser.add_argument("--path", required=True, help="the count table")
    parser.add_argument(
        "--until",
        type=shared.moment,
        help="merge only what had been archived before this time",
    )

    parser = shared.add_command(subparsers, "track", _track)
    parser.add_argument("kind", choices=[*_COUNT_TRACKERS, *_WINDOW_TRACKERS])
    parser.add_argument("--path", required=True, help="where the result is kept")
    shared.add_topic_options(parser)
    shared.add_start_option(parser, "earliest")
    shared.add_stream_options(parser)
    parser.add_argument(
        "--tolerance",
        type=shared.duration,
        default="30m",
        help="windows accept event times this close to the send time (default: %(default)s)",
    )
    parser.add_argument(
        "--disorder",
        type=shared.duration,
        default="0m",
        help="how long after a later-sent message one may still reach the topic (default: %(default)s)",
    )

    parser = shared.add_command(subparsers, "seed-totals", _seed_totals)
    shared.add_archive_options(parser)
    parser.add_argument("--path", required=True, help="where the totals are kept")
    parser.add_argument(
        "--cutover",
        type=shared.moment,
        required=True,
        help="the topic counts from this time on",
    )

    parser = shared.add_command(subparsers, "serve", _serve)
    parser.add_argument(
        "--path", required=True, help="the table that 'track daily-counts' maintains"
    )
    parser.add_argument(
        "--length", type=int, default=3, help="tags per day (default: %(default)s)"
    )
    parser.add_argument(
        "--since", type=shared.moment, default=0, help="only the days from this time on"
    )
    parser.add_argument(
        "--until",
        type=shared.moment,
        default=MAX_EVENT_TIME_MS,
        help="only the days before this time",
    )
    shared.add_output_options(parser)

    parser = shared.add_command(subparsers, "show", _show)
    parser.add_argument("kind", choices=_STORED_RESULTS)
    parser.add_argument("--path", required=True, help="where the result is kept")
    parser.add_argument(
        "--set-aside",
        action="store_true",
        help="the messages that a windowed tracker did not count",
    )
    shared.add_output_options(parser)


def _trends(spark: SparkSession, options: Namespace) -> None:
    """Compute the top hashtags per window from the archive and write them to the trend table."""
    trend_table = TrendTable(spark, options.trend_table, options.window, options.length)
    archive = shared.archive(spark, options)
    if options.old_layout and (options.refresh or options.as_of is not None):
        raise shared.UsageError(
            "the old layout does not tell when a record was archived; run migrate-avro first"
        )
    if options.refresh:
        trend_table.refresh(archive)
    elif options.recompute is None:
        trend_table.compute(shared.get_record_source(archive, options), options.as_of)
    else:
        trend_table.recompute(
            shared.get_record_source(archive, options), options.recompute
        )


def _publish_trends(spark: SparkSession, options: Namespace) -> None:
    """Publish the trend table to the document store as one document per window."""
    publish_trends(
        TrendTable(spark, options.trend_table),
        open_list_collection(spark, options.store),
        options.since,
    )


def _merge_counts(spark: SparkSession, options: Namespace) -> None:
    """Merge newly archived records, including late arrivals, into a table of daily counts."""
    MergedCounts(spark, options.path).merge(
        shared.archive(spark, options), options.until
    )


def _track(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update counts, trend lists, alerts or sessions from a topic."""
    if options.kind in _WINDOW_TRACKERS:
        tracker = _WINDOW_TRACKERS[options.kind](
            spark, options.path, LatenessPolicy(options.tolerance, options.disorder)
        )
    else:
        tracker = _COUNT_TRACKERS[options.kind](spark, options.path)
    stream_run = shared.build_stream_run(options)
    stream_run.execute(
        tracker.sinks(
            subscribe(spark, shared.topic(options), stream_run, options.start)
        )
    )


def _seed_totals(spark: SparkSession, options: Namespace) -> None:
    """Seed all-time totals from the archive so that 'track totals' can continue from them."""
    AllTimeTotals(spark, options.path).seed(
        shared.archive(spark, options).read(), options.cutover
    )


def _serve(spark: SparkSession, options: Namespace) -> None:
    """List each day's top hashtags from the live count table, newest day first."""
    trends_df = DailyCounts(spark, options.path).trends(
        options.length, options.since, options.until
    )
    shared.deliver(
        trends_df.orderBy(["window_start", "rank"], ascending=[False, True]), options
    )


def _show(spark: SparkSession, options: Namespace) -> None:
    """Show or export the stored results of another command."""
    if options.set_aside and options.kind not in _WINDOW_TRACKERS:
        raise shared.UsageError(
            f"only {', '.join(_WINDOW_TRACKERS)} set messages aside"
        )
    result_store = _STORED_RESULTS[options.kind](spark, options.path)
    shared.deliver(
        result_store.read_set_aside() if options.set_aside else result_store.read(),
        options,
    )
