"""Shared CLI options and helpers that build objects from their parsed values."""

import re
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.event_time import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from tagtide.jobs.avro_layout import DecodedArchive
from tagtide.jobs.trend_table import RecordSource
from tagtide.operators.feed import DEFAULT_LANGUAGE
from tagtide.operators.trends import DEFAULT_TOP_K
from tagtide.sources.archive import Archive
from tagtide.sources.old_archive import OldArchive
from tagtide.sources.topic import DEFAULT_TOPIC, FileTopic, KafkaTopic, Topic
from tagtide.streaming.consumer import START_POSITIONS
from tagtide.streaming.runner import StreamRun

_LOG_LEVELS = ("OFF", "ERROR", "WARN", "INFO", "DEBUG")
_UNITS_MS = {"ms": 1, "s": 1000, "m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS}
DURATION_PATTERN = re.compile(rf"([0-9]+)({'|'.join(_UNITS_MS)})")


class UsageError(Exception):
    """Raised for an invalid combination of options that argparse cannot detect."""


def add_command(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand, using the docstring of `handler` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    parser.add_argument(
        "--log-level",
        choices=_LOG_LEVELS,
        default="WARN",
        help="of Spark (default: %(default)s)",
    )
    return parser


def require_options(options: Namespace, *names: str) -> None:
    missing = [
        f"--{name.replace('_', '-')}"
        for name in names
        if getattr(options, name) is None
    ]
    if missing:
        raise UsageError(f"{options.command} needs {', '.join(missing)} here")


def moment(text: str) -> int:
    """Parse an epoch millisecond value or an ISO date or timestamp (UTC) into epoch milliseconds."""
    return int(text) if re.fullmatch(r"-?[0-9]+", text) else epoch_ms(text)


def duration(text: str) -> int:
    """Parse a duration such as 90s, 15m, 1h or 2d into milliseconds."""
    match = DURATION_PATTERN.fullmatch(text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is no duration such as 15m, 1h or 2d")
    return int(match[1]) * _UNITS_MS[match[2]]


def add_feed_options(parser: ArgumentParser) -> None:
    parser.add_argument("--feed", required=True, help="file or folder of feed lines")
    parser.add_argument(
        "--feed-format",
        default="parquet",
        help="'text' for plain JSON lines (default: %(default)s)",
    )
    language_group = parser.add_mutually_exclusive_group()
    language_group.add_argument(
        "--language",
        default=DEFAULT_LANGUAGE,
        help="language to keep (default: %(default)s)",
    )
    language_group.add_argument(
        "--all-languages",
        dest="language",
        action="store_const",
        const=None,
        help="keep every language",
    )


def add_logs_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--logs",
        action=BooleanOptionalAction,
        default=False,
        help="show each batch on the console",
    )


def add_topic_options(parser: ArgumentParser) -> None:
    location_group = parser.add_mutually_exclusive_group()
    location_group.add_argument(
        "--brokers", nargs="+", metavar="HOST:PORT", help="Kafka brokers"
    )
    location_group.add_argument(
        "--topic-path", help="folder or captured log to use in place of Kafka"
    )
    parser.add_argument(
        "--topic",
        default=DEFAULT_TOPIC,
        help="name of the topic (default: %(default)s)",
    )
    parser.add_argument(
        "--retries", type=int, help="how often a failed send to Kafka is repeated"
    )


def topic(options: Namespace) -> Topic:
    if options.brokers:
        return KafkaTopic(options.brokers, options.topic, options.retries)
    if options.topic_path:
        return FileTopic(options.topic_path, options.topic)
    raise UsageError(f"{options.command} needs --brokers or --topic-path")


def add_start_option(parser: ArgumentParser, default: str) -> None:
    parser.add_argument(
        "--start",
        choices=START_POSITIONS,
        default=default,
        help="where a first start begins (default: %(default)s)",
    )


def add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoints", help="folder for read positions; give the same one to resume"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval",
        type=duration,
        default="1m",
        help="time between batches (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="work off what has arrived, then end"
    )


def build_stream_run(options: Namespace) -> StreamRun:
    require_options(options, "checkpoints")
    return StreamRun(
        options.checkpoints, None if options.once else options.interval / 1000
    )


def add_archive_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive",
        required=True,
        help="the archive folder, such as hdfs:///data/hashtags",
    )
    add_archive_format_option(parser)


def add_archive_format_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive-format",
        default="parquet",
        help="parquet, orc, json or avro (default: %(default)s)",
    )


def archive(spark: SparkSession, options: Namespace) -> Archive:
    return Archive(spark, options.archive, options.archive_format)


def add_legacy_layout_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--old-layout",
        action="store_true",
        help="the archive is Avro files with each field a datum",
    )


def get_record_source(archive: Archive, options: Namespace) -> RecordSource:
    """Return the archive, or a decoded view of it if it uses the legacy layout."""
    return (
        DecodedArchive(OldArchive(archive.spark, archive.path).read_datums())
        if options.old_layout
        else archive
    )


def add_store_options(parser: ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--store",
        required=required,
        help="the document store: a MongoDB URI or a folder",
    )


def add_trend_list_options(parser: ArgumentParser, window: str) -> None:
    parser.add_argument(
        "--window",
        type=duration,
        default=window,
        help="window width (default: %(default)s)",
    )
    parser.add_argument(
        "--length",
        type=int,
        default=DEFAULT_TOP_K,
        help="tags per list (default: %(default)s)",
    )


def add_recompute_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--recompute",
        type=moment,
        metavar="FROM",
        help="only recompute the trend table from this time on (epoch ms or ISO); 0 means everything",
    )


def add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the whole result as Parquet to this new folder instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show (default: %(default)s)"
    )


def deliver(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
