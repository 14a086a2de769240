"""Maintenance commands for stored data."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.cli import options as shared
from tagtide.jobs import avro_layout
from tagtide.jobs.compaction import TARGET_FILE_BYTES, compact_archive
from tagtide.jobs.expiry import ArchiveRetention
from tagtide.jobs.positions import get_archive_offsets, get_store_offsets
from tagtide.jobs.store_repair import repair_store
from tagtide.jobs.time_repair import repair_times
from tagtide.jobs.trend_table import TrendTable
from tagtide.operators.delivery import compute_consumer_lag
from tagtide.sources import files
from tagtide.sources.documents import FileCollection, open_collection
from tagtide.sources.old_archive import OldArchive
from tagtide.sources.table import unused_folders
from tagtide.streaming.counts import DailyCounts


def add_commands(subparsers) -> None:
    parser = shared.add_command(subparsers, "lag", _show_lag)
    shared.add_topic_options(parser)
    shared.add_archive_options(parser)
    shared.add_store_options(parser)
    parser.add_argument(
        "--progress", help="the consumer's progress log, which saves reading the store"
    )
    shared.add_output_options(parser)

    parser = shared.add_command(subparsers, "list-unused", _list_unused_paths)
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--table", help="a table's folder, which holds 'data' and 'versions'"
    )
    location_group.add_argument("--archive", help="an archive's folder")
    shared.add_archive_format_option(parser)

    parser = shared.add_command(subparsers, "expire-archive", _expire_archive)
    shared.add_archive_options(parser)
    parser.add_argument(
        "--cutoff", type=shared.moment, required=True, help="earlier records go"
    )

    parser = shared.add_command(subparsers, "history", _show_history)
    shared.add_archive_options(parser)
    shared.add_output_options(parser)

    parser = shared.add_command(subparsers, "repair-times", _repair_timestamps)
    shared.add_archive_options(parser)

    parser = shared.add_command(subparsers, "compact-archive", _compact_archive)
    shared.add_archive_options(parser)
    parser.add_argument(
        "--target-file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="records per file, in megabytes before compression (default: %(default)s)",
    )

    parser = shared.add_command(subparsers, "compact-counts", _compact_counts)
    parser.add_argument(
        "--path", required=True, help="the table that 'track daily-counts' maintains"
    )
    parser.add_argument(
        "--before-batch",
        type=int,
        required=True,
        help="this batch and later ones stay as they are",
    )

    parser = shared.add_command(subparsers, "repair-store", _repair_store)
    shared.add_archive_options(parser)
    parser.add_argument("--store", required=True, help="the store folder")
    parser.add_argument(
        "--documents",
        help="repair this exported table of documents into the store folder",
    )

    parser = shared.add_command(subparsers, "export-avro", _export_avro)
    shared.add_archive_options(parser)
    parser.add_argument(
        "--old-archive", required=True, help="new folder for the Avro files"
    )

    parser = shared.add_command(subparsers, "migrate-avro", _migrate_avro)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--old-archive", help="folder of Avro files in the old layout"
    )
    source_group.add_argument(
        "--datums", help="table of record_id, timestamp_avro and hashtags_avro"
    )
    shared.add_archive_options(parser)
    parser.add_argument(
        "--quarantine", required=True, help="table for the corrupt rows"
    )
    parser.add_argument("--trend-table", help="bring this table up to date afterwards")
    shared.add_trend_list_options(parser, window="1h")


def _show_lag(spark: SparkSession, options: Namespace) -> None:
    """Show each sink's consumer lag on a topic, in messages."""
    sink_offsets = {"archive": get_archive_offsets(shared.archive(spark, options))}
    if options.progress:
        sink_offsets["store"] = get_store_offsets(spark, options.progress)
    elif options.store:
        sink_offsets["store"] = open_collection(spark, options.store).read()
    shared.deliver(
        compute_consumer_lag(shared.topic(options).read(spark), sink_offsets).orderBy(
            F.desc("waiting")
        ),
        options,
    )


def _list_unused_paths(spark: SparkSession, options: Namespace) -> None:
    """List a table's or archive's unreferenced paths that can be deleted. Do not run while a job is rewriting it."""
    paths = (
        unused_folders(spark, options.table)
        if options.table
        else shared.archive(spark, options).unused_paths()
    )
    for path in paths:
        print(path)


def _expire_archive(spark: SparkSession, options: Namespace) -> None:
    """Expire old archive records, retain their daily counts, and print the paths to delete."""
    archive = shared.archive(spark, options)
    ArchiveRetention(archive).expire(options.cutoff)
    for path in archive.unused_paths():
        print(path)


def _show_history(spark: SparkSession, options: Namespace) -> None:
    """Show the full history of daily hashtag counts, covering both expired and retained records."""
    shared.deliver(ArchiveRetention(shared.archive(spark, options)).history(), options)


def _repair_timestamps(spark: SparkSession, options: Namespace) -> None:
    """Repair archived event times that are missing, in the wrong unit or implausible."""
    repair_times(shared.archive(spark, options))


def _compact_archive(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files from streaming writes into a few files per event day."""
    compact_archive(shared.archive(spark, options), options.target_file_mb << 20)


def _compact_counts(spark: SparkSession, options: Namespace) -> None:
    """Drop superseded versions from the old batches of the live count table."""
    DailyCounts(spark, options.path).log.compact(options.before_batch)


def _repair_store(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the document store with the archive: insert missing records and delete duplicates from retries."""
    documents_df = (
        spark.read.schema(schemas.STORE_DOCUMENTS).parquet(options.documents)
        if options.documents
        else None
    )
    changes_df = repair_store(
        shared.archive(spark, options).read(),
        FileCollection(spark, options.store),
        documents_df,
    )
    changes_df.groupBy("action").count().orderBy("action").show()


def _export_avro(spark: SparkSession, options: Namespace) -> None:
    """Export the archive in the legacy layout, with each field as a separate Avro datum."""
    OldArchive(spark, options.old_archive).export(shared.archive(spark, options).read())


def _migrate_avro(spark: SparkSession, options: Namespace) -> None:
    """Migrate a legacy archive into the typed archive, quarantine corrupt rows, and update the trend table."""
    if options.old_archive:
        legacy_df = OldArchive(spark, options.old_archive).read_numbered()
    else:
        legacy_df = spark.read.schema(schemas.AVRO_RECORDS).parquet(options.datums)
    quarantine = avro_layout.get_quarantine_table(spark, options.quarantine)
    source_path = files.qualify_path(spark, options.old_archive or options.datums)
    trend_table = (
        TrendTable(spark, options.trend_table, options.window, options.length)
        if options.trend_table
        else None
    )
    avro_layout.migrate_legacy_layout(
        legacy_df, shared.archive(spark, options), quarantine, source_path, trend_table
    )
