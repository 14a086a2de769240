"""Readers for captured tables, stored in one folder as `NAME.parquet` for each name in `schemas.CAPTURES`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions.event_time import to_utc
from tagtide.sources import files

# Process a backlog in micro-batches of this size so that a failure replays only one batch.
BATCH_BYTES = 64 << 30
_ROW_GROUP_BYTES = 128 << 20


def capture_path(data_dir: str, name: str) -> str:
    """Return the path of a captured table, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured table with its declared schema."""
    return spark.read.schema(schemas.CAPTURES[name]).parquet(
        capture_path(data_dir, name)
    )


def read_for_parsing(
    spark: SparkSession, data_dir: str, name: str, partition_key: str
) -> DataFrame:
    """Read a captured table for expensive parsing, repartitioning it if it is a single file too small to split."""
    df = read_capture(spark, data_dir, name)
    path = capture_path(data_dir, name)
    if (
        files.is_file(spark, path)
        and files.total_bytes(spark, path) <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, partition_key)
    return df


def stream_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured table as a stream, with no ordering guarantee."""
    return stream_files(spark, capture_path(data_dir, name), schemas.CAPTURES[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or the files in a folder as they arrive, oldest first."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so build a glob that matches just this file.
        folder, slash, name = path.rpartition("/")
        path = f"{files.escape_glob(folder)}{slash}{{{files.escape_glob(name)}}}"
    return (
        spark.readStream.format(files.resolve_data_source(file_format))
        .schema(schema)
        .options(**rate_limit)
        .load(path)
    )


def stream_feed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the raw feed as a stream of (line_id, received_at, raw_line).

    With the 'text' format, files are read as JSON Lines: `received_at` is the file's modification
    time, and `line_id` is a hash of the file path and line content.
    """
    if file_format != "text":
        return stream_files(spark, path, schemas.FEED_LINES, file_format)
    return stream_files(spark, path, "value string", file_format).select(
        F.xxhash64("_metadata.file_path", "value").alias("line_id"),
        to_utc(F.unix_millis("_metadata.file_modification_time")).alias("received_at"),
        F.col("value").alias("raw_line"),
    )
