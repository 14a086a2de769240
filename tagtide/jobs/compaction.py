"""Compacts the small files that streaming writes to the archive into a few files per day."""

import math
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tagtide.functions.event_time import day_name
from tagtide.scratch import estimate_row_bytes
from tagtide.sources.archive import Archive, write_time_upper_bound

TARGET_FILE_BYTES = 512 << 20


def compact_archive(
    archive: Archive, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite each day partition that has new records into files of about the target uncompressed size.

    The new files are committed atomically, and only if every day's record count is unchanged.
    The consumer can keep appending concurrently. The small files are not deleted.
    """
    snapshot = archive.packed.current()
    appended = archive.appended_after(snapshot).withColumn(
        "day", day_name(F.col("timestamp_ms"))
    )
    appended_stats = _collect_day_stats(appended)
    if not appended_stats:
        return
    partitions = snapshot.folders_of("day", (row["day"] for row in appended_stats))
    existing = archive.packed.read(partitions)

    expected_counts = Counter()
    bytes_by_day = Counter()
    for row in appended_stats + _collect_day_stats(existing):
        expected_counts[row["day"]] += row["records"]
        bytes_by_day[row["day"]] += row["bytes"]
    files_by_day = {
        day: math.ceil(size / target_file_bytes) for day, size in bytes_by_day.items()
    }
    staged = archive.packed.stage(
        _repartition_by_output_file(appended.unionByName(existing), files_by_day)
    )

    if (
        dict(archive.packed.read(staged).groupBy("day").count().collect())
        != expected_counts
    ):
        raise RuntimeError(
            f"compaction of {archive.path} changed record counts; readers keep the old files"
        )
    snapshot.commit(
        staged,
        partitions,
        marks={"packed_until_ms": max(row["until_ms"] for row in appended_stats)},
    )


def _collect_day_stats(records: DataFrame) -> list[Row]:
    """Collect one row of statistics per day partition. The valid event time range bounds the result size."""
    aggregates = F.count("*").alias("records"), F.sum(
        estimate_row_bytes(records)
    ).alias("bytes")
    return (
        records.groupBy("day")
        .agg(*aggregates, write_time_upper_bound().alias("until_ms"))
        .collect()
    )


def _repartition_by_output_file(
    records: DataFrame, files_by_day: dict[str, int]
) -> DataFrame:
    """Distribute each day's rows across its files by hashed scan position, so duplicates do not cause skew."""
    *first_file_ids, total_files = accumulate(files_by_day.values(), initial=0)
    plan = pa.table(
        {
            "day": list(files_by_day),
            "files": list(files_by_day.values()),
            "first_file": first_file_ids,
        }
    )
    file_id = F.col("first_file") + F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.col("files")
    )
    return (
        records.join(F.broadcast(records.sparkSession.createDataFrame(plan)), "day")
        .withColumn("file", file_id.cast("int"))
        .repartitionById(total_files, "file")
    )
