"""Tests for the batch maintenance jobs, including recovery from simulated crashes."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions.event_time import DAY_MS
from tagtide.jobs.compaction import compact_archive
from tagtide.jobs.daily_counts import MergedCounts, diff_counts
from tagtide.sources.archive import Archive
from tagtide.sources.table import Table, Version
from tests.support import (
    MONDAY,
    MicroBatchSource,
    assert_rows_equal,
    crash_once_after,
    frame,
    records,
    collect_tuples,
    ms_to_utc,
)

TUESDAY = MONDAY + DAY_MS
WEDNESDAY = MONDAY + 2 * DAY_MS


@pytest.fixture
def archived(spark, tmp_path) -> MicroBatchSource:
    return MicroBatchSource(spark, tmp_path / "archive", schemas.ARCHIVE_RECORDS)


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, f"{tmp_path}/archive")


def count_files_per_day(df) -> dict[str, int]:
    return dict(
        collect_tuples(
            df.withColumn("file", F.input_file_name())
            .groupBy("day")
            .agg(F.count_distinct("file"))
        )
    )


def backdate_sink_log(batch_log: Path, offset_ms: int) -> None:
    version, *entries = batch_log.read_text().splitlines()
    backdated = (
        {**entry, "modificationTime": entry["modificationTime"] - offset_ms}
        for entry in map(json.loads, entries)
    )
    batch_log.write_text("\n".join([version, *map(json.dumps, backdated)]))
    batch_log.with_name(f".{batch_log.name}.crc").unlink(missing_ok=True)


def test_archive_read_prunes_earlier_day_partitions(spark, tmp_path, archive):
    rows = [
        (MONDAY, ["a"]),
        (TUESDAY + 4, ["b"]),
        (TUESDAY + 5, None),
        (10**13 - 1, []),
        (10**13, ["c"]),
        (None, []),
    ]
    archive.load(records(spark, rows))
    for day in ("2024-03-04", "undated"):
        # Corrupt a file so the read fails unless this partition is pruned.
        next(tmp_path.glob(f"archive/**/day={day}/*.parquet")).write_bytes(
            b"no parquet"
        )
    assert_rows_equal(
        archive.read(TUESDAY + 5).select("timestamp_ms", "hashtags"), rows[2:4]
    )


@pytest.mark.parametrize(
    "crash_after",
    [(Table, "stage"), (Version, "commit")],
    ids=["half written", "fully written"],
)
def test_merge_counts_each_record_exactly_once(
    spark, tmp_path, archived, archive, monkeypatch, crash_after
):
    counts = MergedCounts(spark, f"{tmp_path}/counts")
    archived.deliver(
        (ms_to_utc(9), MONDAY, ["a", "b"]),
        (ms_to_utc(9), TUESDAY, ["a"]),
        (ms_to_utc(10), MONDAY, ["a", "c"]),
    )
    counts.merge(archive, until_ms=10)
    first_version = counts.table.current()
    first_counts_df = counts.read()

    crash_once_after(monkeypatch, *crash_after)
    with pytest.raises(ConnectionError):
        counts.merge(archive)
    for until_ms in (None, 10, None):
        counts.merge(archive, until_ms)
    expected = [
        (ms_to_utc(MONDAY), "a", 2, 1, "updated"),
        (ms_to_utc(MONDAY), "b", 1, 1, "unchanged"),
        (ms_to_utc(MONDAY), "c", 1, 0, "inserted"),
        (ms_to_utc(TUESDAY), "a", 1, 1, "unchanged"),
    ]
    assert_rows_equal(diff_counts(first_counts_df, counts.read()), expected)
    assert counts.table.current().folders_of(
        "day", ["2024-03-05"]
    ) == first_version.folders_of("day", ["2024-03-05"])


def test_compaction_splits_identical_rows_by_target_file_size(archived, archive):
    archived.deliver(
        *[(ms_to_utc(0), MONDAY, ["copy"])] * 5000, (ms_to_utc(0), None, None)
    )
    compact_archive(archive, target_file_bytes=100_000)
    file_counts = count_files_per_day(archive.packed.read())
    assert file_counts["undated"] == 1 and 4 <= file_counts["2024-03-04"] <= 8
    assert archive.read().count() == 5001


def test_compaction_is_not_committed_on_record_count_mismatch(
    archived, archive, monkeypatch
):
    archived.deliver((ms_to_utc(0), MONDAY, ["a"]), (ms_to_utc(0), MONDAY + 1, ["b"]))
    original_stage = Table.stage
    monkeypatch.setattr(
        Table,
        "stage",
        lambda table, df: original_stage(
            table, df.where(F.col("timestamp_ms") == MONDAY)
        ),
    )
    with pytest.raises(RuntimeError, match="record counts"):
        compact_archive(archive)
    assert_rows_equal(archive.read().select("hashtags"), [(["a"],), (["b"],)])
