"""Tests for versioned tables, segment logs and materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tagtide.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tagtide.sources import segment_log
from tagtide.sources.segment_log import SegmentLog
from tagtide.sources.table import Table
from tests.support import assert_rows_equal, frame

SCHEMA = "n bigint, part string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/a table", SCHEMA, ["part"])


def test_new_table_is_empty(table):
    assert table.current().number == 0
    assert (
        table.read().dtypes == [("n", "bigint"), ("part", "string")]
        and table.read().collect() == []
    )


def test_publish_replaces_only_the_specified_partitions(spark, table):
    v1 = table.replace(
        frame(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA), {"kept": 1, "changed": 1}
    )
    v2 = v1.publish(
        frame(spark, [(4, "a")], SCHEMA),
        v1.folders_of("part", ["a", "b"]),
        {"changed": 2},
    )
    assert_rows_equal(table.read(), [(4, "a"), (3, "c")])
    assert table.current().marks == {"kept": 1, "changed": 2}
    assert v2.folders_of("part", ["c"]) == v1.folders_of("part", ["c"])
    assert_rows_equal(v1.read(), [(1, "a"), (2, "b"), (3, "c")])
    assert [path.rpartition("/")[2] for path in table.unused_folders()] == [
        "part=a",
        "part=b",
    ]


def test_unused_folders_excludes_unmanaged_folders(spark, tmp_path, table):
    (uncommitted_folder,) = table.stage(frame(spark, [(1, "a")], SCHEMA))
    (tmp_path / "a table" / "data" / "day=foreign").mkdir()
    assert table.unused_folders() == [
        f"{table.path}/data/{uncommitted_folder.partition('/')[0]}"
    ]


def test_latest_version_is_found_across_version_directories(
    tmp_path, table, monkeypatch
):
    monkeypatch.setattr("tagtide.sources.table._VERSIONS_PER_SHELF", 2)
    for version_number in range(1, 6):
        assert (
            table.current().commit([], marks={"last": version_number})
            == table.current()
        )
    # Simulate an empty version directory left by a crashed writer.
    (tmp_path / "a table" / "versions" / "000000003").mkdir()
    assert (table.current().number, table.current().marks) == (5, {"last": 5})


def test_staged_rows_are_invisible_until_committed(spark, table):
    staged_folders = table.stage(frame(spark, [(1, "a")], SCHEMA))
    assert table.read().collect() == []
    table.current().commit(staged_folders)
    assert_rows_equal(table.read(), [(1, "a")])


def test_publish_fails_on_write_conflict(spark, table):
    base_version = table.current()
    base_version.publish(frame(spark, [(1, "a")], SCHEMA))
    with pytest.raises(FileExistsError):
        base_version.publish(frame(spark, [(2, "a")], SCHEMA))
    assert_rows_equal(table.read(), [(1, "a")])


def test_partition_values_round_trip_through_folder_names(spark, table):
    values = ["EN", "en", "007", "a/b", "a=b", "50%25", "{x}*[", " ", "日本"]
    version = table.replace(frame(spark, list(enumerate(values)), SCHEMA))
    assert_rows_equal(table.read(), enumerate(values))
    assert all(len(version.folders_of("part", [value])) == 1 for value in values)


def test_segment_log_compacts_segments_on_append(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segment_log, "FAN_IN", 2)
    log = SegmentLog(spark, str(tmp_path), SCHEMA, ["part"], {"n": F.sum("n")})
    segment_counts = []
    for batch_id in range(5):
        log.append(
            frame(spark, [(1, "always"), (batch_id, f"once{batch_id}")], SCHEMA),
            batch_id,
            log.table.current(),
        )
        segment_counts.append(len(log.table.current().folders))
    assert segment_counts == [1, 1, 2, 1, 2]
    assert_rows_equal(
        log.read(),
        [("always", 5, 4), *((f"once{batch}", batch, batch) for batch in range(5))],
    )


def test_segment_log_without_keys_preserves_duplicates(spark, tmp_path):
    log = SegmentLog(spark, str(tmp_path), SCHEMA)
    for batch_id in range(2):
        log.append(frame(spark, [(1, "a")] * 2, SCHEMA), batch_id, log.table.current())
    log.compact(before_batch=2)
    assert len(log.table.current().folders) == 1
    assert_rows_equal(log.read(), [(1, "a", 0), (1, "a", 0), (1, "a", 1), (1, "a", 1)])


def test_materialize_reports_uncompressed_size(spark):
    wide_df = spark.range(100).select("id", F.repeat(F.lit("x"), 10_000).alias("text"))
    materialized = materialize(
        wide_df.withColumn("texts", F.array("text")), total=F.sum("id")
    )
    assert (materialized.rows, materialized.metrics) == (100, {"total": 4950})
    assert 2_000_000 < materialized.size_bytes < 2_100_000


def test_scratch_uses_shared_folder_and_discard_preserves_siblings(spark):
    sibling_dir = Path(create_scratch_folder(spark).removeprefix("file:"))
    materialized = materialize(spark.range(1))
    data_file = Path(materialized.frame.inputFiles()[0].removeprefix("file://"))
    assert (
        sibling_dir.parent == Path(get_shared_folder(spark).removeprefix("file:"))
        and sibling_dir.parent in data_file.parents
    )
    materialized.discard()
    assert sibling_dir.exists() and not data_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_results(spark):
    def exists_on_disk(materialized) -> bool:
        return Path(materialized.frame.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_result = materialize(spark.range(1))
    with scratch_scope():
        scoped_result = materialize(spark.range(1))
        assert exists_on_disk(scoped_result)
    assert exists_on_disk(unscoped_result) and not exists_on_disk(scoped_result)
