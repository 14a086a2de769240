"""Tests for the consumer across failures and restarts. Malformed messages and outages are simulated."""

import threading
import time
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest
from tagtide.operators.messages import decode
from tagtide.plans.consumption import stream_progress_report
from tagtide.sources.archive import Archive
from tagtide.sources.table import Table
from tagtide.streaming.runner import StreamRun
from tests.support import (
    MONDAY,
    FakeTopic,
    captured,
    settings,
    collect_tuples,
    ms_to_utc,
    write_captures,
)


@pytest.fixture
def log(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "topic")


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(f"{tmp_path}/checkpoints")


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, f"{tmp_path}/hashtags")


def get_partition_offsets(sink) -> list[tuple]:
    return sorted(collect_tuples(sink.read().select("msg_partition", "msg_offset")))


def assert_progress_covers_the_topic(spark, data_dir: str) -> None:
    reports = sorted(
        collect_tuples(stream_progress_report(spark, data_dir)),
        key=lambda report: (report[1], report[0]),
    )
    messages = [
        row for row in captured(data_dir, "topic_messages") if row["topic"] == "tweets"
    ]
    assert len({report[0] for report in reports}) >= 2
    assert sum(report[4] for report in reports) == len(messages)
    for _, partition, first_offset, last_offset, row_count, max_sent_at in reports:
        batch_messages = [
            row
            for row in messages
            if row["msg_partition"] == partition
            and first_offset <= row["msg_offset"] <= last_offset
        ]
        assert (row_count, max_sent_at) == (
            len(batch_messages),
            max(row["sent_at"] for row in batch_messages),
        )
    for _, partition_reports in groupby(reports, key=lambda report: report[1]):
        assert all(
            previous[3] < current[2]
            for previous, current in pairwise(partition_reports)
        )


def test_progress_covers_captured_topic(spark, data_dir):
    assert_progress_covers_the_topic(spark, data_dir)


@pytest.mark.parametrize(
    "places",
    [[(0, 5), (1, 5)], [(0, offset) for offset in range(40)]],
    ids=["two", "many"],
)
def test_progress_follows_offset_order_regardless_of_send_time(spark, tmp_path, places):
    rows = [
        (partition, offset, ms_to_utc(MONDAY - offset), None, "tweets")
        for partition, offset in places
    ]
    assert_progress_covers_the_topic(
        spark, write_captures(tmp_path, topic_messages=rows)
    )
