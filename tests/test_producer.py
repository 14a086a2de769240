"""Tests for the producer and the end-to-end pipeline. Malformed feed lines are synthetic."""

import json

import pytest

from tagtide import schemas
from tagtide.jobs.messages import Backfill, FeedQuarantine
from tagtide.sources.topic import FileTopic
from tests.support import (
    MONDAY,
    MicroBatchSource,
    assert_rows_equal,
    frame,
    post,
    make_post_line,
    ms_to_utc,
)


def make_feed_rows(first_id: int, *lines: str | None) -> list[tuple]:
    return [
        (line_id, ms_to_utc(MONDAY), line)
        for line_id, line in enumerate(lines, start=first_id)
    ]


def sent(spark, topic: FileTopic) -> list[dict]:
    messages = [json.loads(row["msg_value"]) for row in topic.read(spark).collect()]
    return sorted(messages, key=lambda message: message["hashtags"])


@pytest.fixture
def feed(spark, tmp_path) -> MicroBatchSource:
    return MicroBatchSource(spark, tmp_path / "feed", schemas.FEED_LINES)


def test_backfill_overwrites_only_the_target_language_partition(spark, tmp_path):
    backfill = Backfill(spark, str(tmp_path))
    posts_df = frame(
        spark,
        [post(1, ["a"], "n/a", lang="en")] * 2 + [post(2, ["b\n"], None, lang="")],
        schemas.POSTS,
    )
    for _ in range(2):
        backfill.write(posts_df)
        assert_rows_equal(
            backfill.read(),
            [("en", "n/a", ["a"]), ("en", "n/a", ["a"]), ("und", None, ["b\n"])],
        )
    assert sorted(
        folder.rpartition("/")[2] for folder in backfill.table.current().folders
    ) == ["lang=en", "lang=und"]

    backfill.write(
        frame(
            spark, [post(3, ["c"], lang="en"), post(4, ["d"], lang="EN")], schemas.POSTS
        ),
        "en",
    )
    assert_rows_equal(backfill.read(), [("en", "0", ["c"]), ("und", None, ["b\n"])])


def test_validation_quarantines_rejected_lines_unchanged(spark, tmp_path):
    quarantine = FeedQuarantine(spark, str(tmp_path))
    routes_df = quarantine.validate(
        frame(
            spark,
            make_feed_rows(0, make_post_line(["a"]), ' {"cut\r', None),
            schemas.FEED_LINES,
        )
    )
    assert_rows_equal(
        routes_df,
        [(0, "ok", None), (1, "reject", "not_object"), (2, "reject", "not_object")],
    )
    assert_rows_equal(
        quarantine.read(), [(1, "not_object", ' {"cut\r'), (2, "not_object", None)]
    )
