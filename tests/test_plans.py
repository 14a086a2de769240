"""Compare plan results with their reference SQL and check the physical plans."""

import json

import pytest

from tagtide import plans
from tagtide.operators.posts import get_dated_posts
from tagtide.sources.captures import read_capture
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    get_executed_plan,
    settings,
    write_captures,
)

PLANS = plans.catalog()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if plans.get_plan_sql(plan)]
PLANS_WITHOUT_SQL = [name for name in PLANS if name not in PLANS_WITH_SQL]
AVRO_DECODING_PLANS = ["stream_avro_archive"]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_captures(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, data_dir, name):
    result_df = PLANS[name](spark, data_dir)
    assert_matches_sql(result_df, plans.get_plan_sql(PLANS[name]), data_dir)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_executed_plan(result_df)
    assert get_executed_plan(result_df).count("EvalPython") == (
        name in AVRO_DECODING_PLANS
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql_on_edge_cases(spark, odd_dir, as_if_large, name):
    assert_matches_sql(
        PLANS[name](spark, odd_dir), plans.get_plan_sql(PLANS[name]), odd_dir
    )


@pytest.mark.parametrize(
    "name", [*PLANS_WITHOUT_SQL, "consumer_job", "stream_trends_sliding"]
)
def test_plan_returns_no_rows_for_empty_captures(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", ["lateness_profile"])
def test_counters_are_zero_for_empty_captures(spark, empty_dir, name):
    assert_matches_sql(
        PLANS[name](spark, empty_dir), plans.get_plan_sql(PLANS[name]), empty_dir
    )


@pytest.mark.parametrize("name", ["wire_roundtrip"])
def test_messages_have_exactly_two_keys(spark, odd_dir, name):
    payloads = [
        json.loads(row["value"]) for row in PLANS[name](spark, odd_dir).collect()
    ]
    assert {tuple(payload) for payload in payloads} == {("timestamp", "hashtags")}
    assert {type(payload["timestamp"]) for payload in payloads} == {str, type(None)}


@pytest.mark.parametrize(
    "name", ["store_trends", "trending_caseless", "trend_timelines", "related_hashtags"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, name):
    limits = [
        line
        for line in get_executed_plan(PLANS[name](spark, tiny_dir)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any("Partial" in line for line in limits)


@pytest.mark.parametrize(
    "name", ["top_hashtags", "trend_rollup", "delivery_summary", "trend_rank_moves"]
)
def test_totals_are_computed_in_a_single_scan(spark, tiny_dir, name):
    result_df = PLANS[name](spark, tiny_dir)
    result_df.collect()
    assert get_final_plan(result_df).count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("hashtag_counts", "timestamp_ms"),
        ("trends_by_language", "indices"),
        ("topic_offset_gaps", "msg_value"),
    ],
)
def test_unused_columns_are_pruned(spark, tiny_dir, name, unread):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = [
            line
            for line in get_executed_plan(PLANS[name](spark, tiny_dir)).splitlines()
            if "ReadSchema" in line
        ]
    assert scans and not any(
        unread in line.partition("ReadSchema")[2] for line in scans
    )


def test_post_text_is_shuffled_only_for_duplicate_posts(spark, data_dir):
    plan = get_executed_plan(
        get_dated_posts(read_capture(spark, data_dir, "posts"), "post_text")
    )
    (shuffle,) = (line for line in plan.splitlines() if "hashpartitioning" in line)
    assert "post_text" not in shuffle and "LeftSemi" in plan.partition(shuffle)[2]
