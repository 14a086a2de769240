"""Tests comparing approximate aggregations with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tagtide.functions.event_time import DAY_MS, HOUR_MS
from tagtide.operators import sketches
from tagtide.plans import estimates, sql
from tagtide.plans.trends import TREND_ROLLUP_SQL
from tests.support import MONDAY, captured, run_sql, collect_tuples, ms_to_utc


@pytest.fixture(params=["data_dir", "odd_dir"])
def captures(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_hashtags_within_error_bounds(spark, captures):
    query = f"SELECT grain, window_start, sum(n)::BIGINT, count(*) FROM ({TREND_ROLLUP_SQL}) GROUP BY ALL"
    exact = {row[:3]: row[3] for row in collect_tuples(run_sql(query, captures))}
    estimated = collect_tuples(estimates.approx_distinct_hashtags(spark, captures))
    assert sorted(row[:3] for row in estimated) == sorted(exact)
    assert all(
        row[3] >= 1 and abs(row[3] - exact[row[:3]]) <= max(2, 0.05 * exact[row[:3]])
        for row in estimated
    )


def test_hourly_sketches_are_compact_and_mergeable(spark):
    hour = F.col("id") % 2
    tag = F.floor(F.col("id") * 2 / 3).cast("string")
    records_df = spark.range(600_000).select(
        (MONDAY + hour * HOUR_MS).alias("timestamp_ms"), F.array(tag).alias("hashtags")
    )
    hourly_df = sketches.build_hourly_tag_sketches(records_df)
    assert all(len(row["tags"]) < 20_000 for row in hourly_df.collect())
    exact = {"hour": 300_000, "day": 400_000, "week": 400_000}
    assert all(
        abs(row[3] / exact[row[0]] - 1) < 0.05
        for row in collect_tuples(sketches.distinct_tags(hourly_df))
    )


def test_approx_reach_within_error_bounds(spark, captures):
    authors = defaultdict(list)
    query = f"SELECT timestamp_ms // {DAY_MS}, hashtag, author_id FROM {sql.unnest_tags(sql.DATED_POSTS)}"
    for day, tag, author in collect_tuples(run_sql(query, captures)):
        authors[ms_to_utc(day * DAY_MS), tag].append(author)
    estimated = collect_tuples(estimates.approx_hashtag_reach(spark, captures))
    assert sorted(row[:3] for row in estimated) == sorted(
        (*key, len(post_authors)) for key, post_authors in authors.items()
    )
    for day, tag, _, reach in estimated:
        exact = len(
            {
                author
                for days_ago in range(7)
                for author in authors.get((day - timedelta(days=days_ago), tag), ())
            }
        )
        assert reach >= 1 and abs(reach - exact) <= max(1, 0.05 * exact)


def assert_frequency_bounds(estimated: list[tuple], exact: Counter) -> None:
    total = exact.total()
    assert all(
        exact[tag] <= estimate <= total == reported_total
        for tag, estimate, reported_total in estimated
    )
    assert sum(
        estimate - exact[tag] > total / 10_000 for tag, estimate, _ in estimated
    ) <= 0.01 * len(estimated)


def test_approx_frequencies_within_error_bounds(spark, captures):
    tag_lists = [row["hashtags"] or () for row in captured(captures, "archive_records")]
    queried_tags = collect_tuples(
        run_sql(f"SELECT DISTINCT unnest({sql.POST_TAGS}) FROM posts", captures)
    )
    estimated = collect_tuples(estimates.approx_hashtag_frequency(spark, captures))
    assert sorted(row[:1] for row in estimated) == sorted(queried_tags)
    assert_frequency_bounds(
        estimated, Counter(tag for tags in tag_lists for tag in tags if tag is not None)
    )


def test_frequency_sketch_size_is_bounded_at_high_cardinality(spark):
    tag = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    sketch_df = sketches.build_frequency_sketch(
        spark.range(900_000).select(F.array(tag).alias("hashtags"))
    )
    assert sketch_df.count() <= 4 << 16
    estimated_df = sketches.estimate_frequencies(
        spark.range(899_000, 901_000).select(tag.alias("hashtag")), sketch_df
    )
    exact = Counter(
        "hot" if row_id % 3 == 0 else str(row_id) for row_id in range(900_000)
    )
    assert_frequency_bounds(collect_tuples(estimated_df), exact)


def test_approx_lag_quantiles_within_error_bounds(spark, captures):
    lags = defaultdict(list)
    for row in captured(captures, "archive_records"):
        if row["timestamp_ms"] is not None and 0 <= row["timestamp_ms"] < 10**13:
            lag = (row["written_at"] - ms_to_utc(row["timestamp_ms"])) // timedelta(
                milliseconds=1
            )
            lags[row["written_at"].date()].append(lag)
    estimated = sorted(collect_tuples(estimates.approx_lag_quantiles(spark, captures)))
    expected_keys = [
        (day, percentile, len(lags[day]))
        for day in sorted(lags)
        for percentile in (50, 90, 95, 99)
    ]
    assert [row[:3] for row in estimated] == expected_keys
    assert estimated == sorted(estimated, key=lambda row: (row[0], row[3]))
    for day, percentile, row_count, value in estimated:
        assert value in lags[day]
        assert (
            100 * sum(lag < value for lag in lags[day])
            <= (percentile + 0.5) * row_count
        )
        assert (
            100 * sum(lag <= value for lag in lags[day])
            >= (percentile - 0.5) * row_count
        )
