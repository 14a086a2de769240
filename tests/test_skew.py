"""Tests for joins and running aggregates on heavily skewed keys."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tagtide.operators.cooccurrence import cooccurrence_edges
from tagtide.operators.ranking import top_k
from tagtide.operators.skew import (
    BROADCAST_BYTES_SETTING,
    is_crowded,
    lookup_join,
    deduplicate_by_key,
    split_lookup_join,
    deduplicate_within_batches,
    with_row_index,
    with_preceding_max,
)
from tagtide.scratch import materialize
from tests.support import (
    assert_rows_equal,
    frame,
    get_executed_plan,
    records,
    settings,
    measure_shuffle_bytes,
    collect_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, both_join_paths, how):
    keys = ["hot"] * 50 + ["absent"] * 5 + ["cold", "twice", "twice", None, None]
    df = frame(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "key string, value int"
    )
    lookup_df = frame(
        spark,
        [("hot", 1), ("cold", 2), ("twice", 3), ("twice", 4), (None, 5)],
        "key string, found int",
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


def test_lookup_is_broadcast_only_below_threshold(spark):
    df = spark.range(10)
    lookup_df = spark.range(1000).withColumn("text", F.repeat(F.lit("x"), 1000))
    with settings(spark, {BROADCAST_BYTES_SETTING: "2000000"}):
        assert "Broadcast" in get_executed_plan(
            lookup_join(df, lookup_df, ["id"], "left")
        )
    with settings(spark, {BROADCAST_BYTES_SETTING: "500000"}):
        assert "Broadcast" not in get_executed_plan(
            lookup_join(df, lookup_df, ["id"], "left")
        )


def test_split_lookup_join_shuffles_only_non_skewed_keys(spark):
    keys = [*range(10)] * 2000 + [*range(110), None]
    df = materialize(frame(spark, list(enumerate(keys)), "place int, key int")).frame
    weights = [(key, 2000 if key < 10 else key % 2 or None) for key in range(100)]
    lookup = materialize(frame(spark, weights, "key int, weight int"))
    with settings(spark, {BROADCAST_BYTES_SETTING: str(lookup.size_bytes // 2)}):
        joined_df = split_lookup_join(df, lookup, ["key"], "weight")
        assert (
            0
            < measure_shuffle_bytes(joined_df)
            < 0.1
            * measure_shuffle_bytes(lookup_join(df, lookup, ["key"], weight="weight"))
        )
        assert_rows_equal(joined_df, collect_tuples(df.join(lookup.frame, "key")))


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, -1).otherwise(F.col("id"))
    )
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(df, spark.range(-1, 20_000).toDF("key"), ["key"])
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert (
        partition_sizes.total() == 20_000
        and max(partition_sizes.values()) < 0.25 * partition_sizes.total()
    )


def test_only_hot_key_buckets_are_flagged_as_skewed(spark):
    df = spark.range(60_000).select(
        F.when(F.col("id") % 5 > 0, F.col("id")).alias("key")
    )
    flagged_counts = Counter(
        key is None for (key,) in df.where(is_crowded(df, "key")).collect()
    )
    assert flagged_counts[True] == 12_000 and flagged_counts[False] < 1000
    for uniform_df in (df.dropna(), df.limit(0)):
        assert uniform_df.where(is_crowded(uniform_df, "key")).isEmpty()


def test_top_k_ranks_in_two_stages_above_window_group_limit_threshold(spark):
    df = spark.range(20_000).selectExpr(
        "0 * id AS start_ms", "string(id) AS hashtag", "id % 97 AS n"
    )
    top_rows = sorted(collect_tuples(df), key=lambda row: (-row[2], row[1]))[:1500]
    ranked_df = top_k(df, 1500)
    assert get_executed_plan(ranked_df).count("row_number()") == 2
    assert_rows_equal(
        ranked_df, [(*row, rank) for rank, row in enumerate(top_rows, start=1)]
    )


def test_hot_key_is_deduplicated_within_batches_without_shuffle(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") + 2**60)
    deduplicated_df = deduplicate_within_batches(
        spark.range(0, 60_000, 1, 2).select(key.alias("key")), "key"
    )
    counts = Counter(row[0] for row in collect_tuples(deduplicated_df))
    assert "Exchange" not in get_executed_plan(deduplicated_df)
    assert counts.pop(-1) == 6 and counts == Counter(
        2**60 + i for i in range(60_000) if i % 3
    )


def test_row_index_is_contiguous_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaaaabc"), value) for value in rng.sample(range(10_000), 500)
    ]
    expected = [
        (key, value, sum(k == key and v < value for k, v in rows))
        for key, value in rows
    ]
    with settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(
            with_row_index(
                frame(spark, rows, "key string, value int"),
                "position",
                ["key"],
                "value",
            ),
            expected,
        )


def test_preceding_max_carries_across_partitions(spark):
    rng = random.Random(2)
    values = [i + rng.randrange(150) for i in range(400)]
    expected = zip(
        range(400), values, [None, *accumulate(values[:-1], max)], strict=True
    )
    df = frame(spark, list(enumerate(values)), "place int, value int")
    with settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(with_preceding_max(df, "mark", "value", "place"), expected)


def test_long_tag_list_produces_each_pair_once(spark):
    tags = [f"tag{i:03d}" for i in range(321)]
    edges_df = cooccurrence_edges(
        records(spark, [(0, tags), (0, tags[::-1]), (0, tags[-2:])])
    )
    assert dict(collect_tuples(edges_df.groupBy("weight").count())) == {
        2: 321 * 320 // 2 - 1,
        3: 1,
    }


def test_deduplication_keeps_one_row_per_key_and_all_null_key_rows(
    spark, both_join_paths
):
    df = frame(
        spark,
        [("a", 1), ("b", 2), ("c", 2), *[("d", 3)] * 9, *[("e", None)] * 2],
        "row string, id int",
    )
    assert_rows_equal(
        deduplicate_by_key(df, "id", prefer=F.col("row")),
        [("a", 1), ("c", 2), ("d", 3), *[("e", None)] * 2],
    )
