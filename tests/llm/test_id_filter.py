"""Test that every ID filter strategy returns the same rows and avoids unnecessary shuffles of the documents."""

import pytest

from tagtide.llm.id_filter import filter_by_ids
from tagtide.operators.skew import BROADCAST_BYTES_SETTING
from tagtide.scratch import Stored, materialize
from tests.llm.corpus import assert_colliding_columns_unchanged, with_colliding_columns
from tests.support import frame, get_executed_plan, settings

LISTED_IDS = [-(2**63), *range(-130, 700, 3), 2**63 - 1]
UNLISTED_IDS = [None, None, 1 - 2**63, *range(-129, 700, 3), 2**40, 2**63 - 2]
# Broadcast thresholds that force each strategy: broadcast the raw IDs, broadcast a bitmap, or shuffle join.
LIMITS = {"plain": "100000", "packed": "1000", "joined": "-1"}


@pytest.fixture(scope="module")
def ids(spark) -> Stored:
    return materialize(
        frame(spark, [(doc_id,) for doc_id in [*LISTED_IDS, None]], "doc_id bigint")
    )


@pytest.fixture(scope="module")
def docs(spark):
    return frame(
        spark,
        [(doc_id, "text") for doc_id in LISTED_IDS * 2 + UNLISTED_IDS],
        "doc_id bigint, text string",
    )


@pytest.mark.parametrize("way", LIMITS)
@pytest.mark.parametrize("listed", [True, False])
def test_all_strategies_return_same_rows(spark, docs, ids, way, listed):
    input_df = with_colliding_columns(docs, "word", "bits")
    with settings(spark, {BROADCAST_BYTES_SETTING: LIMITS[way]}):
        filtered_df = filter_by_ids(input_df, ids, listed)
    assert ("Exchange hashpartitioning" in get_executed_plan(filtered_df)) == (
        way == "joined"
    )
    actual_ids = [
        row["doc_id"] for row in assert_colliding_columns_unchanged(filtered_df)
    ]
    assert sorted(actual_ids, key=repr) == sorted(
        LISTED_IDS * 2 if listed else UNLISTED_IDS, key=repr
    )
    assert filtered_df.dtypes == input_df.dtypes


@pytest.mark.parametrize("listed", [True, False])
def test_shuffles_only_ids_when_documents_are_bucketed(
    spark, docs, ids, tmp_path, listed
):
    table_name = f"bucketed_documents_{listed}"
    docs.write.bucketBy(4, "doc_id").saveAsTable(
        table_name, path=str(tmp_path / table_name)
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: LIMITS["joined"]}):
        filtered_df = filter_by_ids(spark.table(table_name), ids, listed)
    plan = get_executed_plan(filtered_df)
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
    assert filtered_df.count() == len(LISTED_IDS * 2 if listed else UNLISTED_IDS)
