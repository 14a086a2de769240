"""Test bounded sampling."""

from tagtide.llm.sampling import bounded_sample, draw
from tests.support import assert_rows_equal, collect_tuples


def test_bounded_sample_matches_full_sort_regardless_of_duplicates(spark):
    distinct_df = spark.range(5000)
    duplicated_df = distinct_df.union(spark.range(50_000).selectExpr("id % 3"))
    assert_rows_equal(
        bounded_sample(duplicated_df, 40),
        collect_tuples(distinct_df.orderBy(draw("id")).limit(40)),
    )
    assert bounded_sample(duplicated_df, 9999).count() == 5000
