"""Top-k ranking and related aggregate expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.skew import get_shuffle_partitions


def top_k(
    df: DataFrame,
    k: int,
    within: Sequence[str] = ("start_ms",),
    by: str = "n",
    ties: str = "hashtag",
) -> DataFrame:
    """Return the k rows with the highest `by` value in each group, with a 1-based `rank`.

    Ties are broken by `ties` ascending, which for strings is code point order. Filtering directly
    on `row_number` lets each task limit its part of a group to k rows before the shuffle, so no
    single task receives all of a large group.
    """
    if k < 1:
        raise ValueError(f"a list needs at least one place, not {k}")

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(F.desc(by), ties)
        return candidates.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= k
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark skips the window group limit optimization for k this large, so take the top k per hash bucket first.
        df = rank_and_limit(
            df, *within, F.pmod(F.xxhash64(ties), F.lit(get_shuffle_partitions(df)))
        )
    return rank_and_limit(df, *within).withColumn("rank", F.col("rank").cast("long"))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the value with the highest count, breaking ties by smallest value."""
    return F.min(
        F.struct((-F.col(count_col)).alias("fewness"), F.col(value_col).alias("value"))
    )["value"]


def collect_in_rank_order(value: Column) -> Column:
    """Return an aggregate that collects the non-null values of a top-k group, ordered by rank."""
    ranked = F.when(value.isNotNull(), F.struct("rank", value.alias("value")))
    return F.sort_array(F.collect_list(ranked))["value"]
