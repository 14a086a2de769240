"""Hash-based sampling that depends only on row values, so it is deterministic across retries and partitionings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a number in [0, 1), uniformly distributed over their distinct values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` distinct rows with the smallest hashes, shuffling only about twice that many rows."""
    row_hash = draw(*df.columns)
    n_distinct = df.agg(F.approx_count_distinct(row_hash)).first()[0]
    return (
        df.where(row_hash * n_distinct < 2 * limit + 100)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )
