"""Joins and running aggregates that stay parallel under key skew."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.scratch import Stored, materialize, quoted_col

BROADCAST_BYTES_SETTING = "spark.tagtide.broadcastBytes"
_BROADCAST_BYTES = 64 << 20

_HOT_KEYS = 500
_HOT_KEY_ROWS = 10_000
_MIN_SALTS = 64
_SLOTS_PER_PARTITION = 16


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_expansion(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by key with a fixed partition count, as Spark would size tasks by the pre-expansion data."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def fits_broadcast(lookup: Stored) -> bool:
    """Return whether the lookup's measured, uncompressed size is within the broadcast threshold."""
    return lookup.size_bytes <= _get_broadcast_threshold(lookup.frame)


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )


def with_join_hint(lookup: Stored) -> DataFrame:
    """Hint a broadcast join if the measured size allows, or a sort-merge join otherwise. Assumes no hot keys."""
    return (
        F.broadcast(lookup.frame)
        if fits_broadcast(lookup)
        else lookup.frame.hint("merge")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Stored,
    on: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one or a few rows per join key.

    The lookup is measured first and broadcast only if it is small; otherwise the hot keys are
    salted. `weight` names a lookup column that approximates the row count per key, which avoids
    scanning `rows` to find the hot keys. `how` must be an inner join or any type of left join.
    """
    stored = lookup if isinstance(lookup, Stored) else materialize(lookup)
    if fits_broadcast(stored):
        return rows.join(F.broadcast(stored.frame), list(on), how)
    hot_hashes = (
        find_hot_keys(stored.frame, on, weight)
        if weight
        else find_hot_keys(rows.groupBy(*on).count(), on, "count")
    )
    return salted_join(rows, stored.frame, on, hot_hashes, how)


def split_lookup_join(
    rows: DataFrame, lookup: Stored, on: Sequence[str], weight: str
) -> DataFrame:
    """Run an inner `lookup_join` without shuffling the hottest keys. Requires one lookup row per key.

    If the lookup is too large to broadcast, only its rows with the highest `weight` are broadcast and
    the remaining keys are shuffled. `rows` is scanned twice, so it should be materialized.
    """
    # Leave headroom because the quantile is approximate and row sizes vary.
    budget_bytes = 0.8 * _get_broadcast_threshold(rows)
    if fits_broadcast(lookup) or budget_bytes <= 0:
        return lookup_join(rows, lookup, on, weight=weight)
    key_weight = F.coalesce(weight, F.lit(0))
    is_hot = (
        key_weight
        > lookup.frame.agg(
            F.percentile_approx(key_weight, 1 - budget_bytes / lookup.size_bytes)
        ).first()[0]
    )
    hot_lookup = materialize(lookup.frame.where(is_hot))
    cold_rows = lookup_join(rows, hot_lookup, on, "left_anti", weight)
    cold_joined = lookup_join(cold_rows, lookup.where(~is_hot), on, weight=weight)
    return lookup_join(rows, hot_lookup, on, weight=weight).unionByName(cold_joined)


def find_hot_keys(key_weights: DataFrame, on: Sequence[str], weight: str) -> list[int]:
    """Return hashes of the hottest keys. Omitted keys are below `_HOT_KEY_ROWS` or 1/500 of the total weight."""
    hot_keys = (
        key_weights.where(F.col(weight) >= _HOT_KEY_ROWS)
        .orderBy(F.desc(weight))
        .limit(_HOT_KEYS)
    )
    return [row[0] for row in hot_keys.select(F.xxhash64(*on)).collect()]


def is_crowded(rows: DataFrame, *keys: Column | str) -> Column:
    """Return a predicate matching hot keys that would fill half a shuffle partition, with a few false positives.

    Rows are counted per hash bucket, so the keys are never shuffled. Equal keys always get the same result.
    """
    num_partitions = get_shuffle_partitions(rows)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS_PER_PARTITION * num_partitions))
    bucket_counts = materialize(
        rows.groupBy(bucket.alias("slot")).count(), total=F.sum("count")
    )
    hot_buckets = bucket_counts.frame.where(
        F.col("count") * 2 * num_partitions > bucket_counts.metrics["total"]
    )
    return F.xxhash64(bucket).isin(find_hot_keys(hot_buckets, ["slot"], "count"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_hashes: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted across all partitions, replicating their lookup rows for each salt."""
    # Without the hint, Spark would broadcast a large lookup whose files happen to compress well.
    lookup = lookup.hint("merge")
    if not hot_hashes:
        return rows.join(lookup, list(on), how)
    num_salts = max(_MIN_SALTS, get_shuffle_partitions(rows))
    is_hot = F.xxhash64(*on).isin(list(hot_hashes))
    # The salt is deterministic across task retries; the partition id spreads out exact duplicates.
    hashable_cols = (
        quoted_col(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salt = F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), F.lit(num_salts))
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
        .join(lookup.withColumn("_salt", lookup_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def deduplicate_by_key(
    rows: DataFrame, key: str, prefer: Column | None = None
) -> DataFrame:
    """Keep the row with the highest `prefer` per key, or an arbitrary one if unset. Null-key rows are all kept.

    Duplicate keys are detected from the key column alone. If they are few enough to broadcast, only
    their rows are shuffled; otherwise all rows are shuffled once by key.
    """
    keyed = rows.select(
        quoted_col(key).alias("key"),
        F.lit(prefer).alias("rank"),
        F.struct("*").alias("row"),
    )
    has_key = F.col("key").isNotNull()
    duplicate_keys = materialize(
        keyed.where(has_key).groupBy("key").count().where("count > 1").select("key")
    )
    if not duplicate_keys.rows:
        return rows
    if fits_broadcast(duplicate_keys):
        passthrough, candidates = (
            keyed.join(F.broadcast(duplicate_keys.frame), "key", how)
            for how in ("left_anti", "left_semi")
        )
    else:
        passthrough = keyed.where(~has_key)
        candidates = keyed.where(has_key)
    selected_row = F.first("row") if prefer is None else F.max_by("row", "rank")
    return passthrough.select("row.*").union(
        candidates.groupBy("key").agg(selected_row.alias("row")).select("row.*")
    )


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch on a non-null key, without a shuffle or state.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so a burst of duplicates would
    land in one task. This step reduces the burst to one row per Arrow batch (10,000 rows by default).
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def with_row_index(
    rows: DataFrame, output_col: str, within: Sequence[str], order_by: str
) -> DataFrame:
    """Add a 0-based row index per group, ordered by `order_by`, which must be unique within the group."""
    partials = _with_preceding_aggregate(rows, F.sum, F.lit(1), within, order_by)
    row_index = F.coalesce("_earlier_slices", F.lit(0)) + F.coalesce(
        "_own_slice", F.lit(0)
    )
    return partials.select(*rows.columns, row_index.alias(output_col))


def with_preceding_max(
    rows: DataFrame, output_col: str, value: str, order_by: str
) -> DataFrame:
    """Add the maximum `value` over all preceding rows (null for the first row). `order_by` must be unique."""
    partials = _with_preceding_aggregate(rows, F.max, F.col(value), (), order_by)
    return partials.select(
        *rows.columns, F.greatest("_earlier_slices", "_own_slice").alias(output_col)
    )


def _with_preceding_aggregate(
    rows: DataFrame,
    agg_func: Callable[..., Column],
    value: Column,
    within: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Add two partial aggregates over each row's predecessors in its group, without a window over the whole group.

    Range partitioning splits the sorted rows into evenly sized partitions. Only a partition's first group
    can have started in an earlier one, so the carry-over has at most one row per partition.
    """
    range_partitioned = rows.repartitionByRange(*within, order_by)
    partitioned = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    ).frame
    partition_keys = [*within, "_slice"]
    preceding_bounds = (Window.unboundedPreceding, -1)
    carryover_window = (
        Window.partitionBy(*within).orderBy("_slice").rowsBetween(*preceding_bounds)
    )
    carryover = (
        partitioned.groupBy(*partition_keys)
        .agg(agg_func(value).alias("_part"))
        .select(
            *partition_keys,
            agg_func("_part").over(carryover_window).alias("_earlier_slices"),
        )
        .where(F.col("_earlier_slices").isNotNull())
    )
    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_by)
        .rowsBetween(*preceding_bounds)
    )
    return partitioned.withColumn(
        "_own_slice", agg_func(value).over(local_window)
    ).join(F.broadcast(carryover), partition_keys, "left")
