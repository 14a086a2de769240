"""Reconciliation between the archive and the document store.

Records have no id, so the two are compared by content key: the event time and the full tag list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.event_time import day_name
from tagtide.operators.skew import (
    repartition_for_expansion,
    is_crowded,
    lookup_join,
    with_row_index,
)
from tagtide.scratch import Stored, materialize

_CONTENT_COLUMNS = ("timestamp_ms", "hashtags")
_COPIES_PER_ROW = 10_000


def _content() -> Column:
    """Return the content key as a struct, which makes comparison of its fields null-safe."""
    return F.struct(*_CONTENT_COLUMNS).alias("content")


def _count_by_content(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the `archived` and `stored` rows for each content key."""
    in_archive = F.col("in_archive")
    return (
        records.select(_content(), F.lit(True).alias("in_archive"))
        .union(documents.select(_content(), F.lit(False)))
        .groupBy("content")
        .agg(
            F.count_if(in_archive).alias("archived"),
            F.count_if(~in_archive).alias("stored"),
        )
    )


def compute_daily_differences(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the rows on each side, and the store's missing and surplus rows, per event day."""
    count_diff = F.col("archived") - F.col("stored")
    return (
        _count_by_content(records, documents)
        .groupBy(day_name(F.col("content.timestamp_ms")).alias("day"))
        .agg(
            F.sum("archived").alias("archive_rows"),
            F.sum("stored").alias("store_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus"),
        )
    )


def compute_repairs(
    records: DataFrame, documents: DataFrame, with_kept: bool = False
) -> DataFrame:
    """Compute the inserts and deletes that reconcile the store with the archive.

    A 'delete' identifies a `doc_id`. The lowest ids per content key are retained, and always at least one,
    so content found only in the store is never lost. An 'insert' has a `copy` number to distinguish duplicates.
    `with_kept` adds a 'keep' row, with all document columns, for each document whose id is not deleted.

    A single shuffle by content key classifies every document and carries its columns along. Hot keys with
    too many rows for one task are counted first instead, and their duplicates are numbered across tasks.
    """
    archived = F.col("archived")
    stored = F.col("stored")
    is_surplus = F.col("surplus")
    has_missing = stored < archived
    has_surplus = stored > F.greatest(archived, F.lit(1))
    is_hot = is_crowded(
        records.select(*_CONTENT_COLUMNS).union(documents.select(*_CONTENT_COLUMNS)),
        *_CONTENT_COLUMNS,
    )
    hot_documents = documents.where(is_hot)
    hot_counts = materialize(
        _count_by_content(records.where(is_hot), hot_documents).where(
            has_missing | has_surplus
        )
    )
    comparison = _compare_with_archive(records.where(~is_hot), documents.where(~is_hot))
    mismatches = materialize(
        comparison.where(is_surplus | F.col("in_archive"))
    ).frame.withColumn("content", _content())

    deletes = mismatches.where(is_surplus).select(
        F.lit("delete").alias("action"), "doc_id", "content"
    )
    missing = (
        mismatches.where(has_missing)
        .select("content", "archived", "stored")
        .union(hot_counts.frame.where(has_missing))
    )
    changes = materialize(
        deletes.union(_build_deletes(hot_documents, hot_counts.where(has_surplus)))
        .unionByName(_build_inserts(missing), allowMissingColumns=True)
        .select("action", "doc_id", "content.timestamp_ms", "content.hashtags", "copy")
    ).frame
    if not with_kept:
        return changes
    retained = _get_retained_documents(
        comparison,
        hot_documents,
        changes.where(F.col("action") == "delete").select("doc_id"),
    )
    return changes.unionByName(
        retained.withColumn("action", F.lit("keep")), allowMissingColumns=True
    )


def _compare_with_archive(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Return all documents with a `surplus` flag, plus one `in_archive` row per content key with missing documents.

    Each row includes the `archived` and `stored` counts for its content key.
    """
    in_archive = F.col("in_archive")
    archived = F.col("archived")
    stored = F.col("stored")
    row_number = F.col("place")
    ordered_window = Window.partitionBy(*_CONTENT_COLUMNS, "joined").orderBy(
        in_archive, "doc_id"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    combined = documents.select(F.lit(False).alias("in_archive"), "*").unionByName(
        records.select(F.lit(True).alias("in_archive"), *_CONTENT_COLUMNS),
        allowMissingColumns=True,
    )
    comparison = (
        _pack_tags(combined)
        .select(
            "*",
            F.count_if(in_archive).over(unbounded_window).alias("archived"),
            F.count_if(~in_archive).over(unbounded_window).alias("stored"),
            F.row_number().over(ordered_window).alias("place"),
        )
        .where(~in_archive | ((stored < archived) & (row_number == stored + 1)))
        .withColumn(
            "surplus", ~in_archive & (row_number > F.greatest(archived, F.lit(1)))
        )
        .drop("place")
    )
    return _unpack_tags(materialize(comparison).frame)


def _pack_tags(df: DataFrame) -> DataFrame:
    """Encode each tag array as the string `joined` to reduce shuffle size, provided it round-trips losslessly."""
    tags = F.col("hashtags")
    joined_tags = F.array_join(tags, " ")
    is_lossless = F.split(joined_tags, " ").eqNullSafe(tags)
    tag_cols = F.when(~is_lossless, tags).alias("hashtags"), F.when(
        is_lossless, joined_tags
    ).alias("joined")
    return df.select(*df.drop(*_CONTENT_COLUMNS).columns, *tag_cols, "timestamp_ms")


def _unpack_tags(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "hashtags", F.coalesce("hashtags", F.split("joined", " "))
    ).drop("joined")


def _get_retained_documents(
    comparison: DataFrame, hot_documents: DataFrame, deleted_ids: DataFrame
) -> DataFrame:
    """Return documents whose id is not in `deleted_ids`. For those in `comparison`, only the id is shuffled."""
    retained = comparison.where(
        ~F.col("in_archive") & (~F.col("surplus") | F.col("doc_id").isNull())
    )
    # Deletes match on id, so they also remove non-surplus documents that share one. Unique ids never conflict.
    conflicting_ids = materialize(
        retained.select("doc_id").join(deleted_ids, "doc_id", "left_semi").distinct()
    )
    if conflicting_ids.rows:
        retained = lookup_join(retained, conflicting_ids, ["doc_id"], "left_anti")
    return retained.select(hot_documents.columns).unionByName(
        hot_documents.join(deleted_ids, "doc_id", "left_anti")
    )


def _build_deletes(documents: DataFrame, surplus: Stored) -> DataFrame:
    duplicates = lookup_join(
        documents.select("doc_id", _content()), surplus, ["content"], weight="stored"
    )
    return (
        with_row_index(duplicates, "position", within=["content"], order_by="doc_id")
        .where(F.col("position") >= F.greatest("archived", F.lit(1)))
        .select(F.lit("delete").alias("action"), "doc_id", "content")
    )


def _build_inserts(missing: DataFrame) -> DataFrame:
    # One content key can be missing many copies, so split the range into chunks and repartition before exploding.
    last_copy = F.col("archived")
    chunk_start = F.col("chunk")
    chunks = missing.withColumn(
        "chunk",
        F.explode(F.sequence(F.col("stored") + 1, last_copy, F.lit(_COPIES_PER_ROW))),
    )
    return (
        repartition_for_expansion(chunks, "content", chunk_start)
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + (_COPIES_PER_ROW - 1), last_copy)
                )
            ),
        )
        .select(F.lit("insert").alias("action"), "content", "copy")
    )
