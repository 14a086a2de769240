"""Publishes trend lists to the document store, where applications look them up by window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.event_time import format_iso_timestamp, to_ms, to_utc
from tagtide.jobs.trend_table import TrendTable
from tagtide.operators.ranking import collect_in_rank_order
from tagtide.sources.documents import ListCollection


def to_trend_documents(trends: DataFrame) -> DataFrame:
    """Build one document per window, keyed by window start, with `hashtags` and `counts` in rank order."""
    start = F.col("window_start")
    return trends.groupBy(
        format_iso_timestamp(start).alias("doc_id"), to_ms(start).alias("start_ms")
    ).agg(
        collect_in_rank_order(F.col("hashtag")).alias("hashtags"),
        collect_in_rank_order(F.col("n")).alias("counts"),
    )


def publish_trends(
    table: TrendTable, collection: ListCollection, since_ms: int = 0
) -> None:
    """Upsert the trend documents for windows that start at or after `since_ms`.

    Each document is replaced atomically, so applications never see a partially updated list.
    """
    collection.upsert(
        to_trend_documents(
            table.read().where(F.col("window_start") >= to_utc(since_ms))
        )
    )
