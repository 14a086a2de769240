"""Streaming sinks. Each returns a writer that only needs a checkpoint location before it is started."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tagtide.sources.files import resolve_data_source
from tagtide.sources.table import Table, Version

CONSOLE_ROWS = 20

BatchWriter = Callable[[DataFrame, int], None]
# Takes a micro-batch, its id and the table's current version, and publishes the next version.
BatchMerge = Callable[[DataFrame, int, Version], object]


def file_sink(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataStreamWriter:
    """Append to a folder exactly once. Spark's readers see only the files of committed batches."""
    return (
        df.writeStream.format(resolve_data_source(file_format))
        .partitionBy(*partition_by)
        .option("path", path)
    )


def console_sink(df: DataFrame) -> DataStreamWriter:
    """Print the first rows of each batch. Spark's console format would collect the whole batch."""

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch_df.show(CONSOLE_ROWS, truncate=False)

    return df.writeStream.foreachBatch(show_batch)


def table_sink(df: DataFrame, table: Table, merge: BatchMerge) -> DataStreamWriter:
    """Merge each micro-batch into a table exactly once."""
    return df.writeStream.foreachBatch(make_idempotent(table, merge))


def make_idempotent(table: Table, merge: BatchMerge) -> BatchWriter:
    """Wrap a merge so that a batch replayed after a crash is applied only once.

    The batch id is committed atomically with the batch's rows. A committed batch is skipped on replay;
    an uncommitted one has left no visible data and is merged again.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = table.current()
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if version.marks.get("stream_id", stream_id) != stream_id:
            # A new checkpoint restarts batch ids at 0, so its batches would be mistaken for replays.
            raise RuntimeError(
                f"{table.path} was written by a stream with another checkpoint"
            )
        if batch_id <= version.marks.get("batch_id", -1):
            # Force evaluation: upstream stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        merge(
            batch_df,
            batch_id,
            version.with_marks(stream_id=stream_id, batch_id=batch_id),
        )

    return write_batch
