"""The message log between producer and consumer, backed by Kafka or by files.

Both backends are read as (topic, msg_partition, msg_offset, sent_at, msg_value) and are written
from (topic, sent_at, msg_value). Messages have no key.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagtide import schemas
from tagtide.functions.event_time import to_utc
from tagtide.operators.skew import with_join_hint
from tagtide.scratch import measure_frame, create_scratch_folder
from tagtide.sources import files
from tagtide.sources.captures import BATCH_BYTES, stream_files
from tagtide.sources.sinks import file_sink
from tagtide.sources.table import Table

DEFAULT_TOPIC = "tweets"

_ALL_FILES = 2**31 - 1


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files: a captured log, or a folder written by a single producer.

    A captured log stores its original partitions and offsets. In a producer's folder each file is
    treated as a separate partition, and a message's offset is its row index.
    """

    path: str
    name: str = DEFAULT_TOPIC
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages. Captured logs support pruning by partition and offset."""
        log_df = spark.read.schema(schemas.TOPIC_MESSAGES).parquet(self.path)
        if files.glob_paths(spark, self.path, "topic=*"):
            return self._addressed(log_df)
        return log_df.where(F.col("topic") == self.name).select(
            "topic", *log_df.drop("topic").columns
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest message."""
        log_df = stream_files(
            spark,
            self.path,
            schemas.TOPIC_MESSAGES,
            files_per_batch=self.files_per_batch,
        )
        return self._addressed(log_df)

    def subscribe_from(
        self, spark: SparkSession, start_ms: int, state_path: str
    ) -> DataFrame:
        """Stream the topic, skipping each partition's backlog as of `start_ms`.

        The backlog's end offsets are computed once and persisted at `state_path` for restarts.
        """
        end_offsets = Table(
            spark, state_path, "msg_partition bigint, backlog_end bigint"
        ).current()
        if not end_offsets.number:
            backlog = self.read(spark).where(F.col("sent_at") < to_utc(start_ms))
            end_offsets = end_offsets.publish(
                backlog.groupBy("msg_partition").agg(
                    F.max("msg_offset").alias("backlog_end")
                )
            )
        return (
            self.subscribe(spark)
            .join(
                with_join_hint(measure_frame(end_offsets.read())),
                "msg_partition",
                "left",
            )
            .where(
                F.col("backlog_end").isNull()
                | (F.col("msg_offset") > F.col("backlog_end"))
            )
            .drop("backlog_end")
        )

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Append a stream of messages exactly once, partitioned by topic."""
        return file_sink(
            messages.select("sent_at", "msg_value", "topic"), self.path, ["topic"]
        )

    def publish(self, messages: DataFrame) -> None:
        """Write a batch of messages as a new log. Fails if the folder exists."""
        messages.select("sent_at", "msg_value", "topic").write.partitionBy(
            "topic"
        ).parquet(self.path)

    def in_batches(self, spark: SparkSession, num_batches: int) -> "FileTopic":
        """Return a topic that streams these messages in several batches, copying only if there are too few files."""
        messages = self.read(spark)
        num_files = len(messages.inputFiles())
        if num_files >= num_batches:
            is_large = files.total_bytes(spark, self.path) > BATCH_BYTES
            return (
                self
                if is_large
                else replace(self, files_per_batch=num_files // num_batches)
            )
        folder = f"{create_scratch_folder(spark)}/log"
        messages.write.option(
            "maxRecordsPerFile", -(-messages.count() // num_batches)
        ).parquet(folder)
        return FileTopic(
            folder,
            self.name,
            -(-len(files.glob_paths(spark, folder, "part-*")) // num_batches),
        )

    def replay(self, spark: SparkSession, num_slices: int) -> Iterator["FileTopic"]:
        """Simulate a live topic by copying a captured log incrementally, in offset order.

        Captured rows may be stored in any order. The copy is yielded after each slice is appended, and a
        stream should then consume that slice as one batch. Each slice is a filtered scan with no shuffle.
        """
        messages = self.read(spark)
        target = FileTopic(f"{create_scratch_folder(spark)}/log", self.name, _ALL_FILES)
        # The fractional part lets equal offsets from different partitions fall into different slices.
        position = (
            F.col("msg_offset").cast("decimal(19,0)")
            + F.pmod("msg_partition", 1000).cast("decimal(3,0)") / 1000
        )
        min_pos, max_pos = messages.agg(F.min(position), F.max(position)).first()
        fraction = F.try_divide(
            (position - F.lit(min_pos)).cast("double"),
            F.lit(float((max_pos or 0) - (min_pos or 0))),
        )
        slice_index = F.least(F.floor(fraction * num_slices), F.lit(num_slices - 1))
        for i in range(num_slices):
            messages.where(slice_index == i).write.parquet(target.path, "append")
            yield target

    def _addressed(self, log_df: DataFrame) -> DataFrame:
        return log_df.where(F.col("topic") == self.name).select(
            "topic",
            F.coalesce(
                "msg_partition",
                F.shiftrightunsigned(F.xxhash64("_metadata.file_name"), 1),
            ).alias("msg_partition"),
            F.coalesce("msg_offset", "_metadata.row_index").alias("msg_offset"),
            "sent_at",
            "msg_value",
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package; writes have at-least-once semantics."""

    brokers: Sequence[str]
    name: str = DEFAULT_TOPIC
    retries: int | None = None
    messages_per_batch: int = 500_000_000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages."""
        return self._load(spark.read, startingOffsets="earliest")

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest message."""
        return self._stream(spark, startingOffsets="earliest")

    def subscribe_from(
        self, spark: SparkSession, start_ms: int, state_path: str
    ) -> DataFrame:
        """Stream the topic from `start_ms`. Kafka resolves the offsets, so `state_path` is unused."""
        return self._stream(
            spark,
            startingTimestamp=start_ms,
            startingOffsetsByTimestampStrategy="latest",
        )

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Append a stream of messages, routing each by its `topic` column."""
        return self._configure(self._outgoing(messages).writeStream)

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        self._configure(self._outgoing(messages).write).mode("append").save()

    def _stream(self, spark: SparkSession, **options) -> DataFrame:
        return self._load(
            spark.readStream, maxOffsetsPerTrigger=self.messages_per_batch, **options
        )

    def _load(self, reader, **options) -> DataFrame:
        kafka_df = self._connect(reader).options(subscribe=self.name, **options).load()
        return kafka_df.select(
            "topic",
            F.col("partition").cast("long").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            to_utc(F.unix_millis("timestamp")).alias("sent_at"),
            F.col("value").alias("msg_value"),
        )

    def _configure(self, writer):
        writer = self._connect(writer).option("kafka.acks", "all")
        return (
            writer
            if self.retries is None
            else writer.option("kafka.retries", self.retries)
        )

    def _connect(self, reader_or_writer):
        return reader_or_writer.format("kafka").option(
            "kafka.bootstrap.servers", ",".join(self.brokers)
        )

    @staticmethod
    def _outgoing(messages: DataFrame) -> DataFrame:
        return messages.select("topic", F.col("msg_value").alias("value"))


Topic = FileTopic | KafkaTopic
