"""Tests for calls to the Kafka and MongoDB connectors, using fake connectors and placeholder addresses."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.operators.messages import decode, encode
from tagtide.sources.topic import KafkaTopic
from tests.support import (
    MONDAY,
    assert_rows_equal,
    frame,
    records,
    collect_tuples,
    ms_to_utc,
)

BROKERS = ["one.example:9092", "two.example:9092"]


class Connector:
    """Fake Spark reader or writer that records the DataFrame and options it receives."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self.settings = {}
        self.saved = False

    def options(self, **settings) -> "Connector":
        self.settings.update(settings)
        return self

    def option(self, key: str, value) -> "Connector":
        return self.options(**{key: value})

    def format(self, name: str) -> "Connector":
        return self.options(format=name)

    def schema(self, schema: str) -> "Connector":
        self.rows = self.rows.to(StructType.fromDDL(schema))
        return self

    def mode(self, mode: str) -> "Connector":
        return self.options(mode=mode)

    def load(self) -> DataFrame:
        return self.rows

    def save(self) -> None:
        self.saved = True


@pytest.fixture
def writers(spark, monkeypatch) -> list[Connector]:
    created_writers = []

    def create_writer(rows: DataFrame) -> Connector:
        created_writers.append(Connector(rows))
        return created_writers[-1]

    for attribute in ("write", "writeStream"):
        monkeypatch.setattr(type(spark.range(0)), attribute, property(create_writer))
    return created_writers


@pytest.fixture
def kafka(spark) -> Connector:
    df = frame(
        spark,
        [(b"value", "tweets", 3, 2**40)],
        "value binary, topic string, partition int, offset bigint",
    )
    return Connector(df.withColumn("timestamp", F.timestamp_millis(F.lit(MONDAY))))


def test_subscribe_maps_kafka_records_to_topic_messages(kafka):
    messages_df = KafkaTopic(BROKERS, messages_per_batch=9).subscribe(
        SimpleNamespace(readStream=kafka)
    )
    assert_rows_equal(messages_df, [("tweets", 3, 2**40, ms_to_utc(MONDAY), b"value")])
    assert sorted(f"{name} {dtype}" for name, dtype in messages_df.dtypes) == sorted(
        schemas.TOPIC_MESSAGES.split(", ")
    )
    assert kafka.settings == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "tweets",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 9,
    }


def test_subscribe_from_sets_starting_timestamp(kafka):
    KafkaTopic(BROKERS).subscribe_from(
        SimpleNamespace(readStream=kafka), MONDAY, "unused"
    )
    assert (
        kafka.settings["startingTimestamp"] == MONDAY
        and "startingOffsets" not in kafka.settings
    )


def test_batch_read_covers_entire_topic(kafka):
    assert_rows_equal(
        KafkaTopic(BROKERS).read(SimpleNamespace(read=kafka)),
        [("tweets", 3, 2**40, ms_to_utc(MONDAY), b"value")],
    )
    assert (
        kafka.settings["startingOffsets"] == "earliest"
        and "maxOffsetsPerTrigger" not in kafka.settings
    )


def test_streaming_sink_routes_by_topic_column(spark, writers):
    writer = KafkaTopic(BROKERS).sink(encode(records(spark, [(None, ["a"])]), "other"))
    assert_rows_equal(writer.rows, [("other", b'{"timestamp":null,"hashtags":["a"]}')])
    assert writer.settings == {
        "format": "kafka",
        "kafka.bootstrap.servers": ",".join(BROKERS),
        "kafka.acks": "all",
    }


def test_publishes_messages_without_key(spark, writers):
    KafkaTopic(BROKERS, retries=0).publish(
        encode(records(spark, [(1, ["a"])]), "tweets")
    )
    (writer,) = writers
    assert writer.saved and writer.rows.columns == ["topic", "value"]
    assert_rows_equal(writer.rows, [("tweets", b'{"timestamp":"1","hashtags":["a"]}')])
    assert (writer.settings["kafka.acks"], writer.settings["kafka.retries"]) == (
        "all",
        0,
    )
