"""Encode and decode topic messages. All functions support both batch and streaming DataFrames."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions import json_text
from tagtide.functions.event_time import is_valid_event_time, to_ms, utc_now
from tagtide.functions.json_text import (
    parse_object_exact,
    to_message_json,
    once,
    decode_utf8,
    parse_integer_part,
)
from tagtide.functions.text import has_tag


def decode(messages: DataFrame) -> DataFrame:
    """Add `timestamp_ms`, `hashtags` and `defect` to each message. Unparseable values become null.

    The timestamp is a JSON integer, or a decimal string whose fractional part is truncated.
    `defect` is null for a valid message, otherwise the first of 'empty', 'not_object', 'no_hashtags' and
    'bad_timestamp' that applies. Messages without a timestamp are valid because the producer emits them.
    """
    parsed, message, columns = _message_expressions()
    return json_text.with_parsed_column(messages, parsed, "message", message).select(
        *messages.columns, *columns
    )


@cache
def _message_expressions() -> tuple[Column, Column, list[Column]]:
    """Build the decoding expressions. Cached because building them is slower than running them on a small batch."""
    value = F.col("msg_value")
    parsed = F.col("parsed")
    fast_parsed = json_text.envelope_body(parsed)
    field_text = F.concat_ws("", fast_parsed["timestamp"], fast_parsed["hashtags"])
    needs_reparse = json_text.has_parse_error(
        parsed
    ) | json_text.may_have_lost_precision(field_text)
    message = F.when(
        needs_reparse, _parse_message_lossless(value.cast("string"))
    ).otherwise(fast_parsed)

    raw_timestamp = F.col("message.timestamp")
    tags = F.col("message.hashtags")
    event_ms = parse_integer_part(raw_timestamp)
    defect = (
        F.when(value.isNull() | (F.octet_length(value) == 0), "empty")
        .when(F.col("message").isNull(), "not_object")
        .when(~has_tag(tags), "no_hashtags")
        .when(
            raw_timestamp.isNotNull() & ~is_valid_event_time(event_ms).eqNullSafe(True),
            "bad_timestamp",
        )
    )
    columns = [
        event_ms.alias("timestamp_ms"),
        tags.alias("hashtags"),
        defect.alias("defect"),
    ]
    return (
        json_text.parse_envelope(decode_utf8(value), schemas.MESSAGE_JSON_SCHEMA),
        message,
        columns,
    )


def _parse_message_lossless(text: Column) -> Column:
    """Parse a message, preserving the exact digits of numeric tags.

    A fractional numeric timestamp keeps its `quote_decimals` marker and so remains unparseable.
    """

    def unquote_tags(message: Column) -> Column:
        return message.withField(
            "hashtags", F.transform(message["hashtags"], json_text.unquote_decimals)
        )

    return parse_object_exact(
        json_text.quote_decimals(text), schemas.MESSAGE_JSON_SCHEMA, unquote_tags
    )


def encode(records: DataFrame, topic: str) -> DataFrame:
    """Serialize each record with a non-empty tag list into a message ready for publishing."""
    value = to_message_json(F.col("timestamp_ms"), F.col("hashtags"))
    return records.where(F.size("hashtags") > 0).select(
        F.lit(topic).alias("topic"),
        utc_now().alias("sent_at"),
        value.cast("binary").alias("msg_value"),
    )


def decode_legacy_messages(messages: DataFrame) -> DataFrame:
    """Filter to legacy messages, which are bare arrays such as `["a", "b"]`, and add their `hashtags`.

    Payloads are split on commas rather than parsed as JSON, so truncated arrays still yield their tags.
    """
    text = decode_utf8(F.col("msg_value"))
    tokens = F.split(F.translate(text, '[]" ', ""), ",")
    return messages.where(text.startswith("[") & ~text.contains("{")).withColumn(
        "hashtags", F.array_remove(tokens, "")
    )


def recover_legacy_records(messages: DataFrame) -> DataFrame:
    """Convert legacy messages to records, using the send time because they have no event timestamp.

    Well-formed arrays are parsed as JSON so that escapes and commas within a tag are handled correctly.
    """
    wrapped_json = F.concat(
        F.lit('{"hashtags":'), F.col("msg_value").cast("string"), F.lit("}")
    )
    return (
        decode_legacy_messages(messages)
        .withColumn("parsed", once(_parse_message_lossless(wrapped_json)["hashtags"]))
        .select(
            to_ms(F.col("sent_at")).alias("timestamp_ms"),
            F.coalesce("parsed", "hashtags").alias("hashtags"),
        )
        .where(has_tag(F.col("hashtags")))
    )


def compute_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the offset range, message count and latest send time for each partition."""
    return messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("input_rows"),
        F.max("sent_at").alias("newest_sent_at"),
    )
