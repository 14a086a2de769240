"""Encode and decode the two headerless Avro datums of the legacy archive layout.

    timestamp   ["long", "null"]
    hashtags    [{"type": "array", "items": ["string", "null"]}, "null"]

Neither direction requires the spark-avro package, whose `from_avro` would also silently accept trailing
bytes. Encoding uses column expressions. Decoding is vectorized across all datums in an Arrow batch.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Union branch indices and the array terminator, as hex-encoded zigzag varints.
_VALUE, _NULL, _END = "00", "02", "00"
_LONG_BYTES, _INT_BYTES = 10, 5

_DECODED_SCHEMA = "timestamp_ms bigint, hashtags array<binary>, malformed boolean"

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_timestamp(timestamp_ms: Column) -> Column:
    """Encode an event time as an Avro datum. Return null for null input."""
    return F.unhex(
        F.concat(F.lit(_VALUE), _encode_varint_hex(timestamp_ms, _LONG_BYTES))
    )


def encode_hashtags(tags: Column) -> Column:
    """Encode a hashtag array as a single-block Avro datum. Return null for null input."""

    def encode_item(tag: Column) -> Column:
        tag_hex = F.concat(
            F.lit(_VALUE),
            _encode_varint_hex(F.octet_length(tag), _INT_BYTES),
            F.hex(tag),
        )
        return F.coalesce(tag_hex, F.lit(_NULL))

    block = F.concat(
        _encode_varint_hex(F.size(tags), _INT_BYTES),
        F.array_join(F.transform(tags, encode_item), ""),
    )
    return F.unhex(
        F.concat(
            F.lit(_VALUE), F.when(F.size(tags) == 0, "").otherwise(block), F.lit(_END)
        )
    )


def decode_record(timestamp_datum: Column, hashtags_datum: Column) -> Column:
    """Generate one (timestamp_ms, hashtags, corrupt) per row. If either datum is corrupt, both fields are null."""
    decoded = F.arrow_udf(_decode_batch, _DECODED_SCHEMA)(
        timestamp_datum, hashtags_datum
    )
    tags = decoded["hashtags"].cast("array<string>")
    is_corrupt = decoded["malformed"] | ~F.is_valid_utf8(F.concat_ws(" ", tags))
    fields = {"timestamp_ms": decoded["timestamp_ms"], "hashtags": tags}
    validated_cols = (
        F.when(~is_corrupt, value).alias(name) for name, value in fields.items()
    )
    return F.inline(F.array(F.struct(*validated_cols, is_corrupt.alias("corrupt"))))


def _encode_varint_hex(number: Column, max_bytes: int) -> Column:
    """Encode a zigzag varint as hex (seven bits per byte, least significant first). Return null for null input."""
    number = number.cast("long")
    zigzag = F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63))
    varint_hex = F.lit("")
    for index in reversed(range(max_bytes)):
        shifted = F.shiftrightunsigned(zigzag, 7 * index)
        multibyte_hex = F.concat(F.hex(shifted.bitwiseAND(0x7F) + 0x80), varint_hex)
        varint_hex = F.when(
            shifted.between(0, 0x7F), F.lpad(F.hex(shifted), 2, "0")
        ).otherwise(multibyte_hex)
    return varint_hex


class _BatchDatumReader:
    """Vectorized Avro reader with one cursor per datum. Read methods advance the cursors indexed by `rows`."""

    def __init__(self, datums: pa.Array) -> None:
        datums = datums.fill_null(bytes.fromhex(_NULL)).cast(pa.large_binary())
        _, offsets_buffer, self.buffer = datums.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            datums.offset : datums.offset + len(datums) + 1
        ]
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.broken = np.zeros(len(datums), bool)

    def malformed(self) -> np.ndarray:
        """Return a mask of datums that failed to decode or have trailing bytes. Call after reading."""
        return self.broken | (self.position != self.end)

    def long(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for index in range(_LONG_BYTES):
            active_rows = rows[pending]
            self.broken[active_rows] |= (
                self.position[active_rows] == self.end[active_rows]
            )
            pending = pending[~self.broken[active_rows]]
            if not len(pending):
                break
            active_rows = rows[pending]
            byte = self.data[self.position[active_rows]]
            self.position[active_rows] += 1
            if index == _LONG_BYTES - 1:
                self.broken[active_rows] |= byte > 1
            zigzag[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * index)
            pending = pending[byte >= 0x80]
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def has_value(self, rows: np.ndarray) -> np.ndarray:
        branch = self.long(rows)
        self.broken[rows] |= (branch != 0) & (branch != 1)
        return (branch == 0) & ~self.broken[rows]

    def item(self, rows: np.ndarray) -> np.ndarray:
        """Read one array element per datum and return a matrix of (datum index, start, end, has_value) rows."""
        has_value = self.has_value(rows)
        size = np.zeros(len(rows), np.int64)
        size[has_value] = self.long(rows[has_value])
        start = self.position[rows]
        self.broken[rows] |= (size < 0) | (size > self.end[rows] - start)
        self.position[rows] += np.where(self.broken[rows], 0, size)
        return np.column_stack([rows, start, self.position[rows], has_value])

    def items(self, rows: np.ndarray) -> np.ndarray:
        """Read all array elements and return them in storage order, in the same format as `item`."""
        chunks = [np.empty((0, 4), np.int64)]
        remaining_in_block = np.zeros(len(self.end), np.int64)
        while len(rows):
            block_start_rows = rows[remaining_in_block[rows] == 0]
            count = self.long(block_start_rows)
            self.long(
                block_start_rows[count < 0]
            )  # A negative count is followed by the block's size in bytes.
            remaining_in_block[block_start_rows] = np.abs(count)
            rows = rows[(remaining_in_block[rows] != 0) & ~self.broken[rows]]
            remaining_in_block[rows] -= 1
            chunks.append(self.item(rows))
        items = np.concatenate(chunks)
        return items[np.argsort(items[:, 0], kind="stable")]


def _decode_batch(timestamp_datums: pa.Array, hashtags_datums: pa.Array) -> pa.Array:
    rows = np.arange(len(timestamp_datums))
    timestamp_reader = _BatchDatumReader(timestamp_datums)
    tags_reader = _BatchDatumReader(hashtags_datums)
    has_timestamp = timestamp_reader.has_value(rows)
    has_tag_array = tags_reader.has_value(rows)
    timestamp_ms = np.zeros(len(rows), np.int64)
    timestamp_ms[has_timestamp] = timestamp_reader.long(rows[has_timestamp])

    datum_index, start, end, has_value = tags_reader.items(rows[has_tag_array]).T
    # Split the buffer at every tag's start and end offset, so the odd-indexed segments are the tags.
    offsets = np.append(0, np.column_stack([start, end]))
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), tags_reader.buffer],
    )
    tags = segments.take(
        pa.array(np.arange(1, len(segments), 2), mask=has_value == 0)
    ).cast(pa.binary())
    list_offsets = pa.array(
        np.searchsorted(datum_index, np.arange(len(rows) + 1)), pa.int32()
    )
    columns = {
        "timestamp_ms": pa.array(timestamp_ms, mask=~has_timestamp),
        "hashtags": pa.ListArray.from_arrays(
            list_offsets, tags, mask=pa.array(~has_tag_array)
        ),
        "malformed": pa.array(timestamp_reader.malformed() | tags_reader.malformed()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
