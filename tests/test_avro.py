"""Tests for the legacy Avro archive layout. The corrupt datums are synthetic."""

import random
from collections import Counter, defaultdict
from io import BytesIO

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions import avro
from tagtide.functions.event_time import DAY_MS
from tagtide.jobs import avro_layout
from tagtide.plans.archive import (
    avro_archive_migrate,
    avro_archive_trends,
    avro_archive_write,
)
from tagtide.sources.archive import Archive
from tagtide.sources.table import Version
from tests.support import (
    assert_rows_equal,
    captured,
    crash_once_after,
    frame,
    records,
    collect_tuples,
    ms_to_utc,
)

TIMESTAMP_SCHEMA = '["long","null"]'
HASHTAGS_SCHEMA = '[{"type":"array","items":["string","null"]},"null"]'
CORRUPT = (None, None, True)

DATUMS = {
    ("0002", "00040002610200"): (1, ["a", None], False),
    ("02", "02"): (None, None, False),
    (None, None): (None, None, False),
    ("00FFFFFFFFFFFFFFFFFF01", "0000"): (-(2**63), [], False),
    (None, "00 02000261 02000262 00"): (None, ["a", "b"], False),
    (None, "00 0308 000261 02 00"): (None, ["a", None], False),
    ("", "0000"): CORRUPT,
    ("00", "0000"): CORRUPT,
    ("0080", "0000"): CORRUPT,
    ("000200", "0000"): CORRUPT,
    ("0200", "0000"): CORRUPT,
    ("04", "0000"): CORRUPT,
    ("00FFFFFFFFFFFFFFFFFF7F", "0000"): CORRUPT,
    ("0002", "0002000261"): CORRUPT,
    ("0002", "0002000861"): CORRUPT,
    ("0002", "0002000100"): CORRUPT,
    ("0002", "00020400"): CORRUPT,
    ("0002", "00020002FF00"): CORRUPT,
    ("0002", "00 04 0002C3 0002A9 00"): CORRUPT,
    ("0002", "00FEFFFFFFFFFFFFFF7F02"): CORRUPT,
}


def encode_records(df):
    encoded_df = df.select(
        avro.encode_timestamp(F.col("timestamp_ms")),
        avro.encode_hashtags(F.col("hashtags")),
    )
    return encoded_df.toDF("time", "tags")


def decode_records(encoded_df):
    return encoded_df.select(avro.decode_record(F.col("time"), F.col("tags")))


def read_long(stream: BytesIO) -> int:
    zigzag = 0
    for shift in range(0, 70, 7):
        (byte,) = stream.read(1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80 and zigzag < 1 << 64:
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise ValueError("more than 64 bits")


def read_union(stream: BytesIO, read_value):
    return read_value(stream) if [1, 0].index(read_long(stream)) else None


def read_string(stream: BytesIO) -> str:
    size = read_long(stream)
    if not 0 <= size <= len(stream.getvalue()) - stream.tell():
        raise ValueError("length out of range")
    return stream.read(size).decode()


def read_list(stream: BytesIO) -> list:
    items = []
    while count := read_long(stream):
        if count < 0:
            read_long(stream)
        items += [read_union(stream, read_string) for _ in range(abs(count))]
    return items


def reference_decode(timestamp_datum: bytes, hashtags_datum: bytes) -> tuple:
    streams = BytesIO(timestamp_datum), BytesIO(hashtags_datum)
    try:
        values = read_union(streams[0], read_long), read_union(streams[1], read_list)
    except ValueError:
        return CORRUPT
    return CORRUPT if any(stream.read() for stream in streams) else (*values, False)


def test_known_encodings(spark):
    df = records(spark, [(1, ["a", None]), (-1, []), (64, ["é" * 32]), (None, None)])
    assert collect_tuples(encode_records(df).select(F.hex("time"), F.hex("tags"))) == [
        ("0002", "00040002610200"),
        ("0001", "0000"),
        ("008001", "0002008001" + "C3A9" * 32 + "00"),
        (None, None),
    ]


def test_valid_and_corrupt_datums(spark):
    rows = [
        tuple(None if text is None else bytes.fromhex(text) for text in pair)
        for pair in DATUMS
    ]
    assert (
        dict(
            zip(
                DATUMS,
                collect_tuples(
                    decode_records(frame(spark, rows, "time binary, tags binary"))
                ),
                strict=True,
            )
        )
        == DATUMS
    )


def test_decoder_matches_reference_on_fuzzed_datums(spark):
    rng = random.Random(11)

    def make_fuzzed_datum(column_index: int) -> bytes:
        datum = bytearray.fromhex(
            rng.choice([pair[column_index] for pair in DATUMS if pair[column_index]])
        )
        for _ in range(rng.choice([0, 0, 1, 2])):
            offset = rng.randrange(len(datum) + 1)
            noise = rng.choices(b"\0\0\1\2\2\3\4a\x80\xa9\xc3\xff", k=rng.randrange(3))
            datum[offset : offset + rng.randrange(2)] = noise
        return bytes(datum)

    rows = [(make_fuzzed_datum(0), make_fuzzed_datum(1)) for _ in range(30_000)]
    expected = [reference_decode(*row) for row in rows]
    assert 1000 < expected.count(CORRUPT) < 29_000
    assert (
        collect_tuples(
            decode_records(frame(spark, rows, "time binary, tags binary").coalesce(1))
        )
        == expected
    )


@pytest.mark.parametrize("row", [(b"", b""), (None, None), (b"\x02", b"\x00\x00")])
def test_decodes_batch_without_tags(spark, row):
    expected = (None, None, False) if row[0] is None else reference_decode(*row)
    assert collect_tuples(
        decode_records(frame(spark, [row], "time binary, tags binary"))
    ) == [expected]


RECORD_STRATEGY = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.lists(st.none() | st.text()),
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(RECORD_STRATEGY, min_size=30, max_size=30))
def test_encode_decode_round_trip(spark, rows):
    rows = [*rows, (2**63 - 1, ["x" * 20_000]), (-(2**63), ["a"] * 200)]
    assert collect_tuples(decode_records(encode_records(records(spark, rows)))) == [
        (*row, False) for row in rows
    ]


def test_exported_archive_decodes_to_source_records(spark, data_dir):
    exported_df = avro_archive_write(spark, data_dir)
    encoded_df = exported_df.select(
        F.unhex("timestamp_hex").alias("time"), F.unhex("hashtags_hex").alias("tags")
    )
    expected = [
        (row["timestamp_ms"], row["hashtags"], False)
        for row in captured(data_dir, "archive_records")
    ]
    assert_rows_equal(decode_records(encoded_df), expected)


def test_migration_matches_avro_library(spark, tiny_dir):
    jvm_avro = spark._jvm.org.apache.avro

    def make_reader(schema: str):
        reader = jvm_avro.generic.GenericDatumReader(
            jvm_avro.Schema.Parser().parse(schema)
        )
        decoder_factory = jvm_avro.io.DecoderFactory.get()
        return lambda datum: (
            None
            if datum is None
            else reader.read(None, decoder_factory.binaryDecoder(datum, None))
        )

    read_timestamp = make_reader(TIMESTAMP_SCHEMA)
    read_tags = make_reader(HASHTAGS_SCHEMA)
    migrated = {
        row[0]: row[1:] for row in collect_tuples(avro_archive_migrate(spark, tiny_dir))
    }
    legacy_records = captured(tiny_dir, "avro_records")
    valid_records = [
        row for row in legacy_records if migrated[row["record_id"]] != CORRUPT
    ]
    assert len(migrated) == len(legacy_records) and len(valid_records) > 0.95 * len(
        legacy_records
    )
    for row in valid_records:
        tags = read_tags(row["hashtags_avro"])
        tag_strings = (
            None
            if tags is None
            else [None if tag is None else tag.toString() for tag in tags]
        )
        assert migrated[row["record_id"]] == (
            read_timestamp(row["timestamp_avro"]),
            tag_strings,
            False,
        )


def test_legacy_layout_trends_count_only_valid_records(spark, data_dir):
    null_datum = b"\x02"
    counts_by_day = defaultdict(Counter)
    for row in captured(data_dir, "avro_records"):
        datums = (
            null_datum if row[name] is None else row[name]
            for name in ("timestamp_avro", "hashtags_avro")
        )
        ms, tags, _ = reference_decode(*datums)
        if ms is not None and 0 <= ms < 10**13:
            counts_by_day[ms - ms % DAY_MS].update(
                tag for tag in tags or () if tag is not None
            )
    expected = [
        (ms_to_utc(day), tag, counts[tag], rank)
        for day, counts in counts_by_day.items()
        for rank, (_, tag) in enumerate(
            sorted((-n, tag) for tag, n in counts.items())[:10], start=1
        )
    ]
    assert_rows_equal(avro_archive_trends(spark, data_dir), expected)


def test_migration_is_idempotent_and_preserves_other_sources(
    spark, tmp_path, monkeypatch
):
    corrupt_row = (2, b"\x00\x02", b"\x00\x02")
    legacy_df = frame(
        spark,
        [(0, b"\x00\x02", None), (1, b"\x00\x02", None), corrupt_row],
        schemas.AVRO_RECORDS,
    )
    archive = Archive(spark, f"{tmp_path}/archive")
    quarantine = avro_layout.get_quarantine_table(spark, f"{tmp_path}/corrupt")
    crash_once_after(monkeypatch, Version, "commit")
    with pytest.raises(ConnectionError):
        avro_layout.migrate_legacy_layout(legacy_df, archive, quarantine, "a")
    for source, migrated_sources in (("a", "a"), ("b", "ab"), ("a", "ab")):
        avro_layout.migrate_legacy_layout(legacy_df, archive, quarantine, source)
        valid_df = archive.read().select("record_id", "timestamp_ms", "hashtags")
        assert_rows_equal(
            valid_df, [(0, 1, None), (1, 1, None)] * len(migrated_sources)
        )
        assert_rows_equal(
            quarantine.read(), [(*corrupt_row, name) for name in migrated_sources]
        )
