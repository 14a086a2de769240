"""Round-trip tests for byte and bit planes, shards and the token store, using synthetic token IDs."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from tagtide.llm.encoders import load_encoder
from tagtide.llm.token_planes import (
    TOKEN_ID_DTYPE,
    PLANE_COUNTS,
    ShardReader,
    ShardWriter,
    to_planes,
)
from tagtide.llm.token_store import TokenStore
from tagtide.llm.vocabulary import tokenizer_file
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_colliding_columns
from tests.llm.test_bpe import read_vocabulary, reference_token_ids
from tests.support import frame, settings, collect_tuples

TOKEN_IDS_SCHEMA = "doc_id bigint, token_ids array<int>"


@pytest.fixture
def store(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield TokenStore(spark, f"{tmp_path}/token store")


def serialize_shard(ids: np.ndarray, block_ids: int, planes: str) -> bytes:
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, block_ids, PLANE_COUNTS[planes], level=3)
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_to_planes_transposes_bytes_or_bits():
    block = np.array([0x0102, 0x0403], TOKEN_ID_DTYPE)
    assert [plane.tolist() for plane in to_planes(block, 4)] == [
        [2, 3],
        [1, 4],
        [0, 0],
        [0, 0],
    ]
    assert [plane.tolist() for plane in to_planes(block, 32)[:3]] == [
        [0b0100_0000],
        [0b1100_0000],
        [0],
    ]


@pytest.mark.parametrize("planes", PLANE_COUNTS)
@pytest.mark.parametrize("count", [0, 1, 99, 100, 1001])
def test_shard_supports_range_reads(planes, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count)
    reader = ShardReader(pa.BufferReader(serialize_shard(ids, 50, planes)))
    for start, length in [
        (0, count),
        (count, 0),
        (count // 2, count // 3),
        (0, min(count, 1)),
    ]:
        assert (
            reader.read(start, length).tolist() == ids[start : start + length].tolist()
        )
    with pytest.raises(IndexError):
        reader.read(1, count)


@pytest.mark.parametrize("planes", PLANE_COUNTS)
def test_shard_compresses_unused_planes_and_detects_corruption(planes):
    content = serialize_shard(
        np.random.default_rng(0).integers(0, 2**12, 200_000), 1 << 16, planes
    )
    assert len(content) < 200_000 * 13 / 8
    with pytest.raises(ValueError, match="cut short"):
        ShardReader(pa.BufferReader(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        ShardReader(
            pa.BufferReader(content[:99] + bytes([content[99] ^ 1]) + content[100:])
        ).read(0, 1)


def test_documents_are_sorted_by_id_across_shards(spark, store):
    rng = random.Random(4)
    rows = [
        (doc_id, rng.choices(range(2**31), k=rng.randrange(60)))
        for doc_id in range(-50, 250, 3)
    ]
    store.write(
        frame(spark, rng.sample(rows, len(rows)), TOKEN_IDS_SCHEMA),
        planes="bit",
        block_ids=32,
    )
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids) for (doc_id, ids), offset in zip(rows, offsets)
    ]
    assert (
        sorted(collect_tuples(store.read())) == expected
        and store.index().select("shard").distinct().count() > 1
    )
    assert collect_tuples(store.read("doc_id = 100")) == [expected[50]]
    with pytest.raises(FileExistsError):
        store.write(frame(spark, rows, TOKEN_IDS_SCHEMA))


def test_edge_case_texts_are_encoded_with_end_token(spark, store):
    encoder = load_encoder(spark, tokenizer_file("word_bpe_49k.json"))
    store.write(
        with_colliding_columns(
            documents(spark, EDGE_CASE_TEXTS), "content", "variant", "token_ids"
        ),
        encoder,
        end_id=2,
    )
    expected = [
        brute_force.packed([*ids, 2])
        for ids in reference_token_ids(
            read_vocabulary("word_bpe_49k.json"), EDGE_CASE_TEXTS
        )
    ]
    assert [
        row[3] for row in sorted(collect_tuples(store.read(packed=True)))
    ] == expected


def test_null_and_duplicate_rows_are_stored(spark, store):
    store.write(
        frame(
            spark, [(2, None), (None, [7, None]), *[(1, [5])] * 200], TOKEN_IDS_SCHEMA
        ),
        end_id=0,
    )
    rows = sorted(collect_tuples(store.read()), key=lambda row: row[1])
    assert rows == [
        (None, 0, 2, [7, 0]),
        *((1, 2 + 2 * i, 2, [5, 0]) for i in range(200)),
        (2, 402, 1, [0]),
    ]


def test_empty_input_produces_empty_store(spark, store):
    assert store.write(frame(spark, [], TOKEN_IDS_SCHEMA)).read().collect() == []


def test_negative_token_id_is_rejected(spark, store):
    with pytest.raises(PythonException, match="negative"):
        store.write(frame(spark, [(1, [-1])], TOKEN_IDS_SCHEMA))
