"""Store a tokenised corpus as one sequence of token IDs, ordered by `doc_id` and split into compressed shards.

    shards/      token IDs in the `token_planes` format; one file per range partition
    documents/   Parquet: each document's shard, offset within the shard and token count
    starts/      Parquet: each shard's global start offset; written last

Each task attempt writes to a unique shard name, and Spark commits the document rows of only one attempt,
so the store never references an orphaned file from a lost executor.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.llm.arrays import (
    counts_to_offsets,
    list_offsets,
    pack_bytes,
    pack_lists,
    row_sums,
)
from tagtide.llm.cluster import create_file, resolve_new_folder, open_file
from tagtide.llm.encoders import Encoder
from tagtide.llm.frames import (
    WIDE_SLICE_BYTES,
    Batches,
    as_bytes,
    map_batches,
    run_offsets,
    slice_by_size,
)
from tagtide.llm.token_planes import (
    TOKEN_ID_DTYPE,
    PLANE_COUNTS,
    ShardReader,
    ShardWriter,
)
from tagtide.sources import files

_DOCUMENTS_SCHEMA = "doc_id bigint, shard string, offset bigint, n_tokens bigint"
_SHARD_STARTS_SCHEMA = "shard string, shard_start bigint"
_IDS_PER_SLICE = WIDE_SLICE_BYTES // TOKEN_ID_DTYPE.itemsize


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder | None = None,
        end_id: int | None = None,
        planes: str = "byte",
        block_ids: int = 1 << 16,
        level: int = 3,
    ) -> "TokenStore":
        """Write (doc_id, token_ids) rows, or (doc_id, text) rows if `encoder` is given, to a new directory.

        `end_id` is appended to every document. `planes` is 'byte' or 'bit', and `level` is the Zstandard
        compression level.

        A null text or list produces no tokens other than `end_id`. Null list elements are skipped, and
        negative token IDs raise an error. Duplicate rows are preserved. Null doc_ids sort first, and rows
        with the same doc_id are ordered by content hash. Empty input produces an empty store.
        """
        if planes not in PLANE_COUNTS or block_ids < 1:
            raise ValueError(
                f"planes must be one of {sorted(PLANE_COUNTS)}, and a block must hold an id"
            )
        folder = resolve_new_folder(self.spark, self.path)
        broadcast_encoder = self.spark.sparkContext.broadcast(encoder)

        def write_shard(batches: Batches) -> Iterator[list[Any]]:
            slices = _iter_token_slices(batches, broadcast_encoder.value, end_id)
            if not (first_slice := next(slices, None)):
                return
            shard_name = (
                f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.planes"
            )
            with create_file(f"{folder}/shards/{shard_name}") as stream:
                writer = ShardWriter(stream, block_ids, PLANE_COUNTS[planes], level)
                for doc_ids, token_ids, offsets in chain([first_slice], slices):
                    yield [
                        doc_ids,
                        [shard_name] * len(doc_ids),
                        writer.count + offsets[:-1],
                        np.diff(offsets),
                    ]
                    writer.append(token_ids)
                writer.finish()

        content = F.col("text") if encoder else F.col("token_ids").cast("array<int>")
        map_batches(
            _range_partition_and_sort(docs, content), write_shard, _DOCUMENTS_SCHEMA
        ).write.parquet(f"{folder}/documents")
        # This unpartitioned window and the broadcast of its result are small: one row per shuffle partition.
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        sizes_df = (
            self._table("documents", _DOCUMENTS_SCHEMA)
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("size"))
        )
        start = F.coalesce(F.sum("size").over(preceding_shards), F.lit(0))
        sizes_df.select("shard", start.alias("shard_start")).write.parquet(
            f"{folder}/starts"
        )
        return self

    def index(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, shard, offset), where `start` is the document's global token offset."""
        joined_df = self._table("documents", _DOCUMENTS_SCHEMA).join(
            F.broadcast(self._table("starts", _SHARD_STARTS_SCHEMA)), "shard"
        )
        start = F.col("shard_start") + F.col("offset")
        return joined_df.select(
            "doc_id", start.alias("start"), "n_tokens", "shard", "offset"
        )

    def read(self, where: Column | str = "true", packed: bool = False) -> DataFrame:
        """Return (doc_id, start, n_tokens, token_ids) for documents whose index rows match `where`.

        Only blocks containing those documents are read. If `packed` is true, `token_ids` is a binary
        value of little-endian uint32 IDs instead of an array.
        """
        folder = files.qualify_path(self.spark, self.path)

        def read_partition(batches: Batches) -> Iterator[list[Any]]:
            for batch in filter(len, batches):
                for start, end in pairwise(run_offsets(batch["shard"])):
                    yield from _read_shard(
                        f"{folder}/shards/{batch['shard'][start]}",
                        batch[start:end],
                        packed,
                    )

        schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        return map_batches(self.index().where(where), read_partition, schema)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{files.escape_glob(self.path)}/{name}"
        )


def _range_partition_and_sort(docs: DataFrame, content: Column) -> DataFrame:
    """Range-partition evenly and sort by doc_id. The two extra keys let a skewed doc_id span multiple partitions."""
    keyed_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(content).alias("variant"),
        F.spark_partition_id().alias("origin"),
        content.alias("content"),
    )
    sort_keys = ["doc_id", "variant", "origin"]
    return (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "content")
    )


def _iter_token_slices(
    batches: Batches, encoder: Encoder | None, end_id: int | None
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (doc_ids, flattened token IDs, document offsets) for a partition, a few megabytes at a time."""
    for batch in batches:
        content = (
            as_bytes(batch["content"]) if encoder else batch["content"].fill_null([])
        )
        sizes = pc.binary_length(content) if encoder else content.value_lengths()
        for chunk in slice_by_size(sizes.to_numpy(), WIDE_SLICE_BYTES):
            token_lists = encoder(content[chunk]) if encoder else content[chunk]
            flat_ids = token_lists.flatten()
            offsets = list_offsets(token_lists)
            if flat_ids.null_count:
                offsets = counts_to_offsets(
                    row_sums(np.asarray(flat_ids.is_valid()), offsets)
                )
            token_ids = flat_ids.drop_null().to_numpy()
            if end_id is not None:
                token_ids = np.insert(token_ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            if token_ids.min(initial=0) < 0:
                raise ValueError("a token id is negative")
            yield batch["doc_id"][chunk], token_ids, offsets


def _read_shard(
    uri: str, index_batch: pa.RecordBatch, packed: bool
) -> Iterator[list[Any]]:
    with open_file(uri) as file:
        reader = ShardReader(file)
        for chunk in slice_by_size(index_batch["n_tokens"].to_numpy(), _IDS_PER_SLICE):
            rows = index_batch[chunk]
            sequences = list(
                map(
                    reader.read,
                    rows["offset"].to_pylist(),
                    rows["n_tokens"].to_pylist(),
                )
            )
            token_ids, offsets = np.concatenate(sequences), counts_to_offsets(
                [len(sequence) for sequence in sequences]
            )
            yield [
                rows["doc_id"],
                rows["start"],
                np.diff(offsets),
                (pack_bytes if packed else pack_lists)(token_ids, offsets),
            ]
