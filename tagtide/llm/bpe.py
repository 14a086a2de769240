"""Encode and decode a corpus with a public BPE vocabulary.

Spark counts the corpus's frequent words, which are compiled with their token ids into a transducer
(`lexicon`). Each executor memory-maps one copy. Words missing from it fall back to exact BPE merging.
The ids match those of the `tokenizers` library without added special tokens, truncation or padding,
regardless of the lexicon's contents.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.arrays import pack_bytes, unpack_lists
from tagtide.llm.cluster import ship_file
from tagtide.llm.frames import (
    WIDE_SLICE_BYTES,
    Batches,
    as_bytes,
    map_batches,
    map_texts,
    slice_by_size,
)
from tagtide.llm.lexicon import Lexicon, compile_lexicon
from tagtide.llm.segments import Distinct, DirectMappedCache, split_segments
from tagtide.llm.vocabulary import (
    SHORT_WORD_BYTES,
    Decoder,
    BpeMerger,
    WordSplitter,
    is_segmentable,
)
from tagtide.sources import files


@dataclass(frozen=True)
class _Encoder:
    """Encode texts to token ids on an executor. Each Python worker reuses its instance and caches across tasks."""

    splitter: WordSplitter
    merger: BpeMerger
    lexicon_name: str

    @cached_property
    def _memory(self) -> tuple[Lexicon, DirectMappedCache, DirectMappedCache]:
        return (
            Lexicon(SparkFiles.get(self.lexicon_name)),
            DirectMappedCache(),
            DirectMappedCache(),
        )

    def __call__(self, texts: pa.BinaryArray) -> pa.ListArray:
        lexicon, split_cache, merge_cache = self._memory
        segments = Distinct.of(split_segments(texts))
        words = Distinct.of(split_cache.apply(self.splitter, segments.values))
        is_known, known_ids = lexicon.lookup(words.values)
        ids = pa.concat_arrays(
            [known_ids, merge_cache.apply(self.merger, words.values.filter(~is_known))]
        )
        indices = (
            np.where(
                is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known)
            )
            - 1
        )
        return segments.expand(words.expand(ids.take(indices)))


@dataclass(frozen=True)
class BpeCodec:
    """A BPE encoder and decoder whose vocabulary and compiled lexicon are distributed to every executor."""

    _encoder: Broadcast
    _decoder: Broadcast

    @classmethod
    def compile(
        cls, docs: DataFrame, tokenizer_path: str, lexicon_size: int = 50_000
    ) -> "BpeCodec":
        """Build the lexicon from the `lexicon_size` most frequent short words in the `text` column.

        An empty DataFrame gives an empty lexicon. The codec can also encode any other DataFrame.
        """
        spark = docs.sparkSession
        definition = json.loads(files.read_bytes(spark, tokenizer_path))
        if not is_segmentable(definition):
            raise ValueError(f"{tokenizer_path} is no plain byte-level BPE tokenizer")
        splitter = WordSplitter(definition)
        merger = BpeMerger(definition)
        words = splitter(frequent_segments(docs, lexicon_size)).flatten().unique()
        entries = (
            dict(zip(words.to_pylist(), merger(words).to_pylist()))
            | splitter.special_ids
        )
        encoder = _Encoder(
            splitter, merger, ship_file(spark, compile_lexicon(entries), ".lexicon")
        )
        return cls(
            spark.sparkContext.broadcast(encoder),
            spark.sparkContext.broadcast(Decoder(definition)),
        )

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[str] | None = None,
        packed: bool = False,
        decoded: bool = False,
    ) -> DataFrame:
        """Tokenize the full `text`, adding `token_ids` and `n_tokens` to the columns in `keep` (default: all).

        With `packed`, the ids are one binary value of little-endian unsigned 32-bit integers instead of
        an array. With `decoded`, the ids are also decoded into `decoded_text` in the same pass.

        Each row is encoded independently, including duplicates. Null and empty texts produce no tokens.
        """
        encoder, decoder = self._encoder, self._decoder

        def encode_batch(texts: pa.BinaryArray) -> list[pa.Array]:
            ids = encoder.value(texts)
            columns = [
                pack_bytes(*unpack_lists(ids)) if packed else ids,
                ids.value_lengths(),
            ]
            return [*columns, decoder.value(ids)] if decoded else columns

        output_schema = (
            f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
        )
        output_schema += ", decoded_text string" if decoded else ""
        return map_texts(
            docs, encode_batch, output_schema, keep=keep, slice_bytes=WIDE_SLICE_BYTES
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode the `token_ids` array into a `decoded_text` column, including special tokens.

        A null array decodes to an empty string. Null and unknown ids are skipped.
        """
        decoder = self._decoder

        def decode_batch(ids: pa.Array) -> pa.Array:
            return decoder.value(ids)

        return df.withColumn(
            "decoded_text", F.arrow_udf(decode_batch, "string")("token_ids")
        )


def frequent_segments(docs: DataFrame, limit: int) -> pa.BinaryArray:
    """Return the `limit` most frequent short segments by exact corpus-wide count, breaking ties by byte order."""
    counts = map_batches(
        docs.select("text"), _count_segments, "segment binary, n bigint"
    )
    top = (
        counts.groupBy("segment")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "segment")
        .limit(limit)
    )
    return as_bytes(top.toArrow()["segment"].combine_chunks())


def _count_segments(batches: Batches) -> Iterator[list[pa.Array]]:
    """Pre-aggregate short segment counts so even the most frequent word emits only one row per slice."""
    for batch in batches:
        texts = as_bytes(batch["text"])
        for row_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), WIDE_SLICE_BYTES
        ):
            segments, counts = (
                split_segments(texts[row_slice]).flatten().value_counts().flatten()
            )
            is_short = pc.binary_length(segments).to_numpy() <= SHORT_WORD_BYTES
            yield [segments.filter(is_short), counts.filter(is_short)]
