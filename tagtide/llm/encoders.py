"""Wrappers around third-party tokenizers that encode batches of texts to token ids.

Each encoder tokenises a distinct segment once and caches the result. When an encoder is broadcast,
each Python worker reuses its cache across tasks.
"""

import base64
import json
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from tagtide.llm.arrays import counts_to_offsets, pack_lists, decode_strings
from tagtide.llm.segments import Distinct, DirectMappedCache, split_segments
from tagtide.llm.vocabulary import BYTE_LEVEL_PATTERN, is_segmentable
from tagtide.llm.words import WHITESPACE
from tagtide.sources import files


class Encoder(ABC):
    """Base encoder that holds a vocabulary file's contents and builds the underlying tokenizer lazily."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    def __call__(self, texts: pa.BinaryArray) -> pa.ListArray:
        return self.encode_segments(Distinct.of(split_segments(texts)))

    def encode_segments(self, segments: Distinct) -> pa.ListArray:
        """Encode pre-segmented texts, so that several encoders can share one segmentation."""
        return segments.expand(self._memo.apply(self._encode_whole, segments.values))

    @cached_property
    def _memo(self) -> DirectMappedCache:
        return DirectMappedCache()

    def _encode_whole(self, texts: pa.BinaryArray) -> pa.ListArray:
        flat_ids: list[int] = []
        token_counts = []
        for token_ids in self._encode(decode_strings(texts)):
            flat_ids += token_ids
            token_counts.append(len(token_ids))
        return pack_lists(np.array(flat_ids, np.int32), counts_to_offsets(token_counts))

    @abstractmethod
    def _encode(self, texts: list[str]) -> Iterable[list[int]]:
        """Encode each text with the underlying tokenizer."""


class TokenizersEncoder(Encoder):
    """Encoder for a `tokenizers` JSON file. Does not add special tokens, truncate or pad."""

    def __call__(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode texts, skipping segmentation if tokens may depend on neighbouring words."""
        if self._marks is None:
            return self._encode_whole(texts)
        return self.encode_segments(Distinct.of(split_segments(texts, self._marks)))

    @cached_property
    def _memo(self) -> DirectMappedCache:
        """Use a larger cache, since this library is several times slower per word than the others."""
        return DirectMappedCache(64 << 20)

    @cached_property
    def _marks(self) -> bytes | None:
        """Punctuation that starts a new token after any letter. Splitting on it yields far fewer distinct segments."""
        config = json.loads(self._content)
        added_token_bytes = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        return (
            bytes(byte for byte in b".,;:!?" if byte not in added_token_bytes)
            if is_segmentable(config)
            else None
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, texts: list[str]) -> Iterable[list[int]]:
        encode = self._library.encode
        return (encode(text, add_special_tokens=False).ids for text in texts)


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model with byte fallback. Does not add a prefix space."""

    # Serialised protobuf for `normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}`.
    # Appending it to a model overrides both settings, so each segment's spaces are preserved exactly.
    _KEEP_SPACES = bytes([0x1A, 0x04, 0x18, 0x00, 0x20, 0x00])

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=self._content + self._KEEP_SPACES
        )

    def _encode(self, texts: list[str]) -> Iterable[list[int]]:
        return self._library.encode(texts, num_threads=1)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Mask of byte-fallback and unknown tokens, indexed by id. Excludes the byte tokens for line breaks and tabs."""
        model = self._library
        token_ids = range(self._library.vocab_size())
        mask = np.array(
            [
                model.is_byte(token_id) or model.is_unknown(token_id)
                for token_id in token_ids
            ]
        )
        mask[[model.piece_to_id(f"<0x{byte:02X}>") for byte in WHITESPACE]] = False
        mask[model.unk_id()] = True
        return mask


class RankFileEncoder(Encoder):
    """Encoder for a byte-level `tiktoken` rank file. Chunks very long words, which the library cannot handle whole."""

    _PART_CHARS = 4096

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = (line.rpartition(b" ") for line in self._content.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, _, rank in lines}

    @cached_property
    def _library(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _encode(self, texts: list[str]) -> Iterable[list[int]]:
        encode = self._library.encode_ordinary
        chunk_size = self._PART_CHARS
        for text in texts:
            if len(text) <= chunk_size:
                yield encode(text)
            else:
                yield list(
                    chain.from_iterable(
                        encode(text[i : i + chunk_size])
                        for i in range(0, len(text), chunk_size)
                    )
                )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Mask of tokens that contain a partial UTF-8 character, indexed by id."""
        mask = np.zeros(max(self._ranks.values()) + 1, bool)
        for token, rank in self._ranks.items():
            mask[rank] = token.decode("utf-8", "ignore").encode() != token
        return mask


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load the encoder for a vocabulary file based on its extension: .json, .model or .tiktoken."""
    encoder_classes = {
        "json": TokenizersEncoder,
        "model": SentencePieceEncoder,
        "tiktoken": RankFileEncoder,
    }
    extension = path.rpartition(".")[2]
    if extension not in encoder_classes:
        raise ValueError(f"{path} is no known kind of vocabulary file")
    return encoder_classes[extension](files.read_bytes(spark, path))
