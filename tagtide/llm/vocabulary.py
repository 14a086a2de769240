"""Byte-level BPE pre-tokenization, merging and decoding for a vocabulary in a `tokenizers` JSON file."""

import heapq
import json
import os
from functools import cached_property
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from tagtide.llm.arrays import (
    counts_to_offsets,
    list_offsets,
    pack_lists,
    concat_ranges,
    row_sums,
    decode_strings,
    unpack_bytes,
)

# Default pre-tokenization pattern for byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Pre-tokenization pattern for vocabularies that drop whitespace and use an end-of-word suffix.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

SHORT_WORD_BYTES = 32

_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_SPLIT_STEP = {
    "type": "Split",
    "pattern": {"Regex": WORD_END_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOWERCASE = {"type": "Lowercase"}
# This byte never occurs in valid UTF-8, so a marked special token cannot collide with an ordinary word.
_SPECIAL_TOKEN_MARKER = b"\xff"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the URI of a vocabulary file in `directory`, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return (
        f"{directory.rstrip('/')}/{name}"
        if ":" in directory
        else f"file://{os.path.abspath(directory)}/{name}"
    )


def is_segmentable(config: dict[str, Any]) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, which encodes each word (with its leading space) independently."""
    model = config["model"]
    pre_tokenizers = _flatten_steps(config["pre_tokenizer"], "pretokenizers")
    *split_steps, last_step = pre_tokenizers or [{}]
    normalizers = _flatten_steps(config["normalizer"], "normalizers")
    return (
        model.get("type", "BPE") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(
            step in ({"type": "NFC"}, _LOWERCASE)
            or (split_steps and step == _COLLAPSE_WHITESPACE)
            for step in normalizers
        )
        and (last_step.get("type"), last_step.get("add_prefix_space"))
        == ("ByteLevel", False)
        and split_steps
        == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT_STEP])
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or (token["normalized"] and normalizers)
            for token in config["added_tokens"]
        )
        and not any(
            regex.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


def _flatten_steps(step: dict[str, Any] | None, steps_key: str) -> list[dict[str, Any]]:
    return step.get(steps_key, [step]) if step else []


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


class WordSplitter:
    """Normalises and pre-tokenizes segments into words. BPE merges never cross word boundaries."""

    def __init__(self, config: dict[str, Any]) -> None:
        has_word_split = _WORD_SPLIT_STEP in _flatten_steps(
            config["pre_tokenizer"], "pretokenizers"
        )
        self._pattern = regex.compile(
            WORD_END_PATTERN if has_word_split else BYTE_LEVEL_PATTERN
        )
        self._normalizer = config["normalizer"]
        self._lower = _LOWERCASE in _flatten_steps(self._normalizer, "normalizers")
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.special_ids = {
            _SPECIAL_TOKEN_MARKER + content.encode(): [token_id]
            for content, token_id in special_tokens.items()
        }
        special_patterns = [
            regex.escape(content)
            for content in sorted(special_tokens, key=len, reverse=True)
        ]
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._needs_care = "|".join([r"[\xc4-\xff]", *special_patterns])

    def __call__(self, segments: pa.BinaryArray) -> pa.ListArray:
        """Split segments into words.

        Latin-1 is stable across Unicode versions, so it takes a fast path unless it contains special tokens.
        All other text uses the Unicode tables of the `tokenizers` library.
        """
        slow_path_mask = (
            pc.match_substring_regex(segments, self._needs_care)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        find_words = self._pattern.findall
        normalize_case = str.lower if self._lower else str
        words = [
            self._split(text) if use_slow_path else find_words(normalize_case(text))
            for text, use_slow_path in zip(decode_strings(segments), slow_path_mask)
        ]
        return pa.array(words, pa.list_(pa.binary()))

    def _split(self, segment: str) -> list[str | bytes]:
        normalizer, pre_tokenizer = self._library_steps
        words: list[str | bytes] = []
        for i, part in enumerate(self._special.split(segment)):
            if i % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                normalized = normalizer.normalize_str(part) if normalizer else part
                words.extend(
                    word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
        return words

    @cached_property
    def _library_steps(self) -> tuple[Any, Any]:
        minimal_config = {
            "normalizer": self._normalizer,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        pre_tokenizer = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(self._pattern.pattern), "removed", invert=True
        )
        return (
            tokenizers.Tokenizer.from_str(json.dumps(minimal_config)).normalizer,
            pre_tokenizer,
        )


class BpeMerger:
    """Applies exact BPE to each word, merging the leftmost lowest-ranked pair until no merge applies."""

    def __init__(self, config: dict[str, Any]) -> None:
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._inner_ids = np.array([vocab[char] for char in _bytes_to_unicode()])
        self._last_ids = np.array(
            [vocab[char + suffix] for char in _bytes_to_unicode()]
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )

    def __call__(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = unpack_bytes(words)
        starts, counts = offsets[:-1], np.diff(offsets)
        symbols = self._inner_ids[data]
        last_positions = offsets[1:][counts > 0] - 1
        symbols[last_positions] = self._last_ids[data[last_positions]]
        self._merge_short(symbols, starts, counts)
        for i in np.flatnonzero(counts > SHORT_WORD_BYTES):
            merged = self._merge_long(symbols[starts[i] : offsets[i + 1]].tolist())
            symbols[starts[i] : starts[i] + len(merged)], counts[i] = merged, len(
                merged
            )
        return pack_lists(
            symbols[concat_ranges(starts, counts)].astype(np.int32),
            counts_to_offsets(counts),
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Apply vectorised merges to all short words in place. Each merge moves a word to a matrix one column narrower."""
        word_indices = np.zeros(0, np.int64)
        matrix = np.zeros((0, SHORT_WORD_BYTES), np.int64)
        for width in range(SHORT_WORD_BYTES, 1, -1):
            columns = np.arange(width)
            new_indices = np.flatnonzero(counts == width)
            word_indices = np.concatenate([word_indices, new_indices])
            matrix = np.concatenate(
                [matrix, symbols[starts[new_indices, None] + columns]]
            )
            # Pairs with no merge rule get -1, which sorts after every valid rank when viewed as unsigned.
            pairs = matrix[:, :-1] << 32 | matrix[:, 1:]
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            merge_positions = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(word_indices)), merge_positions]
            done = best_ranks < 0
            (
                symbols[starts[word_indices[done], None] + columns],
                counts[word_indices[done]],
            ) = (matrix[done], width)
            word_indices = word_indices[~done]
            matrix = matrix[~done]
            merge_positions = merge_positions[~done]
            matrix[np.arange(len(word_indices)), merge_positions] = self._merged[
                best_ranks[~done]
            ]
            matrix = matrix[columns != merge_positions[:, None] + 1].reshape(
                -1, width - 1
            )
        symbols[starts[word_indices]], counts[word_indices] = matrix[:, 0], 1

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply merges to one word of any length in O(n log n), using a heap of pairs over a linked list."""
        get_rank, length = self._ranks.get, len(symbols)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))

        def get_rank_at(left: int) -> int | None:
            has_pair = left >= 0 and symbols[left] >= 0 and next_pos[left] < length
            return (
                get_rank(symbols[left] << 32 | symbols[next_pos[left]])
                if has_pair
                else None
            )

        heap = [
            (rank, left)
            for left in range(length)
            if (rank := get_rank_at(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank_at(left) != rank:
                continue
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for affected_pos in (prev_pos[left], left):
                if (rank := get_rank_at(affected_pos)) is not None:
                    heapq.heappush(heap, (rank, affected_pos))
        return [symbol for symbol in symbols if symbol >= 0]

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}


class Decoder:
    """Decodes token IDs to text. A ByteLevel decoder concatenates token bytes; with no decoder, tokens are space-joined."""

    def __init__(self, config: dict[str, Any]) -> None:
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} is not supported")
        self._to_bytes = decoder_type is not None
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        tokens = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._to_bytes
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            [tokens[token_id] for token_id in range(len(tokens))], pa.binary()
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list, skipping null and unknown IDs. A null list decodes to an empty string."""
        id_lists = id_lists.fill_null([])
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = counts_to_offsets(row_sums(in_vocab, offsets))
        joined = pc.binary_join(
            pack_lists(self._tokens.take(ids), offsets), b"" if self._to_bytes else b" "
        )
        return (
            pa.array(decode_strings(joined), pa.string())
            if self._to_bytes
            else joined.view(pa.string())
        )
