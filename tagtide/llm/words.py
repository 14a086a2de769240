"""Compute word hashes, shingles and basic counts from the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    row_sums,
    splitmix64,
    unpack_bytes,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's full contents, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        uint64_view[starts[span_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        splitmix64(chunks ^ splitmix64(chunk_offsets)),
        counts_to_offsets(extra_chunk_counts)[:-1],
    )
    return splitmix64(hashes)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored in order as hashes and byte lengths with per-text offsets."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray, lower_ascii: bool = False) -> "Words":
        data, text_offsets = unpack_bytes(pc.binary_join_element_wise(texts, b"", b" "))
        if lower_ascii:
            data = data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
        is_word_byte = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = word_boundaries[::2].copy()
        lengths = word_boundaries[1::2] - starts
        return cls(
            hash_spans(data, starts, lengths),
            lengths,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word n-gram hashes and per-text offsets. A text with 1 to `ngram_size` words yields one n-gram."""
        counts, padding = self.counts, ngram_size - 1
        padded = np.insert(self.hashes, np.repeat(self.bounds[1:], padding), 0)
        rolling_hashes = padded[: len(padded) - padding].copy()
        for shift in range(1, ngram_size):
            rolling_hashes *= np.uint64(0xD1342543DE82EF95)
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        ngram_counts = np.maximum(counts - padding, counts > 0)
        return splitmix64(
            rolling_hashes[
                concat_ranges(
                    self.bounds[:-1] + padding * np.arange(len(counts)), ngram_counts
                )
            ]
        ), counts_to_offsets(ngram_counts)

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct words in each text."""
        return row_sums(
            ~_salt_hashes_by_text(self.hashes, self.bounds).duplicated(), self.bounds
        )

    def doubled_counts(self) -> np.ndarray:
        """Count the words in each text that repeat the immediately preceding word."""
        equals_previous = np.zeros(len(self.hashes) + 1, bool)
        equals_previous[1:-1] = self.hashes[1:] == self.hashes[:-1]
        equals_previous[self.bounds] = False
        return row_sums(equals_previous[:-1], self.bounds)

    def repeated_counts(self, ngram_size: int) -> np.ndarray:
        """Count the words in each text covered by an n-gram that occurs more than once in that text."""
        hashes, offsets = self.windows(ngram_size)
        duplicate_starts = concat_ranges(self.bounds[:-1], np.diff(offsets))[
            _salt_hashes_by_text(hashes, offsets).duplicated(keep=False)
        ]
        covered = np.zeros(len(self.hashes), bool)
        for shift in range(ngram_size):
            covered[duplicate_starts + shift] = True
        return row_sums(covered, self.bounds)


def _salt_hashes_by_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> pd.api.extensions.ExtensionArray:
    """Salt hashes with the text index so that duplicates only match within the same text."""
    return pd.arrays.NumpyExtensionArray(
        hashes + np.repeat(splitmix64(np.arange(len(offsets) - 1)), np.diff(offsets))
    )


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct word shingles, as sorted 64-bit hashes. ASCII case is ignored."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray, ngram_size: int) -> "ShingleSets":
        hashes, offsets = Words.of(texts, lower_ascii=True).windows(ngram_size)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(
            hashes[is_first[:-1]], counts_to_offsets(row_sums(is_first[:-1], offsets))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]


class ByteCounts:
    """A histogram of byte values for each text."""

    def __init__(self, texts: pa.BinaryArray) -> None:
        data, offsets = unpack_bytes(texts)
        self.matrix = np.zeros((len(texts), 256), np.int64)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            self.matrix[row] = np.bincount(data[start:end], minlength=256)

    def among(self, byte_values: bytes | range) -> np.ndarray:
        return self.matrix[:, list(byte_values)].sum(axis=1)

    @property
    def code_points(self) -> np.ndarray:
        return self.matrix.sum(axis=1) - self.among(range(0x80, 0xC0))


def count_repeated_lines(texts: pa.BinaryArray) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_numpy(zero_copy_only=False)
    )
    return np.array(
        [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
    )
