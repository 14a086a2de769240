"""Segment, deduplicate and cache text so that tokenisation cost scales with the number of distinct words.

A segment is a word with its leading whitespace. In the supported vocabularies, no token spans the
boundary between a word and the following space or line feed, so tokenising each segment and
concatenating the results is equivalent to tokenising the whole text.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.llm.arrays import (
    concat_lists,
    list_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
)
from tagtide.llm.words import hash_spans

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
# Cap the batch size to limit memory: as Python objects, a word and its IDs take on the order of 100 bytes.
_VALUES_PER_CALL = 16_384


def split_segments(texts: pa.BinaryArray, delimiters: bytes = b"") -> pa.ListArray:
    """Split each text where a space or line feed follows a word, or one of `delimiters` follows an ASCII letter.

    The split is zero-copy and preserves every byte.
    """
    data, offsets = unpack_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80)) + 2
    is_boundary[after_multibyte] = ~_IS_MULTIBYTE_SPACE_BYTE[data[after_multibyte - 2]]
    for delimiter in delimiters:
        positions = np.flatnonzero(data[1:] == delimiter)
        is_boundary[
            positions[(data[positions] | 0x20) - np.uint8(ord("a")) < 26] + 1
        ] = True
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return pack_lists(
        pack_bytes(data, segment_offsets), np.searchsorted(segment_offsets, offsets)
    )


@dataclass(frozen=True)
class Distinct:
    """A dictionary-encoded list array: distinct values, plus the indices and offsets to map results back."""

    values: pa.Array
    indices: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Distinct":
        encoded = lists.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices, list_offsets(lists))

    def expand(self, results: pa.ListArray) -> pa.ListArray:
        """Replace each value with its list of results, and concatenate these within each original list."""
        return concat_lists(results.take(self.indices), self.bounds)


class DirectMappedCache:
    """A memory-bounded cache for the results of a function over binary values.

    Each value hashes to a single slot, and hits are verified by comparing bytes. A collision
    therefore causes a recomputation but never an incorrect result.
    """

    def __init__(self, max_bytes: int = 16 << 20) -> None:
        self._max_bytes = max_bytes
        self._rows = np.zeros(max_bytes // 16, np.int32)
        self._values = pa.array([b""])
        self._results = None

    def apply(
        self, compute: Callable[[pa.BinaryArray], pa.Array], values: pa.BinaryArray
    ) -> pa.Array:
        """Return the result for each value, calling `compute` on cache misses.

        Always pass the same function. It is not stored, so the cache is freed as soon as its owner is.
        """
        if (
            self._results is None
            or self._values.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._rows[:], self._values = 0, pa.array([b""])
            self._results = compute(self._values)
        data, offsets = unpack_bytes(values)
        slots = (
            hash_spans(data, offsets[:-1], np.diff(offsets))
            % np.uint64(len(self._rows))
        ).view(np.int64)
        indices = self._rows[slots]
        misses = np.flatnonzero(pc.not_equal(self._values.take(indices), values))
        if len(misses):
            uncached = values.take(misses)
            new_results = (
                compute(uncached[i : i + _VALUES_PER_CALL])
                for i in range(0, len(uncached), _VALUES_PER_CALL)
            )
            self._results = pa.concat_arrays([self._results, *new_results])
            indices[misses] = len(self._values) + np.arange(len(misses))
            self._values = pa.concat_arrays([self._values, uncached])
            self._rows[slots[misses]] = indices[misses]
            # The old buffers are too small to reuse, but the allocator would otherwise retain them.
            pa.default_memory_pool().release_unused()
        return self._results.take(indices)
