"""Helpers for ragged arrays, stored as a flat values array plus row offsets (`bounds`)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + count) into one array."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection on 64-bit integers in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def unpack_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and row offsets of a binary array without nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_bytes(elements: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each row's elements into one little-endian binary value."""
    data = np.ascontiguousarray(elements, elements.dtype.newbyteorder("<"))
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def unpack_matrix(values: pa.BinaryArray, dtype: str, width: int) -> np.ndarray:
    """Unpack equal-length binary values into the rows of a matrix."""
    return unpack_bytes(values)[0].view(dtype).reshape(-1, width)


def pack_matrix(matrix: np.ndarray) -> pa.BinaryArray:
    return pack_bytes(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list array without nulls."""
    return lists.flatten().to_numpy(), list_offsets(lists)


def pack_lists(elements: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), elements)


def concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets in `bounds`."""
    return pack_lists(lists.flatten(), list_offsets(lists)[bounds])


def decode_strings(values: pa.BinaryArray) -> list[str]:
    """Decode UTF-8, replacing invalid sequences with U+FFFD."""
    return [
        value.decode("utf-8", "replace")
        for value in values.to_numpy(zero_copy_only=False)
    ]
