"""A random-access file format for token IDs, using byte-plane or bit-plane compression.

IDs are split into fixed-size blocks. Each block is transposed into planes, one per byte or bit of
a 32-bit ID, and each plane is stored as a separate Zstandard frame. For small vocabularies, the high
planes are all zeros and compress to almost nothing; the others are entropy-coded independently.

    frames        ordered by block, then by plane (least significant first)
    chunk index   start offset of each frame, then the end offset of the last frame (uint64)
    footer        ID count (uint64), IDs per block (uint32), plane count (uint32), magic bytes

All integers are little-endian.
"""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

PLANE_COUNTS = {"byte": 4, "bit": 32}
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAGIC_BYTES = b"IDPLANE1"
_FOOTER = struct.Struct("<QII8s")


def to_planes(block: np.ndarray, planes: int) -> list[np.ndarray]:
    byte_planes = np.ascontiguousarray(
        block.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    )
    if planes == PLANE_COUNTS["byte"]:
        return list(byte_planes)
    return [
        np.packbits(plane & (1 << bit)) for plane in byte_planes for bit in range(8)
    ]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    id_bytes = np.zeros((count, TOKEN_ID_DTYPE.itemsize), np.uint8)
    for plane_index, plane in enumerate(
        np.frombuffer(plane, np.uint8) for plane in planes
    ):
        if len(planes) == PLANE_COUNTS["byte"]:
            id_bytes[:, plane_index] = plane
        else:
            id_bytes[:, plane_index // 8] |= (
                np.unpackbits(plane, count=count) << plane_index % 8
            )
    return id_bytes.view(TOKEN_ID_DTYPE).ravel()


class ShardWriter:
    """Appends token IDs to a stream, buffering less than one block between calls."""

    def __init__(
        self, stream: pa.NativeFile, block_ids: int, planes: int, level: int
    ) -> None:
        self._stream = stream
        self._block_ids = block_ids
        self._planes = planes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.zeros(0, TOKEN_ID_DTYPE)
        self._index = [0]
        self.count = 0

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self._pending = np.concatenate([self._pending, ids.astype(TOKEN_ID_DTYPE)])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        self._stream.write(np.array(self._index, "<u8").tobytes())
        self._stream.write(
            _FOOTER.pack(self.count, self._block_ids, self._planes, _MAGIC_BYTES)
        )

    def _write_block(self) -> None:
        block, self._pending = (
            self._pending[: self._block_ids],
            self._pending[self._block_ids :],
        )
        for plane in to_planes(block, self._planes):
            self._index.append(
                self._index[-1] + self._stream.write(self._compressor.compress(plane))
            )


class ShardReader:
    """Reads any range of token IDs, fetching only the blocks it overlaps and caching the most recent block."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER.size
        self.count, self._block_ids, self._planes, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if magic != _MAGIC_BYTES:
            raise ValueError("this is no file of token planes, or it was cut short")
        index_bytes = 8 * (-(-self.count // self._block_ids) * self._planes + 1)
        self._index = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), "<u8"
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._number = -1
        self._ids = np.zeros(0, TOKEN_ID_DTYPE)

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"ids {start} to {start + count} lie outside a file of {self.count}"
            )
        ids, n_read = np.empty(count, TOKEN_ID_DTYPE), 0
        while n_read < count:
            block_index, offset = divmod(start + n_read, self._block_ids)
            chunk = self._block(block_index)[offset : offset + count - n_read]
            ids[n_read : n_read + len(chunk)] = chunk
            n_read += len(chunk)
        return ids

    def _block(self, block_index: int) -> np.ndarray:
        if block_index != self._number:
            offsets = self._index[
                block_index * self._planes : (block_index + 1) * self._planes + 1
            ]
            frames = self._file.read_at(int(offsets[-1] - offsets[0]), int(offsets[0]))
            planes = [
                self._decompressor.decompress(frames[start:end])
                for start, end in pairwise(offsets - offsets[0])
            ]
            count = min(self._block_ids, self.count - block_index * self._block_ids)
            self._number, self._ids = block_index, from_planes(planes, count)
        return self._ids
