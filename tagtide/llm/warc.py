"""Make WARC archives splittable, and read them in parallel.

An archive compressed as a single gzip stream can only be read sequentially, by one task. `normalise`
decompresses it once and rewrites it with one gzip member per record, which is still a valid
.warc.gz. A sidecar index stores each member's offset and length, giving any task random access
to any record. A normalised directory contains:

    archives/NAME.warc.gz       the records, preserved byte for byte
    archives/NAME.warc.gz.idx   one JSON line per record
    manifest/                   Parquet, one row per archive; written last
"""

import gzip
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession

from tagtide.llm.cluster import create_file, resolve_new_folder, open_file
from tagtide.llm.frames import (
    SLICE_BYTES,
    Batches,
    map_batches,
    run_offsets,
    slice_by_size,
)
from tagtide.sources import files

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 1 << 24
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")

_MANIFEST_SCHEMA = (
    "source string, file string, records bigint, source_bytes bigint, file_bytes bigint"
)
_INDEX_SCHEMA = "file string, offset bigint, length bigint, size bigint, type string, id string, uri string, digest string"
_INDEXED_FIELDS = {
    "type": "warc-type",
    "id": "warc-record-id",
    "uri": "warc-target-uri",
    "digest": "warc-payload-digest",
}
_RECORDS_SCHEMA = "file string, offset bigint, fields map<string,string>, http_head string, payload binary"


@dataclass(frozen=True)
class WarcCollection:
    """A directory of normalised WARC archives."""

    spark: SparkSession
    path: str

    def normalise(self, source: str, compression_level: int = 3) -> "WarcCollection":
        """Rewrite the gzipped archives at `source` (a directory or glob) into this directory, which must be new.

        Archives are the unit of parallelism and are streamed, so neither a file nor a record has to fit
        in memory. Task retries are idempotent: they write the same bytes to the same paths. Archives that
        already have one member per record are accepted, and empty archives stay empty. A corrupt archive
        fails the job with its name rather than dropping records. `compression_level` is passed to zlib.
        """
        output_dir = resolve_new_folder(self.spark, self.path)

        def rewrite_archives(batches: Batches) -> Iterator[list[list[Any]]]:
            for batch in batches:
                for uri in batch["path"].to_pylist():
                    yield [
                        [value]
                        for value in _normalise_file(
                            uri, f"{output_dir}/archives", compression_level
                        )
                    ]

        paths_df = self.spark.read.format("binaryFile").load(source).select("path")
        map_batches(paths_df, rewrite_archives, _MANIFEST_SCHEMA).write.parquet(
            f"{output_dir}/manifest"
        )
        return self

    def manifest(self) -> DataFrame:
        """Return (source, file, records, source_bytes, file_bytes) for each archive."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{files.escape_glob(self.path)}/manifest"
        )

    def index(self) -> DataFrame:
        """Return each record's file, gzip member offset and length, uncompressed size, type, id, uri and digest."""
        if not files.glob_last_path(self.spark, self.path, "manifest/part-*"):
            raise FileNotFoundError(f"{self.path} holds no finished collection")
        if not files.exists(self.spark, f"{self.path}/archives"):
            return self.spark.createDataFrame([], _INDEX_SCHEMA)
        reader = self.spark.read.schema(_INDEX_SCHEMA).options(
            pathGlobFilter="*.idx", mode="FAILFAST"
        )
        return reader.json(f"{files.escape_glob(self.path)}/archives")

    def records(self, condition: Column | str = "true") -> DataFrame:
        """Return (file, offset, fields, http_head, payload) for records whose index rows match `condition`.

        Only the matching gzip members are read. `fields` holds the WARC headers, keyed by lowercase name.
        For a non-HTTP record, the whole content block is the payload and `http_head` is null.
        """
        collection_dir = files.qualify_path(self.spark, self.path)

        def fetch_records(batches: Batches) -> Iterator[list[Any]]:
            for batch in filter(len, batches):
                for start, end in pairwise(run_offsets(batch["file"])):
                    yield from _read_members(
                        f"{collection_dir}/archives/{batch['file'][start]}",
                        batch[start:end],
                    )

        return map_batches(
            self.index().where(condition).select("file", "offset", "length", "size"),
            fetch_records,
            _RECORDS_SCHEMA,
        )


def _normalise_file(
    uri: str, output_dir: str, compression_level: int
) -> tuple[str, str, int, int, int]:
    # The URI hash prevents collisions between archives with the same name in different directories.
    stem = re.sub(r"(\.warc|\.txt)?\.gz$", "", uri.rpartition("/")[2])
    filename = f"{stem}-{xxhash.xxh3_64_hexdigest(uri.encode())}.warc.gz"
    record_count = offset = 0
    with (
        open_file(uri) as compressed,
        gzip.open(compressed) as stream,
        create_file(f"{output_dir}/{filename}.idx") as index,
        create_file(f"{output_dir}/{filename}") as archive,
    ):
        try:
            while header := _read_header(stream):
                fields, compressor, compressed_size, uncompressed_size = (
                    parse_fields(header),
                    zlib.compressobj(compression_level, wbits=31),
                    0,
                    0,
                )
                for chunk in _iter_record_chunks(stream, header, fields):
                    compressed_size += archive.write(compressor.compress(chunk))
                    uncompressed_size += len(chunk)
                compressed_size += archive.write(compressor.flush())
                entry = {
                    "file": filename,
                    "offset": offset,
                    "length": compressed_size,
                    "size": uncompressed_size,
                }
                entry |= {
                    key: fields.get(field) for key, field in _INDEXED_FIELDS.items()
                }
                index.write(json.dumps(entry).encode() + b"\n")
                record_count, offset = record_count + 1, offset + compressed_size
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{uri} is damaged after {record_count} records: {error}"
            ) from error
        return uri, filename, record_count, compressed.size(), offset


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its trailing blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES):
        is_blank = line in (b"\r\n", b"\n")
        if header or not is_blank:
            header += line
            if not header.startswith(b"WARC/") or len(header) > _MAX_HEADER_BYTES:
                raise ValueError("no WARC header where a record should begin")
            if is_blank:
                return bytes(header)
    if header:
        raise EOFError("a header is cut short")
    return b""


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a header into fields keyed by lowercase name, unfolding lines and comma-joining repeated fields."""
    fields: dict[str, str] = {}
    for line in _FOLDED_LINE.sub(" ", header.decode("utf-8", "replace")).split("\n")[
        1:
    ]:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _iter_record_chunks(
    stream: BinaryIO, header: bytes, fields: dict[str, str]
) -> Iterator[bytes]:
    """Yield a record in bounded chunks. Content-Length determines its end, as the block may contain arbitrary bytes."""
    content_length = fields.get("content-length", "")
    if not content_length.isdecimal():
        raise ValueError("a record states no length")
    yield header
    remaining = int(content_length)
    while remaining:
        if not (chunk := stream.read(min(remaining, SLICE_BYTES))):
            raise EOFError("a block is cut short")
        remaining -= len(chunk)
        yield chunk
    yield RECORD_END


def _read_members(uri: str, index_rows: pa.RecordBatch) -> Iterator[list[Any]]:
    """Read the gzip members listed in `index_rows`, coalescing adjacent members into a single read."""
    offsets = index_rows["offset"].to_numpy()
    lengths = index_rows["length"].to_numpy()
    with open_file(uri) as file:
        for row_slice in slice_by_size(index_rows["size"].to_numpy(), 4 * SLICE_BYTES):
            starts, ends = offsets[row_slice], offsets[row_slice] + lengths[row_slice]
            records = []
            for first, stop in pairwise(
                [0, *(np.flatnonzero(starts[1:] != ends[:-1]) + 1), len(starts)]
            ):
                base = starts[first]
                buffer = memoryview(file.read_at(ends[stop - 1] - base, base))
                members = (
                    buffer[start - base : end - base]
                    for start, end in zip(starts[first:stop], ends[first:stop])
                )
                records += [
                    _split_record(zlib.decompress(member, wbits=31))
                    for member in members
                ]
            yield [index_rows["file"][row_slice], starts, *zip(*records)]


def _split_record(record: bytes) -> tuple[dict[str, str], str | None, bytes]:
    header, block = _BLANK_LINE.split(record.removesuffix(RECORD_END), maxsplit=1)
    fields = parse_fields(header)
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, block
    http_head, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return fields, http_head.decode("latin-1"), b"".join(payload)
