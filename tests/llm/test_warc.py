"""Round-trip tests for WARC archives. All pages and corrupt archives are synthetic."""

import gzip
import json
import random
from datetime import UTC, datetime

import pytest

from tagtide.llm.warc import WarcCollection, _normalise_file
from tagtide.llm.warc_pages import read_pages, write_pages
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, with_colliding_columns
from tests.support import assert_rows_equal, frame, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"content-LENGTH: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    record(b"a record within a record"),
    random.Random(1).randbytes(3 << 20),
    b"HTTP/1.1 200 OK\r\n\r\n\r\n",
]
RECORDS = [
    record(BLOCKS[0], "WARC-Type: warcinfo", "Note: folded", "\tline", "Note: again"),
    record(BLOCKS[1], "WARC-Type: resource"),
    record(BLOCKS[2], "WARC-Type: resource"),
    record(
        BLOCKS[3],
        "WARC-Type: response",
        "Content-Type: application/http",
        "WARC-Target-URI: http://é.example/",
    ),
]


@pytest.fixture
def collection(spark, tmp_path) -> WarcCollection:
    return WarcCollection(spark, f"{tmp_path}/normalised 100%")


@pytest.fixture
def round_trip(spark, tmp_path, collection):
    def write_and_read(rows: list[tuple], **options):
        write_pages(
            with_colliding_columns(frame(spark, rows, PAGES_SCHEMA), "digest"),
            f"{tmp_path}/whole",
            **options,
        )
        return read_pages(collection.normalise(f"{tmp_path}/whole").records())

    return write_and_read


def test_normalise_writes_one_indexed_gzip_member_per_record(tmp_path, collection):
    for folder, content in (
        ("whole", [b"".join(RECORDS)]),
        ("members", RECORDS),
        ("empty", [b""]),
    ):
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "a crawl.warc.gz").write_bytes(
            b"".join(gzip.compress(part, 1) for part in content)
        )
    collection.normalise(f"{tmp_path}/in/*")
    assert sorted(collect_tuples(collection.manifest().select("records"))) == [
        (0,),
        (4,),
        (4,),
    ]
    for (name,) in collect_tuples(
        collection.manifest().where("records > 0").select("file")
    ):
        archive = (tmp_path / "normalised 100%" / "archives" / name).read_bytes()
        index_entries = map(
            json.loads,
            (tmp_path / "normalised 100%" / "archives" / f"{name}.idx")
            .read_text()
            .splitlines(),
        )
        assert [
            gzip.decompress(archive[e["offset"] : e["offset"] + e["length"]])
            for e in index_entries
        ] == RECORDS
        assert gzip.decompress(archive) == b"".join(RECORDS)

    assert_rows_equal(
        collection.records("type = 'resource'").select("payload"),
        [(BLOCKS[1],), (BLOCKS[2],)] * 2,
    )
    non_resource_df = collection.records("type != 'resource'").selectExpr(
        "fields.note", "http_head", "payload"
    )
    assert_rows_equal(
        non_resource_df,
        [("folded line, again", None, b""), (None, "HTTP/1.1 200 OK", b"\r\n")] * 2,
    )
    with pytest.raises(FileExistsError):
        collection.normalise(f"{tmp_path}/in/*")


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(RECORDS[1])[:-9],
        gzip.compress(RECORDS[1][:-9]),
        gzip.compress(RECORDS[1][:15]),
        gzip.compress(RECORDS[1] + b"junk\r\n"),
        gzip.compress(b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"),
        RECORDS[1],
    ],
    ids=["cut stream", "cut block", "cut header", "junk", "no length", "no gzip"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(ValueError, match="bad.warc.gz is damaged"):
        _normalise_file(f"file:{tmp_path}/bad.warc.gz", f"file:{tmp_path}/out", 1)
    assert not list(tmp_path.glob("out/bad*"))


def test_task_retry_is_idempotent(tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(RECORDS[1]))
    attempts = []
    for _ in range(2):
        _normalise_file(f"file:{tmp_path}/a.warc.gz", f"file:{tmp_path}/out", 1)
        attempts.append(
            {path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()}
        )
    assert attempts[0] == attempts[1] and len(attempts[0]) == 2


def test_pages_round_trip_with_deduplicated_payloads(
    round_trip, collection, both_join_paths
):
    pages = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS[3:6],
                "one",
                "\r\n\r\nWARC/1.1\r\n\r\n",
            ],
            start=-3,
        )
    )
    result_df = round_trip(
        [
            (page_id, f"http://a.example/{page_id}", html)
            for page_id, html in pages.items()
        ]
    )
    assert_rows_equal(
        result_df.select(*REPORT_COLUMNS), brute_force.archived_pages(pages)
    )
    for page_id, html in collect_tuples(
        result_df.where("record_type = 'response'").select("page_id", "html")
    ):
        assert html == (pages[page_id] or "")
    records = collection.records().collect()
    fields_by_record_id = {row.fields["warc-record-id"]: row.fields for row in records}
    assert len(fields_by_record_id) == len(pages)
    for row in (row for row in records if row.fields["warc-type"] == "revisit"):
        assert (
            fields_by_record_id[row.fields["warc-refers-to"]]["page-id"]
            == row.fields["refers-to-page-id"]
            and not row.payload
        )


def test_round_trip_handles_nulls_duplicates_and_small_payloads(round_trip, collection):
    rows = [
        (None, None, "long"),
        *[(1, "u\r\nWARC-Type: x", "long")] * 2,
        (2, "", "s"),
        (3, "u", "s"),
        (None, "u", ""),
    ]
    result_df = round_trip(
        rows, min_revisit_bytes=2, fetched_at=datetime(2024, 3, 4, tzinfo=UTC)
    )
    expected = [
        (None, "about:blank", "revisit", 1),
        *[(1, "u%0D%0AWARC-Type: x", "response", None)] * 2,
        (2, "", "response", None),
        (3, "u", "response", None),
        (None, "u", "response", None),
    ]
    assert_rows_equal(
        result_df.select("page_id", "url", "record_type", "refers_to"), expected
    )
    assert collection.records().first().fields["warc-date"] == "2024-03-04T00:00:00Z"


def test_empty_input_produces_empty_collection(round_trip, collection):
    with pytest.raises(FileNotFoundError):
        collection.records()
    assert round_trip([]).collect() == []
