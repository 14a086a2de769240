"""Web pages as WARC records, with each payload stored once, and such records as pages again."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.warc import RECORD_END
from tagtide.operators.skew import lookup_join

RESPONSE, REVISIT = "response", "revisit"

# The name that WARC 1.1 gives to revisits whose payload equals that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base 32 as `conv` writes it, and as RFC 4648 does.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"
_PLACEHOLDER_URL = "about:blank"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32. Ten hexadecimal digits make eight of those."""

    def base32(hexadecimal: Column) -> Column:
        groups = (
            F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0")
            for at in range(1, 40, 10)
        )
        return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)

    # The array of one element makes sure that the payload is hashed only once.
    return F.transform(F.array(F.sha1(payload)), base32)[0]


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write one record per (page_id, url, html) row into a new folder, as archives that are gzipped whole.

    Of the pages with equal payloads of at least `min_revisit_bytes`, that with the largest id is a response
    and the others revisit it. They are found by their digests.

    A null html is an empty payload, and a null URL is about:blank. Line breaks in a URL are percent-encoded.
    A null id is less than any other. Repeated rows each get a record, and where they tie for the largest id,
    each is a response. An empty table gives an empty archive.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.coalesce(F.col("url").cast("string"), F.lit(_PLACEHOLDER_URL))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.replace(
            F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ).alias("url"),
        html.alias("html"),
        F.octet_length(html).alias("size"),
        payload_digest(html).alias("digest"),
    )
    latest = F.max(F.struct("page_id", "url")).alias("original")
    repeated = (
        rows.groupBy("digest", "size")
        .agg(latest, F.count("*").alias("n"))
        .where("n > 1")
    )
    is_earlier = F.struct("page_id") < F.struct(F.col("original.page_id"))
    is_revisit = (
        F.col("original").isNotNull()
        & is_earlier
        & (F.col("size") >= min_revisit_bytes)
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = lookup_join(
        rows, repeated, ["digest", "size"], "left", weight="n"
    ).select(_build_record(is_revisit, date))
    fastest = {"zlib.compress.level": "BEST_SPEED"}
    records.write.options(**fastest).text(
        path, compression="gzip", lineSep=RECORD_END.decode()
    )


def _build_record(is_revisit: Column, date: str) -> Column:
    """A record without its closing line breaks. A revisit keeps the HTTP head, with the payload's length."""
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "size",
    )
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(F.struct("page_id", "url"), date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"), date)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_head) + F.octet_length(payload),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), F.concat(http_head, payload)
    )


def _record_id(page: Column, date: str) -> Column:
    """A name-based UUID, so that a repeated task gives a record the same id, and a revisit can work it out."""
    hashed = F.md5(F.concat(F.to_json(page), F.col("digest"), F.lit(date)))
    return F.regexp_replace(
        hashed, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def read_pages(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, url, html) from `WarcCollection.records`.

    A response's length and digest are worked out from the bytes that were read. A revisit states those
    of its full payload, and has a null html. Records of other types are left out.
    """
    fields = F.col("fields")
    is_response = fields["warc-type"] == RESPONSE
    stated_bytes = F.regexp_extract(
        "http_head", r"(?im)^content-length:\s*(\d+)", 1
    ).try_cast("long")
    stated_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return records.where(fields["warc-type"].isin(RESPONSE, REVISIT)).select(
        fields["page-id"].try_cast("long").alias("page_id"),
        F.when(is_response, F.octet_length("payload"))
        .otherwise(stated_bytes)
        .alias("payload_bytes"),
        F.when(is_response, payload_digest(F.col("payload")))
        .otherwise(stated_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].try_cast("long").alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        F.when(is_response, F.make_valid_utf8(F.col("payload").cast("string"))).alias(
            "html"
        ),
    )
