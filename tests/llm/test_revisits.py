"""Tests for WARC revisit resolution. Records are synthetic; some archives are corrupt by design."""

import datetime as dt
import gzip
import random

import pyarrow as pa

from skyledger.llm.revisits import resolve_revisits
from skyledger.llm.urls import canonical_url
from skyledger.llm.warc import RECORD_SCHEMA, read_warc
from tests.llm.corpora import row_multiset, frame, with_conflicting_columns

START = dt.datetime(2026, 1, 1, tzinfo=dt.UTC)
NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def response(name, url_path, hour, headers=(("ETag", '"1"'),), **fields) -> dict:
    return {
        "record_id": name,
        "warc_type": "response",
        "target_uri": url_path and f"http://example.org/{url_path}",
        "warc_date": None if hour is None else START + dt.timedelta(hours=hour),
        "http_status": 200,
        "http_headers": headers and list(headers),
        "payload": f"body of {name}".encode(),
    } | fields


def revisit(*args, **fields) -> dict:
    return response(*args, warc_type="revisit", http_status=304, payload=None) | fields


def resolved(spark, records: list[dict], **options):
    records_df = spark.createDataFrame(pa.Table.from_pylist(records, RECORD_SCHEMA))
    return resolve_revisits(with_conflicting_columns(records_df), **options)


def warc_record(
    warc_type: str, hour: int, block: bytes, extra_headers: str = ""
) -> bytes:
    header = (
        f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:{warc_type}:{hour}>\r\n{extra_headers}"
        f"warc-target-uri: http://example.org/\r\nWARC-Date: 2026-01-01T0{hour}:00:00Z\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_canonical_url_normalizes_variants(spark):
    expected = {
        " HTTP://user@Example.ORG:80?b=2&utm_source=x&a=1#top": "http://example.org/?a=1&b=2",
        "<https://example.org:443/Path/?>": "https://example.org/Path/",
        "https://example.org:80/a": "https://example.org:80/a",
        "dns:example.org": "dns:example.org",
        None: None,
    }
    urls_df = frame(spark, zip(expected), pa.schema({"url": pa.string()}))
    assert dict(urls_df.select("url", canonical_url(urls_df.url)).collect()) == expected


def test_validators_determine_revisit_status(spark):
    modified_mon = ("Last-Modified", "Mon")
    modified_tue = ("last-modified", "Tue")
    records = [
        *(
            response("a1", "a", 1),
            response("a2", "a", 5, [("etag", '"2"'), modified_mon]),
        ),
        *(
            response("error", "a", 2, http_status=500),
            response("cut", "a", 3, truncated="length"),
        ),
        *(
            revisit("early", "a", 1),
            revisit("fine", "a#x", 4),
            revisit("fine", "a#x", 4),
        ),
        *(
            revisit("stale", "a", 6),
            revisit("weak", "a", 6, [("ETag", 'W/"2"'), modified_tue]),
        ),
        *(
            revisit("dated", "a", 7, [modified_mon]),
            revisit("changed", "a", 7, [modified_tue]),
        ),
        *(
            revisit("bare", "a", 8, None),
            revisit("nowhere", None, 8),
            revisit("never", "a", None),
        ),
        *(response("b1", "b", 1), response("b2", "b", 1, payload_digest="sha1:X")),
        *(
            response("undated", "b", None),
            revisit("other profile", "b", 2, http_status=200),
        ),
        revisit("digest", "b", 2, [], payload_digest="SHA1:X"),
        revisit("wrong digest", "b", 2, payload_digest="sha1:Y"),
    ]
    columns = ["record_id", "original_id", "status", "validator", "payload"]
    assert row_multiset(resolved(spark, records).select(columns)) == row_multiset(
        [
            ("early", None, "no_original", None, None),
            *[("fine", "a1", "resolved", "etag", b"body of a1")] * 2,
            ("stale", "a2", "validator_mismatch", "etag", None),
            ("weak", "a2", "resolved", "etag", b"body of a2"),
            ("dated", "a2", "resolved", "last-modified", b"body of a2"),
            ("changed", "a2", "validator_mismatch", "last-modified", None),
            ("bare", "a2", "no_common_validator", None, None),
            ("nowhere", None, "no_original", None, None),
            ("never", None, "no_original", None, None),
            ("digest", "b2", "resolved", "digest", b"body of b2"),
            ("wrong digest", "b2", "validator_mismatch", "digest", None),
        ]
    )


def test_sliced_hot_url_matches_brute_force(spark):
    rng = random.Random(1)
    capture_hours = {"hot": rng.sample(range(100, 2000), 12), "rare": [500]}
    visits = [
        (rng.choice(["hot"] * 60 + ["rare"]), rng.randrange(2000)) for _ in range(900)
    ]
    records = [
        response(str(hour), url_path, hour)
        for url_path in capture_hours
        for hour in capture_hours[url_path]
    ]
    records += [revisit(f"r{i}", *visit) for i, visit in enumerate(visits)]
    result_df = resolved(spark, records, moments_per_slice=25).select(
        "record_id", "original_id"
    )
    assert row_multiset(result_df) == row_multiset(
        (
            f"r{i}",
            max(
                (str(h) for h in capture_hours[url_path] if h < hour),
                key=int,
                default=None,
            ),
        )
        for i, (url_path, hour) in enumerate(visits)
    )


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []).collect() == []


def test_resolves_revisit_across_archives_and_merges_allowed_headers(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n"
    original_headers = b'HTTP/1.1 200 OK\r\nETag: "1"\r\nContent-Length: 16\r\n'
    original_headers += b"Vary: a\r\nVary: b\r\nX-Old: 1\r\n"
    revisit_headers = (
        b'HTTP/1.1 304 Not Modified\r\nETag: "1"\r\nContent-Length: 0\r\nvary: c,\r\n d\r\n'
        b"Connection: close, X-Old\r\nX-Old: 2\r\n\r\n"
    )
    first_warc = warc_record("warcinfo", 0, b"about") + warc_record(
        "response", 1, original_headers + b"\r\n" + body
    )
    second_warc = warc_record(
        "revisit", 2, revisit_headers, f"WARC-Profile: {NOT_MODIFIED}\r\n"
    )
    (tmp_path / "first.warc").write_bytes(
        first_warc + warc_record("request", 1, b"GET / HTTP/1.1")[:-9]
    )
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(second_warc) + gzip.compress(first_warc)[:30]
    )

    records_df = read_warc(spark, str(tmp_path))
    warc_types = sorted(row.warc_type for row in records_df.collect())
    assert warc_types == ["damaged", "damaged", "response", "revisit", "warcinfo"]
    (row,) = resolve_revisits(records_df).collect()
    assert (row.original_id, row.payload) == ("<urn:response:1>", body)
    retained_headers = [("Content-Length", "16"), ("X-Old", "1")]
    updated_headers = [("ETag", '"1"'), ("vary", "c, d")]
    assert row.http_headers == retained_headers + updated_headers
