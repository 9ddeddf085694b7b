"""Read web archives (WARC 1.0 and 1.1, plain or gzipped) into one row per record."""

import datetime as dt
import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "warc_type": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.timestamp("us", "UTC"),
        "profile": pa.string(),
        "payload_digest": pa.string(),
        "http_status": pa.int32(),
        "http_headers": pa.list_(
            pa.struct([("name", pa.string()), ("value", pa.string())])
        ),
        "payload": pa.binary(),
        "truncated": pa.string(),
    }
)
DAMAGED = "damaged"

# Source WARC header for each column that is copied verbatim.
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 10_000


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into a DataFrame with schema ``RECORD_SCHEMA``.

    Each task holds one file in memory (at most 2 GB on disk) and decompresses it record by record.
    HTTP responses are split into status, headers and payload; the payload keeps its transfer
    encoding. A truncated or corrupt file yields the records before the error, followed by one row
    of type ``damaged`` with the file path in ``target_uri`` and the error message in ``truncated``.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_archives, from_arrow_schema(RECORD_SCHEMA))


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for record in _parse_records(path.as_py(), content.as_buffer()):
                rows.append(record)
                buffered_bytes += len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_records(path: str, content: pa.Buffer) -> Iterator[dict]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        for line in iter(stream.readline, b""):
            if line.startswith(b"WARC/"):
                yield _record(stream)
            elif line.strip():
                raise ValueError("expected the start of a record")
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield {"warc_type": DAMAGED, "target_uri": path, "truncated": str(error)}


def _record(stream: BinaryIO) -> dict:
    warc_headers = {
        name.lower(): value for name, value in _parse_headers(stream, "utf-8")
    }
    remaining_bytes = int(warc_headers.get("content-length", ""))
    block = io.BytesIO()
    while remaining_bytes > 0 and (
        chunk := stream.read(min(remaining_bytes, _BATCH_BYTES))
    ):
        remaining_bytes -= block.write(chunk)
    if remaining_bytes:
        raise EOFError("a record is shorter than it says")

    record = {
        column: warc_headers.get(name) for column, name in _HEADER_BY_COLUMN.items()
    }
    record["warc_date"] = _parse_timestamp(warc_headers.get("warc-date", ""))
    block.seek(0)
    status_match = re.match(rb"HTTP/\S+ +(\d{3})\b", block.readline())
    if status_match and record["warc_type"] in ("response", "revisit"):
        record |= {
            "http_status": int(status_match[1]),
            "http_headers": _parse_headers(block, "latin-1"),
        }
    else:
        block.seek(0)
    return record | {"payload": block.read()}


def _parse_headers(stream: BinaryIO, encoding: str) -> list[tuple[str, str]]:
    """Parse headers up to the next blank line, unfolding indented continuation lines."""
    headers = []
    while line := stream.readline().rstrip(b"\r\n").decode(encoding, "replace"):
        if line[0] in " \t" and headers:
            name, previous_value = headers.pop()
            value = f"{previous_value} {line.strip()}"
        else:
            name, _, value = line.partition(":")
        headers.append((name.strip(), value.strip()))
    return headers


def _parse_timestamp(text: str) -> dt.datetime | None:
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None
