"""Find and remove all repeated passages in a corpus using a bucketed suffix array.

Suffixes are bucketed by the anchor of their first window, so all suffixes that share a window land
in the same bucket, wherever they are in the corpus. Singleton buckets are dropped before any text
is shuffled, identical pieces are counted instead of sorted, and buckets with too many distinct
pieces are split using longer keys. Hashes are only used for partitioning; every repeat is verified
by comparing bytes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    greatest,
    length,
    lit,
    lower,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.anchors import MIN_WINDOW_BYTES, split_into_pieces, get_seed_length
from skyledger.llm.batches import slice_text_batches
from skyledger.llm.corpus import row_key, text_or_empty
from skyledger.llm.suffix_array import Piece, find_maximal_repeats
from skyledger.operators.keys import get_top_n_per_key
from skyledger.operators.skew import apply_join_hint
from skyledger.sources.scratch import stored, materialize_with_count

MIN_BYTES = 200
MAX_BUCKET_PIECES = 1000

_SPLIT_FANOUT = 6
_ROWS_PER_BATCH = 10_000
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_PIECE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "piece": pa.binary(),
        "anchor": pa.int32(),
        "starts": pa.list_(pa.int32()),
    }
)
_COVERAGE_SCHEMA = pa.schema({"piece_id": pa.binary(), "covered": _SPANS_TYPE})
_MEMBER_SCHEMA = pa.schema(
    {
        "piece_id": pa.binary(),
        "offset": pa.int32(),
        "part": pa.binary(),
        "occurrences": pa.int64(),
    }
)
_COMPARISON_COLUMNS = ["text", "first_text", "places"]
_MATCH_EXTENT_SCHEMA = pa.schema(
    {"part": pa.binary(), "back": pa.int32(), "ahead": pa.int32()}
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Remove all occurrences of every repeat of at least ``min_bytes`` UTF-8 bytes.

    Repeats may overlap or occur within a single document, but never cross document boundaries.
    Returns one row per document: ``doc_id, n_bytes``, the maximal ``removed`` spans
    (``start, end``) and the ``kept`` bytes, which may be cut mid-character. Null text is treated as
    empty. Duplicate rows count as repeats of each other, regardless of their ids. Other columns are
    ignored; empty input returns an empty result.
    """
    pieces = _find_shared_pieces(docs, min_bytes, max_bucket_pieces)
    coverage = _scan_buckets(
        pieces, partial(_find_covered_spans, min_bytes), _COVERAGE_SCHEMA
    )
    spans_to_remove = stored(
        pieces.join(coverage, "piece_id")
        .groupBy("row_key")
        .agg(collect_set(struct("starts", "covered")).alias("cuts"))
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes BIGINT, "
    schema += "removed ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"
    return (
        _select_binary_text(docs)
        .join(spans_to_remove, "row_key", "left")
        .mapInArrow(_remove_covered_text, schema)
    )


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Find maximal repeats of at least ``min_bytes``, with one row per occurrence.

    Returns ``repeat_id, n_occurrences, doc_id, start, end``, with offsets in bytes. No group can be
    extended in either direction without losing an occurrence, and together the groups cover the
    spans that ``remove_repeats`` removes. A maximal repeat may be omitted only if each of its
    windows also occurs outside it. Edge cases are handled as in ``remove_repeats``.
    """
    pieces = _find_shared_pieces(docs, min_bytes, max_bucket_pieces)
    members = _scan_buckets(
        pieces, partial(_find_interval_members, min_bytes), _MEMBER_SCHEMA
    )
    positions = pieces.select(
        "piece_id", "row_key", explode("starts").alias("piece_start")
    )
    start = (col("piece_start") + col("offset")).alias("start")
    matches = stored(
        positions.join(members, "piece_id").select(
            "part", "occurrences", "row_key", start
        )
    )

    # Matches within a bucket are truncated at piece boundaries. Extend each match until some
    # occurrence differs from the first one, then deduplicate matches with the same extent.
    first_matches = stored(
        matches.groupBy("part").agg(F.min(struct("row_key", "start")).alias("first"))
    )
    shift = (col("first.start") - col("start")).alias("shift")
    match_extents = (
        matches.join(first_matches, "part")
        .groupBy("row_key", col("first.row_key").alias("first_key"))
        .agg(collect_set(struct(shift, "start", "part")).alias("places"))
        .join(_select_binary_text(docs), "row_key")
        .join(_select_binary_text(docs).toDF("first_key", "first_text"), "first_key")
        .mapInArrow(_compute_match_extents, from_arrow_schema(_MATCH_EXTENT_SCHEMA))
        .groupBy("part")
        .agg(F.min("back").alias("back"), F.min("ahead").alias("ahead"))
    )
    back, ahead = col("back"), col("ahead")
    extent = struct("first.row_key", col("first.start") - back, back + ahead)
    extended = match_extents.join(first_matches, "part").withColumn("extent", extent)
    return matches.join(
        stored(get_top_n_per_key(extended, ["extent"], ["part"], 1)), "part"
    ).select(
        lower(F.hex("part")).alias("repeat_id"),
        col("occurrences").alias("n_occurrences"),
        "row_key.doc_id",
        (col("start") - back).alias("start"),
        (col("start") + ahead).alias("end"),
    )


def _select_binary_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key().alias("row_key"), text_or_empty().cast("binary").alias("text")
    )


def _find_shared_pieces(
    docs: DataFrame, window: int, max_bucket_pieces: int
) -> DataFrame:
    """Return pieces whose anchor occurs at least twice, with their ``starts`` in each document."""
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    texts = _select_binary_text(docs).withColumn("owner", xxhash64("row_key"))
    anchors = stored(
        texts.select("owner", "text").mapInArrow(
            partial(_emit_anchor_rows, window), "owner BIGINT, bucket BIGINT"
        )
    )
    shared_buckets = stored(
        anchors.groupBy("bucket").count().where("count > 1").drop("count")
    )
    buckets_by_doc = stored(
        anchors.join(shared_buckets, "bucket", "left_semi")
        .groupBy("owner")
        .agg(collect_set("bucket").alias("buckets"))
    )
    schema = from_arrow_schema(_PIECE_SCHEMA).add(
        "row_key", texts.schema["row_key"].dataType
    )
    pieces = texts.join(buckets_by_doc, "owner").mapInArrow(
        partial(_emit_piece_rows, window), schema
    )

    finalized = []
    leads_per_range = window - get_seed_length(window) + 1
    while True:
        pieces = stored(
            pieces.withColumn("piece_id", unhex(sha2("piece", 256)).substr(1, 16))
        )
        bucket_sizes = pieces.groupBy("bucket").agg(
            count_distinct("piece_id").alias("pieces")
        )
        oversized, n_oversized = materialize_with_count(
            bucket_sizes.where(col("pieces") > max_bucket_pieces)
        )
        if not n_oversized or leads_per_range == 1:
            return reduce(DataFrame.unionByName, finalized, pieces)
        oversized = apply_join_hint(oversized, n_oversized)
        finalized.append(pieces.join(oversized, "bucket", "left_anti"))
        leads_per_range = -(-leads_per_range // _SPLIT_FANOUT)
        pieces = _split_pieces(
            pieces.join(oversized, "bucket", "left_semi"), window, leads_per_range
        )


def _split_pieces(pieces: DataFrame, window: int, leads_per_range: int) -> DataFrame:
    """Split each piece's windows into ranges by lead, the distance from window start to anchor.

    All windows in a range share a core substring that is longer than the seed and becomes the new
    bucket key. With one lead per range the core is the whole window, so each bucket holds a single
    distinct piece, regardless of how often it occurs.
    """
    anchor = col("anchor")
    min_lead = anchor - (length("piece") - window)
    ranges = sequence(
        floor(min_lead / leads_per_range), floor(anchor / leads_per_range)
    )
    low = (col("range") * leads_per_range).cast("int")
    high = low + leads_per_range - 1

    def slice_piece(start: Column, end: Column) -> Column:
        return col("piece").substr(start + 1, end - start)

    skipped = col("skipped")
    core = slice_piece(anchor - low, anchor - high + window)
    exploded = pieces.withColumn("range", explode(ranges))
    return exploded.withColumn("skipped", greatest(anchor - high, lit(0))).select(
        xxhash64("bucket", "range", core).alias("bucket"),
        slice_piece(skipped, anchor - low + window).alias("piece"),
        (anchor - skipped).alias("anchor"),
        transform("starts", lambda start: start + skipped).alias("starts"),
        "row_key",
    )


def _scan_buckets(pieces: DataFrame, scan_fn: partial, schema: pa.Schema) -> DataFrame:
    """Apply ``scan_fn`` to each bucket's distinct pieces and their ids, and return its rows."""
    columns = ["bucket", "piece_id", "piece", "anchor"]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buckets = (list(bucket) for _, bucket in groupby(rows, itemgetter(0)))
        results = (
            result
            for bucket in buckets
            for result in scan_fn(
                [row[1] for row in bucket], [Piece(*row[2:]) for row in bucket]
            )
        )
        return _to_record_batches(results, schema)

    distinct_pieces = pieces.groupBy(*columns).agg(
        F.sum(size("starts")).alias("occurrences")
    )
    partitioned = distinct_pieces.repartition("bucket").sortWithinPartitions("bucket")
    return stored(partitioned.mapInArrow(scan_partition, from_arrow_schema(schema)))


def _find_covered_spans(
    window: int, ids: list[bytes], pieces: list[Piece]
) -> Iterator[tuple]:
    """Return the spans of each piece that are covered by maximal repeats."""
    spans = defaultdict(list)
    for suffixes, intervals in find_maximal_repeats(pieces, window):
        max_depths = [0] * len(suffixes)
        for depth, first, stop in reversed(intervals):
            max_depths[first:stop] = [depth] * (stop - first)
        for suffix, depth in zip(suffixes, max_depths):
            if depth:
                spans[suffix.piece].append((suffix.offset, suffix.offset + depth))
    return (
        (ids[piece], _merge_spans(piece_spans)) for piece, piece_spans in spans.items()
    )


def _find_interval_members(
    window: int, ids: list[bytes], pieces: list[Piece]
) -> Iterator[tuple]:
    """Yield one row per maximal repeat and piece that contains it."""
    for suffixes, intervals in find_maximal_repeats(pieces, window):
        for depth, first, stop in intervals:
            members = {suffix.piece: suffix.offset for suffix in suffixes[first:stop]}
            repeat_hash = xxhash.xxh3_128_digest(suffixes[first].content[:depth])
            occurrences = sum(pieces[piece].occurrences for piece in members)
            for piece, offset in members.items():
                yield ids[piece], offset, repeat_hash, occurrences


def _compute_match_extents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the bytes before and after each occurrence's start that match the first occurrence."""

    def extend_matches(
        text: pa.Scalar, first_text: pa.Scalar, positions: pa.Scalar
    ) -> Iterator[tuple]:
        current, reference = (
            np.frombuffer(scalar.as_buffer(), np.uint8) for scalar in (text, first_text)
        )
        sorted_positions = sorted(
            tuple(position.values()) for position in positions.as_py()
        )
        for shift, aligned in groupby(sorted_positions, itemgetter(0)):
            low = max(0, -shift)
            high = min(len(current), len(reference) - shift)
            mismatches = low + np.flatnonzero(
                current[low:high] != reference[low + shift : high + shift]
            )
            bounds = np.concatenate([[low - 1], mismatches, [high]])
            for _, start, repeat_hash in aligned:
                end_idx = np.searchsorted(bounds, start)
                yield repeat_hash, start - bounds[end_idx - 1] - 1, bounds[
                    end_idx
                ] - start

    pairs = (
        pair
        for batch in batches
        for pair in zip(*batch.select(_COMPARISON_COLUMNS).columns)
    )
    return _to_record_batches(
        (row for pair in pairs for row in extend_matches(*pair)), _MATCH_EXTENT_SCHEMA
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def _emit_anchor_rows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        pieces = split_into_pieces(batch["text"], window)
        yield pa.record_batch(
            {"owner": batch["owner"].take(pieces.text), "bucket": pieces.key}
        )


def _emit_piece_rows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].to_pylist()
        pieces = split_into_pieces(batch["text"], window)
        is_shared = np.isin(pieces.key, batch["buckets"].flatten().to_numpy())
        starts = defaultdict(list)
        for doc_idx, key, start, anchor, end in zip(
            *(memoryview(field[is_shared]) for field in pieces)
        ):
            starts[doc_idx, key, texts[doc_idx][start:end], anchor - start].append(
                start
            )
        if starts:
            doc_indices, *columns = map(list, zip(*starts))
            rows = pa.record_batch(
                [*columns, list(starts.values())], schema=_PIECE_SCHEMA
            )
            yield rows.append_column("row_key", batch["row_key"].take(doc_indices))


def _remove_covered_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].to_pylist()
        removed_spans = [
            _merge_spans(
                (start + span["start"], start + span["end"])
                for piece in covered_pieces or ()
                for start in piece["starts"]
                for span in piece["covered"]
            )
            for covered_pieces in batch["cuts"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["row_key"].field("doc_id"),
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept": pa.array(map(_remove_spans, texts, removed_spans), pa.binary()),
            }
        )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
