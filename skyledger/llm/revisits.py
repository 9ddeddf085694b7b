"""Resolve "not modified" WARC revisit records to the content of their original responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    expr,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from skyledger.llm.corpus import prepare_lookup
from skyledger.llm.urls import canonical_url
from skyledger.operators.keys import get_top_n_per_key
from skyledger.operators.skew import with_ordered_slices
from skyledger.sources.scratch import stored

RESOLVED = "resolved"
NO_ORIGINAL = "no_original"
MISMATCH = "validator_mismatch"
UNVERIFIED = "no_common_validator"

# Headers that a 304 must not update (RFC 9111, 3.1 and 3.2): hop-by-hop headers and headers
# that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_CAPTURE_KEY = ["url", "warc_date"]


def resolve_revisits(records: DataFrame, moments_per_slice: int = 100_000) -> DataFrame:
    """Join each not-modified revisit to the latest prior full response for its canonical URL.

    ``records`` has the columns returned by ``read_warc``; others are ignored. A revisit qualifies
    if its profile is ``server-not-modified`` or its status is 304. A full response has status 200
    and an untruncated payload. Timestamp ties are broken by the highest ``record_id``.

    Returns one row per revisit, including duplicates: ``record_id, url, warc_date, original_id,
    original_date, status, validator, http_headers, payload``. Only ``resolved`` revisits get the
    original's payload and headers, with the revisit's permitted header updates applied. Payload
    digests must match if both records have one; validation then uses the ETag, falling back to
    Last-Modified. A revisit with a null URL or date gets the status ``no_original``. Empty input
    returns an empty result.

    The as-of join only processes distinct (URL, timestamp) pairs. A URL with more than
    ``moments_per_slice`` timestamps is partitioned into time ranges.
    """
    url = canonical_url(col("target_uri")).alias("url")
    is_revisit = (col("warc_type") == "revisit") & (
        col("profile").endswith("/server-not-modified") | (col("http_status") == 304)
    )
    is_full_response = expr(
        "warc_type = 'response' AND http_status = 200 AND truncated IS NULL"
    )
    metadata_cols = ["record_id", url, "warc_date", "payload_digest", "http_headers"]
    revisits = stored(records.filter(is_revisit).select(*metadata_cols))
    responses = records.filter(is_full_response & col("payload").isNotNull()).select(
        *metadata_cols, "payload"
    )

    captures = _summarize_captures(revisits, responses)
    matches = stored(_find_latest_prior_response(captures, moments_per_slice))
    originals = _deduplicate_responses(responses, captures).select(
        "url",
        col("warc_date").alias("original_date"),
        struct("record_id", "payload_digest", "http_headers", "payload").alias(
            "original"
        ),
    )
    with_original_date = revisits.join(matches, _CAPTURE_KEY, "left")
    return _validate_revisits(
        with_original_date.join(
            originals.hint("merge"), ["url", "original_date"], "left"
        )
    )


def header(headers: Column, name: str) -> Column:
    """Return the first value of a header, or null if absent. ``name`` must be lowercase."""
    return get(F.filter(headers, lambda entry: lower(entry["name"]) == name), 0)[
        "value"
    ]


def merge_headers(original_headers: Column, revisit_headers: Column) -> Column:
    """Update the original headers from a 304, replacing all values of each header it may update."""
    connection = F.filter(
        revisit_headers, lambda entry: lower(entry["name"]) == "connection"
    )["value"]
    hop_by_hop_names = split(lower(trim(array_join(connection, ","))), r"\s*,\s*")
    protected_names = concat(lit(list(PROTECTED_HEADERS)), hop_by_hop_names)
    updates = coalesce(_drop_headers(revisit_headers, protected_names), array())
    updated_names = transform(updates, lambda entry: lower(entry["name"]))
    return concat(
        coalesce(_drop_headers(original_headers, updated_names), array()), updates
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    """Drop the headers listed in ``names``.

    ``names`` is bound to a lambda variable so it is evaluated once rather than once per header.
    """

    def filter_headers(bound_names: Column) -> Column:
        return F.filter(
            headers, lambda entry: ~array_contains(bound_names, lower(entry["name"]))
        )

    return transform(array(names), filter_headers)[0]


def _summarize_captures(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the count of full ``responses`` and a ``revisited`` flag per URL and timestamp."""
    events = revisits.select(*_CAPTURE_KEY, lit(False).alias("is_full")).unionByName(
        responses.select(*_CAPTURE_KEY, lit(True).alias("is_full"))
    )
    summary = events.groupBy(*_CAPTURE_KEY).agg(
        count_if("is_full").alias("responses"),
        bool_or(~col("is_full")).alias("revisited"),
    )
    return stored(summary).dropna()


def _deduplicate_responses(responses: DataFrame, captures: DataFrame) -> DataFrame:
    """Keep one response per URL and timestamp.

    Only tied responses are ranked, so all other payloads are shuffled just once.
    """
    tied_keys = prepare_lookup(captures.filter("responses > 1").select(*_CAPTURE_KEY))
    tie_breakers = [
        desc("record_id"),
        xxhash64("http_headers", "payload_digest", "payload"),
    ]
    deduped = get_top_n_per_key(
        responses.join(tied_keys, _CAPTURE_KEY, "left_semi"),
        _CAPTURE_KEY,
        tie_breakers,
        1,
    )
    return responses.join(tied_keys, _CAPTURE_KEY, "left_anti").unionByName(
        deduped.drop("rank")
    )


def _find_latest_prior_response(
    captures: DataFrame, moments_per_slice: int
) -> DataFrame:
    """Return ``url, warc_date, original_date`` for each revisit timestamp with a prior response."""
    response_date = when(col("responses") > 0, col("warc_date"))
    timestamped = captures.withColumns(
        {"captured": response_date, "micros": unix_micros("warc_date")}
    )
    sliced = with_ordered_slices(timestamped, ["url"], "micros", moments_per_slice)

    preceding_frame = Window.unboundedPreceding, -1
    prior_slices_window = (
        Window.partitionBy("url").orderBy("slice").rowsBetween(*preceding_frame)
    )
    carried_forward = (
        sliced.groupBy("url", "slice")
        .agg(F.max("captured").alias("captured"))
        .select(
            "url",
            "slice",
            F.max("captured").over(prior_slices_window).alias("captured"),
        )
        .dropna()
    )
    # Rows carried forward from earlier slices have a null warc_date, so they sort first in a slice.
    slice_window = (
        Window.partitionBy("url", "slice")
        .orderBy("warc_date")
        .rowsBetween(*preceding_frame)
    )
    return (
        sliced.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn("original_date", F.max("captured").over(slice_window))
        .filter("revisited AND original_date IS NOT NULL")
        .select("url", "warc_date", "original_date")
    )


def _validate_revisits(joined: DataFrame) -> DataFrame:
    revisit_headers = col("http_headers")
    original_headers = col("original.http_headers")

    def get_etag(headers: Column) -> Column:
        """Return the ETag without its ``W/`` prefix, since conditional GETs use weak comparison."""
        return regexp_replace(trim(header(headers, "etag")), "^W/", "")

    def get_last_modified(headers: Column) -> Column:
        return trim(header(headers, "last-modified"))

    with_checks = joined.withColumns(
        {
            "digest": lower("payload_digest") == lower("original.payload_digest"),
            "etag": get_etag(revisit_headers) == get_etag(original_headers),
            "last-modified": get_last_modified(revisit_headers)
            == get_last_modified(original_headers),
        }
    )
    validator_priority = ("etag", "last-modified", "digest")
    is_match = when(~col("digest"), False).otherwise(coalesce(*validator_priority))
    validator = when(~col("digest"), "digest").otherwise(
        coalesce(*(when(col(name).isNotNull(), name) for name in validator_priority))
    )
    status = (
        when(col("original").isNull(), NO_ORIGINAL)
        .when(is_match, RESOLVED)
        .when(~is_match, MISMATCH)
        .otherwise(UNVERIFIED)
    )
    return with_checks.select(
        "record_id",
        "url",
        "warc_date",
        col("original.record_id").alias("original_id"),
        "original_date",
        status.alias("status"),
        validator.alias("validator"),
        when(is_match, merge_headers(original_headers, revisit_headers)).alias(
            "http_headers"
        ),
        when(is_match, col("original.payload")).alias("payload"),
    )
