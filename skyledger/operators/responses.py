"""Validate and decode archive responses with Spark's built-in JSON parser.

A valid response is a JSON object whose ``daily`` field holds seven non-empty arrays of equal
length: ``time`` with valid yyyy-MM-dd dates, and six measures with numbers or nulls.

Spark's parser stops after the first JSON value and ignores trailing text. Each body is
therefore parsed inside an envelope, in which it must be followed by its own hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    format_string,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    least,
    lit,
    map_keys,
    posexplode_outer,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from skyledger.schemas import ARCHIVE_FIELDS, FETCH_KEY, MEASURE_COLUMNS

# Error kinds reported by a load. Each is also the prefix of its error messages.
API_ERROR = "API error"
DATA_ERROR = "Data error"
DB_ERROR = "DB error"
UNEXPECTED_ERROR = "Unexpected"

_ARRAY_FIELDS = ("time", *ARCHIVE_FIELDS.values())
_DOUBLE_ARRAYS_DDL = ", ".join(
    f"{field} ARRAY<DOUBLE>" for field in ARCHIVE_FIELDS.values()
)
_STRING_ARRAYS_DDL = ", ".join(f"{field} ARRAY<STRING>" for field in _ARRAY_FIELDS)
_DAYS_SCHEMA = f"ARRAY<STRUCT<date DATE, {MEASURE_COLUMNS}>>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mistyped",
}
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def has_success_status() -> Column:
    """Return whether the fetch has no transport error and an HTTP status below 400."""
    return isnull("transport_error") & (col("http_status") < 400)


def error_kind(error: Column | str) -> Column:
    """Extract the error kind from the prefix of an error message."""
    return substring_index(error, ":", 1)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each body once, without a shuffle. Malformed content never fails the job.

    Valid responses get ``days``, an array of typed day structs, and its length in
    ``records``. Invalid responses get ``error_kind`` and an ``error`` message instead.
    """
    parsed = _parse_body(
        responses,
        f"daily STRUCT<time ARRAY<STRING>, {_DOUBLE_ARRAYS_DDL}>",
        has_success_status(),
    )
    time, *measures = (col(f"members.daily.{field}") for field in _ARRAY_FIELDS)
    num_days = array_size(time)
    is_valid = col("well_typed") & _are_valid_dates(time)
    for values in measures:
        is_valid &= array_size(values) == num_days

    days = arrays_zip(time.try_cast("ARRAY<DATE>"), *measures).cast(_DAYS_SCHEMA)
    return (
        parsed.withColumn("records", when(is_valid, num_days).cast("long"))
        .select(
            *responses.columns,
            "records",
            when(isnotnull("records"), days).alias("days"),
            when(isnull("records"), _failure_message()).alias("error"),
        )
        .withColumn("error_kind", error_kind("error"))
    )


def explode_days(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode valid responses into one row per day, passing through ``extra_cols``."""
    # With an inner explode, Spark would evaluate the days array a second time to filter out nulls.
    return (
        validated.select(
            *FETCH_KEY, *extra_cols, posexplode_outer("days").alias("row_pos", "day")
        )
        .filter(isnotnull("row_pos"))
        .select(*FETCH_KEY, "row_pos", "day.*", *extra_cols)
    )


def decode(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by fetch key and decode the valid ones into typed daily rows."""
    return explode_days(
        validate_responses(
            responses.filter(has_success_status()).dropDuplicates(list(FETCH_KEY))
        )
    )


def get_validation_results(responses: DataFrame) -> DataFrame:
    """Return one row per fetch with its record count or error. Only failures keep their body."""
    body = when(isnull("records"), col("body")).alias("body")
    return (
        validate_responses(responses)
        .select(*FETCH_KEY, "error_kind", "records", "error", body)
        .distinct()
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report the daily fields and units that each run received, including from failed responses."""

    def with_unit(field: Column) -> Column:
        unit = coalesce(try_element_at("members.daily_units", field), lit(""))
        return struct(field.alias("field"), unit.alias("unit"))

    body_ddl = "daily MAP<STRING, STRING>, daily_units MAP<STRING, STRING>"
    fields = transform(array_distinct(map_keys("members.daily")), with_unit)
    return (
        _parse_body(responses, body_ddl, isnotnull("body"))
        .filter(isnotnull("members.daily") & (col("well_typed") | _is_json()))
        .select(*FETCH_KEY, "run_id", "fetched_at", fields.alias("fields"))
        .distinct()
        .select("run_id", "location_id", "fetched_at", inline("fields"))
        .groupBy("run_id", "field", "unit")
        .agg(
            col("field").isin(*_ARRAY_FIELDS).alias("expected"),
            count("*").alias("responses"),
            count_distinct("location_id").alias("locations"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _parse_body(responses: DataFrame, body_ddl: str, condition: Column) -> DataFrame:
    """Add the parsed body as ``members``, and ``well_typed``: whether it is JSON matching ``body_ddl``."""
    schema = f"items ARRAY<STRUCT<{body_ddl}, seal STRING>>, mistyped STRING"
    envelope = concat(
        lit('{"items":['), "body", lit(',{"seal":'), _body_hash(), lit("}]}")
    )
    parsed = when(condition, from_json(envelope, schema, _STRICT_JSON_OPTIONS))
    hash_matches = get("frame.items", 1)["seal"].eqNullSafe(_body_hash())
    # Wrapping the parse in a generator stops Spark from inlining it into downstream filters.
    return responses.withColumn("frame", explode(array(parsed))).select(
        *responses.columns,
        get("frame.items", 0).alias("members"),
        (isnull("frame.mistyped") & hash_matches).alias("well_typed"),
    )


def _is_json() -> Column:
    """Return whether the body is exactly one JSON value, of any type."""
    envelope = concat(lit("["), "body", lit(","), _body_hash(), lit("]"))
    trailing_items = F.slice(
        from_json(envelope, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing_items.eqNullSafe(array(_body_hash()))


def _body_hash() -> Column:
    return F.hash("body").cast("string")


def _are_valid_dates(date_strings: Column) -> Column:
    """Check for a non-empty array of valid ISO dates. A cast alone would also accept '2024-1-5'."""
    well_formed = array_join(date_strings, ",").rlike(
        rf"\A{_ISO_DATE}(?:,{_ISO_DATE})*+\z"
    )
    # Nulls sort first. Unlike a higher-order function, sorting supports codegen.
    earliest = get(sort_array(date_strings.try_cast("ARRAY<DATE>")), 0)
    return well_formed & earliest.isNotNull()


def _has_length_mismatch(daily: Column) -> Column:
    sizes = [array_size(daily[field]) for field in _ARRAY_FIELDS]
    return least(*sizes) < greatest(*sizes)


def _failure_message() -> Column:
    """Build the error message from the first matching condition. Evaluated only for failures."""
    transport_error = col("transport_error")
    status = col("http_status")
    has_daily = array_contains(json_object_keys("body"), "daily").eqNullSafe(True)
    string_arrays = from_json(
        "body", f"daily STRUCT<{_STRING_ARRAYS_DDL}>", _STRICT_JSON_OPTIONS
    )["daily"]
    # Passing the arrays through a lambda parses them once for all seven sizes.
    lengths_differ = exists(array(string_arrays), _has_length_mismatch)
    return (
        when(
            transport_error.isNotNull(), concat(lit(f"{API_ERROR}: "), transport_error)
        )
        .when(status.isNull(), f"{API_ERROR}: no answer")
        .when(status >= 400, format_string(f"{API_ERROR}: HTTP %d", status))
        .when(~_is_json(), f"{API_ERROR}: the body is not JSON")
        .when(~has_daily, f"{DATA_ERROR}: the body has no member named daily")
        .when(lengths_differ, f"{UNEXPECTED_ERROR}: the daily arrays differ in length")
        .otherwise(
            f"{DB_ERROR}: a daily array is absent or empty, or holds a wrong type of value"
        )
    )
