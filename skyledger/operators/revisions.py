"""Reconstruct the versions overwritten by upserts from the ingested batches.

Rejected batches (see ``upsert``) are excluded. The rest are deduplicated to one reading per fetch
and date: duplicate rows count once, and if a date appears twice, the later position is kept.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    equal_null,
    first,
    isnotnull,
    isnull,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from skyledger.functions.dates import local_date
from skyledger.functions.numbers import is_distinct_from
from skyledger.functions.windows import ALL_ROWS, PRECEDING_ROWS, CUMULATIVE_ROWS
from skyledger.operators.keys import get_latest_per_key
from skyledger.operators.skew import find_hot_keys, prepare_lookup, with_ordered_slices
from skyledger.operators.upsert import get_accepted_rows
from skyledger.schemas import DAY_KEY, MEASURES, READING_ORDER
from skyledger.sources.scratch import checkpoint

ROWS_PER_SLICE = 1_000_000

_READING_KEY = (*DAY_KEY, "batch_seq")
_SLICE_KEY = (*DAY_KEY, "slice")


def reading_history(
    batches: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return every version of each day with its validity interval and observation count.

    Regular days need one shuffle. A continuously polled day is a hot key with too many rows for
    one task, so it is split into consecutive slices that are versioned separately and merged.
    """
    accepted = get_accepted_rows(batches).select(
        *DAY_KEY, *READING_ORDER, "fetched_at", _measures_struct()
    )
    hot_days = _find_hot_days(batches, rows_per_slice)
    if hot_days is None:
        return _format_history(_build_versions(accepted, DAY_KEY))

    regular_rows = accepted.join(hot_days, list(DAY_KEY), "left_anti")
    hot_rows = accepted.join(hot_days, list(DAY_KEY), "left_semi")
    readings = checkpoint(get_latest_per_key(hot_rows, _READING_KEY, ["row_pos"]))
    sliced = with_ordered_slices(readings, DAY_KEY, "batch_seq", rows_per_slice)
    merged = _merge_slice_versions(checkpoint(_build_versions(sliced, _SLICE_KEY)))
    return _format_history(_build_versions(regular_rows, DAY_KEY)).unionByName(
        _format_history(merged)
    )


def get_readings_as_of(batches: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return a point-in-time snapshot of the readings, flagging those revised since ``as_of``."""
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    reading = struct(*READING_ORDER, _measures_struct())
    is_known = col("fetched_at") <= as_of
    return (
        get_accepted_rows(batches)
        .groupBy(*DAY_KEY)
        .agg(
            F.max(when(is_known, reading)).alias("known"), F.max(reading).alias("final")
        )
        .filter(isnotnull("known"))
        .select(
            *DAY_KEY,
            "known.batch_seq",
            "known.measures.*",
            is_distinct_from("known.measures", "final.measures").alias("revised_since"),
        )
    )


def compute_revision_by_lag(batches: DataFrame) -> DataFrame:
    """Count how often ``temp_mean`` is missing or later revised, by fetch lag in days.

    A day's readings with the same lag and value are pre-aggregated before the window
    is applied, so frequent polling increases a count rather than the partition size.
    """
    lag = datediff(local_date(max_by("fetched_at", "row_pos")), "date")
    reading_counts = (
        get_accepted_rows(batches)
        .groupBy(*_READING_KEY)
        .agg(max_by("temp_mean", "row_pos").alias("temp_mean"), lag.alias("lag_days"))
        .groupBy(*DAY_KEY, "temp_mean", "lag_days")
        .agg(count("*").alias("seen"), F.max("batch_seq").alias("last_seq"))
    )
    newest_first = Window.partitionBy(*DAY_KEY).orderBy(desc("last_seq"))
    seen = col("seen")
    superseded = col("followed")
    is_latest = row_number().over(newest_first) == 1
    with_final = reading_counts.select(
        "*",
        first("temp_mean")
        .over(newest_first.rowsBetween(*CUMULATIVE_ROWS))
        .alias("final"),
        (seen - is_latest.cast("long")).alias("followed"),
    )
    revision = F.abs(col("temp_mean") - col("final"))
    comparable_count = F.sum(when(revision.isNotNull(), superseded))
    return with_final.groupBy("lag_days").agg(
        F.sum(seen).alias("readings"),
        F.sum(when(isnull("temp_mean"), seen).otherwise(0)).alias("missing"),
        F.sum(superseded).alias("superseded"),
        F.sum(when(is_distinct_from("temp_mean", "final"), seen).otherwise(0)).alias(
            "revised"
        ),
        try_divide(F.sum(revision * superseded), comparable_count).alias(
            "mean_abs_revision"
        ),
    )


def _measures_struct() -> Column:
    return struct(*MEASURES).alias("measures")


def _find_hot_days(df: DataFrame, threshold: int) -> DataFrame | None:
    """Find hot days, checking locations first: only a hot one can have any, and it is far cheaper."""
    hot_locations = find_hot_keys(df, ["location_id"], threshold)
    if hot_locations is None:
        return None
    return find_hot_keys(
        df.join(hot_locations, "location_id", "left_semi"), DAY_KEY, threshold
    )


def _build_versions(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the readings that differ from the previous one and number them per key.

    ``start`` and ``next`` identify the first reading of this version and of the next version.
    """
    window = Window.partitionBy(*key_cols).orderBy(*READING_ORDER)
    readings = (
        df.withColumn("next_seq", lead("batch_seq").over(window))
        .filter(is_distinct_from("batch_seq", "next_seq"))
        .select(
            "*",
            row_number().over(window).cast("long").alias("place"),
            count("*").over(window.rowsBetween(*ALL_ROWS)).alias("readings"),
            F.lag("measures").over(window).alias("previous"),
        )
    )
    start = struct("place", "batch_seq", "fetched_at")
    return readings.filter(is_distinct_from("measures", "previous")).select(
        *key_cols,
        "measures",
        "readings",
        row_number().over(window).alias("version"),
        start.alias("start"),
        lead(start).over(window).alias("next"),
    )


def _format_history(versions: DataFrame) -> DataFrame:
    end = coalesce("next.place", col("readings") + 1)
    return versions.select(
        *DAY_KEY,
        col("version").cast("int"),
        "measures.*",
        col("start.batch_seq").alias("from_seq"),
        col("next.batch_seq").alias("to_seq"),
        col("start.fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
        (end - col("start.place")).alias("times_seen"),
    )


def _merge_slice_versions(versions: DataFrame) -> DataFrame:
    """Merge per-slice versions into per-day versions."""
    version = col("version")
    continues = col("continues")
    return (
        versions.join(
            prepare_lookup(_compute_slice_boundaries(versions)), list(_SLICE_KEY)
        )
        .filter(version > continues)
        .select(
            *DAY_KEY,
            "measures",
            col("day_readings").alias("readings"),
            (col("versions_before") + version - continues).alias("version"),
            _position_within_day(col("start")).alias("start"),
            coalesce(_position_within_day(col("next")), "next_opening").alias("next"),
        )
    )


def _compute_slice_boundaries(versions: DataFrame) -> DataFrame:
    """Return one row per slice with the offsets and boundaries needed to merge a day's slices.

    ``continues`` is 1 if the slice's first measures equal the previous slice's last measures.
    In that case its first version is a continuation rather than a new version.
    """
    slices = (
        versions.filter((col("version") == 1) | isnull("next"))
        .groupBy(*_SLICE_KEY)
        .agg(
            F.max("readings").alias("readings"),
            F.max("version").alias("versions"),
            min_by(struct("measures", "start", "next"), "version").alias("head"),
            max_by("measures", "version").alias("tail"),
        )
    )
    day_window = Window.partitionBy(*DAY_KEY)
    preceding = day_window.orderBy("slice").rowsBetween(*PRECEDING_ROWS)
    following = day_window.orderBy(desc("slice")).rowsBetween(*PRECEDING_ROWS)
    previous_tail = F.lag("tail").over(day_window.orderBy("slice"))
    with_offsets = slices.select(
        "*",
        equal_null("head.measures", previous_tail).cast("int").alias("continues"),
        zeroifnull(F.sum("readings").over(preceding)).alias("readings_before"),
        F.sum("readings").over(day_window).alias("day_readings"),
    )
    continues = col("continues")
    first_change = when(continues == 1, col("head.next")).otherwise(col("head.start"))
    return with_offsets.select(
        *_SLICE_KEY,
        "continues",
        "readings_before",
        "day_readings",
        zeroifnull(F.sum(col("versions") - continues).over(preceding)).alias(
            "versions_before"
        ),
        last(_position_within_day(first_change), ignorenulls=True)
        .over(following)
        .alias("next_opening"),
    )


def _position_within_day(start: Column) -> Column:
    """Convert a reading's position within its slice to its position within the day."""
    return start.withField("place", start["place"] + col("readings_before"))
