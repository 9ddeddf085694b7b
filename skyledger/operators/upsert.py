"""Upsert transformations and change detection for the daily table.

A batch is the set of rows that share a location and ``batch_seq``. It is applied atomically.
The latest row per day overwrites all six measures, even with nulls.
``updates`` refers to those deduplicated rows: one per location and date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
    year,
)

from skyledger.functions.numbers import is_distinct_from, count_true
from skyledger.operators.keys import get_latest_per_key
from skyledger.operators.sizing import spread
from skyledger.operators.skew import apply_join_hint
from skyledger.schemas import DAY_KEY, FETCH_KEY, MEASURES, READING_ORDER
from skyledger.sources.scratch import checkpoint_with_count


def rejected_batches(batches: DataFrame) -> DataFrame:
    """Return the batches containing a null date, with the position of the first such row."""
    undated = batches.filter(isnull("date"))
    return undated.groupBy(*FETCH_KEY).agg(F.min("row_pos").alias("first_undated_pos"))


def split_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows and the ``rejected_batches``, computing the latter only once."""
    rejected, count = checkpoint_with_count(rejected_batches(batches))
    return (
        batches.join(apply_join_hint(rejected, count), list(FETCH_KEY), "left_anti"),
        rejected,
    )


def get_accepted_rows(batches: DataFrame) -> DataFrame:
    """Return the rows of all batches that are not rejected."""
    return split_batches(batches)[0]


def get_latest_readings(df: DataFrame) -> DataFrame:
    """Deduplicate by location and date, keeping the highest ``batch_seq``, then ``row_pos``."""
    return get_latest_per_key(df, DAY_KEY, READING_ORDER)


def get_upsert_rows(batches: DataFrame) -> DataFrame:
    """Return the rows to upsert: the latest accepted reading per location and date."""
    return get_latest_readings(get_accepted_rows(batches))


def upsert_with_old_values(
    daily: DataFrame,
    updates: DataFrame,
    measures: Sequence[str] = MEASURES,
    received: int | None = None,
) -> DataFrame:
    """Return the full upserted table, with previous values in ``old_<measure>`` columns.

    ``stored`` indicates whether the day already existed. The result is partitioned by location,
    so windows and aggregations within a location need no further shuffle. Pass ``received``, the
    row count before deduplication, to size the partitions without counting ``updates``.
    """
    row_count = daily.count() + (updates.count() if received is None else received)
    existing = daily.select(*DAY_KEY, *measures, lit(True).alias("is_old"))
    incoming = updates.select(*DAY_KEY, *measures, lit(False).alias("is_old"))
    is_old = col("is_old")
    return (
        spread(existing.unionByName(incoming), row_count, "location_id")
        .groupBy(*DAY_KEY)
        .agg(
            bool_or(is_old).alias("stored"),
            *(min_by(name, is_old).alias(name) for name in measures),
            *(F.max(when(is_old, col(name))).alias(f"old_{name}") for name in measures),
        )
    )


def apply_upsert(
    daily: DataFrame, updates: DataFrame, received: int | None = None
) -> DataFrame:
    """Return the daily table after upserting ``updates``."""
    return upsert_with_old_values(daily, updates, received=received).select(
        *DAY_KEY, *MEASURES
    )


def build_change_feed(daily: DataFrame, updates: DataFrame) -> DataFrame:
    """Return inserts and updates, excluding no-ops, with counts of changed and nulled measures."""
    nulled_count = count_true(
        isnull(name) & isnotnull(f"old_{name}") for name in MEASURES
    )
    return (
        updates.join(_prefix_old_measures(daily), list(DAY_KEY), "left")
        .select(
            *DAY_KEY,
            when(col("stored"), "update").otherwise("insert").alias("change"),
            _count_changed_measures().alias("changed_measures"),
            nulled_count.alias("lost_measures"),
            *MEASURES,
            "old_temp_mean",
            "old_precipitation",
        )
        .filter((col("change") == "insert") | (col("changed_measures") > 0))
    )


def reconcile_with_archive(daily: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare the stored days with the archive's latest readings, per location and year."""
    archive_days = archive.select(*DAY_KEY, *MEASURES, lit(True).alias("sent"))
    changed = col("changed")
    return (
        archive_days.join(_prefix_old_measures(daily), list(DAY_KEY), "full")
        .withColumn(
            "changed", when(col("stored") & col("sent"), _count_changed_measures())
        )
        .groupBy("location_id", year("date").alias("year"))
        .agg(
            count_if(isnull("sent")).alias("stored_only"),
            count_if(isnull("stored")).alias("archive_only"),
            count_if(changed == 0).alias("equal_days"),
            count_if(changed > 0).alias("differing_days"),
            F.max(F.abs(col("temp_mean") - col("old_temp_mean"))).alias(
                "max_temp_difference"
            ),
        )
    )


def _prefix_old_measures(daily: DataFrame) -> DataFrame:
    renamed = daily.select(
        *DAY_KEY, *(col(name).alias(f"old_{name}") for name in MEASURES)
    )
    return renamed.withColumn("stored", lit(True))


def _count_changed_measures() -> Column:
    return count_true(is_distinct_from(name, f"old_{name}") for name in MEASURES)
