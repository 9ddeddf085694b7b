"""Join and ordering helpers for skewed data, where one key may have a large share of the rows."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    percentile_approx,
    pmod,
    sequence,
    when,
    xxhash64,
)

from skyledger.sources.scratch import checkpoint_with_count

BROADCAST_ROWS = 500_000
_MAX_SLICE_BITS = 12


def prepare_lookup(df: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Prepare a narrow lookup table for a join to a large, possibly skewed table.

    The lookup is checkpointed and counted. A small one is broadcast to avoid shuffling
    the large side. A larger one uses a sort-merge join, whose skewed partitions
    adaptive query execution (AQE) can split.
    """
    return apply_join_hint(*checkpoint_with_count(df), broadcast_rows)


def apply_join_hint(
    df: DataFrame, row_count: int, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast or merge hint as in ``prepare_lookup``, using a known row count."""
    return df.hint("broadcast" if row_count <= broadcast_rows else "merge")


def cross_join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cross join with a calendar of runs or days, broadcasting it if it is small enough."""
    can_broadcast = calendar.count() <= BROADCAST_ROWS
    return df.crossJoin(
        calendar.hint("broadcast" if can_broadcast else "shuffle_replicate_nl")
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, **ranges: tuple[Column, Column]
) -> DataFrame:
    """Semi join to ``keys``, a prepared lookup, pruning the scan with ``filter_by_key_ranges``."""
    return filter_by_key_ranges(df, keys, **ranges).join(
        keys, keys.columns, "left_semi"
    )


def filter_by_key_ranges(
    df: DataFrame, keys: DataFrame, **ranges: tuple[Column, Column]
) -> DataFrame:
    """Keep the rows between the minimum and maximum ``location_id`` in ``keys``.

    Each column named in ``ranges`` is also filtered, from the minimum of its first expression
    to the maximum of its second. All of these predicates are pushed down to the scan.
    """
    ranges["location_id"] = (col("location_id"), col("location_id"))
    key_bounds = keys.agg(
        *(array(F.min(low), F.max(high)) for low, high in ranges.values())
    ).first()
    for column, bounds in zip(ranges, key_bounds):
        df = df.filter(col(column).between(*bounds))
    return df


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], more_than: int
) -> DataFrame | None:
    """Return a prepared lookup of keys whose row count, ``key_rows``, exceeds ``more_than``.

    Returns None if there are no hot keys, so callers can skip skew handling.
    """
    counts = df.groupBy(*key_cols).agg(count("*").alias("key_rows"))
    hot_keys, key_count = checkpoint_with_count(
        counts.filter(col("key_rows") > more_than)
    )
    return apply_join_hint(hot_keys, key_count) if key_count else None


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_col: str, rows_per_shard: int
) -> DataFrame:
    """Inner join on ``join_key``, salting the hot keys of ``df`` to distribute them across tasks.

    Intended for joins that multiply their input, where AQE underestimates the skew.
    A hot key's rows are sharded by hashing ``salt_col``; its lookup rows are replicated per shard.
    """
    hot_keys = find_hot_keys(df, [join_key], rows_per_shard)
    if hot_keys is None:
        return df.join(lookup, join_key)
    num_shards = coalesce(ceil(col("key_rows") / rows_per_shard), lit(1))
    salted = df.join(hot_keys, join_key, "left").select(
        *df.columns, pmod(xxhash64(salt_col), num_shards).alias("shard")
    )
    replicated_lookup = lookup.join(hot_keys, join_key, "left").select(
        *lookup.columns, explode(sequence(lit(0), num_shards - 1)).alias("shard")
    )
    return salted.join(replicated_lookup, [join_key, "shard"]).drop("shard")


def with_ordered_slices(
    df: DataFrame, key_cols: Sequence[str], order_col: str, rows_per_slice: int
) -> DataFrame:
    """Split each hot key into consecutive ranges of ``order_col``, numbered in ``slice``.

    The boundaries are quantiles, so slices are balanced regardless of how the values are spaced.
    Other keys get slice 0.
    """
    sliced = df.withColumn("slice", lit(0))
    hot_keys = find_hot_keys(df, key_cols, rows_per_slice)
    if hot_keys is None:
        return sliced
    max_key_rows = hot_keys.agg(F.max("key_rows")).first()[0]
    bits = min(math.ceil(math.log2(max_key_rows / rows_per_slice)), _MAX_SLICE_BITS)
    fractions = lit(np.arange(1, 2**bits) / 2**bits)
    boundaries = (
        df.join(hot_keys, list(key_cols), "left_semi")
        .groupBy(*key_cols)
        .agg(percentile_approx(order_col, fractions).alias("cuts"))
    )
    sliced = sliced.join(
        prepare_lookup(boundaries, BROADCAST_ROWS // 2**bits), list(key_cols), "left"
    )
    # Binary search over the boundaries, one step per bit of the slice number.
    slice_id = col("slice")
    for step in (2**bit for bit in reversed(range(bits))):
        above_boundary = get("cuts", slice_id + step - 1) < col(order_col)
        sliced = sliced.withColumn(
            "slice", when(above_boundary, slice_id + step).otherwise(slice_id)
        )
    return sliced.drop("cuts")
