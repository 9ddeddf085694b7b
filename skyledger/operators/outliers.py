"""Seasonal temperature outlier detection: daily z-scores and sigma-clipped baselines."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    day,
    dayofyear,
    explode,
    greatest,
    inline,
    lit,
    make_date,
    month,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from skyledger.functions.numbers import FLOAT_TOLERANCE, round_half_up
from skyledger.operators.views import select_temperatures

_LEAP_YEAR = 2000
_LEAP_YEAR_DAYS = 366
_CLIPPED_STATS_SCHEMA = "rounds INT, kept BIGINT, discarded BIGINT, baseline_temp DOUBLE, baseline_stddev DOUBLE"


def anomaly_scores(
    daily: DataFrame, radius_days: int = 7, min_peers: int = 30, z_threshold: float = 3
) -> DataFrame:
    """Compute each temperature's z-score against those within ``radius_days`` calendar days, in any year."""
    num_peers, total = col("peers"), col("total")
    sum_sq_deviations = greatest(col("squares") - total * total / num_peers, lit(0.0))
    stddev = sqrt(try_divide(sum_sq_deviations, num_peers - 1))
    return (
        _compute_seasonal_moments(daily, radius_days)
        .select(
            "location_id",
            inline("readings"),
            "peers",
            (total / num_peers).alias("peer_mean"),
            when(col("varies") & (num_peers >= min_peers), stddev).alias("spread"),
        )
        .withColumn(
            "z_score", try_divide(col("temp_mean") - col("peer_mean"), "spread")
        )
        .withColumn(
            "extreme",
            (round_half_up(F.abs("z_score"), 6) >= z_threshold).eqNullSafe(True),
        )
        .drop("spread")
    )


def compute_robust_baseline(daily: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute the mean and standard deviation per calendar month, sigma clipping until convergence.

    A location's calendar month has at most 31 values a year. They are collected into one
    row, so the table is read and shuffled once regardless of the number of iterations.
    """
    if sigmas < 1:
        raise ValueError(
            f"a limit of {sigmas} standard deviations could discard every value"
        )

    @pandas_udf(_CLIPPED_STATS_SCHEMA)
    def sigma_clip_udf(readings: pd.Series) -> pd.DataFrame:
        return _clip_outliers(readings, sigmas)

    return (
        select_temperatures(daily)
        .groupBy("location_id", month("date").alias("month"))
        .agg(sort_array(collect_list("temp_mean")).alias("readings"))
        .withColumn("clipped", sigma_clip_udf("readings"))
        .select("location_id", "month", "clipped.*")
    )


def _compute_seasonal_moments(daily: DataFrame, radius_days: int) -> DataFrame:
    """Return the ``readings`` and sliding-window moments for each location and calendar day.

    The window slides over 366 calendar days rather than individual readings. Days near the
    year boundary are duplicated at the opposite end so that the window wraps around.
    """
    temp = col("temp_mean")
    day_of_year = col("place")
    leap_year_date = make_date(lit(_LEAP_YEAR), month("date"), day("date"))
    calendar_day_stats = (
        select_temperatures(daily)
        .repartition("location_id")
        .groupBy("location_id", dayofyear(leap_year_date).alias("place"))
        .agg(
            collect_list(struct("date", temp)).alias("readings"),
            count("*").alias("n"),
            F.sum(temp).alias("total"),
            F.sum(temp * temp).alias("squares"),
            F.min(temp).alias("lowest"),
            F.max(temp).alias("highest"),
        )
    )
    wrapped_positions = array(
        day_of_year - _LEAP_YEAR_DAYS, day_of_year, day_of_year + _LEAP_YEAR_DAYS
    )
    location_window = Window.partitionBy("location_id").orderBy("position")
    sliding_window = location_window.rangeBetween(-radius_days, radius_days)
    return (
        calendar_day_stats.withColumn("position", explode(wrapped_positions))
        .where(col("position").between(1 - radius_days, _LEAP_YEAR_DAYS + radius_days))
        .select(
            "location_id",
            "readings",
            (col("position") == day_of_year).alias("is_original"),
            F.sum("n").over(sliding_window).alias("peers"),
            F.sum("total").over(sliding_window).alias("total"),
            F.sum("squares").over(sliding_window).alias("squares"),
            (
                F.min("lowest").over(sliding_window)
                < F.max("highest").over(sliding_window)
            ).alias("varies"),
        )
        .where("is_original")
    )


def _clip_outliers(readings: pd.Series, sigmas: float) -> pd.DataFrame:
    """Sigma-clip all arrays in a batch at once until convergence, and return their statistics."""
    sizes = readings.map(len).to_numpy()
    values = np.concatenate(readings.array)
    group_ids = np.repeat(np.arange(sizes.size), sizes)
    iterations = np.zeros(sizes.size, np.int32)
    while True:
        counts = np.bincount(group_ids)
        mean = np.bincount(group_ids, values) / counts
        abs_deviation = np.abs(values - mean[group_ids])
        stddev = np.sqrt(np.bincount(group_ids, abs_deviation**2) / counts)
        is_outlier = abs_deviation > sigmas * stddev[group_ids] + FLOAT_TOLERANCE
        if not is_outlier.any():
            break
        iterations[np.unique(group_ids[is_outlier])] += 1
        values = values[~is_outlier]
        group_ids = group_ids[~is_outlier]
    return pd.DataFrame(
        {
            "rounds": iterations,
            "kept": counts,
            "discarded": sizes - counts,
            "baseline_temp": mean,
            "baseline_stddev": stddev,
        }
    )
