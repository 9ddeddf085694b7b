"""Long-term change per location: gradual trends and abrupt level shifts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, least, min_by, struct

from skyledger.functions.dates import calendar_day, month_start
from skyledger.functions.numbers import FLOAT_TOLERANCE
from skyledger.functions.windows import ALL_ROWS, PRECEDING_ROWS
from skyledger.operators.monthly import compute_monthly_means, deseasonalize
from skyledger.operators.views import select_temperatures

_SLOPE_STATS_SCHEMA = "location_id BIGINT, pairs BIGINT, rising BIGINT, falling BIGINT, median_slope DOUBLE"


def compute_warming_trend(daily: DataFrame) -> DataFrame:
    """Compute seasonal Kendall's tau and Sen's slope, comparing each calendar day across years.

    The median slope is robust to seasonality, gaps and outliers (Hirsch, Slack and
    Smith, 1982). Slopes are held only in an array while their location is being processed.
    """
    reading = struct(F.year("date"), calendar_day(), "temp_mean")
    return (
        select_temperatures(daily)
        .groupBy("location_id")
        .agg(collect_list(reading).alias("readings"))
        .mapInArrow(_compute_slope_statistics, _SLOPE_STATS_SCHEMA)
        .filter(col("pairs") > 0)
        .withColumn("tau", (col("rising") - col("falling")) / col("pairs"))
        .withColumn("trend_per_decade", 10 * col("median_slope"))
        .drop("median_slope")
    )


def detect_level_shifts(
    daily: DataFrame, min_months: int = 36, min_segment_size: int = 6
) -> DataFrame:
    """Find the most likely change point in each temperature series, e.g. from a site relocation."""
    monthly_means = compute_monthly_means(daily).repartition("location_id")
    anomalies = deseasonalize(monthly_means, ["location_id"], "mean_temp")
    shift_month = month_start(col("month_index")).alias("shift_month")
    return (
        find_best_split(anomalies, ["location_id"], min_segment_size)
        .filter(col("months") >= min_months)
        .select("location_id", "months", shift_month, "shift", "score")
    )


def find_best_split(
    anomalies: DataFrame, key_cols: Sequence[str], min_segment_size: int
) -> DataFrame:
    """Find the best split of each monthly ``anomaly`` series into two constant-mean segments.

    Returns the series' ``months``, the ``month_index`` after the split, the ``shift`` between
    the segment means, the explained sum of squares (``score``), the total sum of squares about
    the mean (``variation``), and the range of candidate splits (``first_cut`` to ``last_cut``).
    Ties are broken by the earliest split.
    """
    window = Window.partitionBy(*key_cols).orderBy("month_index")
    full_frame = window.rowsBetween(*ALL_ROWS)
    preceding_frame = window.rowsBetween(*PRECEDING_ROWS)
    anomaly = col("anomaly")
    sums = anomalies.select(
        *key_cols,
        "month_index",
        count("*").over(full_frame).alias("months"),
        F.sum(anomaly).over(full_frame).alias("total"),
        F.sum(anomaly * anomaly).over(full_frame).alias("squares"),
        count("*").over(preceding_frame).alias("early"),
        F.sum(anomaly).over(preceding_frame).alias("early_total"),
    )
    n_months, total, n_before, total_before = map(
        col, ("months", "total", "early", "early_total")
    )
    n_after = n_months - n_before
    shift = (total - total_before) / n_after - total_before / n_before
    metrics = {
        "shift": shift,
        "score": shift * shift * n_before * n_after / n_months,
        "variation": col("squares") - total * total / n_months,
    }
    earliest_metrics = (min_by(name, "month_index").alias(name) for name in metrics)
    return (
        sums.filter(least(n_before, n_after) >= min_segment_size)
        .withColumns(metrics)
        .select(
            "*",
            F.max("score").over(full_frame).alias("top_score"),
            F.min("month_index").over(full_frame).alias("first_cut"),
            F.max("month_index").over(full_frame).alias("last_cut"),
        )
        .filter(col("score") >= col("top_score") - FLOAT_TOLERANCE)
        .groupBy(*key_cols, "months", "first_cut", "last_cut")
        .agg(F.min("month_index").alias("month_index"), *earliest_metrics)
    )


def _compute_slope_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.zeros((3, batch.num_rows), np.int64)
        medians = np.zeros(batch.num_rows)
        for row_idx, readings in enumerate(batch["readings"]):
            slopes = _compute_pairwise_slopes(
                *(column.to_numpy() for column in readings.values.flatten())
            )
            if slopes.size:
                counts[:, row_idx] = slopes.size, (slopes > 0).sum(), (slopes < 0).sum()
                medians[row_idx] = np.median(slopes, overwrite_input=True)
        yield pa.record_batch(
            [batch["location_id"], *counts, medians],
            names=["location_id", "pairs", "rising", "falling", "median_slope"],
        )


def _compute_pairwise_slopes(
    year: np.ndarray, day: np.ndarray, temperature: np.ndarray
) -> np.ndarray:
    """Return the change per year for every pair of readings on the same calendar day."""
    years, year_idx = np.unique(year, return_inverse=True)
    days, day_idx = np.unique(day, return_inverse=True)
    matrix = np.full((years.size, days.size), np.nan)
    matrix[year_idx, day_idx] = temperature
    earlier, later = np.triu_indices(years.size, 1)
    slopes = (matrix[later] - matrix[earlier]) / (years[later] - years[earlier])[
        :, None
    ]
    return slopes[~np.isnan(slopes)]
