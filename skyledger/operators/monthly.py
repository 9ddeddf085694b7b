"""Monthly temperature series, the shared input to regional and long-term analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count

from skyledger.functions.dates import month_index
from skyledger.operators import views

MIN_DAYS_IN_MONTH = 20


def compute_monthly_means(
    daily: DataFrame, min_days: int = MIN_DAYS_IN_MONTH
) -> DataFrame:
    """Compute ``mean_temp`` per location and month with at least ``min_days`` readings."""
    return (
        views.select_temperatures(daily)
        .groupBy("location_id", month_index().alias("month_index"))
        .agg(avg("temp_mean").alias("mean_temp"), count("*").alias("days"))
        .filter(col("days") >= min_days)
        .drop("days")
    )


def compute_monthly_anomalies(daily: DataFrame) -> DataFrame:
    """Average the unrounded daily ``anomaly`` per location and ``month_index``."""
    return (
        views.with_baseline(views.partition_temperatures(daily))
        .groupBy("location_id", month_index().alias("month_index"))
        .agg(avg(col("temp_mean") - col("baseline")).alias("anomaly"))
    )


def deseasonalize(
    monthly: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``anomaly``: ``value_col`` minus its mean for the same key and calendar month."""
    calendar_month_window = Window.partitionBy(*key_cols, col("month_index") % 12)
    return monthly.withColumn(
        "anomaly", col(value_col) - avg(value_col).over(calendar_month_window)
    )
