"""The three dashboard views: anomalies, monthly summary and trailing statistics."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, isnotnull, isnull, struct

from skyledger.functions.dates import year_and_month
from skyledger.functions.numbers import round_half_up
from skyledger.functions.windows import (
    CUMULATIVE_ROWS,
    by_date,
    trailing_rows,
    same_calendar_day,
)
from skyledger.operators.sizing import spread
from skyledger.schemas import DAY_KEY, MONTH_KEY, READING_ORDER

WEEK_ROWS = 7
MONTH_ROWS = 30
TRAILING_STATS = ("temp_mean_7d_avg", "temp_mean_30d_avg", "precipitation_7d_sum")
MONTHLY_METRICS = ("avg_temp", "avg_temp_max", "avg_temp_min", "total_precipitation")

_BASE_DAY_COLUMNS = ("location_id", "location_name", "date", "temp_mean")
_ANOMALY_COLUMNS = (*_BASE_DAY_COLUMNS, "historical_avg_temp", "temp_anomaly")
_MOVING_COLUMNS = (*_BASE_DAY_COLUMNS, "precipitation", *TRAILING_STATS)
_MONTHLY_COLUMNS = ("location_id", "location_name", "year", "month", *MONTHLY_METRICS)


def temperature_anomaly(
    daily: DataFrame, locations: DataFrame, ordered: bool = True
) -> DataFrame:
    """Compare each day's mean temperature with its location's average for that calendar day."""
    return _apply_location_windows(daily, locations, with_anomaly, ordered).select(
        *_ANOMALY_COLUMNS
    )


def monthly_summary(
    daily: DataFrame, locations: DataFrame, ordered: bool = True
) -> DataFrame:
    """Return mean temperatures and total precipitation per location and month, even if partial."""
    months = with_location_name(summarize_months(daily), locations).select(
        *_MONTHLY_COLUMNS
    )
    return months.orderBy(*MONTH_KEY) if ordered else months


def moving_stats(
    daily: DataFrame, locations: DataFrame, ordered: bool = True
) -> DataFrame:
    """Compute unrounded statistics over the trailing 7 and 30 rows for every stored day."""
    return _apply_location_windows(
        daily, locations, with_trailing_stats, ordered
    ).select(*_MOVING_COLUMNS)


def compute_daily_metrics(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Return sorted daily rows with the location name and metrics ``split_into_views`` needs."""
    pruned = daily.drop("humidity", "wind_speed", *READING_ORDER)
    return _apply_location_windows(
        pruned, locations, lambda df: with_trailing_stats(with_anomaly(df)), True
    )


def split_into_views(
    daily_metrics: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Derive anomaly, monthly and moving views from ``compute_daily_metrics`` without a shuffle."""
    months = summarize_months(daily_metrics, "location_name").sortWithinPartitions(
        *MONTH_KEY
    )
    return (
        daily_metrics.select(*_ANOMALY_COLUMNS),
        months.select(*_MONTHLY_COLUMNS),
        daily_metrics.select(*_MOVING_COLUMNS),
    )


def calendar_baseline(daily: DataFrame) -> DataFrame:
    """Return the unrounded mean temperature and year count per location and calendar day."""
    month = F.month("date").alias("month")
    day = F.day("date").alias("day")
    return daily.groupBy("location_id", month, day).agg(
        avg("temp_mean").alias("historical_avg_temp"), count("temp_mean").alias("years")
    )


def summarize_months(daily: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the rounded ``MONTHLY_METRICS`` and count stored ``days`` per location and month."""
    return daily.groupBy("location_id", *extra_cols, *year_and_month()).agg(
        round_half_up(avg("temp_mean")).alias("avg_temp"),
        round_half_up(avg("temp_max")).alias("avg_temp_max"),
        round_half_up(avg("temp_min")).alias("avg_temp_min"),
        round_half_up(F.sum("precipitation")).alias("total_precipitation"),
        count("*").alias("days"),
    )


def get_latest_date(daily: DataFrame) -> dt.date | None:
    """Return the latest date in the table, or None if it is empty."""
    return daily.agg(F.max("date")).first()[0]


def select_temperatures(daily: DataFrame) -> DataFrame:
    """Select location, date and ``temp_mean``, dropping null temperatures."""
    return daily.select(*DAY_KEY, "temp_mean").filter(isnotnull("temp_mean"))


def partition_temperatures(daily: DataFrame) -> DataFrame:
    """Repartition ``select_temperatures`` output by location for the ``with_baseline`` windows."""
    return spread(select_temperatures(daily), daily.count(), "location_id")


def with_location(
    df: DataFrame, locations: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Join attributes from the location dimension, dropping unmatched rows."""
    return df.join(
        locations.select(col("id").alias("location_id"), *attributes), "location_id"
    )


def with_location_name(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``location_name``, dropping the rows of unknown locations."""
    return with_location(df, locations, col("name").alias("location_name"))


def with_baseline(daily: DataFrame) -> DataFrame:
    """Add ``baseline``: the mean for this calendar day across all years, including later ones."""
    return daily.withColumn("baseline", avg("temp_mean").over(same_calendar_day()))


def against_baseline(df: DataFrame) -> DataFrame:
    """Replace ``baseline`` with the rounded ``historical_avg_temp`` and ``temp_anomaly``.

    The anomaly is computed from the unrounded baseline, so it may differ by 0.01 from the
    difference of the two displayed values.
    """
    baseline = col("baseline")
    return df.select(
        "*",
        round_half_up(baseline).alias("historical_avg_temp"),
        round_half_up(col("temp_mean") - baseline).alias("temp_anomaly"),
    ).drop("baseline")


def with_anomaly(daily: DataFrame) -> DataFrame:
    """Add the rounded ``historical_avg_temp`` and ``temp_anomaly``."""
    return against_baseline(with_baseline(daily))


def with_trailing_stats(daily: DataFrame) -> DataFrame:
    """Add the ``TRAILING_STATS``. Nulls count toward the frame size but are not aggregated."""
    week_window = trailing_rows(WEEK_ROWS)
    month_window = trailing_rows(MONTH_ROWS)
    return daily.select(
        "*",
        avg("temp_mean").over(week_window).alias("temp_mean_7d_avg"),
        avg("temp_mean").over(month_window).alias("temp_mean_30d_avg"),
        F.sum("precipitation").over(week_window).alias("precipitation_7d_sum"),
    )


def _apply_location_windows(
    daily: DataFrame,
    locations: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    ordered: bool,
) -> DataFrame:
    """Apply window functions per known location and add its name, in one shuffle at any scale.

    Instead of being joined, the dimension is unioned in as one extra row per location. That row
    has a null date and null measures, so it sorts first and affects no window aggregate.
    """
    dim_rows = locations.select(
        col("id").alias("location_id"), struct("name").alias("entry")
    )
    combined = daily.unionByName(dim_rows, allowMissingColumns=True)
    # Range partitioning by location satisfies both the windows and the final sort.
    days = (
        transform(spread(combined, daily.count(), "location_id", in_ranges=ordered))
        .withColumn(
            "listed", first("entry").over(by_date().rowsBetween(*CUMULATIVE_ROWS))
        )
        .filter(isnotnull("listed") & isnull("entry"))
        .withColumn("location_name", col("listed.name"))
        .drop("entry", "listed")
    )
    return days.orderBy(*DAY_KEY) if ordered else days
