"""Tables for the dashboard's overview, comparison and anomaly pages."""

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    isnotnull,
    lag,
    last,
    lit,
    make_date,
    struct,
    when,
)

from skyledger.functions.dates import calendar_day, lookback_range, year_and_month
from skyledger.functions.numbers import round_half_up
from skyledger.functions.windows import CUMULATIVE_ROWS
from skyledger.operators import views
from skyledger.operators.keys import get_top_n_per_key
from skyledger.operators.sizing import spread
from skyledger.schemas import DAY_KEY, MEASURES, MONTH_KEY

_DAY_COLUMNS = ("location_id", "location_name", "date", "temp_mean", "temp_anomaly")


def combine_daily_views(
    anomalies: DataFrame, monthly_summary: DataFrame, moving_stats: DataFrame
) -> DataFrame:
    """Return one row per location and day with its anomaly, monthly and trailing statistics.

    The three views must cover the same days. They are unioned, partitioned once by location and
    forward-filled: a month sorts before its days, and a day's statistics just before its anomaly.
    """
    month_start = make_date("year", "month", lit(1)).alias("date")
    monthly_metrics = struct("avg_temp", "total_precipitation").alias("figures")
    reading = struct("location_name", "temp_mean", "temp_anomaly").alias("day")
    inputs = (
        monthly_summary.select("location_id", month_start, monthly_metrics),
        moving_stats.select(*DAY_KEY, struct(*views.TRAILING_STATS).alias("trailing")),
        anomalies.select(*DAY_KEY, reading),
    )
    tagged_inputs = (
        df.withColumn("part", lit(index)) for index, df in enumerate(inputs)
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_inputs
    )
    fill_window = (
        Window.partitionBy("location_id")
        .orderBy("date", "part")
        .rowsBetween(*CUMULATIVE_ROWS)
    )
    return (
        spread(combined, 2 * anomalies.count(), "location_id")
        .withColumn("figures", last("figures", ignorenulls=True).over(fill_window))
        .withColumn("trailing", last("trailing", ignorenulls=True).over(fill_window))
        .filter(isnotnull("day"))
        .select(*DAY_KEY, "day.*", "figures", "trailing")
        .select(*_DAY_COLUMNS, "figures.*", "trailing.*")
    )


def compute_month_highlights(
    anomalies: DataFrame, monthly_summary: DataFrame, moving_stats: DataFrame
) -> DataFrame:
    """Add day count, maximum absolute anomaly and maximum 7-day precipitation to each month."""
    group_cols = ("location_id", *year_and_month())
    anomaly_stats = anomalies.groupBy(*group_cols).agg(
        F.count("*").alias("days"),
        F.max(F.abs("temp_anomaly")).alias("max_abs_anomaly"),
    )
    max_precipitation = moving_stats.groupBy(*group_cols).agg(
        F.max("precipitation_7d_sum").alias("max_precipitation_7d")
    )
    highlights = monthly_summary.join(anomaly_stats, list(MONTH_KEY)).join(
        max_precipitation, list(MONTH_KEY)
    )
    return highlights.select(
        *monthly_summary.columns, "days", "max_abs_anomaly", "max_precipitation_7d"
    )


def build_lookback_report(
    daily: DataFrame, locations: DataFrame, as_of: dt.date | None = None, days: int = 3
) -> DataFrame:
    """Report the ``days`` days before ``as_of``, with the same values as the unfiltered views.

    ``as_of`` defaults to the day after the latest stored date. Each scan task emits only
    the latest rows per location and the baselines for the reported calendar days.
    """
    as_of_date = lit(as_of) if as_of else date_add(lit(views.get_latest_date(daily)), 1)
    start_date, end_date = lookback_range(as_of_date, days)
    date = col("date")
    calendar_day_col = calendar_day()

    report_days = [calendar_day(date_add(start_date, offset)) for offset in range(days)]
    baselines = (
        daily.filter(calendar_day_col.isin(report_days))
        .groupBy("location_id", calendar_day_col.alias("calendar_day"))
        .agg(avg("temp_mean").alias("baseline"))
    )
    required_rows = days + views.MONTH_ROWS - 1
    latest_rows = get_top_n_per_key(
        daily.filter(date <= end_date), ["location_id"], [date.desc()], required_rows
    )
    report_rows = (
        views.with_location_name(
            views.with_trailing_stats(latest_rows).filter(date >= start_date), locations
        )
        .withColumn("calendar_day", calendar_day_col)
        .join(baselines, ["location_id", "calendar_day"])
    )
    return views.against_baseline(report_rows).select(
        *_DAY_COLUMNS, *views.TRAILING_STATS
    )


def with_yoy_change(monthly_summary: DataFrame) -> DataFrame:
    """Add year-over-year deltas, which are null if the previous year's month is missing."""
    yoy_window = Window.partitionBy("location_id", "month").orderBy("year")
    has_previous_year = lag("year").over(yoy_window) == col("year") - 1

    def yoy_delta(metric: str) -> Column:
        return when(
            has_previous_year, round_half_up(col(metric) - lag(metric).over(yoy_window))
        )

    return monthly_summary.withColumns(
        {
            "avg_temp_delta": yoy_delta("avg_temp"),
            "precipitation_delta": yoy_delta("total_precipitation"),
        }
    )


def get_lowest_location_ids(locations: DataFrame, count: int) -> list[int | None]:
    """Return the ``count`` lowest location ids, padded with None if there are fewer."""
    ids = [row.id for row in locations.select("id").orderBy("id").take(count)]
    return ids + [None] * (count - len(ids))


def pivot_by_location(
    daily: DataFrame, location_ids: Sequence[int | None], measure: str = "temp_mean"
) -> DataFrame:
    """Pivot to one row per date, with the n-th location's measure in ``location_<n>``."""
    if measure not in MEASURES:
        raise ValueError(
            f"unknown measure {measure!r}; choose one of {', '.join(MEASURES)}"
        )
    if not location_ids:
        raise ValueError("choose at least one location")
    location_col = col("location_id")
    measure_col = col(measure)
    pivot_cols = (
        F.max(when(location_col == location_id, measure_col)).alias(
            f"location_{position}"
        )
        for position, location_id in enumerate(location_ids, start=1)
    )
    return (
        daily.filter(location_col.isin(*location_ids)).groupBy("date").agg(*pivot_cols)
    )


def location_overview(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the date range and overall statistics of each location with data, for map markers."""
    location_stats = daily.groupBy("location_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("days"),
        round_half_up(avg("temp_mean")).alias("avg_temp"),
        round_half_up(F.sum("precipitation")).alias("total_precipitation"),
    )
    location_dim = locations.withColumnsRenamed(
        {"id": "location_id", "name": "location_name"}
    )
    return location_dim.join(location_stats, "location_id")


def compute_precipitation_pattern(monthly_summary: DataFrame) -> DataFrame:
    """Aggregate precipitation totals by location and calendar month to show seasonality."""
    return monthly_summary.groupBy("location_id", "location_name", "month").agg(
        F.count("total_precipitation").alias("years"),
        avg("total_precipitation").alias("avg_total_precipitation"),
        F.min("total_precipitation").alias("min_total"),
        F.max("total_precipitation").alias("max_total"),
    )


def get_top_anomalies(daily: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """Return each location's ``k`` largest absolute anomalies, breaking ties by earliest date."""
    anomalies = views.with_anomaly(views.partition_temperatures(daily))
    top_anomalies = get_top_n_per_key(
        anomalies, ["location_id"], [F.abs("temp_anomaly").desc(), "date"], k
    )
    return views.with_location_name(top_anomalies, locations).select(
        "location_id",
        "location_name",
        "rank",
        "date",
        "temp_mean",
        "historical_avg_temp",
        "temp_anomaly",
    )
