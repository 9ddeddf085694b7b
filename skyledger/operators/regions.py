"""Aggregates by country and grid cell. Countries are matched exactly; null forms its own group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    desc_nulls_last,
    floor,
    get,
    grouping_id,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from skyledger.functions.dates import month_start, year_and_month
from skyledger.functions.numbers import is_distinct_from
from skyledger.functions.sphere import has_valid_coordinates
from skyledger.functions.windows import ALL_ROWS, CUMULATIVE_ROWS
from skyledger.operators import views
from skyledger.operators.monthly import compute_monthly_anomalies
from skyledger.sources.scratch import checkpoint

# Ordered from finest to coarsest; a level's index is the number of columns that it rolls up.
ROLLUP_LEVELS = ("month", "year", "country", "all")

_RANKED_METRICS = ("avg_temp", "total_precipitation")


def compute_country_rollup(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute aggregates at the four ``ROLLUP_LEVELS``.

    Days are pre-aggregated by location and month. A location is counted in only one of its
    months per group, which makes every metric additive and avoids a distinct count.
    """
    months = daily.groupBy("location_id", *year_and_month()).agg(
        count("*").alias("stored"),
        F.sum("temp_mean").alias("temp_sum"),
        count("temp_mean").alias("temp_days"),
        F.sum("precipitation").alias("rain_sum"),
        count("precipitation").alias("rain_days"),
        F.max("temp_max").alias("highest"),
        F.min("temp_min").alias("lowest"),
    )
    previous_year = lag("year").over(
        Window.partitionBy("location_id").orderBy("year", "month")
    )
    flagged_months = months.withColumns(
        {
            "opens_year": is_distinct_from("year", previous_year),
            "opens_series": previous_year.isNull(),
        }
    )
    level_index = bit_count(grouping_id())
    distinct_locations = (
        when(level_index == 0, count("*"))
        .when(level_index == 1, count_if("opens_year"))
        .otherwise(count_if("opens_series"))
    )
    totals = (
        views.with_location(flagged_months, locations, "country")
        .rollup("country", "year", "month")
        .agg(
            get(lit(list(ROLLUP_LEVELS)), level_index).alias("level"),
            distinct_locations.alias("locations"),
            F.sum("stored").alias("days"),
            try_divide(F.sum("temp_sum"), F.sum("temp_days")).alias("avg_temp"),
            try_divide(F.sum("rain_sum"), F.sum("rain_days")).alias(
                "avg_daily_precipitation"
            ),
            F.max("highest").alias("highest_temp"),
            F.min("lowest").alias("lowest_temp"),
        )
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def compute_anomaly_map_grid(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate monthly anomalies by one-degree grid cell, weighting locations equally."""
    cell_cols = (
        floor(axis).cast("int").alias(f"cell_{axis}") for axis in ("lat", "lon")
    )
    return (
        views.with_location(
            compute_monthly_anomalies(daily),
            locations.filter(has_valid_coordinates()),
            *cell_cols,
        )
        .groupBy(
            "cell_lat", "cell_lon", *year_and_month(month_start(col("month_index")))
        )
        .agg(
            count("*").alias("locations"),
            avg("anomaly").alias("avg_anomaly"),
            F.min("anomaly").alias("min_anomaly"),
            F.max("anomaly").alias("max_anomaly"),
        )
    )


def compute_country_daily_anomaly(
    daily: DataFrame, locations: DataFrame, threshold: float = 2
) -> DataFrame:
    """Count locations at least ``threshold`` degrees warm or cold per country and day, and find the peak."""
    anomalies = views.with_anomaly(views.partition_temperatures(daily))
    anomaly = col("temp_anomaly")
    peak = F.min(struct(-F.abs(anomaly), "location_id", "temp_anomaly"))
    # A struct aggregate sorts its input, which is fastest with the most selective key first.
    country_days = (
        views.with_location(anomalies, locations, "country")
        .groupBy("date", "country")
        .agg(
            count("*").alias("locations"),
            avg(anomaly).alias("avg_anomaly"),
            count_if(anomaly >= threshold).alias("warm_locations"),
            count_if(anomaly <= -threshold).alias("cold_locations"),
            peak["location_id"].alias("peak_location_id"),
            peak["temp_anomaly"].alias("peak_anomaly"),
        )
    )
    return country_days.select(
        "country", *(name for name in country_days.columns if name != "country")
    )


def rank_locations(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank locations by temperature and precipitation within each country and month.

    One country may contain most locations, so its rows are never sorted in a single task. Ranks
    come from a histogram of the rounded values, which has a few thousand bins at any scale.
    """
    group_key = struct("year", "month", "country").alias("contest")
    summary = views.with_location(views.summarize_months(daily), locations, "country")
    months = checkpoint(summary.select("location_id", group_key, *_RANKED_METRICS))
    ranked_bins = checkpoint(_rank_histogram_values(months))

    def with_rank(df: DataFrame, metric: str, *columns: Column | str) -> DataFrame:
        # A struct join key is null-safe, so null countries and values also match.
        keyed = df.withColumn("bar", struct("contest", col(metric).alias("value")))
        ranks = ranked_bins.filter(col("figure") == metric).select("bar", *columns)
        return keyed.join(ranks, "bar").drop("bar")

    ranked_by_temp = with_rank(months, "avg_temp", col("rank").alias("warm_rank"))
    ranked = with_rank(
        ranked_by_temp, "total_precipitation", col("rank").alias("wet_rank"), "peers"
    )
    return ranked.select(
        "location_id", "contest.*", *_RANKED_METRICS, "warm_rank", "wet_rank", "peers"
    )


def _rank_histogram_values(months: DataFrame) -> DataFrame:
    """Compute each metric value's ``rank`` within its country and month, and the group size ``peers``."""
    histogram = (
        months.unpivot("contest", list(_RANKED_METRICS), "figure", "value")
        .groupBy("contest", "figure", "value")
        .agg(count("*").alias("tied"))
    )
    rank_window = Window.partitionBy("contest", "figure").orderBy(
        desc_nulls_last("value")
    )
    num_higher = F.sum("tied").over(rank_window.rowsBetween(*CUMULATIVE_ROWS)) - col(
        "tied"
    )
    return histogram.select(
        "figure",
        struct("contest", "value").alias("bar"),
        when(isnotnull("value"), num_higher + 1).cast("int").alias("rank"),
        F.sum("tied").over(rank_window.rowsBetween(*ALL_ROWS)).alias("peers"),
    )
