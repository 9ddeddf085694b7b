"""Dashboard tables by location, country and map grid cell."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import dashboard, regions, views
from skyledger.sources.tables import Tables


def lookback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three days with anomalies and moving statistics from the full history."""
    tables = Tables(spark, data_dir)
    return dashboard.build_lookback_report(tables.daily, tables.locations)


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in monthly temperature and precipitation."""
    return dashboard.with_yoy_change(_build_monthly_summary(Tables(spark, data_dir)))


def location_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily mean temperature into one column for each of the five lowest location IDs."""
    tables = Tables(spark, data_dir)
    return dashboard.pivot_by_location(
        tables.daily, dashboard.get_lowest_location_ids(tables.locations, 5)
    )


def location_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinates, date range, mean temperature and precipitation per map location."""
    tables = Tables(spark, data_dir)
    return dashboard.location_overview(tables.daily, tables.locations)


def precipitation_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each location's monthly precipitation totals across years, to show seasonality."""
    return dashboard.compute_precipitation_pattern(
        _build_monthly_summary(Tables(spark, data_dir))
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten days with the largest absolute temperature anomaly per location."""
    tables = Tables(spark, data_dir)
    return dashboard.get_top_anomalies(tables.daily, tables.locations)


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings by country, year and month for drill-down."""
    tables = Tables(spark, data_dir)
    return regions.compute_country_rollup(tables.daily, tables.locations)


def anomaly_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly anomalies to a one-degree grid, for when locations are too many to plot."""
    tables = Tables(spark, data_dir)
    return regions.compute_anomaly_map_grid(tables.daily, tables.locations)


def country_daily_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalously warm and cold locations per country and day, and find the peak anomaly."""
    tables = Tables(spark, data_dir)
    return regions.compute_country_daily_anomaly(tables.daily, tables.locations)


def location_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by temperature and by precipitation within each country and month."""
    tables = Tables(spark, data_dir)
    return regions.rank_locations(tables.daily, tables.locations)


def _build_monthly_summary(tables: Tables) -> DataFrame:
    return views.monthly_summary(tables.daily, tables.locations, ordered=False)
