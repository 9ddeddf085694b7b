"""Data quality and completeness checks for the daily table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import upkeep
from skyledger.operators import completeness, quality
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse


def quality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality rule violations and write clean and suspect rows separately."""
    return upkeep.screen_readings(
        Warehouse.scratch(spark), Tables(spark, data_dir).daily
    )


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measures that stay constant for at least five days, which suggests a stale feed."""
    return quality.find_stuck_readings(Tables(spark, data_dir).daily)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges for each location."""
    tables = Tables(spark, data_dir)
    return completeness.find_series_gaps(tables.daily, tables.locations)


def repair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build archive requests to backfill the gaps, one per location and calendar year."""
    gaps = series_gaps(spark, data_dir)
    return completeness.build_repair_requests(gaps, Tables(spark, data_dir).locations)


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly completeness per measure, which the monthly summary does not report."""
    return completeness.compute_monthly_coverage(Tables(spark, data_dir).daily)


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous daily series with short temperature gaps interpolated and flagged."""
    return completeness.gap_interpolation(Tables(spark, data_dir).daily)
