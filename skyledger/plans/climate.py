"""Climate statistics, spells, records and trends per location."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, outliers, spells, trends
from skyledger.sources.tables import Tables


def calendar_moving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving statistics and coverage over 7-day and 30-day calendar windows."""
    return climate.calendar_moving_stats(Tables(spark, data_dir).daily)


def precipitation_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date precipitation with the same period of the prior year."""
    return climate.precipitation_year_to_date(Tables(spark, data_dir).daily)


def precipitation_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-month precipitation as percent of normal, to show droughts and wet seasons."""
    return climate.compute_precipitation_deficit(Tables(spark, data_dir).daily)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal temperature z-scores, so anomalies are comparable across climates."""
    return outliers.anomaly_scores(Tables(spark, data_dir).daily)


def robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature baselines, removing outliers by sigma clipping."""
    return outliers.compute_robust_baseline(Tables(spark, data_dir).daily)


def annual_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual frost, summer and wet days, peak rainfall, degree days, humidity and wind."""
    return climate.annual_climate_indices(Tables(spark, data_dir).daily)


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that broke their location's record for that calendar day."""
    return climate.record_days(Tables(spark, data_dir).daily)


def temperature_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat waves and cold spells using each location's monthly percentile thresholds."""
    return spells.temperature_spells(Tables(spark, data_dir).daily)


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dry and wet spells of at least five days."""
    return spells.rain_spells(Tables(spark, data_dir).daily)


def warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's temperature trend, robust to seasonality, gaps and outliers."""
    return trends.compute_warming_trend(Tables(spark, data_dir).daily)


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely change point per temperature series, which could bias its trend."""
    return trends.detect_level_shifts(Tables(spark, data_dir).daily)
