"""Models for seasonal curves, climate zones, anomaly patterns, indices and predictions."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.scoring import write_predictions_and_errors
from skyledger.models import (
    country_index,
    forecasts,
    imputation,
    patterns,
    seasons,
    zones,
)
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse


def seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth annual temperature curve per location, less noisy than calendar-day means."""
    return seasons.fit_seasonal_curve(Tables(spark, data_dir).daily)


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into six climate zones so that similar locations can be compared."""
    return zones.cluster_climate_zones(Tables(spark, data_dir).daily)


def anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three leading patterns of temperature anomaly covariation across locations."""
    return patterns.compute_anomaly_patterns(Tables(spark, data_dir).daily)


def country_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly temperature index per country, unbiased by changing location coverage."""
    tables = Tables(spark, data_dir)
    return country_index.country_temperature_index(tables.daily, tables.locations)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day mean temperature to cover the archive's lag; evaluate on later dates."""
    forecast = forecasts.temperature_forecast(Tables(spark, data_dir).daily)
    return write_predictions_and_errors(
        Warehouse.scratch(spark),
        "temperature_forecast",
        forecast,
        forecasts.temperature_errors,
    )


def wet_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next day is wet; evaluate on later dates."""
    forecast = forecasts.wet_day_forecast(Tables(spark, data_dir).daily)
    return write_predictions_and_errors(
        Warehouse.scratch(spark), "wet_day_forecast", forecast, forecasts.wet_day_errors
    )


def temp_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing mean temperatures from the other measures; evaluate on later dates."""
    estimates = imputation.impute_temp_mean(Tables(spark, data_dir).daily)
    return write_predictions_and_errors(
        Warehouse.scratch(spark),
        "temp_mean_imputation",
        estimates,
        imputation.imputation_errors,
    ).drop("midpoint")
