"""Single-pass approximate aggregations with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import sketches
from skyledger.sources.tables import Tables


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each measure per country and calendar month."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_measure_quantiles(tables.daily, tables.locations)


def approx_refetch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate refetch volume by comparing rows received with distinct days and locations."""
    return sketches.estimate_refetch_volume(Tables(spark, data_dir).batches)


def approx_hot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently fetched locations that account for at least 1% of the load volume."""
    return sketches.find_hot_locations(Tables(spark, data_dir).batches)
