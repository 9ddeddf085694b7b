"""Spatial queries that compare locations with their neighbours."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import groups, homogenization, nearest, neighbours
from skyledger.sources.tables import Tables


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each location, for peer comparison."""
    return nearest.find_nearest_locations(Tables(spark, data_dir).locations)


def location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations (10 km single linkage) to merge map markers and find redundant requests."""
    return groups.cluster_locations(Tables(spark, data_dir).locations)


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatial outliers in the daily readings to distinguish faults from real weather."""
    neighbour_pairs = nearest_locations(spark, data_dir)
    return neighbours.find_spatial_outliers(
        Tables(spark, data_dir).daily, neighbour_pairs
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature difference and correlation for each location-neighbour pair."""
    neighbour_pairs = nearest_locations(spark, data_dir)
    return neighbours.compute_neighbour_correlation(
        Tables(spark, data_dir).daily, neighbour_pairs
    )


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing mean temperatures from nearby locations, regardless of gap length."""
    neighbour_pairs = nearest_locations(spark, data_dir)
    return neighbours.impute_from_neighbours(
        Tables(spark, data_dir).daily, neighbour_pairs
    )


def series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artificial breakpoints in each temperature series, confirmed by its neighbours."""
    tables = Tables(spark, data_dir)
    return homogenization.find_breaks(tables.daily, tables.locations)


def series_homogenization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily temperatures before each artificial breakpoint to match the level after it."""
    return homogenization.homogenize(
        Tables(spark, data_dir).daily, series_breaks(spark, data_dir)
    )
