"""Build and publish the temperature anomaly, monthly summary and moving statistics views."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import loading, publishing, upkeep
from skyledger.jobs.concurrency import run_concurrently
from skyledger.operators import dashboard, views
from skyledger.plans.workspace import create_working_copy
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily mean temperature with the location's average for that calendar day."""
    tables = Tables(spark, data_dir)
    return publishing.register_view(
        publishing.ANOMALY_VIEW, tables.daily, tables.locations
    )


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and precipitation by location and month for comparison across years."""
    tables = Tables(spark, data_dir)
    return publishing.register_view(
        publishing.MONTHLY_VIEW, tables.daily, tables.locations
    )


def moving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7- and 30-row temperature averages and the 7-row precipitation total."""
    tables = Tables(spark, data_dir)
    return publishing.register_view(
        publishing.MOVING_VIEW, tables.daily, tables.locations
    )


def calendar_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature per location and calendar day across all years."""
    return views.calendar_baseline(Tables(spark, data_dir).daily)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three views, and serve the dashboard's daily table from the published files."""
    tables = Tables(spark, data_dir)
    return publishing.publish(Warehouse.scratch(spark), tables.daily, tables.locations)


def shared_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish catalog views, load updates and read the dashboard's daily table in a new session."""
    tables = Tables(spark, data_dir)
    warehouse = create_working_copy(tables)
    warehouse.locations.merge(tables.locations)
    publishing.publish_catalog_views(warehouse)
    run_concurrently(
        lambda: loading.upsert_batches(warehouse, tables.batches),
        lambda: upkeep.sync_locations(warehouse, tables.location_config),
    )
    return dashboard.combine_daily_views(
        *map(spark.newSession().table, publishing.VIEWS)
    )
