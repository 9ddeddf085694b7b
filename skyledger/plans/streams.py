"""Run each streaming query over all available data, using an input table as its landing folder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.workspace import stored_days, create_working_copy
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import readings, responses
from skyledger.streaming.landing import Landing


def streaming_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming responses into the daily table; newer fetches overwrite older ones."""
    tables = Tables(spark, data_dir)
    warehouse = create_working_copy(tables)
    responses.start_upsert_stream(
        warehouse, Landing(tables.path("responses"))
    ).awaitTermination()
    return stored_days(warehouse)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly availability metrics for the archive API."""
    warehouse, landing = _create_warehouse_and_landing(
        Tables(spark, data_dir), "responses"
    )
    responses.start_fetch_health_stream(warehouse, landing).awaitTermination()
    return responses.fetch_health_table(warehouse).read()


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live monthly summary in which corrected readings replace earlier values."""
    tables = Tables(spark, data_dir)
    warehouse, landing = _create_warehouse_and_landing(tables, "weather_batches")
    readings.start_monthly_summary_stream(
        warehouse, landing, lambda: tables.locations
    ).awaitTermination()
    return readings.live_summary_table(warehouse).read()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each location's latest reading and trailing statistics for the overview page."""
    warehouse, landing = _create_warehouse_and_landing(
        Tables(spark, data_dir), "weather_batches"
    )
    readings.start_latest_conditions_stream(warehouse, landing).awaitTermination()
    return readings.latest_conditions_table(warehouse).read().drop("recent")


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit exactly one alert for each incoming reading at least five degrees from its baseline."""
    tables = Tables(spark, data_dir)
    warehouse, landing = _create_warehouse_and_landing(tables, "weather_batches")
    readings.start_anomaly_alerts_stream(
        warehouse, landing, tables.daily
    ).awaitTermination()
    return readings.alert_table(warehouse).read()


def _create_warehouse_and_landing(
    tables: Tables, source: str
) -> tuple[Warehouse, Landing]:
    return Warehouse.scratch(tables.spark), Landing(tables.path(source))
