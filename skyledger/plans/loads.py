"""Plans that load the daily table from raw responses and batches."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import loading, publishing
from skyledger.operators import dashboard
from skyledger.plans.workspace import stored_days, create_working_copy
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse


def historical_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical period from the backfill runs and return the daily table."""
    tables = Tables(spark, data_dir)
    warehouse = create_working_copy(tables)
    loading.backfill(warehouse, tables.locations, tables.runs, tables.responses)
    return stored_days(warehouse)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all refresh runs, each with a three-day lookback, and return the daily table."""
    tables = Tables(spark, data_dir)
    warehouse = create_working_copy(tables)
    loading.refresh(warehouse, tables.locations, tables.runs, tables.responses)
    return stored_days(warehouse)


def batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of daily rows atomically and return the daily table."""
    tables = Tables(spark, data_dir)
    warehouse = create_working_copy(tables)
    loading.upsert_batches(warehouse, tables.batches)
    return stored_days(warehouse)


def first_load_to_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs into an empty warehouse, create the views and query a monthly report."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loading.initialize_warehouse(
        warehouse, tables.locations, tables.runs, tables.responses
    )
    return dashboard.compute_month_highlights(*map(spark.table, publishing.VIEWS))


def period_load(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2020, 3, 1),
    end: dt.date = dt.date(2026, 12, 31),
    lookback_days: int = 2,
) -> DataFrame:
    """Run a load with the given date range and lookback, and count received rows by outcome."""
    tables = Tables(spark, data_dir)
    warehouse = create_working_copy(tables)
    inputs = tables.locations, tables.runs, tables.responses
    loading.load_period(warehouse, *inputs, start, end, lookback_days)
    return spark.read.parquet(warehouse.report_path(loading.DAY_ACCOUNTS))


def gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in the daily table from archive responses and report each gap's status."""
    tables = Tables(spark, data_dir)
    return loading.repair_gaps(
        create_working_copy(tables), tables.locations, tables.responses
    )
