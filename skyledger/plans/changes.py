"""Change data capture, incremental updates and revision history for batch upserts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import upkeep
from skyledger.operators import restatements, revisions, upsert, views
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse

REPORTED_AT = dt.datetime(2026, 10, 1, tzinfo=dt.UTC)


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upsert's inserts and updates, including values overwritten with nulls."""
    tables = Tables(spark, data_dir)
    return upsert.build_change_feed(
        tables.daily, upsert.get_upsert_rows(tables.batches)
    )


def anomaly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalies restated by the upsert, including other years whose baseline changed."""
    tables = Tables(spark, data_dir)
    return restatements.restated_anomalies(
        tables.daily, tables.batches, tables.locations
    )


def monthly_summary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored monthly summary after the upsert and label each row's change type."""
    tables = Tables(spark, data_dir)
    daily, locations = tables.daily, tables.locations
    warehouse = Warehouse.scratch(spark)
    initial_summary = views.monthly_summary(daily, locations, ordered=False)
    upkeep.monthly_summary_table(warehouse).merge(initial_summary)
    return upkeep.update_monthly_summary(warehouse, daily, tables.batches, locations)


def moving_stats_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored moving statistics after the upsert and return the recomputed rows."""
    tables = Tables(spark, data_dir)
    daily, locations = tables.daily, tables.locations
    warehouse = Warehouse.scratch(spark)
    initial_stats = views.moving_stats(daily, locations, ordered=False)
    upkeep.moving_stats_table(warehouse).merge(initial_stats)
    return upkeep.update_moving_stats(warehouse, daily, tables.batches, locations)


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each daily reading, with validity intervals."""
    history = revisions.reading_history(Tables(spark, data_dir).batches)
    return Warehouse.scratch(spark).write_report("reading_history", history)


def weather_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORTED_AT
) -> DataFrame:
    """Return a point-in-time snapshot of the readings, to reproduce an earlier report."""
    return revisions.get_readings_as_of(Tables(spark, data_dir).batches, as_of)


def revision_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing and revised readings by fetch lag, to help size the lookback window."""
    return revisions.compute_revision_by_lag(Tables(spark, data_dir).batches)
