"""Ingestion plans for API requests, responses, load statuses and the location dimension."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import upkeep
from skyledger.operators import locations, outcomes, responses, runs, upsert
from skyledger.sources.scratch import checkpoint
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one archive request per run and location, with date range, variables and time zone."""
    tables = Tables(spark, data_dir)
    return runs.build_request_table(tables.locations, runs.plan_runs(tables.runs))


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw response's record count or error kind, and quarantine the failures."""
    return upkeep.validate_responses(
        Warehouse.scratch(spark), Tables(spark, data_dir).responses
    )


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel arrays of valid responses into typed daily rows."""
    return responses.decode(Tables(spark, data_dir).responses)


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily fields and units received by each run, to detect schema drift."""
    return responses.detect_schema_drift(Tables(spark, data_dir).responses)


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return one status per run and location, with its record count or error."""
    tables = Tables(spark, data_dir)
    status_table = Warehouse.scratch(spark).load_status
    status_table.merge(_get_load_statuses(tables))
    return status_table.read().drop("started_at")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successes, failures by kind and exit code per run; write the failed locations."""
    tables = Tables(spark, data_dir)
    statuses = checkpoint(_get_load_statuses(tables))
    Warehouse.scratch(spark).write_report(
        "failed_locations", outcomes.failed_locations(statuses)
    )
    return outcomes.run_summary(tables.runs, statuses)


def refresh_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that no refresh loaded because of missed runs or failed fetches."""
    tables = Tables(spark, data_dir)
    return outcomes.find_missed_days(tables.locations, tables.runs, tables.responses)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with more consecutive failed refreshes than the lookback window covers."""
    tables = Tables(spark, data_dir)
    return outcomes.find_failure_streaks(
        tables.locations, tables.runs, tables.responses
    )


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily table with the latest archive readings to find what needs reloading."""
    tables = Tables(spark, data_dir)
    archive = upsert.get_latest_readings(
        responses.explode_days(responses.validate_responses(tables.responses))
    )
    return upsert.reconcile_with_archive(tables.daily, archive)


def location_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert configured locations into the dimension so their readings appear in the views."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return upkeep.sync_locations(warehouse, tables.location_config, tables.locations)


def location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the location config, dimension and daily table, and count rows the views exclude."""
    tables = Tables(spark, data_dir)
    return locations.audit(tables.location_config, tables.locations, tables.daily)


def _get_load_statuses(tables: Tables) -> DataFrame:
    return outcomes.load_status(
        tables.locations, tables.runs, responses.validate_responses(tables.responses)
    )
