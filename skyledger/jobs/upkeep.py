"""Maintain the location dimension and materialized views, and quarantine invalid input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, explode, isnotnull, when

from skyledger import schemas
from skyledger.jobs.concurrency import run_concurrently
from skyledger.operators import locations as location_ops
from skyledger.operators import quality, restatements
from skyledger.operators.responses import get_validation_results
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.scratch import checkpoint
from skyledger.sources.warehouse import Warehouse


def sync_locations(
    warehouse: Warehouse, config: DataFrame, locations: DataFrame | None = None
) -> DataFrame:
    """Merge config entries into ``locations`` (default: the stored dimension) and save the result.

    Invalid entries go to ``reports/invalid_location_entries``. Returns the merged rows with
    a ``change`` column, which is not stored so that the merge is idempotent.
    """
    if locations is None:
        warehouse.locations.recover()
        locations = warehouse.locations.read()
    merged = checkpoint(location_ops.merge_config(config, locations))
    invalid_entries = location_ops.find_invalid_entries(config)
    run_concurrently(
        lambda: warehouse.locations.merge(merged),
        lambda: warehouse.write_report("invalid_location_entries", invalid_entries),
    )
    return merged


def validate_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Validate responses, writing failures and their bodies to ``reports/response_quarantine``."""
    validated = checkpoint(get_validation_results(responses))
    failed = validated.filter(isnotnull("error_kind")).drop("records")
    warehouse.write_report("response_quarantine", failed)
    return validated.drop("error", "body")


def screen_readings(warehouse: Warehouse, daily: DataFrame) -> DataFrame:
    """Sort the days into ``reports/screened_days/verdict=clean`` and ``verdict=quarantine``.

    One write fills both, so each day lands in exactly one. Returns a row per broken rule.
    """
    verdict = when(array_size("rules") == 0, "clean").otherwise("quarantine")
    validated = quality.with_rule_violations(daily).withColumn("verdict", verdict)
    report = warehouse.write_report("screened_days", validated, split_by=["verdict"])
    quarantined = report.filter(col("verdict") == "quarantine")
    return quarantined.select(*schemas.DAY_KEY, explode("rules").alias("rule"))


def monthly_summary_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that materializes the monthly view."""
    return warehouse.month_table("monthly_summary", schemas.MONTHLY_SUMMARY)


def moving_stats_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that materializes the moving statistics."""
    return warehouse.day_table("moving_stats", schemas.MOVING_STATS, newest_by=())


def update_monthly_summary(
    warehouse: Warehouse, daily: DataFrame, batches: DataFrame, locations: DataFrame
) -> DataFrame:
    """Incrementally update the monthly summary to reflect upserting ``batches`` into ``daily``.

    Returns the full stored summary with each month's ``change``.
    """
    table = monthly_summary_table(warehouse)
    table.recover()
    changes = checkpoint(
        restatements.restated_months(table.read(), daily, batches, locations)
    )
    table.merge(changes)
    change_types = changes.select(*schemas.MONTH_KEY, "change")
    summary = table.read().join(change_types, list(schemas.MONTH_KEY), "left")
    return summary.select(*table.columns, "change").fillna({"change": "unchanged"})


def update_moving_stats(
    warehouse: Warehouse, daily: DataFrame, batches: DataFrame, locations: DataFrame
) -> DataFrame:
    """Incrementally update the moving statistics to reflect upserting ``batches`` into ``daily``.

    Returns the merged rows.
    """
    changes = checkpoint(restatements.restated_moving_stats(daily, batches, locations))
    moving_stats_table(warehouse).merge(changes)
    return changes
