"""Scratch warehouse helpers for predefined queries that write data."""

from pyspark.sql import DataFrame

from skyledger.jobs.loading import with_default_batch_seq
from skyledger.schemas import READING_ORDER
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse


def create_working_copy(tables: Tables) -> Warehouse:
    """Create a scratch warehouse seeded with a copy of the daily table."""
    warehouse = Warehouse.scratch(tables.spark)
    warehouse.daily.merge(with_default_batch_seq(tables.daily))
    return warehouse


def stored_days(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's daily table without its version-ordering columns."""
    return warehouse.daily.read().drop(*READING_ORDER)
