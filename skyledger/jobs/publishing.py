"""Register the three views for SQL queries and export them for readers outside Spark."""

from functools import partial

from pyspark.sql import DataFrame

from skyledger.jobs.concurrency import run_concurrently
from skyledger.operators import dashboard, view_statements, views
from skyledger.operators.sizing import estimate_num_tasks
from skyledger.schemas import DAY_KEY, MONTH_KEY
from skyledger.sources.scratch import cached
from skyledger.sources.warehouse import Warehouse

# View names that dashboards query.
ANOMALY_VIEW = "vw_weather_anomaly"
MONTHLY_VIEW = "vw_weather_yoy_monthly"
MOVING_VIEW = "vw_weather_moving_avg"

VIEWS = {
    ANOMALY_VIEW: views.temperature_anomaly,
    MONTHLY_VIEW: views.monthly_summary,
    MOVING_VIEW: views.moving_stats,
}
_VIEW_SQL = {
    ANOMALY_VIEW: view_statements.TEMPERATURE_ANOMALY,
    MONTHLY_VIEW: view_statements.MONTHLY_SUMMARY,
    MOVING_VIEW: view_statements.MOVING_STATS,
}
_VIEW_SORT_KEYS = {ANOMALY_VIEW: DAY_KEY, MONTHLY_VIEW: MONTH_KEY, MOVING_VIEW: DAY_KEY}


def register_view(name: str, daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Create or replace one of the ``VIEWS`` as a temporary view and return its DataFrame."""
    VIEWS[name](daily, locations).createOrReplaceTempView(name)
    return daily.sparkSession.table(name)


def register_views(daily: DataFrame, locations: DataFrame) -> list[DataFrame]:
    """Create or replace all views and return the anomaly, monthly and moving stats DataFrames."""
    return [register_view(name, daily, locations) for name in VIEWS]


def register_live_views(warehouse: Warehouse, locations: DataFrame) -> None:
    """Register the views over the warehouse's daily table so they reflect later loads.

    Each ends in a plain sort, which Spark optimizes away when the view is joined or aggregated.
    """
    daily = warehouse.daily.read()
    for name, build_view in VIEWS.items():
        warehouse.expose(
            name,
            build_view(daily, locations, ordered=False).orderBy(*_VIEW_SORT_KEYS[name]),
        )


def register_warehouse(warehouse: Warehouse) -> None:
    """Register the warehouse tables and their views for SQL queries."""
    for table in (
        warehouse.daily,
        warehouse.locations,
        warehouse.runs,
        warehouse.load_status,
    ):
        warehouse.expose(table.name, table.read())
    register_live_views(warehouse, warehouse.locations.read())


def publish_catalog_views(warehouse: Warehouse, database: str | None = None) -> None:
    """Create or replace the views in the catalog, for all sessions that share it.

    The views reference warehouse paths, which Spark lists on every query, so readers see later
    loads without a refresh. For a large table the task count is fixed in the view definition;
    republish once the table has grown severalfold to keep tasks small.
    """
    sql_params = {}
    for name, table in (("daily", warehouse.daily), ("locations", warehouse.locations)):
        table.recover()
        table.declare()
        sql_params[name] = f"parquet.{_quote_identifier(table.folder.uri)}"
    num_tasks = estimate_num_tasks(warehouse.spark, warehouse.daily.read().count())
    sql_params["ranges"] = f"{num_tasks}, location_id" if num_tasks else "location_id"
    for name, template in _VIEW_SQL.items():
        qualified_name = f"{_quote_identifier(database)}.{name}" if database else name
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} AS {template.format(**sql_params)}"
        )


def publish(warehouse: Warehouse, daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Register the views and write each to ``reports/<view name>``, overwriting earlier output.

    All three share one scan and one shuffle of the daily records. Returns the dashboard's
    combined daily table, read back from the written output.
    """
    register_views(daily, locations)
    with cached(views.compute_daily_metrics(daily, locations)) as daily_metrics:
        daily_metrics.count()
        named_views = zip(VIEWS, views.split_into_views(daily_metrics))
        reports = run_concurrently(
            *(partial(warehouse.write_report, name, df) for name, df in named_views)
        )
    return dashboard.combine_daily_views(*reports)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
