"""Load and query a warehouse of daily weather series."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.jobs import fetching, loading, publishing, upkeep
from skyledger.operators import runs
from skyledger.plans.catalog import discover_queries
from skyledger.session import build_session
from skyledger.sources import archive
from skyledger.sources.tables import read_table
from skyledger.sources.warehouse import GRAIN, GRAINS, LOCATION_BUCKETS, Warehouse
from skyledger.streaming import readings, responses
from skyledger.streaming.landing import Landing

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]

_STREAM_NAMES = (
    "upsert",
    "fetch-health",
    "monthly-summary",
    "latest-conditions",
    "anomaly-alerts",
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit code of a load is 1 if any location failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    return options.command(spark or build_session(), options) or 0


def import_tables(spark: SparkSession, options: Options) -> None:
    """Copy an existing dimension or daily table in, keeping one row of a repeated key."""
    warehouse = _get_warehouse(spark, options)
    if options.locations:
        warehouse.locations.upsert(
            _read_keyed_input(spark, options.locations, schemas.LOCATIONS, "id")
        )
    if options.daily:
        days = _read_keyed_input(
            spark, options.daily, schemas.DAILY_WEATHER, *schemas.DAY_KEY
        )
        loading.import_days(warehouse, days)


def sync_locations(spark: SparkSession, options: Options) -> None:
    """Merge a list of configured locations into the dimension."""
    warehouse = _get_warehouse(spark, options)
    config = read_table(spark, options.config, schemas.LOCATION_CONFIG)
    upkeep.sync_locations(warehouse, config).groupBy("change").count().show()


def backfill(spark: SparkSession, options: Options) -> int:
    """Fetch and load a period of history for all locations."""
    return _run_fetch_and_load(
        spark, options, runs.BACKFILL, start=options.start, end=options.end
    )


def refresh(spark: SparkSession, options: Options) -> int:
    """Fetch and load the latest days again, to pick up late readings and corrections."""
    period = {"lookback_days": options.lookback_days, "as_of": options.as_of}
    return _run_fetch_and_load(spark, options, runs.REFRESH, **period)


def load(spark: SparkSession, options: Options) -> int:
    """Load runs whose responses have already landed."""
    warehouse = _get_warehouse(spark, options)
    started = read_table(spark, options.runs, schemas.LOAD_RUNS)
    landed = read_table(spark, options.responses, schemas.RESPONSES)
    period = options.start, options.end, options.lookback_days
    locations = warehouse.locations.read()
    return _report_load_result(
        loading.load_period(warehouse, locations, started, landed, *period)
    )


def upsert(spark: SparkSession, options: Options) -> None:
    """Merge batches of day rows into the daily table."""
    batches = read_table(spark, options.batches, schemas.WEATHER_BATCHES)
    rejected, stale = loading.upsert_batches(_get_warehouse(spark, options), batches)
    print(
        f"{rejected.count()} batches rejected (see reports/rejected_batches), {stale} stale days"
    )


def repair(spark: SparkSession, options: Options) -> None:
    """Insert the missing days that landed responses hold, and report on each gap."""
    warehouse = _get_warehouse(spark, options)
    landed = read_table(spark, options.responses, schemas.RESPONSES)
    _write_or_show(
        loading.repair_gaps(warehouse, warehouse.locations.read(), landed), options
    )


def compact(spark: SparkSession, options: Options) -> None:
    """Combine the small files that many loads leave behind."""
    warehouse = _get_warehouse(spark, options)
    for table in (
        warehouse.daily,
        warehouse.locations,
        warehouse.runs,
        warehouse.load_status,
    ):
        print(f"{table.name}: {table.compact()} files combined")


def follow(spark: SparkSession, options: Options) -> None:
    """Keep a table current from responses or day rows as they land in a folder."""
    warehouse = _get_warehouse(spark, options)
    landing = Landing(options.landing, options.poll_every)
    match options.stream:
        case "upsert":
            stream = responses.start_upsert_stream(warehouse, landing)
        case "fetch-health":
            stream = responses.start_fetch_health_stream(warehouse, landing)
        case "monthly-summary":
            stream = readings.start_monthly_summary_stream(warehouse, landing)
        case "latest-conditions":
            stream = readings.start_latest_conditions_stream(warehouse, landing)
        case "anomaly-alerts":
            stream = readings.start_anomaly_alerts_stream(
                warehouse, landing, warehouse.daily.read()
            )
    stream.awaitTermination()


def publish(spark: SparkSession, options: Options) -> None:
    """Write the three views as Parquet for readers outside Spark."""
    warehouse = _get_warehouse(spark, options)
    publishing.publish(warehouse, warehouse.daily.read(), warehouse.locations.read())


def share(spark: SparkSession, options: Options) -> None:
    """Put the three views into the catalog, where other sessions see every later load."""
    publishing.publish_catalog_views(_get_warehouse(spark, options), options.database)


def sql(spark: SparkSession, options: Options) -> None:
    """Run SQL over the three views, daily_weather, locations, load_runs and load_status."""
    publishing.register_warehouse(_get_warehouse(spark, options))
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query over a warehouse or a folder of input tables."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def _get_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.grain, options.buckets)


def _read_keyed_input(
    spark: SparkSession, path: str, schema: str, *key: str
) -> DataFrame:
    rows = read_table(spark, path, schema)
    if not rows.filter(" OR ".join(f"{column} IS NULL" for column in key)).isEmpty():
        raise ValueError(f"{path} has rows without {' or '.join(key)}")
    return rows


def _run_fetch_and_load(
    spark: SparkSession, options: Options, kind: str, **period
) -> int:
    warehouse = _get_warehouse(spark, options)
    if options.resume is None:
        planned = fetching.create_run(warehouse, kind, **period)
    else:
        planned = fetching.get_recorded_run(warehouse, kind, options.resume)
    transport = archive.http_transport(options.archive_url)
    limits = {"tasks": options.tasks, "connections_per_task": options.connections}
    return _report_load_result(
        fetching.fetch_and_load(warehouse, planned, transport, **limits)
    )


def _report_load_result(report: loading.LoadReport) -> int:
    print(f"{report}; see load_status")
    if report.failed:
        report.failures.show(truncate=100)
    return report.exit_code


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.save(options.output, format=options.format, header=True, escape='"')
    else:
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    stored = _build_warehouse_parser()
    fetched = _build_fetch_parser()
    output = _build_output_parser()
    date = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    period = argparse.ArgumentParser(add_help=False)
    period.add_argument(
        "--start", default=runs.HISTORY_START, help="%(default)s", **date
    )
    period.add_argument(
        "--end", default=runs.HISTORY_END, help="inclusive; %(default)s", **date
    )
    lookback = argparse.ArgumentParser(add_help=False)
    lookback.add_argument("--lookback-days", type=int, default=runs.LOOKBACK_DAYS)

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        subparser.set_defaults(command=command)
        return subparser

    options = add(import_tables, stored)
    options.add_argument(
        "--locations", help="a table of id, name, country, lat and lon"
    )
    options.add_argument(
        "--daily", help="a table of location_id, date and the six measures"
    )

    options = add(sync_locations, stored)
    options.add_argument(
        "--config", required=True, help="a list of entry_id, id, name, lat, lon"
    )

    add(backfill, stored, fetched, period)

    options = add(refresh, stored, fetched, lookback)
    options.add_argument(
        "--as-of", help=f"defaults to today in {schemas.DATA_TIME_ZONE}", **date
    )

    options = add(load, stored, period, lookback)
    options.add_argument(
        "--runs", required=True, help="a table of run_id, kind and started_at"
    )
    options.add_argument("--responses", required=True, help="the landed responses")

    options = add(upsert, stored)
    options.add_argument("--batches", required=True, help="the day rows to merge")

    options = add(follow, stored)
    options.add_argument(
        "--landing", required=True, help="the folder in which Parquet files land"
    )
    options.add_argument("--stream", choices=_STREAM_NAMES, default="upsert")
    options.add_argument(
        "--poll-every", help="such as '1 minute'; else stop when nothing is left"
    )

    options = add(repair, stored, output)
    options.add_argument("--responses", required=True, help="the landed responses")

    add(compact, stored)
    add(publish, stored)

    options = add(share, stored)
    options.add_argument(
        "--database", help="an existing database; else the current one"
    )

    options = add(sql, stored, output)
    options.add_argument("statement")

    options = add(query, output)
    names = sorted(discover_queries())
    options.add_argument("name", choices=names, metavar="name", help="%(choices)s")
    options.add_argument(
        "--data", required=True, help="a warehouse or a folder of input tables"
    )
    return parser


def _build_warehouse_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("warehouse", help="the warehouse's folder; created if absent")
    layout = options.add_argument_group("layout of a new warehouse")
    layout.add_argument("--grain", choices=GRAINS, default=GRAIN, help="%(default)s")
    layout.add_argument(
        "--buckets", type=int, default=LOCATION_BUCKETS, help="%(default)s"
    )
    return options


def _build_fetch_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--archive-url", required=True)
    options.add_argument(
        "--resume",
        type=int,
        metavar="RUN_ID",
        help="finish a stopped run, over its own period",
    )
    options.add_argument("--tasks", type=int, help="tasks that send requests")
    options.add_argument(
        "--connections", type=int, default=4, help="open requests per task"
    )
    return options


def _build_output_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--output", help="a new folder for the whole result; else a preview"
    )
    options.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    return options
