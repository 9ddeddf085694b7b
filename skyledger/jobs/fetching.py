"""Archive ingestion jobs: record a run, then fetch, land and load its responses."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence

from skyledger import schemas
from skyledger.jobs.loading import LoadReport, load
from skyledger.operators import runs
from skyledger.sources import archive
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Offset larger than any row position in a batch. Adding the run id sorts later runs last.
_AFTER_ALL_ROWS = 2**30


def create_run(
    warehouse: Warehouse, kind: str, **period: dt.date | int | None
) -> DataFrame:
    """Record a new run that starts now. ``period`` is forwarded to ``runs.plan_runs``."""
    runs_table = warehouse.runs
    runs_table.recover()
    run_id = (runs_table.read().agg(F.max("run_id")).first()[0] or 0) + 1
    run_rows = [(run_id, kind, dt.datetime.now(dt.UTC))]
    runs_table.merge(
        runs.plan_runs(
            warehouse.spark.createDataFrame(run_rows, schemas.LOAD_RUNS), **period
        )
    )
    return get_recorded_run(warehouse, kind, run_id)


def get_recorded_run(warehouse: Warehouse, kind: str, run_id: int) -> DataFrame:
    """Return a run with its original date range so it can be resumed after an interruption."""
    warehouse.runs.recover()
    run = runs.filter_by_kind(warehouse.runs.read(), kind).filter(
        col("run_id") == run_id
    )
    if run.isEmpty():
        raise ValueError(f"there is no {kind} run {run_id} to resume")
    return run


def fetch_and_load(
    warehouse: Warehouse,
    planned_run: DataFrame,
    transport: archive.Transport,
    **limits: int,
) -> LoadReport:
    """Execute one recorded run for the warehouse's locations.

    Responses are landed first so that statuses and data derive from the same responses, and
    an interrupted run can resume without refetching them.

    Fetched readings take precedence over everything stored when the run began, but not over
    batches with a higher sequence number: they rank last within their location's latest batch.
    Ordering thus needs no timestamps, and producers of corrections can continue their sequence.
    """
    (run,) = planned_run.take(2)
    log.info(
        "%s run %d covers %s to %s", run.kind, run.run_id, run.start_date, run.end_date
    )
    warehouse.locations.recover()
    locations = warehouse.locations.read()
    latest_batch_seqs = _get_latest_batch_seqs(warehouse, planned_run, run.run_id)

    def assign_merge_order(latest_readings: DataFrame, _: DataFrame) -> DataFrame:
        sequenced = latest_readings.drop("batch_seq").join(
            latest_batch_seqs, "location_id", "left"
        )
        return sequenced.withColumn("row_pos", lit(_AFTER_ALL_ROWS + run.run_id))

    requests = runs.build_request_table(locations, planned_run)
    landing_dir = warehouse.path(f"responses/p_run={run.run_id}")
    landed_responses = archive.fetch_to_landing(
        requests, transport, landing_dir, **limits
    )
    return load(warehouse, locations, planned_run, landed_responses, assign_merge_order)


def _get_latest_batch_seqs(
    warehouse: Warehouse, planned_run: DataFrame, run_id: int
) -> DataFrame:
    """Return each location's max ``batch_seq`` near the run's dates, as of its first attempt."""
    warehouse.daily.recover()
    dates = planned_run.select(
        explode(sequence("start_date", "end_date")).alias("date")
    )
    existing = warehouse.daily.read_near(dates, levels=1).filter(isnotnull("batch_seq"))
    latest_batch_seqs = existing.groupBy("location_id").agg(
        F.max("batch_seq").alias("batch_seq")
    )
    return warehouse.write_report_once(
        f"batches_before_run_{run_id}", latest_batch_seqs
    )
