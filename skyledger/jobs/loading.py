"""Load the daily table from backfills, refreshes and batches of daily records."""

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from skyledger.jobs import publishing
from skyledger.jobs.concurrency import run_concurrently
from skyledger.operators import completeness, outcomes, upsert
from skyledger.operators import runs as run_ops
from skyledger.operators.responses import validate_responses, explode_days
from skyledger.operators.runs import (
    BACKFILL,
    HISTORY_END,
    HISTORY_START,
    LOOKBACK_DAYS,
    REFRESH,
)
from skyledger.operators.skew import prepare_lookup
from skyledger.sources.scratch import cached, checkpoint, checkpoint_with_metrics
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DAY_ACCOUNTS = "day_accounts"


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load.

    Counts successes and failures (one per run and location) and skipped daily records: those
    outside their run's date range, and stale ones superseded by a stored record.
    """

    succeeded: int
    failed: int
    days_left_out: int
    stale_days: int
    statuses: DataFrame

    def __str__(self) -> str:
        return (
            f"{self.succeeded} succeeded, {self.failed} failed, "
            f"{self.days_left_out} days left out of the period, {self.stale_days} stale days"
        )

    @property
    def exit_code(self) -> int:
        """1 if any location failed, otherwise 0. Successful locations are stored either way."""
        return int(self.failed > 0)

    @property
    def failures(self) -> DataFrame:
        return outcomes.failed_locations(self.statuses)


def with_default_batch_seq(daily: DataFrame) -> DataFrame:
    """Add null ``batch_seq`` and ``row_pos`` columns so records rank as older than any fetch."""
    defaults = {"batch_seq": lit(None).cast("long"), "row_pos": lit(None).cast("int")}
    return daily.withColumns(defaults)


def import_days(warehouse: Warehouse, daily: DataFrame) -> None:
    """Import an existing daily table, deduplicating by location and date."""
    warehouse.daily.upsert(with_default_batch_seq(daily))


def load(
    warehouse: Warehouse,
    locations: DataFrame,
    planned_runs: DataFrame,
    responses: DataFrame,
    before_merge: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda latest, day_counts: latest,
    account: Callable[[DataFrame, DataFrame], object] | None = None,
) -> LoadReport:
    """Load the landed responses of planned runs and record one status per run and location.

    Each response is all-or-nothing, and an invalid one never blocks the others. Statuses are
    written last, so a recorded success guarantees that the data is stored.
    ``before_merge`` takes the latest record per location and date and the ``count_received_days``
    result, and returns the rows to merge. ``account`` is then called with those counts and rows,
    as the merge's ``ValidationCallback``.
    """
    with cached(run_ops.validate_run_responses(responses, planned_runs)) as validated:
        # Deduplicate to one row per location and date before joining locations, to avoid skew.
        latest_readings = upsert.get_latest_readings(
            run_ops.get_days_in_run_period(validated, "run_id")
        )
        requested_ids = prepare_lookup(
            run_ops.get_requested_locations(locations).select("location_id")
        )
        latest_readings = latest_readings.join(
            requested_ids, "location_id", "left_semi"
        )
        day_counts = outcomes.count_received_days(locations, validated)
        validation_callback = partial(account, day_counts) if account else None
        stale_count, (statuses, status_counts), (out_of_range_count,) = (
            run_concurrently(
                lambda: warehouse.daily.merge(
                    before_merge(latest_readings, day_counts), validation_callback
                ),
                lambda: checkpoint_with_metrics(
                    outcomes.load_status(locations, planned_runs, validated),
                    succeeded=count_if(isnull("error")),
                    failed=count("error"),
                ),
                day_counts.agg(F.sum("out_of_range")).first,
            )
        )
    warehouse.load_status.merge(statuses)

    statuses = warehouse.load_status.read_near(planned_runs).join(
        planned_runs, "run_id", "left_semi"
    )
    report = LoadReport(
        status_counts["succeeded"],
        status_counts["failed"],
        out_of_range_count or 0,
        stale_count,
        statuses,
    )
    log.info("%s, exit code %d", report, report.exit_code)
    return report


def load_period(
    warehouse: Warehouse,
    locations: DataFrame,
    runs: DataFrame,
    responses: DataFrame,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    lookback_days: int = LOOKBACK_DAYS,
) -> LoadReport:
    """Load backfills for the given date range and refreshes for the given lookback.

    ``reports/day_accounts`` reconciles all received daily records per run and location.
    """

    def write_reconciliation(day_counts: DataFrame, latest_readings: DataFrame) -> None:
        warehouse.write_report(
            DAY_ACCOUNTS, outcomes.day_accounts(day_counts, latest_readings)
        )

    planned_runs = run_ops.plan_runs(runs, start, end, lookback_days)
    return load(
        warehouse, locations, planned_runs, responses, account=write_reconciliation
    )


def backfill(
    warehouse: Warehouse,
    locations: DataFrame,
    runs: DataFrame,
    responses: DataFrame,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
) -> LoadReport:
    """Load records dated ``start`` through ``end`` from the backfill runs' responses."""
    planned_runs = run_ops.plan_runs(run_ops.filter_by_kind(runs, BACKFILL), start, end)
    return load(warehouse, locations, planned_runs, responses)


def refresh(
    warehouse: Warehouse,
    locations: DataFrame,
    runs: DataFrame,
    responses: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> LoadReport:
    """Load refresh runs. Their date ranges overlap, so late corrections replace older readings."""
    planned_runs = run_ops.plan_runs(
        run_ops.filter_by_kind(runs, REFRESH), lookback_days=lookback_days
    )
    return load(warehouse, locations, planned_runs, responses)


def initialize_warehouse(
    warehouse: Warehouse, locations: DataFrame, runs: DataFrame, responses: DataFrame
) -> LoadReport:
    """Create the daily table, load every run's landed responses and register the views."""
    report = load(warehouse, locations, run_ops.plan_runs(runs), responses)
    publishing.register_live_views(warehouse, locations)
    return report


def upsert_batches(warehouse: Warehouse, batches: DataFrame) -> tuple[DataFrame, int]:
    """Upsert batches of daily records. Returns the rejected batches and the stale record count."""
    accepted, rejected = upsert.split_batches(batches)
    stale_count, _ = run_concurrently(
        lambda: warehouse.daily.upsert(accepted),
        lambda: warehouse.write_report("rejected_batches", rejected),
    )
    return rejected, stale_count


def repair_gaps(
    warehouse: Warehouse, locations: DataFrame, responses: DataFrame
) -> DataFrame:
    """Fill missing days from valid responses and report on each gap.

    Existing records are never updated, so the repair is idempotent.
    """
    table = warehouse.daily
    table.recover()
    gaps = checkpoint(completeness.find_series_gaps(table.read(), locations))
    requested_gaps = gaps.join(
        run_ops.get_requested_locations(locations), "location_id", "left_semi"
    )
    # Few of the received records fall in a gap, so filter before ranking.
    gap_readings = checkpoint(
        completeness.filter_days_in_gaps(
            explode_days(validate_responses(responses)), requested_gaps
        )
    )
    table.insert_new(upsert.get_latest_readings(gap_readings))
    return completeness.build_repair_report(gaps, table.read(), locations)
