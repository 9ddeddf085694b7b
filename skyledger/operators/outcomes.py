"""Load run outcomes: statuses, summaries, undelivered days and failure streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from skyledger.functions.numbers import added
from skyledger.operators.responses import (
    API_ERROR,
    DATA_ERROR,
    DB_ERROR,
    UNEXPECTED_ERROR,
    error_kind,
)
from skyledger.operators.runs import (
    LOOKBACK_DAYS,
    REFRESH,
    validate_run_responses,
    get_days_in_run_period,
    is_in_run_period,
    has_coordinates,
    filter_by_kind,
    plan_runs,
    get_requested_locations,
)
from skyledger.operators.skew import cross_join_calendar, apply_join_hint
from skyledger.schemas import DAY_KEY, FETCH_KEY, MEASURES
from skyledger.sources.scratch import checkpoint_with_count

SUCCESS = "success"
FAILED = "failed"


def load_status(
    locations: DataFrame, runs: DataFrame, validated: DataFrame
) -> DataFrame:
    """Return exactly one status per run and location, with the record count or an error.

    Uses the latest valid response in ``validated``, or the latest overall if none is valid.
    """
    priority = struct(isnotnull("records"), "batch_seq")
    outcomes = validated.groupBy("location_id", "run_id").agg(
        max_by(struct("records", "error"), priority).alias("outcome")
    )
    location_info = locations.select(
        col("id").alias("location_id"),
        col("name").alias("location"),
        has_coordinates().alias("requested"),
    )
    expected = cross_join_calendar(location_info, runs.select("run_id", "started_at"))
    error = (
        when(~col("requested"), f"{DATA_ERROR}: the location has no coordinates")
        .when(isnull("outcome"), f"{API_ERROR}: no response landed")
        .otherwise(col("outcome.error"))
    )
    succeeded = isnull("error")
    return (
        expected.join(outcomes, ["location_id", "run_id"], "left")
        .withColumn("error", error)
        .select(
            "run_id",
            "location_id",
            "location",
            when(succeeded, SUCCESS).otherwise(FAILED).alias("status"),
            when(succeeded, col("outcome.records")).alias("records"),
            error_kind("error").alias("error_kind"),
            "error",
            "started_at",
        )
    )


def failed_locations(statuses: DataFrame) -> DataFrame:
    """Return the failed statuses with their error messages."""
    failures = statuses.filter(col("status") == FAILED)
    return failures.select("run_id", "location_id", "location", "error_kind", "error")


def run_summary(runs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Summarize each run: succeeded and failed locations, errors by kind, records and exit code."""
    status = col("status")
    kind = col("error_kind")
    run_counts = statuses.groupBy("run_id").agg(
        count_if(status == SUCCESS).alias("succeeded"),
        count_if(status == FAILED).alias("failed"),
        count_if(kind == API_ERROR).alias("api_errors"),
        count_if(kind == DATA_ERROR).alias("data_errors"),
        count_if(kind == UNEXPECTED_ERROR).alias("unexpected_errors"),
        count_if(kind == DB_ERROR).alias("db_errors"),
        F.sum("records").alias("records"),
    )
    return (
        runs.select("run_id", "kind")
        .join(run_counts, "run_id", "left")
        .fillna(0)
        .withColumn("exit_code", (col("failed") > 0).cast("int"))
    )


def find_missed_days(
    locations: DataFrame,
    runs: DataFrame,
    responses: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the days between the first and last refreshed day that no refresh delivered.

    Refreshes are stateless, so these days stay missing until a backfill covers them.
    """
    planned_runs = plan_runs(filter_by_kind(runs, REFRESH), lookback_days=lookback_days)
    requested = get_requested_locations(locations).select("location_id")
    expected = cross_join_calendar(requested, _count_runs_per_date(planned_runs))
    delivered = (
        get_days_in_run_period(validate_run_responses(responses, planned_runs))
        .select(*DAY_KEY)
        .distinct()
    )
    cause = when(col("covering_runs") == 0, "no_run").otherwise("not_delivered")
    return expected.join(delivered, list(DAY_KEY), "left_anti").withColumn(
        "cause", cause
    )


def find_failure_streaks(
    locations: DataFrame,
    runs: DataFrame,
    responses: DataFrame,
    min_runs: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find each location's maximal streaks of at least ``min_runs`` consecutive failed refreshes.

    Streaks are derived from the gaps between successes, so failed attempts are never materialized.
    """
    refreshes = filter_by_kind(runs, REFRESH)
    run_number = row_number().over(
        Window.partitionBy("kind").orderBy("started_at", "run_id")
    )
    numbered_runs, num_runs = checkpoint_with_count(
        refreshes.select("run_id", run_number.alias("place"))
    )
    successes = (
        validate_run_responses(responses, numbered_runs)
        .filter(isnotnull("records"))
        .select("location_id", "place")
        .distinct()
        .join(get_requested_locations(locations), "location_id", "left_semi")
    )
    start_sentinels = locations.select(
        col("id").alias("location_id"), lit(0).alias("place")
    )
    run_window = Window.partitionBy("location_id").orderBy("place")
    next_success = lead("place", 1, num_runs + 1).over(run_window)
    numbered_runs = apply_join_hint(numbered_runs, num_runs)
    return (
        successes.unionByName(start_sentinels)
        .withColumns({"first": col("place") + 1, "last": next_success - 1})
        .withColumn("runs", (col("last") - col("place")).cast("long"))
        .filter(col("runs") >= max(min_runs, 1))
        .join(numbered_runs.toDF("first_run_id", "first"), "first")
        .join(numbered_runs.toDF("last_run_id", "last"), "last")
        .withColumn("ongoing", col("last") == num_runs)
        .select("location_id", "first_run_id", "last_run_id", "runs", "ongoing")
    )


def count_received_days(locations: DataFrame, validated: DataFrame) -> DataFrame:
    """Count the ``received`` and ``out_of_range`` days per planned run and requested location."""
    num_out_of_range = size(
        F.filter("days.date", lambda date: ~is_in_run_period(date))
    ).alias("uncovered")
    return (
        validated.filter(isnotnull("records"))
        .select("run_id", *FETCH_KEY, "records", num_out_of_range)
        .distinct()
        .groupBy("run_id", "location_id")
        .agg(
            F.sum("records").alias("received"), F.sum("uncovered").alias("out_of_range")
        )
        .join(get_requested_locations(locations), "location_id", "left_semi")
    )


def day_accounts(received_counts: DataFrame, latest_rows: DataFrame) -> DataFrame:
    """Reconcile ``count_received_days`` with ``latest_rows``, which hold the stored row in ``before``.

    Each day is counted as out of range, superseded by a newer row, inserted, updated or unchanged.
    """
    new_values = struct(*MEASURES)
    old_values = when(
        isnotnull("before"), struct(*(f"before.{name}" for name in MEASURES))
    )
    outcomes = {
        "inserted": old_values.isNull(),
        "updated": new_values != old_values,
        "unchanged": new_values == old_values,
    }
    upsert_counts = latest_rows.groupBy("run_id", "location_id").agg(
        *(count_if(condition).alias(outcome) for outcome, condition in outcomes.items())
    )
    superseded = col("received") - added(map(col, ["out_of_range", *outcomes]))
    counts = received_counts.join(
        upsert_counts, ["run_id", "location_id"], "left"
    ).fillna(0)
    return counts.select(
        "run_id",
        "location_id",
        "received",
        "out_of_range",
        superseded.alias("superseded"),
        *outcomes,
    )


def _count_runs_per_date(planned_runs: DataFrame) -> DataFrame:
    """Count the runs covering each date, from the first to the last covered date."""
    period_dates = sequence("start_date", "end_date")
    covered_dates = planned_runs.select(
        explode(period_dates).alias("date"), lit(1).alias("runs")
    )
    bounds = planned_runs.agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
    )
    date_spine = bounds.select(
        explode(period_dates).alias("date"), lit(0).alias("runs")
    )
    return (
        covered_dates.unionByName(date_spine)
        .groupBy("date")
        .agg(F.sum("runs").alias("covering_runs"))
    )
