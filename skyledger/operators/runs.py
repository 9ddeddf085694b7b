"""Load runs: their date ranges, archive requests and resulting daily rows.

``planned_runs`` refers to the output of ``plan_runs``.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from skyledger.functions.dates import local_date, lookback_range
from skyledger.operators.responses import validate_responses, explode_days
from skyledger.operators.skew import cross_join_calendar, apply_join_hint
from skyledger.schemas import ARCHIVE_FIELDS, DATA_TIME_ZONE

BACKFILL = "backfill"
REFRESH = "refresh"

# Default backfill date range and refresh lookback.
HISTORY_START = dt.date(2020, 1, 1)
HISTORY_END = dt.date(2026, 7, 28)
LOOKBACK_DAYS = 3


def filter_by_kind(runs: DataFrame, kind: str) -> DataFrame:
    """Return the runs of the given kind (backfill or refresh)."""
    return runs.filter(col("kind") == kind)


def plan_runs(
    runs: DataFrame,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    lookback_days: int = LOOKBACK_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Add each run's inclusive ``start_date`` and ``end_date``, dropping runs of unknown kind.

    A backfill covers ``start`` to ``end``. A refresh covers the days before ``as_of``,
    which defaults to the local date on which the run started.
    """
    if start > end:
        raise ValueError(f"the period starts on {start}, after its end on {end}")
    reference_date = lit(as_of) if as_of else local_date("started_at")
    refresh_start, refresh_end = lookback_range(reference_date, lookback_days)
    kind = col("kind")
    return runs.filter(kind.isin(BACKFILL, REFRESH)).withColumns(
        {
            "start_date": when(kind == BACKFILL, start).otherwise(refresh_start),
            "end_date": when(kind == BACKFILL, end).otherwise(refresh_end),
        }
    )


def has_coordinates() -> Column:
    """Check that both coordinates needed for a request are non-null; ranges are not validated."""
    return isnotnull("lat") & isnotnull("lon")


def get_requested_locations(locations: DataFrame) -> DataFrame:
    """Return the locations that a run requests: those with both coordinates."""
    return locations.filter(has_coordinates()).select(
        col("id").alias("location_id"), "lat", "lon"
    )


def build_request_table(locations: DataFrame, planned_runs: DataFrame) -> DataFrame:
    """Build one archive request per run and location."""
    periods = planned_runs.select("run_id", "start_date", "end_date")
    requests = cross_join_calendar(get_requested_locations(locations), periods)
    return requests.select("run_id", *request_columns())


def request_columns() -> list[Column | str]:
    """Return the archive request columns: location, date range, the six variables and time zone."""
    return [
        "location_id",
        "lat",
        "lon",
        "start_date",
        "end_date",
        lit(",".join(ARCHIVE_FIELDS.values())).alias("variables"),
        lit(DATA_TIME_ZONE).alias("timezone"),
    ]


def validate_run_responses(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Join responses to the given runs and validate them.

    Filtering on the run ID range lets the scan skip the files of earlier and later runs.
    """
    run_count, min_id, max_id = runs.agg(
        count("*"), F.min("run_id"), F.max("run_id")
    ).first()
    filtered = responses.filter(col("run_id").between(min_id, max_id))
    return validate_responses(
        filtered.join(apply_join_hint(runs, run_count), "run_id")
    ).drop("body")


def is_in_run_period(date: Column) -> Column:
    """Check whether a date falls within a planned run's period."""
    return date.between(col("start_date"), col("end_date"))


def get_days_in_run_period(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``validate_run_responses`` output for planned runs, keeping days in the run period."""
    days = explode_days(validated, "start_date", "end_date", *extra_cols)
    return days.filter(is_in_run_period(col("date"))).drop("start_date", "end_date")
