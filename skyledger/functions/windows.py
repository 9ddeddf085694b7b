"""Window specifications over daily records, partitioned by location."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import datediff, lag, unix_date, when

from skyledger.functions.dates import calendar_day

# Frame bounds for ``rowsBetween``.
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)
CUMULATIVE_ROWS = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def by_date() -> WindowSpec:
    """Return a window partitioned by location and ordered by date."""
    return Window.partitionBy("location_id").orderBy("date")


def by_day_number() -> WindowSpec:
    """Like ``by_date``, but ordered by epoch day for range frames measured in days.

    Repartition by location first to avoid shuffling the epoch day as an extra column.
    """
    return Window.partitionBy("location_id").orderBy(unix_date("date"))


def same_calendar_day() -> WindowSpec:
    """Return a window partitioned by location and calendar day, spanning all years."""
    return Window.partitionBy("location_id", calendar_day())


def trailing_rows(num_rows: int) -> WindowSpec:
    """Return a window of ``num_rows`` rows ending at the current row, regardless of date gaps."""
    return by_date().rowsBetween(1 - num_rows, Window.currentRow)


def trailing_days(num_days: int) -> WindowSpec:
    """Return a window of ``num_days`` days ending at the current row. Gaps do not extend it."""
    return by_day_number().rangeBetween(1 - num_days, Window.currentRow)


def previous_day_value(value: Column | str) -> Column:
    """Return the location's value on the previous calendar day, or null if that day is missing."""
    window = by_date()
    is_consecutive = datediff("date", lag("date").over(window)) == 1
    return when(is_consecutive, lag(value).over(window))
