"""Date arithmetic that is independent of the session time zone and the system clock."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    day,
    floor,
    from_utc_timestamp,
    lit,
    make_date,
    month,
    timestamp_seconds,
    unix_seconds,
    year,
)

from skyledger.schemas import DATA_TIME_ZONE

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def local_date(timestamp: Column | str, time_zone: str = DATA_TIME_ZONE) -> Column:
    """Return the date of a timestamp in ``time_zone``."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def lookback_range(as_of: Column, days: int) -> tuple[Column, Column]:
    """Return the inclusive start and end dates of the ``days`` days before ``as_of``."""
    if days < 1:
        raise ValueError(f"the lookback must be at least one day, got {days}")
    return date_sub(as_of, days), date_sub(as_of, 1)


def year_and_month(date: Column | str = "date") -> tuple[Column, Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return year(date).alias("year"), month(date).alias("month")


def calendar_day(date: Column | str = "date") -> Column:
    """Encode month and day as a year-independent integer, e.g. 229 for 29 February."""
    return month(date) * 100 + day(date)


def month_index(date: Column | str = "date") -> Column:
    """Return months since year 0, so consecutive months differ by one across year boundaries."""
    return year(date) * 12 + month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a month index."""
    return make_date((index / 12).cast("int"), index % 12 + 1, lit(1))
