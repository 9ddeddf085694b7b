"""Gap detection, repair requests, coverage and interpolation for the daily series."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    day,
    desc,
    explode,
    expr,
    first,
    getbit,
    greatest,
    isnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    make_date,
    quarter,
    sequence,
    shiftleft,
    when,
    year,
)

from skyledger.functions.dates import month_index, month_start, year_and_month
from skyledger.functions.windows import by_date
from skyledger.operators.runs import (
    HISTORY_START,
    has_coordinates,
    request_columns,
    get_requested_locations,
)
from skyledger.operators.sizing import estimate_num_tasks
from skyledger.operators.views import get_latest_date, with_location
from skyledger.schemas import DAY_KEY, MEASURES

# Days per presence bitmap. Fits in a long with room for a left shift by one.
_BLOCK_DAYS = 62
# Number of gaps in a hash table that use about as much memory as one sorted and grouped row.
_GAPS_PER_ROW = 4


def find_series_gaps(
    daily: DataFrame, locations: DataFrame, start: dt.date = HISTORY_START
) -> DataFrame:
    """Return each location's missing date ranges, from ``start`` to the table's latest date."""
    end = get_latest_date(daily)
    period_days = (end - start).days + 1 if end else 0

    # Open a gap on day 0 for every listed location. It closes immediately if that day is stored.
    initial_boundaries = locations.select(
        col("id").alias("location_id"), lit(0).alias("day"), lit(True).alias("opens")
    )
    boundary_window = Window.partitionBy("location_id").orderBy("day", desc("opens"))
    gap_start, gap_end = col("day"), col("closes")
    gaps = (
        _find_gap_boundaries(daily, start)
        .unionByName(initial_boundaries)
        .select(
            "*",
            lead(gap_start, 1, period_days).over(boundary_window).alias("closes"),
            first("opens").over(boundary_window).alias("listed"),
        )
        .filter(col("listed") & col("opens") & (gap_end > gap_start))
    )
    is_leading = gap_start == 0
    is_trailing = gap_end == period_days
    kind = (
        when(is_leading & is_trailing, "empty")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return gaps.select(
        "location_id",
        date_add(lit(start), gap_start).alias("start_date"),
        date_add(lit(start), gap_end - 1).alias("end_date"),
        (gap_end - gap_start).cast("long").alias("days"),
        kind.alias("kind"),
    )


def filter_days_in_gaps(days: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the days inside a gap from ``find_series_gaps``, with that gap's ``start_date``.

    Uses a shuffle hash join to avoid sorting the days, provided each task's gaps fit in memory.
    """
    quarters = explode(
        sequence(_quarter_index("start_date"), _quarter_index("end_date"))
    )
    gap_quarters = gaps.select(
        "location_id", "start_date", "end_date", quarters.alias("quarter")
    )
    needs_merge_join = estimate_num_tasks(
        gaps.sparkSession, gap_quarters.count() // _GAPS_PER_ROW
    )
    return (
        days.withColumn("quarter", _quarter_index("date"))
        .join(
            gap_quarters.hint("merge" if needs_merge_join else "shuffle_hash"),
            ["location_id", "quarter"],
        )
        .filter(col("date").between(col("start_date"), col("end_date")))
        .select(*days.columns, "start_date")
    )


def build_repair_report(
    gaps: DataFrame, repaired: DataFrame, locations: DataFrame
) -> DataFrame:
    """Report each original gap's status and how many of its days are now in ``repaired``."""
    stored_days = repaired.select(*DAY_KEY, coalesce(*MEASURES).isNull().alias("blank"))
    repair_counts = (
        filter_days_in_gaps(stored_days, gaps)
        .groupBy("location_id", "start_date")
        .agg(F.count("*").alias("repaired_days"), count_if("blank").alias("blank_days"))
    )
    remaining_days = col("days") - col("repaired_days")
    status = (
        when(~has_coordinates(), "no_coordinates")
        .when(remaining_days == 0, "closed")
        .when(col("repaired_days") == 0, "open")
        .otherwise("partial")
    )
    gap_counts = (
        gaps.drop("kind")
        .join(repair_counts, ["location_id", "start_date"], "left")
        .fillna(0)
    )
    return with_location(gap_counts, locations, "lat", "lon").select(
        *gap_counts.columns,
        remaining_days.alias("remaining_days"),
        status.alias("status"),
    )


def build_repair_requests(gaps: DataFrame, locations: DataFrame) -> DataFrame:
    """Build archive requests to backfill the gaps, one per location and calendar year.

    Each request spans the year's first to last missing day. This keeps responses small and
    avoids one request per gap for series with many short gaps. ``missing_days`` counts the
    requested days that are not stored. Locations without coordinates cannot be requested.
    """
    years = sequence(year("start_date"), year("end_date"))
    clipped_start = greatest("start_date", make_date("year", lit(1), lit(1)))
    clipped_end = least("end_date", make_date("year", lit(12), lit(31)))
    return (
        gaps.withColumn("year", explode(years))
        .groupBy("location_id", "year")
        .agg(
            F.min(clipped_start).alias("start_date"),
            F.max(clipped_end).alias("end_date"),
            F.sum(datediff(clipped_end, clipped_start) + 1).alias("missing_days"),
        )
        .join(get_requested_locations(locations), "location_id")
        .select(*request_columns(), "missing_days")
    )


def compute_monthly_coverage(daily: DataFrame) -> DataFrame:
    """Count rows and non-null measures for every month in a location's range, even empty ones."""
    value_counts = {f"{measure}_days": F.count(measure) for measure in MEASURES}
    counts = {"stored_days": F.count("*"), **value_counts}
    monthly_counts = daily.groupBy(
        "location_id", month_index().alias("stored_month")
    ).agg(*(count.alias(name) for name, count in counts.items()))
    # Explode each stored month into itself plus the empty months before the next stored one.
    month_window = Window.partitionBy("location_id").orderBy("stored_month")
    end_month = coalesce(lead("stored_month").over(month_window) - 1, "stored_month")
    first_day = month_start(col("month_index"))
    is_stored = col("month_index") == col("stored_month")
    return (
        monthly_counts.withColumn("until", end_month)
        .withColumn("month_index", explode(sequence("stored_month", "until")))
        .select(
            "location_id",
            *year_and_month(first_day),
            day(last_day(first_day)).alias("calendar_days"),
            *(when(is_stored, col(name)).otherwise(0).alias(name) for name in counts),
        )
        .withColumn("complete", least(*value_counts) == col("calendar_days"))
    )


def gap_interpolation(daily: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Fill in each location's missing dates and linearly interpolate short ``temp_mean`` gaps.

    ``source`` is 'observed', 'interpolated' or 'missing'. Values are never extrapolated.
    """
    date_window = by_date()
    reading = col("reading")
    span = col("span")
    day_offset = col("step")
    is_endpoint = (
        lag("date").over(date_window).isNull() | lead("date").over(date_window).isNull()
    )
    anchors = daily.select(
        *DAY_KEY, col("temp_mean").alias("reading"), is_endpoint.alias("is_end")
    ).filter(reading.isNotNull() | col("is_end"))

    # Explode each anchor (a reading or series endpoint) into one row per day until the next anchor.
    days = anchors.select(
        "*",
        coalesce(datediff(lead("date").over(date_window), "date"), lit(1)).alias(
            "span"
        ),
        (lead(reading).over(date_window) - reading).alias("rise"),
    ).withColumn("step", explode(sequence(lit(0), span - 1)))
    interpolated = when(
        span - 1 <= max_gap_days, reading + col("rise") * day_offset / span
    )
    source = (
        when(isnull("temp_mean"), "missing")
        .when(day_offset == 0, "observed")
        .otherwise("interpolated")
    )
    return days.withColumn(
        "temp_mean", when(day_offset == 0, reading).otherwise(interpolated)
    ).select(
        "location_id",
        date_add("date", day_offset).alias("date"),
        "temp_mean",
        source.alias("source"),
    )


def _quarter_index(date_col: str) -> Column:
    return year(date_col) * 4 + quarter(date_col)


def _find_gap_boundaries(daily: DataFrame, start: dt.date) -> DataFrame:
    """Return each ``day`` offset from ``start`` where a gap begins (``opens``) or data resumes.

    Stored days are shuffled as bitmaps, one bit per day, and only bit transitions are unpacked.
    Two consecutive full blocks produce a zero-length gap that opens and closes on the same day.
    """
    offset = datediff("date", lit(start))
    bitmaps = (
        daily.filter(col("date") >= start)
        .withColumn("bit", offset % _BLOCK_DAYS)
        .groupBy("location_id", (offset - col("bit")).alias("block_start"))
        .agg(bit_or(expr("shiftleft(1L, bit)")).alias("present"))
    )
    transitions = col("present").bitwiseXOR(shiftleft("present", 1))
    return (
        bitmaps.withColumn("bit", explode(sequence(lit(0), lit(_BLOCK_DAYS))))
        .filter(getbit(transitions, "bit") == 1)
        .select(
            "location_id",
            (col("block_start") + col("bit")).alias("day"),
            (getbit("present", "bit") == 0).alias("opens"),
        )
    )
