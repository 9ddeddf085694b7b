"""Per-location climate statistics: rolling windows, totals, annual indices and records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

from skyledger.functions.dates import calendar_day, year_and_month
from skyledger.functions.numbers import round_half_up
from skyledger.functions.windows import PRECEDING_ROWS, CUMULATIVE_ROWS, trailing_days
from skyledger.operators.spells import is_wet
from skyledger.schemas import DAY_KEY

# In degrees Celsius. Frost days are strictly below their threshold, summer days strictly above.
FROST_DAY_THRESHOLD = 0
SUMMER_DAY_THRESHOLD = 25
DEGREE_DAY_BASE = 18

# Record kind -> (measure, sign), where sign is 1 for record highs and -1 for record lows.
RECORD_KINDS = {
    "warmest": ("temp_max", 1),
    "coldest": ("temp_min", -1),
    "wettest": ("precipitation", 1),
    "windiest": ("wind_speed", 1),
}

# Percent of normal is not meaningful when the seasonal normal is below this value (mm/day).
_MIN_NORMAL_PRECIPITATION = 0.001
_DATE_KEY_YEAR_FACTOR = 10_000


def calendar_moving_stats(daily: DataFrame) -> DataFrame:
    """Compute trailing statistics and observation counts over 7 and 30 calendar days."""
    window_7d = trailing_days(7)
    window_30d = trailing_days(30)
    return daily.repartition("location_id").select(
        *DAY_KEY,
        avg("temp_mean").over(window_7d).alias("temp_mean_7d_avg"),
        avg("temp_mean").over(window_30d).alias("temp_mean_30d_avg"),
        F.sum("precipitation").over(window_7d).alias("precipitation_7d_sum"),
        count("temp_mean").over(window_7d).alias("temp_days_7d"),
        count("temp_mean").over(window_30d).alias("temp_days_30d"),
    )


def precipitation_year_to_date(daily: DataFrame) -> DataFrame:
    """Compare year-to-date precipitation with the same period of the previous year.

    Dates are encoded as yyyymmdd keys, so a range frame ending at offset -10000 stops at the
    same day last year, even if that day is missing from the data or the calendar.
    """
    ytd_window = (
        Window.partitionBy("location_id", "year")
        .orderBy("stamp")
        .rowsBetween(*CUMULATIVE_ROWS)
    )
    prior_year_window = (
        Window.partitionBy("location_id")
        .orderBy("stamp")
        .rangeBetween(Window.unboundedPreceding, -_DATE_KEY_YEAR_FACTOR)
    )
    year = col("year")
    total = col("total")
    prior = col("prior")
    ends_in_prior_year = last(year).over(prior_year_window) == year - 1
    return (
        daily.repartition("location_id")
        .withColumn("year", F.year("date"))
        .withColumn("stamp", year.cast("long") * _DATE_KEY_YEAR_FACTOR + calendar_day())
        .withColumn("total", F.sum("precipitation").over(ytd_window))
        .withColumn(
            "prior", when(ends_in_prior_year, last(total).over(prior_year_window))
        )
        .select(
            *DAY_KEY,
            round_half_up(total).alias("ytd_precipitation"),
            round_half_up(prior).alias("prior_ytd_precipitation"),
            round_half_up(total - prior).alias("ytd_delta"),
        )
    )


def compute_precipitation_deficit(
    daily: DataFrame, min_days: int = 75, min_years: int = 3
) -> DataFrame:
    """Compute each rolling three-month season's mean precipitation as a percentage of its normal."""
    monthly_totals = (
        daily.filter(isnotnull("precipitation"))
        .groupBy("location_id", *year_and_month())
        .agg(F.sum("precipitation").alias("total"), count("*").alias("readings"))
    )
    month_window = Window.partitionBy("location_id").orderBy(
        col("year") * 12 + col("month")
    )
    season_window = month_window.rangeBetween(-2, Window.currentRow)
    days = F.sum("readings").over(season_window)
    seasonal_means = monthly_totals.select(
        "location_id",
        "year",
        "month",
        days.alias("days"),
        (F.sum("total").over(season_window) / days).alias("daily_precipitation"),
    ).filter(col("days") >= min_days)

    baseline_window = Window.partitionBy("location_id", "month")
    normal = avg("daily_precipitation").over(baseline_window)
    years = count("*").over(baseline_window)
    percent = 100 * col("daily_precipitation") / normal
    return seasonal_means.select(
        "*",
        normal.alias("normal"),
        years.alias("years"),
        when(
            (years >= min_years) & (normal >= _MIN_NORMAL_PRECIPITATION), percent
        ).alias("percent_of_normal"),
    )


def annual_climate_indices(daily: DataFrame) -> DataFrame:
    """Compute standard indices per location and year, assigning five-day sums by their end date."""
    window_5d = trailing_days(5)
    is_complete = count("precipitation").over(window_5d) == 5
    degrees_above_base = col("temp_mean") - DEGREE_DAY_BASE
    return (
        daily.repartition("location_id")
        .withColumn(
            "five_day_sum", when(is_complete, F.sum("precipitation").over(window_5d))
        )
        .groupBy("location_id", F.year("date").alias("year"))
        .agg(
            count("*").alias("days"),
            count_if(col("temp_min") < FROST_DAY_THRESHOLD).alias("frost_days"),
            count_if(col("temp_max") > SUMMER_DAY_THRESHOLD).alias("summer_days"),
            count_if(is_wet()).alias("wet_days"),
            F.max("precipitation").alias("max_1day_precipitation"),
            F.max("five_day_sum").alias("max_5day_precipitation"),
            F.sum(_positive_part(-degrees_above_base)).alias("heating_degree_days"),
            F.sum(_positive_part(degrees_above_base)).alias("cooling_degree_days"),
            avg("humidity").alias("avg_humidity"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )


def record_days(daily: DataFrame, min_years: int = 3) -> DataFrame:
    """Find days that strictly break a calendar-day record based on at least ``min_years`` prior values.

    All record kinds are computed in a single sorted pass; only record days are unpivoted.
    """
    calendar_day_window = Window.partitionBy("location_id", "calendar_day").orderBy(
        "date"
    )
    history_window = calendar_day_window.rowsBetween(*PRECEDING_ROWS)
    prior_record_cols, new_record_cols = {}, {}
    for kind, (measure, sign) in RECORD_KINDS.items():
        value = col(measure)
        record = col(f"{kind}_record")
        years = col(f"{kind}_years")
        agg_func, breaks_record = (
            (F.max, value > record) if sign > 0 else (F.min, value < record)
        )
        prior_record_cols[f"{kind}_record"] = agg_func(value).over(history_window)
        prior_record_cols[f"{kind}_years"] = count(value).over(history_window)

        sets_record = coalesce(breaks_record, value.isNotNull())
        details = struct(
            lit(kind).alias("kind"),
            value.alias("value"),
            record.alias("previous_record"),
            F.max(when(sets_record, col("date")))
            .over(history_window)
            .alias("previous_date"),
        )
        new_record_cols[kind] = when(breaks_record & (years >= min_years), details)
    return (
        daily.repartition("location_id")
        .withColumn("calendar_day", calendar_day())
        .withColumns(prior_record_cols)
        .withColumns(new_record_cols)
        .filter(coalesce(*RECORD_KINDS).isNotNull())
        .select(*DAY_KEY, explode(array(*RECORD_KINDS)).alias("record"))
        .filter(isnotnull("record"))
        .select(*DAY_KEY, "record.*")
    )


def _positive_part(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value <= 0, 0.0).otherwise(value)
