"""Runs of consecutive calendar days: heat waves, cold spells, dry and wet spells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    explode,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    month,
    sort_array,
    struct,
    unix_date,
    when,
)

from skyledger.functions.numbers import round_half_up
from skyledger.functions.windows import by_date
from skyledger.operators.sizing import spread
from skyledger.schemas import DAY_KEY

WET_DAY_MM = 1


def is_wet() -> Column:
    """Check whether the day reaches the wet-day threshold; null if precipitation is null."""
    return col("precipitation") >= WET_DAY_MM


def find_consecutive_runs(
    days: DataFrame, kind_col: str, min_days: int, *aggs: Column
) -> DataFrame:
    """Find maximal runs of consecutive dates per location and ``kind_col``, with extra aggregates.

    Uses gaps and islands: the date minus the row number is constant within a run and identifies it.
    """
    row_number = F.row_number().over(
        Window.partitionBy("location_id", kind_col).orderBy("date")
    )
    return (
        days.withColumn("run", unix_date("date") - row_number)
        .groupBy("location_id", kind_col, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            *aggs,
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def temperature_spells(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of days beyond the location's top or bottom decile for the calendar month.

    'hot' days exceed the ``temp_max`` at ascending position ceil(9n/10); 'cold' days fall
    below the ``temp_min`` at position ceil(n/10).
    """
    months = (
        spread(daily, daily.count(), "location_id")
        .groupBy("location_id", month("date"))
        .agg(
            collect_list(struct("date", "temp_max", "temp_min")).alias("readings"),
            _decile("temp_max", 9).alias("hot_above"),
            _decile("temp_min", 1).alias("cold_below"),
        )
    )
    is_hot = col("temp_max") > col("hot_above")
    is_cold = col("temp_min") < col("cold_below")
    extremes = (
        months.select("location_id", "hot_above", "cold_below", inline("readings"))
        .filter(is_hot | is_cold)
        .withColumn("kind", explode(array(when(is_hot, "hot"), when(is_cold, "cold"))))
        .filter(isnotnull("kind"))
    )
    peak = when(col("kind") == "hot", F.max("temp_max")).otherwise(F.min("temp_min"))
    return find_consecutive_runs(extremes, "kind", min_days, peak.alias("peak"))


def rain_spells(daily: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of 'wet' or 'dry' days. ``closed`` means both adjacent days have a measurement."""
    window = by_date()
    span = datediff(lead("date").over(window), lag("date").over(window))
    measured = daily.select(*DAY_KEY, "precipitation").filter(
        isnotnull("precipitation")
    )
    days = spread(measured, daily.count(), "location_id").select(
        *DAY_KEY,
        "precipitation",
        is_wet().alias("wet"),
        span.eqNullSafe(2).alias("flanked"),
    )
    total = round_half_up(F.sum("precipitation")).alias("total_precipitation")
    spells = find_consecutive_runs(
        days, "wet", min_days, total, bool_and("flanked").alias("closed")
    )
    return spells.select(
        "location_id",
        "start_date",
        "end_date",
        when(col("wet"), "wet").otherwise("dry").alias("kind"),
        "days",
        "total_precipitation",
        "closed",
    )


def _decile(measure: str, decile: int) -> Column:
    """Return the group's value at ascending position ceil(n * decile / 10); null if it has none."""
    values = sort_array(collect_list(measure))
    return get(values, ceil(array_size(values) * decile / 10).cast("int") - 1)
