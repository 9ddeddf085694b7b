"""Data quality checks for impossible, suspect and stuck readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_sub,
    datediff,
    isnotnull,
    lag,
    lit,
    nullif,
    when,
)

from skyledger.functions.numbers import FLOAT_TOLERANCE
from skyledger.functions.windows import by_date, previous_day_value
from skyledger.operators.sizing import spread
from skyledger.operators.spells import find_consecutive_runs
from skyledger.schemas import DAY_KEY, MEASURES

# Maximum allowed day-over-day change in mean temperature, in degrees.
MAX_DAILY_JUMP = 10


def with_rule_violations(daily: DataFrame) -> DataFrame:
    """Add ``rules``: the names of the rules that the row violates, empty if there are none."""
    violations = (
        when(is_violated, name)
        for name, is_violated in _build_violation_conditions().items()
    )
    return (
        daily.withColumn("previous_temp", previous_day_value("temp_mean"))
        .withColumn("rules", array_compact(array(*violations)))
        .drop("previous_temp")
    )


def find_stuck_readings(daily: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of consecutive days on which a measure is constant, ignoring zero precipitation.

    Only values equal to the previous day's are processed further, and those are rare. A run
    starts one day before its first repeat.
    """
    if min_days < 2:
        raise ValueError(f"a value needs at least two days to repeat, got {min_days}")
    date_window = by_date()
    is_consecutive = datediff("date", lag("date").over(date_window)) == 1

    def keep_if_repeated(measure: str) -> Column:
        value = col(measure)
        return when(
            is_consecutive & (value == lag(value).over(date_window)), value
        ).alias(measure)

    repeats = (
        spread(daily, daily.count(), "location_id")
        .withColumn("precipitation", nullif("precipitation", lit(0.0)))
        .select(*DAY_KEY, *map(keep_if_repeated, MEASURES))
        .unpivot(list(DAY_KEY), list(MEASURES), "measure", "repeated")
        .filter(isnotnull("repeated"))
    )
    runs = find_consecutive_runs(
        repeats, "measure", min_days - 1, F.min("repeated").alias("value")
    )
    return runs.withColumns(
        {"start_date": date_sub("start_date", 1), "days": col("days") + 1}
    )


def _build_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. Comparisons with null are not violations."""
    temp_min = col("temp_min")
    temp_mean = col("temp_mean")
    temp_max = col("temp_max")
    return {
        "min_above_max": temp_min > temp_max,
        "mean_outside_range": (temp_mean < temp_min) | (temp_mean > temp_max),
        "negative_precipitation": col("precipitation") < 0,
        "negative_wind": col("wind_speed") < 0,
        "humidity_out_of_range": ~col("humidity").between(0, 100),
        "all_missing": coalesce(*MEASURES).isNull(),
        "temp_jump": F.abs(temp_mean - col("previous_temp"))
        > MAX_DAILY_JUMP + FLOAT_TOLERANCE,
    }
