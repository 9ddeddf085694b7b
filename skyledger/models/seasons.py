"""Harmonic regression of each location's annual temperature cycle (intercept and two harmonics)."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, cos, datediff, expr, lit, sin

from skyledger.functions.numbers import added
from skyledger.models import regression
from skyledger.operators.views import select_temperatures

PHASE_ORIGIN = dt.date(2020, 1, 1)
DAYS_PER_YEAR = 365.25


def fit_seasonal_curve(daily: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit a least-squares curve per location with at least ``min_days`` readings across all 12 months."""
    harmonics = _harmonic_features()
    # Count months with a bitmask to avoid the extra shuffle of a distinct count.
    month_count = bit_count(bit_or(expr("shiftleft(1, month(date))")))
    moments_df = (
        select_temperatures(daily)
        .withColumns(harmonics)
        .groupBy("location_id")
        .agg(
            month_count.alias("months"),
            *regression.moments(list(harmonics), "temp_mean")
        )
        .filter((col("n") >= min_days) & (col("months") == 12))
    )
    curves = regression.solve(moments_df, list(harmonics), ["location_id"])
    return curves.withColumnsRenamed({"n": "days", "intercept": "mean_level"})


def curve_value() -> Column:
    """Evaluate the curve at ``date`` using the coefficient columns from ``fit_seasonal_curve``."""
    return col("mean_level") + added(
        col(name) * term for name, term in _harmonic_features().items()
    )


def _harmonic_features() -> dict[str, Column]:
    angle = datediff("date", lit(PHASE_ORIGIN)) * (math.tau / DAYS_PER_YEAR)
    return {
        "cos1": cos(angle),
        "sin1": sin(angle),
        "cos2": cos(2 * angle),
        "sin2": sin(2 * angle),
    }
