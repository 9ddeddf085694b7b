"""One-day-ahead forecasts, trained on data before a cutoff date and applied from that date on.

Features use only the location, the calendar and earlier days.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_entries,
    month,
    sqrt,
    struct,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)

from skyledger.functions.numbers import is_finite, round_half_up
from skyledger.functions.windows import by_day_number, previous_day_value
from skyledger.models.regression import LinearModel
from skyledger.models.seasons import curve_value, fit_seasonal_curve
from skyledger.operators.spells import is_wet
from skyledger.schemas import DAY_KEY
from skyledger.sources.scratch import checkpoint

TRAINING_CUTOFF = dt.date(2026, 1, 1)

_RECENT_DAYS = 7
# Weight of the prior, as a pseudo-count of days, when smoothing a location's estimate.
_PRIOR_DAYS = 20


def temperature_forecast(
    daily: DataFrame, cut_off: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict ``temp_mean`` from ``cut_off`` on wherever the previous day's value is known.

    A single regression over all locations predicts the day-to-day change. Its features are the
    previous day's deviations from the location's seasonal curve, from its trailing mean and
    from that day's min/max midpoint, which exposes spikes.
    """
    date = col("date")
    previous_temp = col("previous_temp")
    features = _temperature_features()
    history = daily.filter(date < cut_off)
    curves = checkpoint(fit_seasonal_curve(history))
    train_df = _with_lag_features(history, curves).withColumns(
        {**features, "change": col("temp_mean") - previous_temp}
    )
    model = LinearModel.fit(train_df, list(features), "change")

    with_lookback = daily.filter(date >= cut_off - dt.timedelta(_RECENT_DAYS))
    test_df = (
        _with_lag_features(with_lookback, curves)
        .filter(date >= cut_off)
        .withColumns(features)
    )
    return test_df.select(
        *DAY_KEY,
        previous_temp,
        col("temp_mean").alias("actual_temp"),
        (previous_temp + round_half_up(model.prediction(), 4)).alias("predicted_temp"),
    )


def temperature_errors(forecast: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and of a persistence (previous-day) baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual_temp")) ** 2))

    return forecast.agg(
        count("actual_temp").alias("tested"),
        rmse("predicted_temp").alias("model_error"),
        rmse("previous_temp").alias("baseline_error"),
    )


def wet_day_forecast(daily: DataFrame, cut_off: dt.date = TRAINING_CUTOFF) -> DataFrame:
    """Predict wet-day probability from ``cut_off`` on wherever the previous day's state is known.

    Fits a two-state Markov chain per location and calendar month (Gabriel and Neumann, 1962).
    Small-sample estimates are shrunk towards the location's annual chain, which in turn is shrunk
    towards the chain pooled over all locations. Locations unseen in training use the pooled chain.
    """
    date = col("date")
    previous_wet = col("previous_wet")
    transition_counts = checkpoint(
        _count_transitions(_build_transitions(daily.filter(date < cut_off)))
    )
    pooled = transition_counts.agg(
        *map(_pooled_wet_probability, ("after_wet", "after_dry"))
    ).first()

    annual_prob = when(
        previous_wet, _smoothed_wet_probability(col("after_wet"), pooled.after_wet)
    ).otherwise(_smoothed_wet_probability(col("after_dry"), pooled.after_dry))
    monthly_prob = _smoothed_wet_probability(
        try_element_at("by_situation", _month_state_key()), annual_prob
    )
    return (
        _build_transitions(daily.filter(date >= cut_off - dt.timedelta(1)))
        .join(transition_counts, "location_id", "left")
        .select(
            *DAY_KEY,
            "previous_wet",
            "actual_wet",
            monthly_prob.alias("wet_probability"),
        )
    )


def wet_day_errors(forecast: DataFrame) -> DataFrame:
    """Compute the Brier score of the forecast and of always predicting the wet-day base rate."""
    wet = col("actual_wet").cast("double")
    return forecast.agg(
        count(wet).alias("tested"),
        avg((col("wet_probability") - wet) ** 2).alias("model_error"),
        var_pop(wet).alias("baseline_error"),
    )


def _with_lag_features(daily: DataFrame, curves: DataFrame) -> DataFrame:
    """Add lag features and seasonal curves, keeping rows with a previous-day temperature."""
    day_window = by_day_number()
    recent_window = day_window.rangeBetween(-_RECENT_DAYS, -1)
    return (
        daily.withColumn("midpoint", (col("temp_max") + col("temp_min")) / 2)
        .repartition("location_id")
        .select(
            *DAY_KEY,
            "temp_mean",
            lag("date").over(day_window).alias("previous_date"),
            lag("temp_mean").over(day_window).alias("previous_temp"),
            lag("midpoint").over(day_window).alias("previous_midpoint"),
            avg("temp_mean").over(recent_window).alias("recent_temp"),
        )
        .filter((datediff("date", "previous_date") == 1) & isnotnull("previous_temp"))
        .join(curves, "location_id", "left")
    )


def _temperature_features() -> dict[str, Column]:
    """Build features as differences from the previous day's temperature, or 0 if unknown."""

    def diff_from_previous(reference: Column) -> Column:
        diff = reference - col("previous_temp")
        return when(is_finite(diff), diff).otherwise(0.0)

    to_recent = diff_from_previous(col("recent_temp"))
    return {
        "to_season": diff_from_previous(curve_value()),
        "to_recent": to_recent,
        "to_recent_without_season": when(isnull("mean_level"), to_recent).otherwise(
            0.0
        ),
        "to_midpoint": diff_from_previous(col("previous_midpoint")),
    }


def _build_transitions(daily: DataFrame) -> DataFrame:
    return (
        daily.select(*DAY_KEY, is_wet().alias("actual_wet"))
        .withColumn("previous_wet", previous_day_value("actual_wet"))
        .filter(isnotnull("previous_wet"))
    )


def _month_state_key() -> Column:
    """Encode the calendar month and the previous day's state as a single integer key."""
    return 2 * month("date") + col("previous_wet").cast("int")


def _count_transitions(transitions: DataFrame) -> DataFrame:
    """Aggregate transitions into one row per location with ``days`` and ``wet_days`` counts."""

    def sum_counts(condition: Column) -> Column:
        sums = (
            F.sum(when(condition, col(name))).alias(name)
            for name in ("days", "wet_days")
        )
        return struct(*sums)

    entry = struct("situation", struct("days", "wet_days"))
    return (
        transitions.groupBy(
            "location_id", "previous_wet", _month_state_key().alias("situation")
        )
        .agg(
            count("actual_wet").alias("days"), count_if("actual_wet").alias("wet_days")
        )
        .groupBy("location_id")
        .agg(
            map_from_entries(collect_list(entry)).alias("by_situation"),
            sum_counts(col("previous_wet")).alias("after_wet"),
            sum_counts(~col("previous_wet")).alias("after_dry"),
        )
    )


def _pooled_wet_probability(tally: str) -> Column:
    """Return the Laplace-smoothed wet-day probability over all locations, or 0.5 with no data."""
    probability = (F.sum(f"{tally}.wet_days") + 1) / (F.sum(f"{tally}.days") + 2)
    return coalesce(probability, lit(0.5)).alias(tally)


def _smoothed_wet_probability(tally: Column, prior: Column | float) -> Column:
    wet_days = zeroifnull(tally["wet_days"]) + _PRIOR_DAYS * prior
    return wet_days / (zeroifnull(tally["days"]) + _PRIOR_DAYS)
