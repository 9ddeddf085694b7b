"""Impute missing mean temperatures from the same day's other measures."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, zeroifnull

from skyledger.models.forecasts import TRAINING_CUTOFF
from skyledger.models.regression import LinearModel
from skyledger.operators.spells import is_wet
from skyledger.schemas import DAY_KEY


def impute_temp_mean(daily: DataFrame, cut_off: dt.date = TRAINING_CUTOFF) -> DataFrame:
    """Estimate ``temp_mean`` where it is missing ('filled') and for held-out later days ('test').

    The model predicts the mean's offset from the min/max ``midpoint``. It trains on days before
    ``cut_off`` whose mean lies between the minimum and maximum, which excludes spikes.
    """
    temp_min, temp_mean, temp_max, midpoint = map(
        col, ("temp_min", "temp_mean", "temp_max", "midpoint")
    )
    features = _features()
    before_cutoff = col("date") < cut_off
    features_df = daily.filter(temp_min.isNotNull() & temp_max.isNotNull()).withColumns(
        {"midpoint": (temp_max + temp_min) / 2, **features}
    )
    train_df = features_df.filter(
        before_cutoff & temp_mean.between(temp_min, temp_max)
    ).withColumn("lean", temp_mean - midpoint)
    model = LinearModel.fit(train_df, list(features), "lean")
    return features_df.filter(temp_mean.isNull() | ~before_cutoff).select(
        *DAY_KEY,
        when(temp_mean.isNull(), "filled").otherwise("test").alias("role"),
        temp_mean.alias("actual_temp"),
        (midpoint + model.prediction()).alias("estimated_temp"),
        midpoint,
    )


def imputation_errors(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the midpoint baseline on held-out days."""
    actual = col("actual_temp")
    return estimates.agg(
        count(actual).alias("tested"),
        avg(F.abs(col("estimated_temp") - actual)).alias("model_error"),
        avg(F.abs(col("midpoint") - actual)).alias("baseline_error"),
    )


def _features() -> dict[str, Column]:
    """Build non-null features so that days missing other measures still get an estimate."""
    humidity = when(col("humidity").between(0, 100), col("humidity"))
    return {
        "daily_range": F.abs(col("temp_max") - col("temp_min")),
        "is_wet": when(is_wet(), 1.0).otherwise(0.0),
        "known_humidity": zeroifnull(humidity),
        "lacks_humidity": humidity.isNull().cast("double"),
    }
