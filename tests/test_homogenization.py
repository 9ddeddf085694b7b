"""Tests that homogenization detects injected breakpoints without false positives."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skyledger.functions.dates import month_index
from skyledger.functions.sphere import has_valid_coordinates
from skyledger.operators import homogenization
from skyledger.operators.monthly import compute_monthly_means
from skyledger.operators.views import with_location
from skyledger.sources.tables import Tables
from tests.builders import (
    make_daily_df,
    date,
    date_range,
    day,
    make_locations_df,
    place,
    collect_sorted_tuples,
)


def test_corrects_injected_breaks_and_preserves_climate_signal(spark):
    rng = np.random.default_rng(11)
    days = date_range("2018-01-01", 2557)
    elapsed_days = np.arange(len(days))
    # All locations share the weather, a warming trend and one real step change.
    climate = rng.normal(0, 2, len(days)) + elapsed_days / 2000 + (elapsed_days > 1500)
    injected_breaks = {
        2: {"2020-06-01": 1.5},
        7: {"2019-09-01": -2.0, "2022-11-01": 1.0},
    }

    rows, expected_temps = [], []
    for id_ in range(12):
        seasonality = (5 + id_ / 3) * np.cos(elapsed_days / 58.13)
        series = climate + seasonality + rng.normal(id_, 1, len(days))
        expected_temps.extend(series)
        for start, shift in injected_breaks.get(id_, {}).items():
            series = series - shift * (np.array(days) < date(start))
        rows += [
            day(reading_date, temp, id_) for reading_date, temp in zip(days, series)
        ]
    points = rng.uniform((39.3, 9.3), (40.7, 10.7), (12, 2))
    # Co-located neighbors with almost no readings must not mask the break at location 2.
    sparse_neighbors = [place(id_, *points[2]) for id_ in range(94, 100)]
    locations_df = make_locations_df(
        spark,
        *(place(id_, *point) for id_, point in enumerate(points)),
        *sparse_neighbors
    )
    daily_df = make_daily_df(spark, *rows, day("2020-01-01", None, 99))

    breaks_df = homogenization.find_breaks(daily_df, locations_df)
    assert collect_sorted_tuples(breaks_df, "location_id", "break_month") == [
        (id_, date(start))
        for id_, starts in injected_breaks.items()
        for start in starts
    ]
    adjusted_pdf = (
        homogenization.homogenize(daily_df, breaks_df)
        .orderBy("location_id", "date")
        .toPandas()
    )
    np.testing.assert_allclose(
        adjusted_pdf.homogenized_temp, [*expected_temps, np.nan], rtol=0, atol=0.2
    )


def test_detects_most_injected_breaks_in_series_with_gaps(spark, test_data):
    tables = Tables(spark, str(test_data / "sf0.1"))
    monthly_df = with_location(
        compute_monthly_means(tables.daily),
        tables.locations.where(has_valid_coordinates()),
    )
    months = monthly_df.toPandas().groupby("location_id").month_index.apply(sorted)
    months = months[months.map(len) >= homogenization.MIN_SHARED_MONTHS]

    rng = np.random.default_rng(99)
    injected_breaks = {}
    for id_ in rng.choice(months.index, 25, replace=False):
        month = rng.choice(months[id_][12:-12])
        injected_breaks[int(id_)] = int(month), float(
            rng.choice([-1, 1]) * rng.uniform(1, 2.5)
        )
    steps_df = spark.createDataFrame(
        injected_breaks.items(),
        "location_id BIGINT, step STRUCT<month INT, size DOUBLE>",
    )
    shift = when(month_index() >= col("step.month"), col("step.size")).otherwise(0)
    shifted_df = tables.daily.join(steps_df, "location_id", "left").withColumn(
        "temp_mean", col("temp_mean") + shift
    )

    baseline_pdf = homogenization.find_breaks(tables.daily, tables.locations).toPandas()
    detected_df = homogenization.find_breaks(shifted_df, tables.locations).join(
        steps_df, "location_id", "left"
    )
    detected_pdf = detected_df.select(
        "location_id",
        F.abs(month_index("break_month") - col("step.month")).alias("months_off"),
        F.abs(col("shift") - col("step.size")).alias("degrees_off"),
    ).toPandas()
    true_positives_pdf = detected_pdf[
        detected_pdf.months_off <= homogenization.DATING_MONTHS
    ]
    assert len(true_positives_pdf) >= 0.8 * len(injected_breaks)
    assert true_positives_pdf.degrees_off.mean() < 0.15
    assert set(detected_pdf.location_id) <= {
        *baseline_pdf.location_id,
        *injected_breaks,
    }
