"""Validate models against single-node NumPy references and held-out data."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from skyledger.jobs.scoring import write_predictions_and_errors
from skyledger.models import (
    country_index,
    forecasts,
    imputation,
    patterns,
    seasons,
    zones,
)
from skyledger.models.regression import moments, solve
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


@pytest.fixture(scope="module")
def daily(spark, data_dir):
    return Tables(spark, data_dir).daily


@pytest.fixture
def any_daily(spark, any_dir):
    return Tables(spark, any_dir).daily


def calendar_frame(daily_df) -> pd.DataFrame:
    pdf = daily_df.toArrow().to_pandas(date_as_object=False)
    return pdf.assign(
        year=pdf.date.dt.year, month=pdf.date.dt.month, day=pdf.date.dt.day
    )


def test_constant_and_collinear_features_get_zero_weight(spark):
    df = spark.range(50).selectExpr(
        "id * 0.1D AS x", "id * 0.3D AS twin", "7.7D AS flat"
    )
    features = ["flat", "x", "twin"]
    moments_df = df.selectExpr("*", "2 * x - 1 AS y").agg(*moments(features, "y"))
    fitted_df = solve(moments_df, features, by=[])
    assert fitted_df.first()[1:] == pytest.approx((-1, 0, 2, 0, 0), abs=1e-6)


def test_seasonal_curves_match_least_squares_per_location(spark, any_daily):
    constant_rows = [
        day(obs_date, 25.3, -1) for obs_date in date_range("2020-01-01", 2000)
    ]
    no_january_rows = [
        day(obs_date, 9, -2)
        for obs_date in date_range("2020-01-01", 2000)
        if obs_date.month != 1
    ]
    daily_df = any_daily.union(make_daily_df(spark, *constant_rows, *no_january_rows))
    expected = []
    for id_, group in (
        calendar_frame(daily_df).dropna(subset="temp_mean").groupby("location_id")
    ):
        if len(group) >= 365 and group.month.nunique() == 12:
            x = 2 * np.pi * (group.date - pd.Timestamp("2020-01-01")).dt.days / 365.25
            design = np.column_stack(
                [x**0, np.cos(x), np.sin(x), np.cos(2 * x), np.sin(2 * x)]
            )
            weights, (rss,), *_ = np.linalg.lstsq(design, group.temp_mean)
            expected.append((id_, len(group), *weights, np.sqrt(rss / len(group))))
    np.testing.assert_allclose(
        collect_sorted_tuples(seasons.fit_seasonal_curve(daily_df)), expected, atol=1e-7
    )


def test_anomaly_patterns_match_svd(any_daily):
    pdf = calendar_frame(any_daily).dropna(subset="temp_mean")
    baseline = pdf.groupby(["location_id", "month", "day"]).temp_mean.transform("mean")
    matrix = pdf.assign(anomaly=pdf.temp_mean - baseline).pivot_table(
        "anomaly", "location_id", ["year", "month"], fill_value=0
    )
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    expected = [
        (
            id_,
            n + 1,
            row @ v * np.sign(v[np.abs(v).argmax()]),
            singular_values[n] ** 2 / sum(singular_values**2),
        )
        for id_, row in zip(matrix.index, matrix.to_numpy())
        for n, v in enumerate(vectors[:3])
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(patterns.compute_anomaly_patterns(any_daily)),
        expected,
        atol=1e-7,
    )


def test_zero_variance_patterns_are_dropped(spark):
    single_location_rows = [
        day(obs_date, obs_date.toordinal() % 97)
        for obs_date in date_range("2020-01-01", 1500)
    ]
    assert collect_sorted_tuples(
        patterns.compute_anomaly_patterns(make_daily_df(spark, *single_location_rows)),
        "pattern",
    ) == [(1,)]
    assert patterns.compute_anomaly_patterns(
        make_daily_df(spark, *single_location_rows[:300])
    ).isEmpty()


def test_country_index_matches_constrained_least_squares(spark, any_daily, any_dir):
    # Two pairs of locations with no month in common give the country two connected components.
    start_dates = {
        -1: "2020-01-01",
        -2: "2020-03-01",
        -3: "2023-01-01",
        -4: "2023-02-01",
    }
    extra_rows = [
        day(obs_date, obs_date.month * id_, id_)
        for id_ in start_dates
        for obs_date in date_range(start_dates[id_], 90)
    ]
    daily_df = any_daily.union(make_daily_df(spark, *extra_rows))
    locations_df = Tables(spark, any_dir).locations.union(
        make_locations_df(spark, *map(place, start_dates))
    )

    pdf = calendar_frame(daily_df).merge(
        locations_df.toPandas(), left_on="location_id", right_on="id"
    )
    means = pdf.groupby(["country", "year", "month", "id"]).temp_mean.agg(
        ["mean", "count"]
    )
    expected = []
    for _, observed in means[means["count"] >= 20].reset_index().groupby("country"):
        month_dummies = pd.get_dummies(observed.year * 12 + observed.month).to_numpy(
            float
        )
        location_dummies = pd.get_dummies(observed.id).to_numpy(float)
        adjacency = np.sign(
            location_dummies.T @ month_dummies @ month_dummies.T @ location_dummies
        )
        same_component = np.sign(np.linalg.matrix_power(adjacency, len(adjacency)))
        design = np.block(
            [
                [month_dummies, location_dummies],
                [
                    np.zeros((len(same_component), month_dummies.shape[1])),
                    same_component,
                ],
            ]
        )
        solution, *_ = np.linalg.lstsq(
            design, [*observed["mean"], *np.zeros(len(same_component))]
        )
        expected.extend(solution[: month_dummies.shape[1]])

    index_rows = collect_sorted_tuples(
        country_index.country_temperature_index(daily_df, locations_df)
    )
    np.testing.assert_allclose([row[-1] for row in index_rows], expected, atol=1e-7)


def standardized_profiles(daily_df) -> pd.DataFrame:
    pdf = calendar_frame(daily_df)
    profiles = pdf.pivot_table(
        ["temp_mean", "precipitation"], "location_id", "month"
    ).dropna()
    return ((profiles - profiles.mean()) / profiles.std(ddof=0)).fillna(0)


def monthly_profiles(spark, temps_by_location):
    rows = (
        day(f"2024-{month:02}-01", temp, id_, precipitation=2)
        for id_, temps in enumerate(temps_by_location)
        for month, temp in enumerate(temps, start=1)
    )
    return make_daily_df(spark, *rows)


def test_zone_assignments_converge_to_nearest_centroid(any_daily):
    profiles = standardized_profiles(any_daily)
    zones_pdf = zones.cluster_climate_zones(any_daily).sort("location_id").toPandas()
    assert zones_pdf.location_id.tolist() == profiles.index.tolist()
    assert sorted(set(zones_pdf.zone)) == list(range(min(6, len(profiles))))
    assert (
        zones_pdf.zone_size.tolist()
        == zones_pdf.groupby("zone").zone.transform("size").tolist()
    )

    centroids = profiles.groupby(zones_pdf.zone.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert distances.argmin(axis=1).tolist() == zones_pdf.zone.tolist()
    np.testing.assert_allclose(zones_pdf.distance, distances.min(axis=1), atol=1e-7)


def test_zone_inertia_is_close_to_brute_force_optimum(spark):
    daily_df = monthly_profiles(spark, np.random.default_rng(4).normal(10, 5, (8, 12)))
    profiles = standardized_profiles(daily_df).to_numpy()

    def compute_inertia(labels):
        clusters = (profiles[np.array(labels) == zone] for zone in range(6))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    labelings = itertools.product(*(range(min(n + 1, 6)) for n in range(8)))
    min_inertia = min(
        compute_inertia(labels) for labels in labelings if len(set(labels)) == 6
    )
    assert (
        zones.cluster_climate_zones(daily_df).toPandas().distance ** 2
    ).sum() <= 1.1 * min_inertia


def test_small_outlier_zone_is_found_among_thousands_of_locations(spark):
    base_temps = np.repeat([0, 2, 4, 6, 8, 60], [1200] * 5 + [2])
    temps = base_temps[:, None] + np.random.default_rng(5).normal(
        0, 0.1, (len(base_temps), 12)
    )
    zones_pdf = (
        zones.cluster_climate_zones(monthly_profiles(spark, temps))
        .sort("location_id")
        .toPandas()
    )
    assert zones_pdf.zone_size.tolist() == [1200] * 6000 + [2] * 2
    assert len(set(zip(base_temps, zones_pdf.zone))) == 6


def test_duplicate_profiles_collapse_into_fewer_zones(spark):
    zones_df = zones.cluster_climate_zones(
        monthly_profiles(spark, [[1] * 12, [5] * 12] * 4 + [[9] * 12])
    )
    assert collect_sorted_tuples(zones_df, "location_id", "zone_size") == [
        (n, 4) for n in range(8)
    ] + [(8, 1)]
    assert set(collect_sorted_tuples(zones_df, "zone")) == {(0,), (1,), (2,)}


def test_zones_do_not_depend_on_partitioning(daily, shuffling_spark, data_dir):
    repartitioned_df = Tables(shuffling_spark, data_dir).daily.repartition(7)
    assert collect_sorted_tuples(
        zones.cluster_climate_zones(repartitioned_df)
    ) == collect_sorted_tuples(zones.cluster_climate_zones(daily))


# Name -> (model, scoring function, prediction column, upper bound on model/baseline error ratio).
PREDICTORS = {
    "temp": (
        forecasts.temperature_forecast,
        forecasts.temperature_errors,
        "predicted_temp",
        1,
    ),
    "wet_day": (
        forecasts.wet_day_forecast,
        forecasts.wet_day_errors,
        "wet_probability",
        0.9,
    ),
    "imputation": (
        imputation.impute_temp_mean,
        imputation.imputation_errors,
        "estimated_temp",
        1,
    ),
}


@pytest.mark.parametrize("name", PREDICTORS)
def test_predictions_beat_baseline_on_held_out_days(spark, warehouse, daily, name):
    predict, compute_errors, column, max_error_ratio = PREDICTORS[name]
    predictions_df = write_predictions_and_errors(
        warehouse, name, predict(daily), compute_errors
    )
    assert np.isfinite(predictions_df.select(column).toPandas()[column]).all()
    score = spark.read.parquet(warehouse.path(f"reports/{name}_errors")).first()
    assert score.tested > 5000
    assert score.model_error < max_error_ratio * score.baseline_error


@pytest.mark.parametrize("name", PREDICTORS)
def test_predictions_have_no_target_or_lookahead_leakage(daily, name):
    predict, _, column, _ = PREDICTORS[name]
    held_out_columns = ["temp_mean"] if name == "imputation" else daily.columns[2:]
    perturbation = when(col("date") >= forecasts.TRAINING_CUTOFF, 5).otherwise(0)
    perturbed_df = daily.withColumns(
        {measure: col(measure) + perturbation for measure in held_out_columns}
    )
    original_predictions, perturbed_predictions = (
        collect_sorted_tuples(
            predict(df).where("date = '2026-01-01'"), "location_id", column
        )
        for df in (daily, perturbed_df)
    )
    assert original_predictions and original_predictions == perturbed_predictions


@pytest.mark.parametrize("name", PREDICTORS)
def test_every_eligible_day_in_edge_case_data_gets_a_finite_prediction(
    spark, awkward_dir, name
):
    predict, _, column, _ = PREDICTORS[name]
    daily_df = Tables(spark, awkward_dir).daily
    cutoff = date("2024-01-01")
    rows_by_key = {(row.location_id, row.date): row for row in daily_df.collect()}

    def is_eligible(row) -> bool:
        if name == "imputation":
            has_range = row.temp_max is not None and row.temp_min is not None
            return has_range and (row.temp_mean is None or row.date >= cutoff)
        previous_row = rows_by_key.get((row.location_id, row.date - dt.timedelta(1)))
        measure = "temp_mean" if name == "temp" else "precipitation"
        return (
            row.date >= cutoff
            and previous_row is not None
            and previous_row[measure] is not None
        )

    predictions = collect_sorted_tuples(
        predict(daily_df, cutoff), "location_id", "date", column
    )
    assert [row[:2] for row in predictions] == sorted(
        key for key in rows_by_key if is_eligible(rows_by_key[key])
    )
    assert predictions and np.isfinite([row[2] for row in predictions]).all()


@pytest.mark.parametrize("name", ["temp", "wet_day"])
def test_forecasts_require_only_the_previous_day(spark, name):
    predict, _, column, _ = PREDICTORS[name]
    dates = date_range("2026-05-01", 5)
    rows = [
        day(dates[0], 8, precipitation=3),
        day(dates[1]),
        day(dates[2], 9, precipitation=0),
    ]
    forecast_df = predict(
        make_daily_df(spark, *rows, day(dates[4], 9, precipitation=0))
    )
    assert collect_sorted_tuples(forecast_df, "date", column) == [
        (dates[1], 8 if name == "temp" else 0.5)
    ]
