"""Compare neighbour search and clustering with brute force on layouts that break naive grids."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skyledger.operators import groups, nearest, neighbours, views
from skyledger.sources.tables import Tables
from tests.builders import (
    make_daily_df,
    date_range,
    day,
    make_locations_df,
    place,
    collect_sorted_tuples,
)

KM_PER_DEGREE = 6371 * np.pi / 180


def generate_point_cloud(rng, count, lat, lon, spread_km):
    lats = np.clip(
        lat + rng.uniform(-spread_km, spread_km, count) / KM_PER_DEGREE, -90, 90
    )
    lons = (
        lon + rng.uniform(-spread_km, spread_km, count) / KM_PER_DEGREE + 180
    ) % 360 - 180
    return list(zip(lats, lons))


def diagonal(count, offset_km):
    """Return points on an 8 km north-east line, offset perpendicularly from the origin by ``offset_km``."""
    along_km = np.linspace(0, 8, count)
    across_km = offset_km
    return list(
        zip(
            *(
                np.array([along_km + across_km, along_km - across_km])
                / np.sqrt(2)
                / KM_PER_DEGREE
            )
        )
    )


def build_layouts():
    rng = np.random.default_rng(3)
    return {
        "few and far": [(0, 0), (0, 180), (90, 10), (-45, -90)],
        "crowded spots": [
            *[(5, 5)] * 300,
            *[(5.01, 5)] * 6,
            *((90, lon) for lon in range(9)),
            *[(0, 180), (0, -180)] * 4,
            *generate_point_cloud(rng, 30, 5, 5, 40),
        ],
        "mixed densities": [
            *generate_point_cloud(rng, 400, 48, 2, 0.001),
            *generate_point_cloud(rng, 300, 48, 2, 60),
            *generate_point_cloud(rng, 150, 0, 180, 70),
            *generate_point_cloud(rng, 100, 0, 0, 9000),
            *zip(rng.uniform(89.6, 90, 60), rng.uniform(-180, 180, 60)),
        ],
        "region and outpost": [
            *generate_point_cloud(rng, 1500, 48, 2, 300),
            (-40, 170),
        ],
        "long chains": [
            *((0, lon) for lon in np.arange(-30, 30, 0.0899)),
            *((lat, 100) for lat in np.arange(0, 10, 0.09)),
        ],
        "dense lines just within and beyond reach": [
            *diagonal(300, 0),
            *diagonal(300, 10.002),
            *diagonal(300, -10.2),
            diagonal(300, -9.9995)[140],
        ],
    }


LAYOUTS = build_layouts()


def make_locations_with_distances(spark, layout):
    """Return the layout's locations with shuffled ids, and their haversine distance matrix."""
    points = np.random.default_rng(5).permutation(np.array(LAYOUTS[layout], float))
    lat, lon = np.radians(points.T)
    haversine = (
        np.sin((lat[:, None] - lat) / 2) ** 2
        + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    locations_df = make_locations_df(
        spark, *(place(id_, *point) for id_, point in enumerate(points))
    )
    return locations_df, 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


@pytest.mark.parametrize(
    ("layout", "broadcast_rows"),
    [
        *((name, 10**6) for name in LAYOUTS),
        ("mixed densities", 1000),
        ("region and outpost", 0),
    ],
)
def test_nearest_locations_match_brute_force(shuffling_spark, layout, broadcast_rows):
    locations_df, distances = make_locations_with_distances(shuffling_spark, layout)
    np.fill_diagonal(distances, np.inf)
    k = min(nearest.NEIGHBOURS, len(distances) - 1)
    expected = np.argsort(distances.round(8), axis=1, kind="stable")[:, :k]

    actual = nearest.find_nearest_locations(locations_df, broadcast_rows=broadcast_rows)
    actual = actual.orderBy("location_id", "rank").toPandas()
    assert actual.neighbour_id.tolist() == expected.ravel().tolist()
    expected_km = distances[actual.location_id, actual.neighbour_id]
    np.testing.assert_allclose(actual.distance_km, expected_km, rtol=0, atol=1e-6)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_outlier_location_does_not_cause_join_key_skew(
    shuffling_spark, monkeypatch, broadcast_rows
):
    locations_df, _ = make_locations_with_distances(
        shuffling_spark, "region and outpost"
    )
    original_join = type(locations_df).join
    max_key_counts = []

    def join_spy(df, other, on, *how):
        if "target" in df.columns and "radius" in other.columns and not df.isEmpty():
            plan = (
                original_join(df, other, on)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            if "SortMergeJoin" in plan:
                max_key_counts.append(
                    df.groupBy(on).count().agg(F.max("count")).first()[0]
                )
        return original_join(df, other, on, *how)

    monkeypatch.setattr(type(locations_df), "join", join_spy)
    nearest.find_nearest_locations(locations_df, broadcast_rows=broadcast_rows)
    assert max_key_counts and max(max_key_counts) < 350


@pytest.mark.parametrize("layout", LAYOUTS)
def test_location_clusters_match_brute_force(spark, layout):
    locations_df, distances = make_locations_with_distances(spark, layout)
    labels = np.full(len(distances), -1)
    for root_id in range(len(labels)):
        frontier = [root_id] if labels[root_id] < 0 else []
        while len(frontier):
            labels[frontier] = root_id
            frontier = np.flatnonzero(
                (distances[frontier] <= 10).any(axis=0) & (labels < 0)
            )
    expected = list(zip(range(len(labels)), labels, np.bincount(labels)[labels]))
    assert collect_sorted_tuples(groups.cluster_locations(locations_df)) == expected


def test_neighbour_imputation_beats_calendar_baseline_on_masked_month(spark, test_data):
    tables = Tables(spark, str(test_data / "sf0.1"))
    is_masked = (col("location_id") % 3 == 0) & col("date").between(
        "2026-03-01", "2026-03-31"
    )
    masked_df = tables.daily.withColumns(
        {"truth": col("temp_mean"), "temp_mean": when(~is_masked, col("temp_mean"))}
    )
    imputed_df = neighbours.impute_from_neighbours(
        masked_df, nearest.find_nearest_locations(tables.locations)
    )
    scored_pdf = (
        views.with_baseline(masked_df)
        .join(imputed_df, ["location_id", "date"])
        .toPandas()
    )
    scored_pdf = scored_pdf.dropna(subset=["truth", "baseline"])

    assert len(scored_pdf) > 1000
    mae = (scored_pdf.estimated_temp - scored_pdf.truth).abs().mean()
    assert mae < 0.7 * (scored_pdf.baseline - scored_pdf.truth).abs().mean()


def test_imputation_is_robust_to_outlier_neighbour_and_covers_all_missing_days(spark):
    dates = date_range("2024-01-18", 17)
    rows = [day(obs_date, 12) for obs_date in [*dates[:12], dates[-1]]] + [
        day(dates[12], None)
    ]
    rows += [day(obs_date, 10, id_) for id_ in range(2, 7) for obs_date in dates[:12]]
    rows += [day(dates[12], 60 if id_ == 2 else 10, id_) for id_ in range(2, 7)]
    neighbours_df = spark.range(2, 7).selectExpr(
        "1L AS location_id", "id AS neighbour_id"
    )
    imputed_df = neighbours.impute_from_neighbours(
        make_daily_df(spark, *rows), neighbours_df
    )
    assert collect_sorted_tuples(imputed_df) == [
        (1, dates[12], 12, 5),
        *((1, obs_date, None, 0) for obs_date in dates[13:16]),
    ]
