"""Cluster locations into climate zones using k-means on standardized monthly profiles.

Several k-means++ runs are initialized and refined together, and the lowest-cost run is kept. Each
iteration is one pass over all profiles and collects only per-zone sums. Sampling uses a hash of
the location ID, so the zones do not depend on partitioning or row order.
"""

from collections.abc import Iterator
from itertools import count as numbers_from

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    forall,
    get,
    lit,
    log,
    min_by,
    posexplode,
    rint,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from skyledger.functions.numbers import array_sum, is_finite
from skyledger.sources.scratch import checkpoint

_PROFILE_MEASURES = ("temp_mean", "precipitation")
_SEED_CANDIDATE_SCHEMA = (
    "location_id BIGINT, profile ARRAY<DOUBLE>, wait DOUBLE, seeding BIGINT"
)
_SCHEMA = "location_id BIGINT, zone INT, zone_size BIGINT, distance DOUBLE"


def cluster_climate_zones(
    daily: DataFrame, num_zones: int = 6, num_runs: int = 16, tolerance: float = 0.002
) -> DataFrame:
    """Return the ``zone`` and distance to its centroid for each location with a complete profile.

    A profile is the mean temperature and precipitation of each calendar month. Fewer than
    ``num_zones`` zones are returned only if there are fewer distinct profiles. A run converges once
    the fraction of locations closer to another zone's centroid is at most ``tolerance``.
    """
    profiles, num_profiles = _build_standardized_profiles(daily)
    if not num_profiles:
        return daily.sparkSession.createDataFrame([], _SCHEMA)

    # Runs with an empty zone are discarded. In theory all can be, so retry with new seeds.
    for first_seed in numbers_from(0, num_runs):
        initial_centroids = _initialize_centroids(
            profiles, num_zones, range(first_seed, first_seed + num_runs)
        )
        if converged_runs := list(
            _refine_centroids(profiles, initial_centroids, tolerance * num_profiles)
        ):
            break
    _, centroids, means, sizes = min(converged_runs, key=lambda run: run[0])
    return profiles.withColumn("zone", _nearest_centroid_index(centroids)).select(
        "location_id",
        "zone",
        get(lit(sizes), "zone").alias("zone_size"),
        sqrt(_squared_distance(get(_matrix_literal(means), "zone"))).alias("distance"),
    )


def _build_standardized_profiles(daily: DataFrame) -> tuple[DataFrame, int]:
    """Return the profiles as arrays of z-scores, along with the profile count."""
    raw_profiles = checkpoint(_build_complete_profiles(daily))
    stddev = when(F.min("value") < F.max("value"), stddev_pop("value")).otherwise(0.0)
    moments = sorted(
        raw_profiles.select(posexplode("profile").alias("place", "value"))
        .groupBy("place")
        .agg(
            F.count("*").alias("n"), avg("value").alias("mean"), stddev.alias("stddev")
        )
        .collect()
    )
    if not moments:
        return raw_profiles, 0
    means = lit(np.array([_round_float_noise(row.mean) for row in moments]))
    stddevs = lit(np.array([_round_float_noise(row.stddev) for row in moments]))

    def standardize(value: Column, idx: Column) -> Column:
        return zeroifnull(try_divide(value - get(means, idx), get(stddevs, idx)))

    return (
        checkpoint(
            raw_profiles.withColumn("profile", transform("profile", standardize))
        ),
        moments[0].n,
    )


def _build_complete_profiles(daily: DataFrame) -> DataFrame:
    month = col("month")
    month_conditions = [month == number for number in range(1, 13)]
    means = (
        avg(when(condition, measure))
        for measure in map(col, _PROFILE_MEASURES)
        for condition in month_conditions
    )
    # Round off floating-point noise from summation order so identical series get identical profiles.
    return (
        daily.withColumn("month", F.month("date"))
        .groupBy("location_id")
        .agg(array(*means).alias("profile"))
        .filter(forall("profile", is_finite))
        .withColumn(
            "profile", transform("profile", lambda mean: rint(mean * 1e10) / 1e10)
        )
    )


def _initialize_centroids(
    profiles: DataFrame, num_zones: int, seeds: range
) -> np.ndarray:
    """Sample k-means++ centroids per seed, weighted by squared distance to the nearest chosen one.

    Each profile's sampling key is an exponential variate divided by its weight; the lowest is chosen.
    """
    centroids = np.zeros((len(seeds), 0, 12 * len(_PROFILE_MEASURES)))

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, keys = _to_matrix(batch["profile"]), _to_matrix(batch["waits"]).T
            if centroids.size:
                weights = np.array(
                    [
                        _pairwise_squared_distances(points, chosen).min(axis=1)
                        for chosen in centroids
                    ]
                )
                keys = np.divide(
                    keys, weights, out=np.full_like(weights, np.inf), where=weights > 0
                )
            candidates = batch.select(["location_id", "profile"]).take(
                keys.argmin(axis=1)
            )
            keyed_candidates = candidates.append_column(
                "wait", pa.array(keys.min(axis=1))
            )
            yield keyed_candidates.append_column("seeding", pa.array(range(len(keys))))

    for zone in range(num_zones):
        hashes = array(
            *(xxhash64("location_id", lit(seed), lit(zone)) for seed in seeds)
        )
        variates = transform(
            hashes, lambda hash_value: -log(hash_value / 2.0**64 + 0.5)
        )
        sampled = (
            profiles.withColumn("waits", variates)
            .mapInArrow(sample_candidates, _SEED_CANDIDATE_SCHEMA)
            .filter(is_finite(col("wait")))
            .groupBy("seeding")
            .agg(min_by("profile", struct("wait", "location_id")))
            .collect()
        )
        if not sampled:
            break
        centroids = np.hstack(
            [centroids, [[profile] for _, profile in sorted(sampled)]]
        )
    return centroids


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray, max_reassigned: float
) -> Iterator[tuple]:
    """Run Lloyd's algorithm, yielding (cost, centroids, means, sizes) as each run converges."""
    previous_centroids = centroids
    previous_sizes = None
    while len(centroids):
        totals = _compute_zone_totals(profiles, previous_centroids, centroids)
        sizes = totals[..., 2].astype(np.int64)
        sums = totals[..., 3:]
        is_converged = (totals[..., 0].sum(axis=1) <= max_reassigned) & (
            previous_sizes is not None
        )
        for run in np.flatnonzero(is_converged):
            yield _round_float_noise(totals[run, :, 1].sum()), previous_centroids[
                run
            ], centroids[run], previous_sizes[run]
        is_active = ~is_converged & sizes.all(axis=1)
        previous_centroids = centroids[is_active]
        previous_sizes = sizes[is_active]
        centroids = (sums[is_active] / previous_sizes[..., None]).round(10)


def _compute_zone_totals(
    profiles: DataFrame, previous_centroids: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Compute the reassignment count, cost, size and profile sum for each run and zone."""
    shape = (*centroids.shape[:2], 3 + centroids.shape[2])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            points = _to_matrix(batch["profile"])
            for run_totals, previous, current in zip(
                totals, previous_centroids, centroids
            ):
                squared_distances = _pairwise_squared_distances(points, current)
                assignments = squared_distances.argmin(axis=1)
                is_reassigned = assignments != _pairwise_squared_distances(
                    points, previous
                ).argmin(axis=1)
                stats = np.column_stack(
                    [
                        is_reassigned,
                        squared_distances.min(axis=1),
                        np.ones(len(assignments)),
                        points,
                    ]
                )
                np.add.at(run_totals, assignments, stats)
        yield pa.record_batch(
            {"place": np.arange(totals.size), "total": totals.ravel()}
        )

    partial_sums = profiles.select("profile").mapInArrow(
        aggregate_partition, "place BIGINT, total DOUBLE"
    )
    summed = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    return summed.sort_by("place")["total"].to_numpy().reshape(shape)


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _pairwise_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each centroid."""
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _round_float_noise(value: float) -> float:
    """Round to 11 significant digits to remove noise that depends on summation order."""
    return float(f"{value:.11g}")


def _matrix_literal(rows: np.ndarray) -> Column:
    return array(*map(lit, rows))


def _squared_distance(centre: Column) -> Column:
    return array_sum(zip_with("profile", centre, lambda x, y: (x - y) ** 2))


def _centroid_distances(centroids: np.ndarray) -> Column:
    return transform(_matrix_literal(centroids), _squared_distance)


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    indexed_distances = transform(
        _centroid_distances(centroids),
        lambda distance, idx: struct(distance, idx.alias("place")),
    )
    return array_min(indexed_distances)["place"]
