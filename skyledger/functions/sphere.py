"""Spherical geometry using unit vectors, avoiding special cases at the antimeridian and poles.

A point is a struct of ``x``, ``y`` and ``z``. Chord distance increases monotonically with
great-circle distance, so spatial searches can use a regular 3D grid.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    cos,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from skyledger.functions.numbers import added

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return whether ``lat`` and ``lon`` are both non-null and in range. Never returns null."""
    in_range = col("lat").between(-90, 90) & col("lon").between(-180, 180)
    return coalesce(in_range, lit(False))


def canonical_lon() -> Column:
    """Normalize longitude to one value per point: 0 at the poles, and 180 instead of -180."""
    lon = col("lon")
    return when(F.abs("lat") == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)


def unit_vector() -> Column:
    """Convert ``lat`` and ``lon``, in degrees, to a unit vector."""
    lat, lon = radians("lat"), radians("lon")
    return struct(
        (cos(lat) * cos(lon)).alias("x"),
        (cos(lat) * sin(lon)).alias("y"),
        sin(lat).alias("z"),
    )


def length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(added(component * component for component in components))


def chord_distance(a: Column, b: Column) -> Column:
    """Return the straight-line distance between two points, in Earth radii."""
    return length(a[axis] - b[axis] for axis in AXES)


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance, numerically stable for nearby and antipodal points."""
    antipode_distance = length(a[axis] + b[axis] for axis in AXES)
    return 2 * EARTH_RADIUS_KM * atan2(chord_distance(a, b), antipode_distance)


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length in Earth radii."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
