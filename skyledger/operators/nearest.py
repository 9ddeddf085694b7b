"""Exact k-nearest-neighbour search on the sphere, without a cross join.

1. Sort locations along a space-filling curve. The distance to the k-th closest of a location's
   neighbours on the curve is an upper bound on the distance to its true k-th neighbour.
2. Search that radius around each location in a grid whose cells are about as wide as the radius.

The search adapts to density: a location uses a coarse grid only if few others share its finer
cells, so each cell has a bounded number of query points. A coarse cell may still contain a whole
region's candidates. To handle this skew, its few query points are broadcast or the join is salted.
"""

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    floor,
    get,
    lit,
    log,
    posexplode,
    rint,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from skyledger.functions import sphere
from skyledger.functions.numbers import added
from skyledger.functions.sphere import AXES
from skyledger.operators.keys import get_top_n_per_key
from skyledger.operators.skew import BROADCAST_ROWS, prepare_lookup, salted_join
from skyledger.sources.scratch import checkpoint_with_count

NEIGHBOURS = 5

_GRID_RATIO = 4.0
_WORD_BITS = 21
_CELLS_PER_QUERY_POINT = 8
_CANDIDATES_PER_SHARD = 256
# Longest chord of the unit sphere. A search with this radius covers every point.
_DIAMETER = 2.0
# Distances within 0.01 mm count as ties. The search radius is padded to allow for this.
_TIE_TOLERANCE_KM = 1e-8
_EPSILON = 1e-11


def find_nearest_locations(
    locations: DataFrame, k: int = NEIGHBOURS, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the ``k`` nearest neighbours, by ``rank``, of each location with valid coordinates.

    Ties in distance are broken by lowest id.
    """
    valid_locations = locations.filter(sphere.has_valid_coordinates()).select(
        "id", "lat", sphere.canonical_lon().alias("lon")
    )
    # Among locations with identical coordinates, only the k + 1 lowest ids can be neighbours.
    eligible = get_top_n_per_key(valid_locations, ["lat", "lon"], ["id"], k + 1)
    points_with_radius = _with_search_radius(
        eligible.withColumn("point", sphere.unit_vector()), k
    )
    points, capped_group_count = checkpoint_with_count(
        points_with_radius, col("rank") > k
    )

    distance_order = [rint(col("distance_km") / _TIE_TOLERANCE_KM), "neighbour_id"]
    candidates = _find_points_within_radius(points, broadcast_rows)
    nearest = get_top_n_per_key(candidates, ["location_id"], distance_order, k).select(
        "location_id", "rank", "neighbour_id", "distance_km"
    )
    return (
        nearest.unionByName(_find_colocated_neighbours(valid_locations, points, k))
        if capped_group_count
        else nearest
    )


def _z_order_word(bit_offset: int) -> Column:
    """Return 63 bits of the point's Z-order code. Parsing bits as octal spaces them three apart."""
    max_cell_index = 2 ** (2 * _WORD_BITS) - 1
    dilated_bits = []
    for axis_index, axis in enumerate(AXES):
        cell = ((col(f"point.{axis}") + 1) * (max_cell_index / 2)).cast("long")
        bits = shiftright(cell, bit_offset).bitwiseAND(2**_WORD_BITS - 1)
        dilated_bits.append(
            shiftleft(conv(F.bin(bits), 8, 10).cast("long"), axis_index)
        )
    return added(dilated_bits)


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a ``radius`` covering ``k`` other points and the grid ``level`` to search at.

    Any ``k`` points give a valid upper bound, so the curve can be partitioned at any boundary.
    """
    z_order_cols = ("coarse", "fine", "id")
    partitioned = (
        points.withColumns(
            {"coarse": _z_order_word(_WORD_BITS), "fine": _z_order_word(0)}
        )
        .repartitionByRange(*z_order_cols)
        .withColumn("stretch", spark_partition_id())
    )
    neighbour_window = (
        Window.partitionBy("stretch").orderBy(*z_order_cols).rowsBetween(-k, k)
    )
    distances = sort_array(
        transform("around", lambda other: sphere.chord_distance(col("point"), other))
    )
    radius = coalesce(get(distances, k), lit(_DIAMETER)) + _EPSILON
    return (
        partitioned.withColumn("around", collect_list("point").over(neighbour_window))
        .select(*points.columns, radius.alias("radius"))
        .withColumn("level", floor(-log(_GRID_RATIO, 2 * col("radius"))).cast("int"))
    )


def _find_points_within_radius(points: DataFrame, broadcast_rows: int) -> DataFrame:
    """Pair each point with every other point within its search radius."""
    level_counts = points.groupBy("level").count().collect()
    level_counts.sort(key=lambda row: row["count"])
    cumulative_rows = accumulate(
        _CELLS_PER_QUERY_POINT * row["count"] for row in level_counts
    )
    broadcast_levels = [
        row.level
        for row, query_rows in zip(level_counts, cumulative_rows)
        if query_rows <= broadcast_rows
    ]
    salted_levels = [row.level for row in level_counts[len(broadcast_levels) :]]

    joined_dfs = [
        _explode_candidate_cells(points, broadcast_levels).join(
            broadcast(_explode_query_cells(points, broadcast_levels)), "cell"
        )
    ]
    if salted_levels:
        # Spark's size estimates ignore exploded rows, so hint a merge join to prevent a broadcast.
        candidates = _explode_candidate_cells(points, salted_levels)
        queries = _explode_query_cells(points, salted_levels).hint("merge")
        joined_dfs.append(
            salted_join(
                candidates, queries, "cell", "neighbour_id", _CANDIDATES_PER_SHARD
            )
        )
    point, target = col("point"), col("target")
    distance = sphere.great_circle_km(point, target).alias("distance_km")
    return (
        reduce(DataFrame.unionByName, joined_dfs)
        .filter(col("neighbour_id") != col("location_id"))
        .filter(sphere.chord_distance(point, target) <= col("radius"))
        .select("location_id", "neighbour_id", distance)
    )


def _explode_query_cells(points: DataFrame, levels: list[int]) -> DataFrame:
    """Explode the query points at ``levels`` into one row per ``cell`` their radius overlaps."""
    point, radius = col("point"), col("radius")
    queries = points.filter(col("level").isin(levels))
    for axis in AXES:
        cell_range = sequence(
            _cell_index(point[axis] - radius), _cell_index(point[axis] + radius)
        )
        queries = queries.withColumn(axis, explode(cell_range))
    cell = struct("level", *AXES).alias("cell")
    return queries.select(col("id").alias("location_id"), "point", "radius", cell)


def _explode_candidate_cells(points: DataFrame, levels: list[int]) -> DataFrame:
    """Explode every point into one row per level, with the ``cell`` that contains it."""
    point = col("point")
    cell = struct("level", *(_cell_index(point[axis]).alias(axis) for axis in AXES))
    return points.withColumn("level", explode(lit(levels).cast("array<int>"))).select(
        col("id").alias("neighbour_id"), point.alias("target"), cell.alias("cell")
    )


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate * F.pow(_GRID_RATIO, "level"))


def _find_colocated_neighbours(
    valid_locations: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    """Assign a colocated group's ``k`` lowest ids as neighbours of members ranked after ``k + 1``."""
    capped_groups = (
        points.groupBy("lat", "lon")
        .agg(sort_array(collect_list("id")).alias("lowest"))
        .filter(array_size("lowest") > k)
    )
    return (
        valid_locations.join(prepare_lookup(capped_groups), ["lat", "lon"])
        .filter(col("id") > get("lowest", k))
        .select(
            "id", posexplode(F.slice("lowest", 1, k)).alias("place", "neighbour_id")
        )
        .select(
            col("id").alias("location_id"),
            (col("place") + 1).alias("rank"),
            "neighbour_id",
            lit(0.0).alias("distance_km"),
        )
    )
