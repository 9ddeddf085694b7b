"""Single-linkage clustering of locations by distance, exact even in dense regions.

Space is divided into cubic cells small enough that all locations in a cell are linked, as in
grid-based DBSCAN (Gan and Tao, 2015). This reduces the problem to a graph of cells whose size
depends on the link distance rather than the number of locations: about 23 million cells at 10 km.

``link_chord`` is the link distance as a chord length, and equals a cell's diagonal. A ``patch`` is
a cell or a subdivision of one, identified by three coordinates. The ``cell`` column packs a cell's
coordinates into a single id.
"""

import itertools
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    get,
    greatest,
    lit,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from skyledger.functions import sphere
from skyledger.functions.numbers import added
from skyledger.functions.sphere import AXES
from skyledger.operators.keys import get_top_n_per_key
from skyledger.operators.skew import prepare_lookup
from skyledger.sources.scratch import checkpoint, checkpoint_with_count

LINK_KM = 10

# Shorter links would need more cells per axis than a cell id can encode.
_MIN_LINK_KM = 0.02
_AXIS_BITS = 21
_AXIS_STRIDES = (2 ** (2 * _AXIS_BITS), 2**_AXIS_BITS, 1)
# Tiles are 2 ** bits cells wide. The last size spans the globe.
_TILE_BITS = range(6, _AXIS_BITS + 1, 3)
# Number of points sampled from each patch for the initial comparison of a pair.
_SAMPLE_POINTS = 16
_EPSILON = 1e-12


def cluster_locations(locations: DataFrame, link_km: float = LINK_KM) -> DataFrame:
    """Return each location's ``group_id`` (the lowest id in its cluster) and ``group_size``.

    A location without valid coordinates forms a singleton cluster.
    """
    if link_km < _MIN_LINK_KM:
        raise ValueError(
            f"links must be at least {_MIN_LINK_KM} km long, got {link_km}"
        )
    link_chord = sphere.km_to_chord(link_km)
    has_valid_coords = sphere.has_valid_coordinates()
    points = (
        locations.filter(has_valid_coords)
        .select("id", sphere.unit_vector().alias("point"))
        .withColumn("patch", _patch_coordinates(link_chord))
    )
    cell_id = _cell_id().alias("cell")
    cells = checkpoint(_summarize_patches(points).select("*", cell_id))

    labelled_cells = _with_connected_components(
        cells.drop("shape"), _find_linked_cells(points, cells, link_chord)
    )
    component_stats = labelled_cells.groupBy("component").agg(
        F.min("lowest_id").alias("group_id"), F.sum("members").alias("group_size")
    )
    cell_groups = labelled_cells.join(
        prepare_lookup(component_stats), "component"
    ).select("cell", "group_id", "group_size")
    clustered = (
        points.select("id", cell_id)
        .join(prepare_lookup(cell_groups), "cell")
        .drop("cell")
    )
    singletons = locations.filter(~has_valid_coords).select(
        "id", col("id").alias("group_id"), lit(1).alias("group_size")
    )
    return clustered.unionByName(singletons).withColumnRenamed("id", "location_id")


def _patch_coordinates(link_chord: float, halvings: int = 0) -> Column:
    """Return the patch coordinates of ``point``, with the cell width halved ``halvings`` times."""
    patches_per_unit = 2**halvings * math.sqrt(3) / link_chord
    return array(
        *(floor((col(f"point.{axis}") + 1) * patches_per_unit) for axis in AXES)
    )


def _cell_id() -> Column:
    return added(
        get("patch", index) * stride for index, stride in enumerate(_AXIS_STRIDES)
    )


def _summarize_patches(points: DataFrame) -> DataFrame:
    """Return each patch's lowest id, point count and ``shape`` (bounding box and sample points)."""
    bounding_boxes = points.groupBy("patch").agg(
        F.min("id").alias("lowest_id"),
        count("*").alias("members"),
        struct(*(F.min(f"point.{axis}").alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(f"point.{axis}").alias(axis) for axis in AXES)).alias("high"),
    )
    samples = (
        get_top_n_per_key(points, ["patch"], [xxhash64("id")], _SAMPLE_POINTS)
        .groupBy("patch")
        .agg(collect_list("point").alias("witnesses"))
    )
    has_unsampled = (col("members") > _SAMPLE_POINTS).alias("has_more")
    shape = struct("patch", "low", "high", "witnesses", has_unsampled).alias("shape")
    return bounding_boxes.join(samples, "patch").select(
        "patch", "lowest_id", "members", shape
    )


def _find_linked_cells(
    points: DataFrame, cells: DataFrame, link_chord: float
) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) connected by at least one pair of linked locations.

    Two patches are linked if any pair of their sample points is, and are pruned if their bounding
    boxes are too far apart. Otherwise, if either has unsampled points, both are subdivided and
    their child patches are compared.
    """
    bbox_distance = sphere.length(
        greatest(
            col(f"one.low.{axis}") - col(f"other.high.{axis}"),
            col(f"other.low.{axis}") - col(f"one.high.{axis}"),
            lit(0.0),
        )
        for axis in AXES
    )

    def is_linked_to_other(point: Column) -> Column:
        return exists(
            "other.witnesses",
            lambda sample: sphere.chord_distance(point, sample)
            <= link_chord + _EPSILON,
        )

    comparison_cols = (
        col("one.patch").alias("one_parent"),
        col("other.patch").alias("other_parent"),
        exists("one.witnesses", is_linked_to_other).alias("linked"),
        (col("one.has_more") | col("other.has_more")).alias("has_more"),
    )
    pairs = _find_adjacent_cell_pairs(cells)
    links_by_pass = []
    while True:
        candidates = pairs.filter(bbox_distance <= link_chord).select(
            "a", "b", *comparison_cols
        )
        compared, unresolved_count = checkpoint_with_count(
            candidates, col("has_more") & ~col("linked")
        )
        links_by_pass.append(compared.filter("linked").select("a", "b").distinct())
        if not unresolved_count:
            return reduce(DataFrame.union, links_by_pass)
        unresolved_pairs = compared.filter("has_more").join(
            links_by_pass[-1], ["a", "b"], "left_anti"
        )
        pairs = _subdivide_patch_pairs(
            unresolved_pairs, points, link_chord, halvings=len(links_by_pass)
        )


def _find_adjacent_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return each unordered pair of cells that are at most two apart on every axis."""
    offsets = [
        offset
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    ]
    return (
        cells.select(col("cell").alias("a"), col("shape").alias("one"))
        .withColumn("step", explode(lit(np.dot(offsets, _AXIS_STRIDES))))
        .select("a", "one", (col("a") + col("step")).alias("b"))
        .join(cells.select(col("cell").alias("b"), col("shape").alias("other")), "b")
    )


def _subdivide_patch_pairs(
    pairs: DataFrame, points: DataFrame, link_chord: float, halvings: int
) -> DataFrame:
    """Replace each pair of patches with all pairs of their children (up to eight per patch)."""
    parents = pairs.select(explode(array("one_parent", "other_parent")).alias("parent"))
    points_in_parents = points.withColumns(
        {
            "parent": _patch_coordinates(link_chord, halvings - 1),
            "patch": _patch_coordinates(link_chord, halvings),
        }
    ).join(prepare_lookup(parents.distinct()), "parent", "left_semi")
    children = checkpoint(_summarize_patches(points_in_parents))
    parent = transform("patch", lambda coordinate: shiftright(coordinate, 1))
    for side in ("one", "other"):
        side_children = children.select(
            parent.alias(f"{side}_parent"), col("shape").alias(side)
        )
        pairs = pairs.join(side_children, f"{side}_parent")
    return pairs


def _with_connected_components(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component``, the lowest cell id in each cell's connected component.

    Links are resolved within tiles that grow until one spans the globe, so the number of
    passes does not depend on the graph's diameter. Each pass processes only the links that
    cross the previous tile boundaries, so geometry bounds the size of every tile's graph.
    """
    cells = cells.withColumn("component", col("cell"))
    for bits in _TILE_BITS:
        tile_mask = (2**bits - 1) * sum(_AXIS_STRIDES)
        tile_a = col("a").bitwiseOR(tile_mask)
        tile_b = col("b").bitwiseOR(tile_mask)
        intra_tile_links = links.filter(tile_a == tile_b).withColumn("tile", tile_a)
        roots = checkpoint(
            intra_tile_links.groupBy("tile").applyInArrow(
                _find_component_roots, "old BIGINT, root BIGINT"
            )
        )
        cells = _map_cells_to_roots(cells, "component", roots)

        cross_tile_links = _map_cells_to_roots(
            _map_cells_to_roots(links.filter(tile_a != tile_b), "a", roots), "b", roots
        )
        links, remaining_count = checkpoint_with_count(cross_tile_links.distinct())
        if not remaining_count:
            break
    return cells


def _map_cells_to_roots(df: DataFrame, cell_col: str, roots: DataFrame) -> DataFrame:
    """Replace each cell id in ``cell_col`` with its root, leaving unmatched ids unchanged."""
    return (
        df.join(roots.withColumnRenamed("old", cell_col), cell_col, "left")
        .withColumn(cell_col, coalesce("root", cell_col))
        .drop("root")
    )


def _find_component_roots(links: pa.Table) -> pa.Table:
    """Map each node in one tile's links to the lowest node in its component, using union-find."""
    endpoints = np.stack([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes = np.unique(endpoints)
    a, b = np.searchsorted(nodes, endpoints)
    root = np.arange(nodes.size)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"old": nodes, "root": nodes[root]})
