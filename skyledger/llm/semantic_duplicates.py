"""Semantic deduplication of embeddings using k-means cells and blockwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
)

from skyledger.llm.batches import lengths_to_offsets
from skyledger.llm.cells import CellIndex, assign_cells, l2_normalize
from skyledger.llm.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from skyledger.llm.corpus import prepare_lookup
from skyledger.llm.tiles import split_tile, group_into_tiles
from skyledger.sources.scratch import stored, materialize_with_count

# Prevents rounding errors from affecting edges inferred solely from the triangle inequality.
_FLOAT_TOLERANCE = 1e-9


def find_semantic_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    index: CellIndex = CellIndex(),
    block_rows: int = 1024,
) -> DataFrame:
    """Link vectors (``vec_id, embedding``) whose cosine similarity is at least ``threshold``.

    Two vectors are compared, in double precision, if either probes the other's primary cell.
    Identical vectors are deduplicated first, and vectors very close to a centroid are counted
    without pairwise comparison. The rest of each cell is split into tiles of ``block_rows`` by
    ``block_rows``. Each tile returns counts and a spanning forest rather than individual pairs.

    Returns one row per vector: ``vec_id, n_links`` (number of other rows linked directly),
    ``component_id`` (the smallest reachable id) and ``kept`` (whether that id is the row's own).
    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never
    linked, nor are vectors of different dimensions. Duplicate rows link to each other. A
    component's id is null only if all its member ids are null. Other columns are ignored; empty
    input returns an empty result.
    """
    vectors = embeddings.select("vec_id", "embedding")
    nodes, n_nodes = materialize_with_count(
        vectors.filter(_is_valid_embedding())
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    assignments = assign_cells(nodes.drop("first_id"), n_nodes, index)
    cell_edges = stored(_find_edges_in_cells(assignments, threshold, block_rows))
    forest = (
        cell_edges.filter("node != root")
        .select("node", "root")
        .toDF("source", "target")
    )
    degrees = cell_edges.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked_nodes = nodes.join(prepare_lookup(degrees), "node", "left").withColumn(
        "n_links", n_links
    )
    linked_nodes = with_component(
        linked_nodes.filter("n_links > 0"), connected_components(forest)
    )
    component_labels = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_nodes = linked_nodes.join(prepare_lookup(component_labels), "component")

    component_id = coalesce("component_id", "vec_id")
    return vectors.join(labeled_nodes, "embedding", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return is_finite & exists("embedding", lambda value: value != 0)


def _find_edges_in_cells(
    assignments: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``node, links, root``: each node's partial counts of linked rows and its local roots.

    A cell's core is the set of its primary members within half the threshold angle of the centroid.
    Core vectors all link to each other and never to a vector more than 1.5 times that angle from
    the centroid, so those pairs need no comparison.
    """
    max_angle = math.acos(threshold)
    cosine = col("cosine")
    is_primary_cell = col("cell") == col("probed")[0]
    in_core = is_primary_cell & (cosine > math.cos(max_angle / 2) + _FLOAT_TOLERANCE)
    is_distant_probe = ~is_primary_cell & (
        cosine < math.cos(min(1.5 * max_angle, math.pi)) - _FLOAT_TOLERANCE
    )
    tile_edges = group_into_tiles(
        assignments, "cell", in_core | is_distant_probe, lit(1), block_rows
    ).applyInArrow(
        lambda tile: _compare_tile_vectors(tile, threshold),
        "node BIGINT, links BIGINT, root BIGINT",
    )
    core = assignments.filter(in_core)
    core_totals = core.groupBy("cell").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    core_edges = core.join(prepare_lookup(core_totals), "cell").selectExpr(
        "node", "rows - copies AS links", "root"
    )
    return tile_edges.unionByName(core_edges)


def _compare_tile_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    left, right = split_tile(tile)
    if not len(left) or not len(right):
        return pa.table({})
    adjacency = (
        l2_normalize(left["embedding"]) @ l2_normalize(right["embedding"]).T
        >= threshold
    )
    left_idx, right_idx = np.nonzero(
        np.triu(adjacency, 1) if left is right else adjacency
    )
    members = left if left is right else pa.concat_tables([left, right])
    right_idx = right_idx + len(members) - len(right)
    in_current_cell = (
        _assign_pair_cells(members["probed"], left_idx, right_idx)
        == tile["cell"][0].as_py()
    )
    left_idx = left_idx[in_current_cell]
    right_idx = right_idx[in_current_cell]

    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left_idx, copies[right_idx])
    np.add.at(link_counts, right_idx, copies[left_idx])
    roots = nodes[find_local_roots(len(nodes), left_idx, right_idx)]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _assign_pair_cells(
    probed: pa.ChunkedArray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Assign each pair to a single cell to avoid double counting.

    Picks the lowest cell id that is one vector's primary cell and is probed by the other.
    """
    bounds = lengths_to_offsets(pc.list_value_length(probed).to_numpy())
    ranks = np.arange(np.diff(bounds).max())[:, None]
    cells = pc.list_flatten(probed).to_numpy()[
        np.minimum(bounds[:-1] + ranks, bounds[1:] - 1)
    ]
    left_cells = cells[:, left_idx]
    right_cells = cells[:, right_idx]
    sentinel = np.iinfo(np.int64).max
    return np.minimum(
        np.where((left_cells[0] == right_cells).any(axis=0), left_cells[0], sentinel),
        np.where((right_cells[0] == left_cells).any(axis=0), right_cells[0], sentinel),
    )
