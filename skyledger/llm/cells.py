"""Partition vectors into cells with hierarchical spherical k-means, fitted on the executors.

Flat clustering would need more centroids than fit in a task's memory, so oversized cells are
split recursively, each using its own sample and at most ``branching`` centroids.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from skyledger.llm.corpus import prepare_lookup
from skyledger.operators.keys import get_top_n_per_key
from skyledger.sources.scratch import stored

_ROWS_PER_ASSIGNMENT = 4096


@dataclass(frozen=True)
class CellIndex:
    """Configuration for the cell index.

    Every vector is assigned to its nearest (primary) cell and also probes the next ``probes - 1``.
    Sampling is only used to fit centroids, with about ``sample_rows`` vectors per split.
    Centroids with cosine similarity of at least ``merge_cosine`` are merged, because a cluster of
    near-duplicates spread over more cells than a vector probes would lose most of its edges.
    """

    cell_rows: int = 1024
    probes: int = 4
    branching: int = 256
    sample_rows: int = 16_384
    iterations: int = 10
    merge_cosine: float = 0.95


def l2_normalize(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a float64 matrix with unit-length rows."""
    matrix = embeddings.combine_chunks().flatten().to_numpy().astype(float)
    matrix = matrix.reshape(len(embeddings), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def spherical_kmeans(
    points: np.ndarray, initial_centroids: np.ndarray, iterations: int
) -> np.ndarray:
    """Fit unit-length centroids. The centroid of an empty cluster is left unchanged."""
    centroids = initial_centroids.copy()
    for _ in range(iterations):
        assignments = (points @ centroids.T).argmax(axis=1)
        sums = np.stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T],
            axis=1,
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def deduplicate_centroids(centroids: np.ndarray, merge_cosine: float) -> np.ndarray:
    """Drop centroids whose similarity to an earlier retained one is at least ``merge_cosine``."""
    is_similar = centroids @ centroids.T >= merge_cosine
    keep_mask = np.ones(len(centroids), bool)
    for i in range(len(centroids)):
        keep_mask[i] = not (is_similar[i, :i] & keep_mask[:i]).any()
    return centroids[keep_mask]


def assign_cells(
    vectors_df: DataFrame, num_vectors: int, index: CellIndex
) -> DataFrame:
    """Return one row per input vector (``node, embedding``) and probed cell.

    Adds ``cell``, ``cosine`` (similarity to the cell's centroid) and ``probed`` (all of the
    vector's cells, primary first). Vectors of different dimensions never share a cell.
    """
    root_cell = size("embedding").cast("long")
    assignments_df = vectors_df.select(
        "node", root_cell.alias("cell"), array(root_cell).alias("probed")
    )
    num_levels = math.ceil(
        math.log(max(num_vectors / index.cell_rows, 2), index.branching)
    )
    for levels_left in range(num_levels, 0, -1):
        candidates_df = _assign_child_cells(
            vectors_df.join(assignments_df, "node"), levels_left, index
        )
        nearest_df = get_top_n_per_key(
            candidates_df, ["node"], [desc("cosine"), "cell"], index.probes
        )
        unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
        rank_window = (
            Window.partitionBy("node").orderBy("rank").rowsBetween(*unbounded_frame)
        )
        probed_cells = collect_list("cell").over(rank_window).alias("probed")
        assignments_df = stored(
            nearest_df.select("node", "cell", "cosine", probed_cells)
        )
    return vectors_df.join(assignments_df, "node")


def _assign_child_cells(df: DataFrame, levels_left: int, index: CellIndex) -> DataFrame:
    """Split each cell and return each vector's nearest child cells as ``node, cell, cosine``."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = l2_normalize(sample.sort_by("lot")["embedding"])
        num_leaves = sample["residents"][0].as_py() / index.cell_rows
        num_clusters = min(math.ceil(num_leaves ** (1 / levels_left)), index.branching)
        centroids = spherical_kmeans(points, points[:num_clusters], index.iterations)
        centroids = spherical_kmeans(
            points, deduplicate_centroids(centroids, index.merge_cosine), 1
        )
        return pa.table(
            {"cell": sample["cell"][:1], "centroids": [centroids.tobytes()]}
        )

    def assign_to_centroids(members: pa.Table, model: pa.Table) -> pa.Table:
        if not len(members):
            return pa.table({})
        points = l2_normalize(members["embedding"])
        centroids = np.frombuffer(model["centroids"][0].as_py()).reshape(
            -1, points.shape[1]
        )
        similarities = points @ centroids.T
        children = np.argsort(-similarities, axis=1, kind="stable")[:, : index.probes]
        row_indices = np.repeat(np.arange(len(points)), children.shape[1])
        candidates = members.select(["node", "cell"]).take(row_indices)
        candidates = candidates.append_column("child", [children.ravel()])
        return candidates.append_column(
            "cosine", [similarities[row_indices, children.ravel()]]
        )

    is_primary = col("cell") == col("probed")[0]
    sizes_df = df.groupBy("cell").agg(
        count_if(is_primary).alias("residents"),
        ceil(count("*") / _ROWS_PER_ASSIGNMENT).alias("shards"),
    )
    sizes_df = prepare_lookup(sizes_df.filter("residents > 0"))
    df = df.join(sizes_df, "cell").withColumn("lot", xxhash64("embedding", "cell"))
    sample_df = df.filter(is_primary & (pmod("lot", "residents") < index.sample_rows))
    models_df = stored(
        sample_df.groupBy("cell").applyInArrow(
            fit_centroids, "cell BIGINT, centroids BINARY"
        )
    )

    shard_col = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    replicated_models_df = models_df.join(sizes_df, "cell").select(
        "cell", "centroids", shard_col
    )
    sharded_df = df.select(
        "node", "cell", "embedding", pmod("lot", "shards").alias("shard")
    )
    candidates_df = (
        sharded_df.groupBy("cell", "shard")
        .cogroup(replicated_models_df.groupBy("cell", "shard"))
        .applyInArrow(
            assign_to_centroids, "node BIGINT, cell BIGINT, child BIGINT, cosine DOUBLE"
        )
    )
    return candidates_df.select(
        "node", xxhash64("cell", "child").alias("cell"), "cosine"
    )
