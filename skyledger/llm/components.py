"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from skyledger.llm.hashing import mix64
from skyledger.operators.skew import apply_join_hint
from skyledger.sources.scratch import materialize_with_count

EDGES_PER_BLOCK = 250_000

_ROOT_CANDIDATE_SCHEMA = "node BIGINT, root BIGINT, lot BIGINT"


def connected_components(
    edges_df: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return a join-hinted ``node, component`` lookup for all nodes in ``source, target`` edges.

    Each component is identified by one of its nodes. The graph is contracted until no edges remain.
    Each iteration gives every node a pseudorandom priority and merges it into the node with the
    lowest value reachable within one block of at most ``block_links`` edges. Any graph shrinks
    geometrically regardless of how its edges are partitioned, and hubs and chains shrink by a whole
    block at a time. To limit skew, a high-degree node's edges are only combined within these
    blocks, in partial aggregations and in joins that Spark can split.
    """
    mappings = []
    for step in count():
        candidates_df = edges_df.mapInArrow(
            partial(_emit_root_candidates, step, block_links), _ROOT_CANDIDATE_SCHEMA
        )
        best_root = min_by("root", "lot").alias("component")
        mapping_df, num_nodes = materialize_with_count(
            candidates_df.groupBy("node").agg(best_root)
        )
        mappings.append((mapping_df, num_nodes))
        edges_df, num_edges = materialize_with_count(
            _contract_edges(edges_df, apply_join_hint(mapping_df, num_nodes))
        )
        if not num_edges:
            break
    components_df = apply_join_hint(*mappings.pop())
    for mapping_df, _ in reversed(mappings):
        joined_df = with_component(mapping_df.toDF("member", "node"), components_df)
        resolved_df = joined_df.select(col("member").alias("node"), "component")
        components_df = apply_join_hint(*materialize_with_count(resolved_df))
    return components_df


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined_df = df.join(components_df, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node reachable via task-local edges."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _emit_root_candidates(
    step: int, block_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, block_links):
        endpoints = np.concatenate([block["source"], block["target"]], dtype=np.int64)
        priorities = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(step)).view(
            np.int64
        )
        priorities, first_indices, ranks = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = find_local_roots(len(priorities), *np.split(ranks, 2))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "lot": priorities[roots]}
        )


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``block_size`` rows; the last may have fewer."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        aligned_end = len(table) - len(table) % block_size
        yield from (
            table.slice(start, block_size)
            for start in range(0, aligned_end, block_size)
        )
        pending = table[aligned_end:].to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Map endpoints to their merged nodes, drop self-loops and deduplicate undirected edges."""
    endpoint_cols = "new_source", "new_target"
    return (
        edges_df.join(mapping_df.toDF("source", "new_source"), "source")
        .join(mapping_df.toDF("target", "new_target"), "target")
        .select(
            greatest(*endpoint_cols).alias("source"),
            least(*endpoint_cols).alias("target"),
        )
        .filter("source != target")
        .distinct()
    )
