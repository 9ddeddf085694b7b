import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, lit, struct

from skyledger.llm.components import (
    EDGES_PER_BLOCK,
    connected_components,
    find_local_roots,
)
from skyledger.llm.tiles import group_into_tiles
from tests.llm.corpora import frame, label_connected_components

EDGES_SCHEMA = pa.schema({"source": pa.int64(), "target": pa.int64()})


@pytest.mark.parametrize("block_links", [3, EDGES_PER_BLOCK])
def test_components_match_brute_force_on_chains_stars_and_random_edges(
    spark, block_links
):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(100)]
    edges += [(200, leaf) for leaf in range(201, 400)] + [
        (leaf, 400) for leaf in range(400, 600)
    ]
    edges += [tuple(rng.sample(range(600, 900), 2)) for _ in range(170)]
    expected = label_connected_components(900, edges)

    actual = dict(
        connected_components(frame(spark, edges, EDGES_SCHEMA), block_links).collect()
    )
    assert set(actual) == {node for edge in edges for node in edge}
    assert all(
        expected[node] == expected[component] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len({expected[node] for node in actual})
    assert find_local_roots(900, *np.array(edges).T).tolist() == expected


def test_preserves_nodes_with_self_loops_duplicate_edges_and_extreme_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    edges = [(7, 7), (min_id, max_id), (max_id, min_id), (min_id, max_id)]
    actual = dict(connected_components(frame(spark, edges, EDGES_SCHEMA)).collect())
    assert actual == {7: 7, min_id: actual[max_id], max_id: actual[min_id]}
    assert connected_components(frame(spark, [], EDGES_SCHEMA)).isEmpty()


def test_large_group_splits_into_small_tiles_covering_each_candidate_pair_once(spark):
    df = spark.range(120).select(col("id").alias("node"), lit(0).alias("group"))
    tiles = group_into_tiles(df, "group", col("node") >= 80, lit(1), limit=10)
    candidate_pairs = []
    for _, low, high, members in tiles.agg(
        collect_list(struct("node", "block"))
    ).collect():
        assert len(members) < 40
        pairs = combinations(sorted(members), 2)
        candidate_pairs += [
            (a.node, b.node) for a, b in pairs if low == high or a.block != b.block
        ]
    assert sorted(candidate_pairs) == [
        pair for pair in combinations(range(120), 2) if pair[0] < 80
    ]
