"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

1. Documents with identical shingle profiles are deduplicated into one node.
2. Nodes whose signatures match in a band share an LSH bucket.
3. Each node is verified against the leader (most central node) of each of its buckets. This
   clusters a group of near duplicates of any size with a linear number of comparisons.
4. Buckets that still span multiple clusters are resolved exactly. Nodes with too little overlap
   with other clusters are pruned, and the rest are compared in tiles.

This covers every candidate without materializing all pairs in a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from skyledger.llm.batches import map_texts, split_ranges_by_size
from skyledger.llm.components import connected_components, with_component
from skyledger.llm.corpus import filter_documents, prepare_lookup, row_key
from skyledger.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    compute_shingle_profiles,
    compute_signatures,
    similarity_upper_bounds,
)
from skyledger.llm.tiles import split_tile, group_into_tiles
from skyledger.sources.scratch import stored, materialize_with_count

_SKETCH_TYPE = pa.struct([("content", pa.binary()), ("buckets", pa.list_(pa.int64()))])
_EDGE_SCHEMA = "source BIGINT, target BIGINT"
_SIMILARITY_TOLERANCE = 1e-9
_ARRIVALS_PER_STEP = 50_000
# Short texts count as this many shingles when sizing tiles, which also caps the rows per block.
_MIN_TILE_LOAD = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``:
    by default 1 in 20,000 at the threshold, and 1 in five billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    block_shingles: int = 250_000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents connected by a probability Jaccard similarity at or above the threshold.

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest id in its cluster),
    ``class_size``, ``kept`` and ``row_key``. The document with the smallest id is kept; null ids
    sort last, and ties are broken by text. Case and whitespace are ignored, and null and blank
    texts form one cluster. Exact duplicates of the retained row are all marked ``kept``. Other
    columns are ignored, and empty input produces empty output.
    """
    sketch = map_texts(partial(_compute_sketches, similarity), _SKETCH_TYPE).alias(
        "sketch"
    )
    sketches = stored(
        docs.select(row_key().alias("row_key"), sketch).select("row_key", "sketch.*")
    )
    sort_key = struct(col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    nodes = stored(
        sketches.groupBy("content")
        .agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("documents"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _get_bucket_members(nodes)
    profiles = _compute_node_profiles(
        docs, nodes.join(_get_distinct_nodes(members), "node"), similarity
    )

    leader_edges = _find_leader_edges(members, profiles, similarity)
    clusters = connected_components(leader_edges)
    cross_edges, edge_count = materialize_with_count(
        _find_cross_cluster_edges(clusters, members, profiles, similarity)
    )
    if edge_count:
        clusters = connected_components(
            clusters.toDF("source", "target").unionByName(cross_edges)
        )

    clustered = nodes.join(clusters, "node", "left").filter(
        "component IS NOT NULL OR documents > 1"
    )
    clustered = clustered.withColumn("component", coalesce("component", "node"))
    cluster_stats = clustered.groupBy("component").agg(
        F.min("first")["row_key"].alias("keeper"),
        F.sum("documents").alias("class_size"),
    )
    assignments = clustered.select("content", "component").join(
        prepare_lookup(cluster_stats), "component"
    )
    canonical_key = coalesce("keeper", "row_key")
    return sketches.join(prepare_lookup(assignments), "content", "left").select(
        "row_key.doc_id",
        canonical_key["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (canonical_key == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, with all its columns; see ``find_near_duplicates``."""
    return filter_documents(docs, find_near_duplicates(docs, similarity))


def _compute_sketches(
    similarity: SimilarityConfig, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    num_registers = similarity.bands * similarity.band_rows
    for texts in slices:
        profiles = compute_shingle_profiles(texts, similarity.shingle_words)
        estimated_arrivals = np.array(
            [len(profile) + 2 * num_registers for profile in profiles]
        )
        chunks = split_ranges_by_size(estimated_arrivals, _ARRIVALS_PER_STEP)
        signatures = np.vstack(
            [compute_signatures(profiles[chunk], num_registers) for chunk in chunks]
        )
        content_hashes = pa.array(
            [xxhash.xxh3_128_digest(profile) for profile in profiles]
        )
        buckets = pa.array(list(compute_band_keys(signatures, similarity.bands)))
        yield pa.StructArray.from_arrays(
            [content_hashes, buckets], fields=list(_SKETCH_TYPE)
        )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, leader`` for buckets with more than one node.

    The leader is the member whose shared buckets have the largest total size. Among edited copies
    this is the one closest to the original, and so the most likely to match all the others.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = prepare_lookup(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = stored(
        node_buckets.join(shared_buckets, "bucket").select("bucket", "node", centrality)
    )
    leader = F.max(struct("company", "node"))["node"].alias("leader")
    return members.join(
        prepare_lookup(members.groupBy("bucket").agg(leader)), "bucket"
    ).drop("company")


def _get_distinct_nodes(members: DataFrame) -> DataFrame:
    return prepare_lookup(members.select("node").distinct())


def _compute_node_profiles(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Re-read the texts and return ``node, profile`` for the given nodes only."""

    def compute_profiles(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            profiles = compute_shingle_profiles(texts, similarity.shingle_words)
            yield pa.array(
                [profile.view(np.int64) for profile in profiles], pa.list_(pa.int64())
            )

    node_lookup = prepare_lookup(nodes.select("first.row_key", "node"))
    texts = docs.select(row_key().alias("row_key"), "text").join(node_lookup, "row_key")
    profile = map_texts(compute_profiles, pa.list_(pa.int64())).alias("profile")
    return stored(texts.select("node", "text").distinct().select("node", profile))


def _find_leader_edges(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = map(
                probability_jaccard,
                _unpack_profiles(batch["own"]),
                _unpack_profiles(batch["leading"]),
            )
            is_match = (
                np.fromiter(scores, float)
                >= similarity.threshold - _SIMILARITY_TOLERANCE
            )
            yield batch.select(["source", "target"]).filter(is_match)

    pairs = members.filter("node != leader").select("node", "leader").distinct()
    return stored(
        pairs.toDF("source", "target")
        .join(profiles.toDF("source", "own"), "source")
        .join(profiles.toDF("target", "leading"), "target")
        .mapInArrow(verify_pairs, _EDGE_SCHEMA)
    )


def _find_cross_cluster_edges(
    clusters: DataFrame,
    members: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges between clusters that the leader comparisons missed."""
    unresolved = stored(
        _filter_multi_cluster_buckets(
            with_component(members.filter("node != leader"), clusters)
        )
    )
    candidates = profiles.join(
        prepare_lookup(unresolved.select("node", "component").distinct()), "node"
    )
    eligible_nodes = prepare_lookup(_prune_candidates(candidates, similarity.threshold))
    remaining, count = materialize_with_count(
        _filter_multi_cluster_buckets(unresolved.join(eligible_nodes, "node"))
    )
    if not count:
        return clusters.toDF("source", "target").limit(0)

    # Merge overlapping buckets into one neighbourhood to avoid repeating comparisons per band.
    bucket_edges = remaining.select("node", "leader").toDF("source", "target")
    neighbourhoods = connected_components(bucket_edges).toDF("node", "neighbourhood")
    # Pairs within a group need no comparison: they are already in the same cluster, or both have
    # too little overlap to match.
    threshold = similarity.threshold
    has_low_overlap = (
        col("share") < 2 * threshold / (1 + threshold) - _SIMILARITY_TOLERANCE
    )
    group_key = when(has_low_overlap, -1).otherwise(col("component")).alias("camp")
    node_groups = remaining.select("node", "component", group_key).distinct()
    node_groups = stored(node_groups.join(neighbourhoods, "node"))
    largest_groups = (
        node_groups.groupBy("neighbourhood", "camp")
        .count()
        .groupBy("neighbourhood")
        .agg(F.max(struct("count", "camp"))["camp"].alias("largest"))
    )
    tile_rows = profiles.join(
        prepare_lookup(
            node_groups.join(prepare_lookup(largest_groups), "neighbourhood")
        ),
        "node",
    )
    load = greatest(size("profile"), lit(_MIN_TILE_LOAD))
    in_largest_group = col("camp") == col("largest")
    tiles = group_into_tiles(
        tile_rows, "neighbourhood", in_largest_group, load, similarity.block_shingles
    )
    return tiles.applyInArrow(
        lambda tile: _merge_tile_clusters(tile, threshold), _EDGE_SCHEMA
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    return members.join(
        prepare_lookup(_find_multi_cluster_keys(members, "bucket")),
        "bucket",
        "left_semi",
    )


def _find_multi_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    spans_clusters = (F.min("component") != F.max("component")).alias("is_mixed")
    return df.groupBy(key).agg(spans_clusters).filter("is_mixed").select(key)


def _prune_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Keep nodes whose ``share`` of weight on cross-cluster shingles meets the threshold.

    That share is an upper bound on similarity to any node in another cluster, so this prunes
    documents that only have a passage in common.
    """
    share = (1 / size("profile")).alias("share")
    shingles = candidates.select("*", share).select(
        "node", "component", "share", explode("profile").alias("shingle")
    )
    shared_shingles = shingles.join(
        prepare_lookup(_find_multi_cluster_keys(shingles, "shingle")), "shingle"
    )
    shares = shared_shingles.groupBy("node").agg(F.sum("share").alias("share"))
    return shares.filter(col("share") >= threshold - _SIMILARITY_TOLERANCE)


def _merge_tile_clusters(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs and return cluster edges, skipping already connected pairs."""
    left, right = split_tile(tile)
    edges = []
    if len(left) and len(right):
        left_profiles = _unpack_profiles(left["profile"])
        right_profiles = _unpack_profiles(right["profile"])
        is_candidate = (
            similarity_upper_bounds(left_profiles, right_profiles)
            >= threshold - _SIMILARITY_TOLERANCE
        )
        clusters = np.concatenate([left["component"], right["component"]])
        right_clusters = clusters[len(left) :]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            for column in np.flatnonzero(
                is_candidate[row] & (right_clusters != clusters[row])
            ):
                low, high = sorted((clusters[row], right_clusters[column]))
                if low == high:
                    continue
                if (
                    probability_jaccard(left_profiles[row], right_profiles[column])
                    >= threshold - _SIMILARITY_TOLERANCE
                ):
                    edges.append((high, low))
                    clusters[clusters == high] = low
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"source": sources, "target": targets})


def _unpack_profiles(profiles: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [profile.values.to_numpy().view(np.uint64) for profile in profiles]
