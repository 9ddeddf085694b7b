import numpy as np
import pyarrow as pa

from skyledger.llm import queries
from skyledger.llm.cells import CellIndex
from skyledger.llm.semantic_duplicates import find_semantic_duplicates
from tests.llm.corpora import (
    row_multiset,
    frame,
    label_connected_components,
    with_conflicting_columns,
    write_table,
)

EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_similar_vector_pairs(
    num_pairs: int, cosine_range: tuple[float, float]
) -> np.ndarray:
    """Generate random vector pairs with cosine similarity in the given range."""
    rng = np.random.default_rng(0)
    base = unit(rng.normal(size=(num_pairs, 64)))
    orthogonal = rng.normal(size=(num_pairs, 64))
    orthogonal = unit(
        orthogonal - np.sum(orthogonal * base, axis=1, keepdims=True) * base
    )
    cosine = rng.uniform(*cosine_range, (num_pairs, 1))
    return np.vstack(
        [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    ).astype(np.float32)


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    normalized = unit(vectors.astype(float))
    adjacency = np.vstack(
        [block @ normalized.T >= 0.95 for block in np.array_split(normalized, 20)]
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def test_probing_all_cells_matches_brute_force(spark):
    vectors = generate_similar_vector_pairs(150, (0.93, 0.97))
    cluster = vectors[0] + np.random.default_rng(1).normal(0, 0.028, (150, 64)).astype(
        np.float32
    )
    vectors = np.vstack(
        [vectors, cluster, vectors[:20], cluster[[0] * 30], 4 * vectors[20:25]]
    )
    adjacency = brute_force_adjacency(vectors)
    component_ids = label_connected_components(
        len(vectors), np.argwhere(np.triu(adjacency))
    )

    embeddings_df = with_conflicting_columns(
        frame(spark, enumerate(vectors.tolist()), EMBEDDINGS)
    )
    result_df = find_semantic_duplicates(
        embeddings_df, index=CellIndex(cell_rows=120, probes=4), block_rows=40
    )
    assert sorted(result_df.collect()) == [
        (vec_id, link_count, component_id, vec_id == component_id)
        for vec_id, (link_count, component_id) in enumerate(
            zip(adjacency.sum(axis=1), component_ids)
        )
    ]


def test_default_index_has_high_recall_just_above_threshold(spark, tmp_path):
    vectors = generate_similar_vector_pairs(8000, (0.9501, 0.955))
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    input_dir = write_table(tmp_path, "embeddings", rows, EMBEDDINGS)
    result_rows = sorted(queries.embedding_duplicate_groups(spark, input_dir).collect())
    link_counts = np.array([row.n_links for row in result_rows])
    expected = brute_force_adjacency(vectors).sum(1)
    assert (
        np.all(link_counts <= expected) and link_counts.sum() >= 0.97 * expected.sum()
    )


def test_finds_all_links_in_large_dense_cluster(spark):
    rng = np.random.default_rng(2)
    background = generate_similar_vector_pairs(1000, (0.1, 0.2))
    noise = rng.normal(size=(1000, 64)) * rng.uniform(0.001, 0.035, (1000, 1))
    vectors = np.vstack([background, background[0] + noise]).astype(np.float32)
    embeddings_df = frame(spark, enumerate(vectors.tolist()), EMBEDDINGS)
    result_rows = sorted(
        find_semantic_duplicates(embeddings_df, index=CellIndex(cell_rows=60)).collect()
    )
    assert [row.n_links for row in result_rows] == brute_force_adjacency(vectors).sum(
        axis=1
    ).tolist()


def test_hierarchical_index_maintains_recall(spark):
    vectors = generate_similar_vector_pairs(2000, (0.9501, 0.96))
    embeddings_df = frame(spark, enumerate(vectors.tolist()), EMBEDDINGS)
    result_df = find_semantic_duplicates(
        embeddings_df, index=CellIndex(cell_rows=40, branching=12, sample_rows=500)
    )
    link_counts = np.array([row.n_links for row in sorted(result_df.collect())])
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert np.all(link_counts <= expected) and link_counts.sum() >= 0.9 * expected.sum()


def test_invalid_vectors_have_no_links_and_null_or_duplicate_ids_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, -0.0]),
        (None, [3e38, 1e37]),
    ]
    rows += [(21, [1.0, 0.0, 0.0]), (None, [0.0, 1.0])]
    assert row_multiset(
        find_semantic_duplicates(frame(spark, rows, EMBEDDINGS))
    ) == row_multiset(
        [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 21, None]]
        + [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
    )
