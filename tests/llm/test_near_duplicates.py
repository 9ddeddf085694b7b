from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import probminhash, queries
from skyledger.llm.hashing import mix64
from skyledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    DOCUMENTS,
    documents,
    replace_random_words,
    frame,
    label_connected_components,
    generate_text,
    with_conflicting_columns,
)

multisets = st.lists(st.integers(0, 12), min_size=1, max_size=30)


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[key], y[key]) for key in x | y)
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi)
            for (xj, yj), count_j in weight_pairs.items()
        )
        for (xi, yi), count_i in weight_pairs.items()
        if xi and yi
    )


def brute_force_clusters(texts: list[str]) -> list[int]:
    shingle_counts = []
    inverted_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = text.lower().split()
        shingle_counts.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
        for shingle in shingle_counts[-1]:
            inverted_index[shingle].append(doc_id)
    # The fraction of a text's weight on shared shingles is an upper bound on similarity.
    shared_weights = Counter()
    for shingle, doc_ids in inverted_index.items():
        for a, b in combinations(doc_ids, 2):
            shared_weights[a, b] += shingle_counts[a][shingle]
    totals = [shingles.total() for shingles in shingle_counts]
    candidates = [
        (a, b) for (a, b), weight in shared_weights.items() if weight > 0.7 * totals[a]
    ]
    edges = [
        (a, b)
        for a, b in candidates
        if reference_probability_jaccard(shingle_counts[a], shingle_counts[b])
        >= 0.8 - 1e-9
    ]
    return label_connected_components(len(texts), edges)


def to_sorted_hashes(items: list[int]) -> np.ndarray:
    return np.sort(mix64(np.array(items, np.uint64)))


@given(multisets, multisets)
def test_similarity_matches_reference_and_respects_upper_bound(left, right):
    similarity = probminhash.probability_jaccard(
        to_sorted_hashes(left), to_sorted_hashes(right)
    )
    assert similarity == pytest.approx(
        reference_probability_jaccard(Counter(left), Counter(right))
    )
    upper_bounds = probminhash.similarity_upper_bounds(
        [to_sorted_hashes(left)], [to_sorted_hashes(right)]
    )
    assert similarity <= upper_bounds[0, 0] + 1e-9


def test_signatures_estimate_weighted_similarity_and_are_batch_independent():
    unweighted = to_sorted_hashes([*range(50)])
    weighted = to_sorted_hashes([*range(50), *[7] * 60])
    signatures = probminhash.compute_signatures(
        [unweighted, to_sorted_hashes([1]), to_sorted_hashes([]), weighted], 4000
    )
    exact = probminhash.probability_jaccard(unweighted, weighted)
    assert exact < 0.6 and np.mean(signatures[0] == signatures[3]) == pytest.approx(
        exact, abs=0.03
    )
    assert np.array_equal(
        signatures[0], probminhash.compute_signatures([unweighted], 4000)[0]
    )


def test_shingles_ignore_case_and_spacing_and_do_not_span_documents():
    texts = pa.array(["A b\n c", "", "a  b c ", "a b c d e f", " "])
    profiles = probminhash.compute_shingle_profiles(texts, 5)
    assert [len(profile) for profile in profiles] == [1, 0, 1, 2, 0]
    assert profiles[0] == profiles[2]


def test_corpus_clusters_match_brute_force(spark, data_dir, corpus_rows):
    actual = sorted(queries.near_duplicate_classes(spark, data_dir).collect())
    expected = brute_force_clusters([row["text"] for row in corpus_rows[: len(actual)]])
    cluster_sizes = Counter(expected)
    assert actual == [
        (n, root, cluster_sizes[root], n == root) for n, root in enumerate(expected)
    ]
    assert len(cluster_sizes) < len({row["text"] for row in corpus_rows[: len(actual)]})


def test_no_missed_matches_with_borderline_duplicates_chains_and_shared_passages(spark):
    original = generate_text(150, seed=1)
    passage = generate_text(100, seed=2)
    chain = [generate_text(200, seed=3)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 3, step))
    texts = [
        replace_random_words(original, 1 + seed % 4, seed) for seed in range(120)
    ] + chain
    texts += [
        f"{passage} {generate_text(5 + seed % 40, seed)}" for seed in range(10, 130)
    ]
    # These two share 8 of 10 shingles.
    texts += ["a b c d e f g h i j k l m", "a b c d e f g h i j k l z"]

    actual = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_shingles=10_000)
    )
    expected = brute_force_clusters(texts)
    assert [row.class_id for row in sorted(actual.collect())] == expected
    assert expected[-1] == expected[-2]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = generate_text(200, seed=1)
    long_text = generate_text(30_000, seed=2)
    rows = [
        (None, text),
        (5, replace_random_words(text, 1, 1)),
        (5, replace_random_words(text, 1, 1)),
        (5, replace_random_words(text, 1, 2)),
    ]
    rows += [
        (None, long_text),
        (None, replace_random_words(long_text, 9, 3)),
        (7, None),
        (8, " "),
        (9, "short"),
    ]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENTS))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert Counter(row.doc_id for row in deduped.collect()) == Counter([5, None, 7, 9])
