import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import cube, mixing, queries
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    frame,
    with_conflicting_columns,
)


def expected_allocations(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    capped = {}
    while True:
        budget = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [source for source in weights if shares[source] > 2 * sizes[source]]
        if not over_cap:
            return capped | shares
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes = np.sort(np.random.default_rng(0).lognormal(5, 1, 200).astype(int))
    sizes[50:80] = sizes[50]
    probs = np.full(200, 0.3)
    samples = np.array(
        [
            cube.run_flight_phase(probs, sizes, np.random.default_rng(n))
            for n in range(1500)
        ]
    )
    np.testing.assert_allclose(samples.sum(axis=1), probs.sum())
    np.testing.assert_allclose(samples @ sizes, probs @ sizes)
    assert all(
        len(cube.fractional_indices(sample)) <= cube.MAX_LANDING_UNITS
        for sample in samples
    )
    np.testing.assert_allclose(samples.mean(axis=0), probs, atol=0.05)


def test_landing_phase_stays_balanced_with_very_long_documents():
    sizes = np.array([20_000, 15_000, *range(700, 200, -1)])
    probs = np.full(len(sizes), 0.4)
    for rng in map(np.random.default_rng, range(20)):
        residuals = (
            cube.run_landing_phase(cube.run_flight_phase(probs, sizes, rng), sizes, rng)
            - probs
        )
        assert abs(residuals @ sizes) < 20 and abs(residuals.sum()) < 1


def test_standard_mix_meets_source_targets(spark, corpus_dir, corpus_rows):
    sizes = [
        len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")) for row in corpus_rows
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for row, size in zip(corpus_rows, sizes):
        source_sizes[row["source"]] += size
    targets = expected_allocations(source_sizes)

    plan = queries.source_mix(spark, corpus_dir).collect()
    assert row_multiset(row[:2] for row in plan) == row_multiset(
        zip((row["doc_id"] for row in corpus_rows), sizes)
    )
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row["size"], 2 * row["size"])
        sampled_sizes[row.source] += row.taken
    # One very long document dominates this source, so its target needs a wider tolerance.
    assert sampled_sizes["src2"] == pytest.approx(targets.pop("src2"), abs=30_000)
    assert {source: sampled_sizes[source] for source in targets} == pytest.approx(
        targets, rel=0.01
    )


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    lengths = np.random.default_rng(1).integers(1, 300, 3000).tolist()
    rows = [
        (n, "w " * length, None, "hot" if n % 10 else "rare")
        for n, length in enumerate(lengths)
    ]
    docs = frame(spark, rows, DOCUMENTS)
    weights = spark.sql("SELECT 'hot' AS source, 1 AS weight")

    plan = mixing.plan_mix(docs, weights, volume=0.4, block_rows=200).collect()
    hot_rows = [row for row in plan if row.source == "hot"]
    assert sum(row.taken for row in plan) == pytest.approx(0.4 * sum(lengths), abs=5)
    sampling_rate = hot_rows[0].target / hot_rows[0].source_size
    assert sum(row.copies for row in plan) == pytest.approx(
        sampling_rate * len(hot_rows), abs=2
    )
    assert row_multiset(plan) == row_multiset(
        mixing.plan_mix(docs.repartition(7), weights, 0.4, block_rows=200)
    )


def test_apply_mix_replicates_rows_according_to_plan(spark):
    docs = with_conflicting_columns(frame(spark, EDGE_CASE_DOCUMENTS, DOCUMENTS))
    plan = queries.plan_standard_mix(docs)
    mixed = mixing.apply_mix(docs, plan).collect()
    expected = [
        (row.doc_id, row.source) for row in plan.collect() for _ in range(row.copies)
    ]
    assert row_multiset((row.doc_id, row.source) for row in mixed) == row_multiset(
        expected
    )
    assert mixed and set(row_multiset(mixed)) <= set(row_multiset(docs))
