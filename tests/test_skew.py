"""Check that skew mitigation preserves results and distributes the work for hot keys."""

import random

import pytest

from skyledger.operators import revisions, skew
from tests.builders import make_batches_df, date_range, reading, collect_sorted_tuples


@pytest.fixture
def lopsided(spark):
    """Return a DataFrame where a third of the rows have key 0 and ``seq`` is skewed to low values."""
    return spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "id * id * id AS seq"
    )


def test_salted_join_matches_unsalted_join(spark, lopsided):
    lookup_df = spark.range(40).selectExpr("id DIV 2 AS key", "id AS payload")
    salted_df = skew.salted_join(lopsided, lookup_df, "key", "id", rows_per_shard=64)
    assert "shard" in salted_df._jdf.queryExecution().toString()
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        lopsided.join(lookup_df, "key")
    )


def test_hot_keys_must_exceed_threshold(lopsided):
    assert collect_sorted_tuples(
        skew.find_hot_keys(lopsided, ["key"], more_than=999)
    ) == [(0, 1000)]
    assert skew.find_hot_keys(lopsided, ["key"], more_than=1000) is None


def test_slices_respect_size_limit_and_preserve_order(lopsided):
    sliced_df = skew.with_ordered_slices(lopsided, ["key"], "seq", rows_per_slice=70)
    slice_ids = [
        slice_id
        for _, slice_id in collect_sorted_tuples(
            sliced_df.filter("key = 0"), "seq", "slice"
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, slice_ids)) <= 70
    assert set(collect_sorted_tuples(sliced_df.filter("key != 0"), "slice")) == {(0,)}

    single_slice_df = skew.with_ordered_slices(
        lopsided, ["key"], "seq", rows_per_slice=1000
    )
    assert set(collect_sorted_tuples(single_slice_df, "slice")) == {(0,)}


def test_lookup_is_broadcast_only_within_threshold(spark, lopsided):
    def get_join_plan(threshold):
        lookup_df = skew.prepare_lookup(spark.range(100), broadcast_rows=threshold)
        return (
            lopsided.join(lookup_df, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "Broadcast" not in get_join_plan(99)


def test_calendar_cross_join_is_complete_above_broadcast_threshold(spark):
    calendar_df = spark.range(skew.BROADCAST_ROWS + 1).toDF("run_id")
    joined_df = skew.cross_join_calendar(spark.range(2), calendar_df)
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert joined_df.count() == 2 * (skew.BROADCAST_ROWS + 1)


@pytest.mark.parametrize("rows_per_slice", [3, 40])
def test_sliced_history_matches_unsliced_history(spark, rows_per_slice):
    rng = random.Random(2)
    rows = []
    for location_id, num_fetches in ((1, 400), (2, 30), (3, 1)):
        for obs_date, resample_probability in zip(
            date_range("2024-01-01", 4), (0, 0.03, 0.4, 1)
        ):
            temp = None
            for sequence in sorted(rng.sample(range(2 * num_fetches), num_fetches)):
                temp = (
                    rng.choice([None, 1, 2])
                    if rng.random() < resample_probability
                    else temp
                )
                rows.append(
                    reading(
                        obs_date,
                        temp,
                        sequence**3,
                        obs_date.day,
                        location_id=location_id,
                    )
                )
    batches_df = make_batches_df(spark, *rows, *rows[::7], *[rows[-1]] * 500)
    expected_df = revisions.reading_history(batches_df)
    assert collect_sorted_tuples(
        revisions.reading_history(batches_df, rows_per_slice)
    ) == collect_sorted_tuples(expected_df)
