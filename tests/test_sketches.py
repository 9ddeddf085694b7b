"""Check that sketch estimates stay within their documented error bounds."""

import numpy as np
import pandas as pd

from skyledger.operators import sketches
from skyledger.operators.views import with_location
from skyledger.schemas import MEASURES
from skyledger.sources.tables import Tables
from tests.builders import make_locations_df, place, collect_sorted_tuples


def test_quantiles_are_observed_values_within_rank_error(shuffling_spark, any_dir):
    tables = Tables(shuffling_spark, any_dir)
    daily_df = with_location(tables.daily, tables.locations, "country").selectExpr(
        "coalesce(country, 'none') AS country", "month(date) AS month", *MEASURES
    )
    values_pdf = (
        daily_df.toArrow()
        .to_pandas()
        .melt(["country", "month"], var_name="measure")
        .dropna()
    )
    groups = values_pdf.groupby(["country", "month", "measure"])
    values_by_group = {key: np.sort(group.value) for key, group in groups}

    estimates = sketches.estimate_measure_quantiles(
        tables.daily, tables.locations
    ).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        sorted_values = values_by_group[
            "none" if row.country is None else row.country, row.month, row.measure
        ]
        assert row.n == len(sorted_values)
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(sorted_values == row[name]) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.002 * row.n + 1


def test_quantile_error_is_bounded_for_group_much_larger_than_sketch(shuffling_spark):
    total_rows = 1_000_000
    daily_df = shuffling_spark.range(1, total_rows + 1, 1, 16).selectExpr(
        "1L AS location_id",
        "DATE '2024-01-01' AS date",
        f"DOUBLE(id) AS {MEASURES[0]}",
        *(f"DOUBLE(NULL) AS {measure}" for measure in MEASURES[1:]),
    )
    (row,) = sketches.estimate_measure_quantiles(
        daily_df, make_locations_df(shuffling_spark, place(1))
    ).collect()
    for name, quantile in sketches.QUANTILES.items():
        assert abs(row[name] - quantile * total_rows) <= 0.002 * total_rows


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    batches_df = Tables(spark, any_dir).batches
    batches_pdf = batches_df.toArrow().to_pandas().dropna(subset="date")
    fetched_at = pd.to_datetime(batches_pdf.fetched_at, utc=True)
    exact_counts = {}
    for level, date_format in (("day", "%Y-%m-%d"), ("month", "%Y-%m"), ("all", "all")):
        for period, group in batches_pdf.groupby(fetched_at.dt.strftime(date_format)):
            location_days = len(group.drop_duplicates(["location_id", "date"]))
            exact_counts[level, period] = (
                len(group),
                location_days,
                group.location_id.nunique(),
            )

    estimates = {
        row[:2]: row[2:]
        for row in sketches.estimate_refetch_volume(batches_df).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for period, (row_count, *distinct_counts) in exact_counts.items():
        assert estimates[period][0] == row_count
        for estimate, exact in zip(estimates[period][1:], distinct_counts):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_hot_locations_agree_with_exact_counts(spark, any_dir):
    batches_df = Tables(spark, any_dir).batches
    exact_counts = dict(
        collect_sorted_tuples(batches_df.groupBy("location_id").count())
    )
    total_rows = sum(exact_counts.values())

    estimates = {
        id_: estimate
        for id_, estimate, _ in sketches.find_hot_locations(batches_df).collect()
    }
    assert {
        id_ for id_ in exact_counts if exact_counts[id_] >= 0.01 * total_rows
    } <= estimates.keys()
    for id_, estimate in estimates.items():
        assert exact_counts[id_] >= 0.009 * total_rows
        assert abs(estimate - exact_counts[id_]) <= 0.001 * total_rows


def test_hot_locations_are_found_when_cardinality_exceeds_sketch_capacity(
    shuffling_spark,
):
    total_rows = 1_000_000
    location_expr = """CASE
        WHEN id % 3 = 0 THEN -1 WHEN id < 15000 THEN -2 WHEN id >= 986502 THEN -3 ELSE id
    END"""
    batches_df = shuffling_spark.range(0, total_rows, 1, 3).selectExpr(
        f"{location_expr} AS location_id"
    )
    exact_counts = dict(
        collect_sorted_tuples(
            batches_df.where("location_id < 0").groupBy("location_id").count()
        )
    )
    assert (exact_counts[-2], exact_counts[-3]) == (10_000, 8998)

    hot_locations = collect_sorted_tuples(sketches.find_hot_locations(batches_df))
    assert [(id_, row_count) for id_, _, row_count in hot_locations] == [
        (-2, total_rows),
        (-1, total_rows),
    ]
    assert all(
        abs(estimate - exact_counts[id_]) <= 0.001 * total_rows
        for id_, estimate, _ in hot_locations
    )
