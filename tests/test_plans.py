"""Check the physical plan properties that drive cost at scale: scans, shuffles and pushdown."""

import re

import pytest

from skyledger.jobs import loading, publishing
from skyledger.operators import responses, restatements, views
from skyledger.plans.catalog import discover_queries
from skyledger.sources.scratch import stored
from skyledger.sources.tables import Tables
from tests.builders import (
    make_batches_df,
    make_daily_df,
    day,
    make_locations_df,
    place,
    reading,
)

QUERIES = discover_queries()

# Queries that shuffle exactly once, regardless of how many window functions they use.
SHUFFLED_ONCE = [
    "annual_climate_indices",
    "anomaly_scores",
    "calendar_baseline",
    "calendar_moving_stats",
    "gap_interpolation",
    "precipitation_year_to_date",
    "rain_spells",
    "record_days",
    "temperature_spells",
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", SHUFFLED_ONCE)
def test_series_statistics_scan_and_shuffle_once_without_python_udfs(
    shuffling_spark, data_dir, name
):
    plan = get_executed_plan(QUERIES[name](shuffling_spark, data_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["temperature_anomaly", "moving_stats"])
def test_daily_views_use_one_shuffle_and_no_join(shuffling_spark, data_dir, name):
    plan = get_executed_plan(QUERIES[name](shuffling_spark, data_dir))
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_computed_and_published_views_each_use_one_shuffle(shuffling_spark, data_dir):
    tables = Tables(shuffling_spark, data_dir)
    for view_df in views.split_into_views(
        views.compute_daily_metrics(tables.daily, tables.locations)
    ):
        assert count_shuffles(get_executed_plan(view_df)) == 1
    assert (
        count_shuffles(
            get_executed_plan(QUERIES["publish_views"](shuffling_spark, data_dir))
        )
        == 1
    )


@pytest.mark.parametrize(
    "restate", ["restated_anomalies", "restated_moving_stats", "restated_months"]
)
def test_single_location_batch_pushes_down_location_filter(
    shuffling_spark, data_dir, restate
):
    tables = Tables(shuffling_spark, data_dir)
    inputs = [
        tables.daily,
        make_batches_df(shuffling_spark, reading("2024-03-05", 1, 1, location_id=7)),
    ]
    if restate == "restated_months":
        inputs.insert(0, stored(views.monthly_summary(tables.daily, tables.locations)))
    shuffling_spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = get_executed_plan(getattr(restatements, restate)(*inputs, tables.locations))
    scans = [
        line for line in plan.splitlines() if "FileScan parquet [location_id" in line
    ]
    predicates = ["GreaterThanOrEqual(location_id,7)", "LessThanOrEqual(location_id,7)"]
    assert scans and all(
        predicate in scan for scan in scans for predicate in predicates
    )
    if restate == "restated_months":
        assert (
            "LessThanOrEqual(date,2024-03-31)" in plan
            and "LessThanOrEqual(year,2024)" in plan
        )


@pytest.mark.parametrize(
    "name", ["temperature_anomaly", "monthly_summary", "moving_stats"]
)
def test_views_support_predicate_pushdown_and_column_pruning(spark, data_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, data_dir).filter("location_id = 7"))
    assert "EqualTo(location_id,7)" in plan
    assert "humidity" not in plan


def test_live_view_sort_is_eliminated_under_aggregation(spark, warehouse):
    loading.import_days(warehouse, make_daily_df(spark, day("2024-01-01", 5)))
    publishing.register_live_views(warehouse, make_locations_df(spark, place(1)))
    for view_df in map(spark.table, publishing.VIEWS):
        assert "rangepartitioning" in get_executed_plan(view_df)
        assert "rangepartitioning" not in get_executed_plan(
            view_df.groupBy("location_name").count()
        )


def test_responses_are_parsed_once_without_a_shuffle(spark, data_dir):
    plan = get_executed_plan(
        responses.explode_days(
            responses.validate_responses(Tables(spark, data_dir).responses)
        )
    )
    assert (count_shuffles(plan), plan.count("from_json(")) == (0, 1)
