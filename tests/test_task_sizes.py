"""Tests that task sizes stay bounded on large tables, regardless of the shuffle partition count."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from skyledger.jobs import loading, publishing, upkeep
from skyledger.operators import completeness, dashboard, restatements, upsert, views
from skyledger.plans import changes_sql, climate_sql, loads_sql, views_sql
from skyledger.plans.catalog import discover_queries
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.scratch import checkpoint
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse
from tests import builders as make
from tests.comparison import assert_matches_sql
from tests.test_plans import get_executed_plan

QUERIES = discover_queries()
TASK_ROWS = 4_000


@pytest.fixture
def small_tasks(spark):
    """Return a session with one shuffle partition and a task row target the test tables exceed."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.skyledger.taskRows", TASK_ROWS)
    return session


def task_sizes(df) -> list[int]:
    partition_ids = df.select(spark_partition_id()).toArrow().column(0)
    return partition_ids.value_counts().field("counts").to_pylist()


def assert_balanced_and_matches_sql(session, data_dir, name, sql):
    df = QUERIES[name](session, data_dir)
    sizes = task_sizes(df)
    assert len(sizes) > 5 and max(sizes) < sum(sizes) / 3
    assert_matches_sql(df, sql, data_dir)


def test_anomaly_restatement_partitions_are_balanced(small_tasks, data_dir):
    sql = changes_sql.ANOMALY_RESTATEMENT
    assert_balanced_and_matches_sql(small_tasks, data_dir, "anomaly_restatement", sql)


def test_restatements_include_first_and_last_day_of_year(spark):
    dates = ["2020-01-01", "2020-02-29", "2020-12-30", "2020-12-31"]
    daily_df = make.make_daily_df(spark, *(make.day(d, 10) for d in dates))
    new_readings = (
        make.reading(d, 12, 1) for d in ["2024-01-01", "2024-02-29", "2024-12-31"]
    )
    restated_df = restatements.restated_anomalies(
        daily_df,
        make.make_batches_df(spark, *new_readings),
        make.make_locations_df(spark, make.place(1)),
    )
    expected = [(make.date(d), -1) for d in dates if d != "2020-12-30"]
    assert make.collect_sorted_tuples(restated_df, "date", "new_anomaly") == expected


def test_latest_readings_partitions_stay_small_with_skewed_key(small_tasks):
    small_tasks.conf.set("spark.skyledger.taskRows", 100)
    dates = make.date_range("2024-01-01", 40)
    hot_key_rows = (
        make.reading(dates[0], batch_seq, batch_seq, location_id=0)
        for batch_seq in range(500)
    )
    other_rows = (
        make.reading(d, batch_seq, batch_seq, location_id=id_)
        for id_ in range(1, 11)
        for d in dates
        for batch_seq in (2, 1)
    )
    latest_df = upsert.get_latest_readings(
        make.make_batches_df(small_tasks, *hot_key_rows, *other_rows)
    )
    assert max(task_sizes(latest_df)) <= 100
    assert make.collect_sorted_tuples(latest_df.groupBy("temp_mean").count()) == [
        (2, 400),
        (499, 1),
    ]


@pytest.mark.parametrize("name", ["temperature_anomaly", "moving_stats"])
def test_daily_views_are_balanced_and_globally_sorted(small_tasks, data_dir, name):
    assert_balanced_and_matches_sql(
        small_tasks, data_dir, name, getattr(views_sql, name.upper())
    )
    keys = (
        QUERIES[name](small_tasks, data_dir).toArrow().select(["location_id", "date"])
    )
    assert keys.equals(
        keys.sort_by([(column, "ascending") for column in keys.column_names])
    )


def count_rows_by_write_task(table) -> Counter:
    """Count rows per write task, relying on files from the same task sharing a name."""
    row_counts = Counter()
    for file in Path(table.folder.path).rglob("*.parquet"):
        row_counts[file.name] += pq.read_metadata(file).num_rows
    return row_counts


def test_moving_stats_are_written_and_updated_by_small_tasks(
    small_tasks, data_dir, tmp_path
):
    tables = Tables(small_tasks, data_dir)
    table = upkeep.moving_stats_table(Warehouse(small_tasks, str(tmp_path)))
    table.merge(views.moving_stats(tables.daily, tables.locations))
    assert max(count_rows_by_write_task(table).values()) < 6 * TASK_ROWS
    sql = changes_sql.MOVING_STATS_UPDATE
    assert_balanced_and_matches_sql(small_tasks, data_dir, "moving_stats_update", sql)


def test_large_upsert_is_written_by_small_tasks(small_tasks, data_dir, tmp_path):
    tables = Tables(small_tasks, data_dir)
    warehouse = Warehouse(small_tasks, str(tmp_path))
    loading.import_days(warehouse, tables.daily)
    table = replace(warehouse.daily, broadcast_rows=0)
    assert table.upsert(upsert.get_accepted_rows(tables.batches)) == 0
    assert max(count_rows_by_write_task(table).values()) < 5 * TASK_ROWS
    assert_matches_sql(
        table.read().drop("batch_seq", "row_pos"), loads_sql.BATCH_UPSERT, data_dir
    )


def test_large_upsert_quarantines_stale_rows_and_overwrites_on_ties(spark, warehouse):
    table = replace(warehouse.daily, broadcast_rows=0)
    dates = make.date_range("2024-01-01", 4)
    table.upsert(
        make.make_batches_df(spark, *(make.reading(d, 5, 9) for d in dates[:3]))
    )
    late_readings = (
        make.reading(dates[0], 4, 8),
        make.reading(dates[1], None, 9),
        make.reading(dates[3], 6, 8),
    )
    assert table.upsert(make.make_batches_df(spark, *late_readings)) == 1
    assert (
        table.upsert(make.make_batches_df(spark, make.reading("2030-01-01", 7, 1))) == 0
    )
    stored_rows = make.collect_sorted_tuples(table.read(), "date", "temp_mean")
    assert [temp for _, temp in stored_rows] == [5, None, 5, 6, 7]
    assert make.collect_sorted_tuples(
        spark.read.parquet(table.stale_path), "batch_seq", "temp_mean"
    ) == [(8, 4)]


def test_catalog_views_are_read_and_combined_by_small_tasks(
    small_tasks, data_dir, tmp_path
):
    tables = Tables(small_tasks, data_dir)
    warehouse = Warehouse(small_tasks, str(tmp_path))
    loading.import_days(warehouse, tables.daily)
    warehouse.locations.merge(tables.locations)
    small_tasks.sql("CREATE DATABASE IF NOT EXISTS sized")
    publishing.publish_catalog_views(warehouse, "sized")
    anomalies_df, monthly_df, moving_stats_df = (
        small_tasks.table(f"sized.{name}") for name in publishing.VIEWS
    )
    combined_df = dashboard.combine_daily_views(
        anomalies_df, monthly_df, moving_stats_df
    )
    for df in (anomalies_df, moving_stats_df, combined_df):
        assert max(task_sizes(df)) < 3 * TASK_ROWS
    assert_matches_sql(combined_df, views_sql.PUBLISH_VIEWS, data_dir)


def test_filter_days_in_gaps_plan_has_no_sort(shuffling_spark, data_dir):
    tables = Tables(shuffling_spark, data_dir)
    gaps_df = checkpoint(completeness.find_series_gaps(tables.daily, tables.locations))
    assert "Sort" not in get_executed_plan(
        completeness.filter_days_in_gaps(tables.batches, gaps_df)
    )


def test_gap_repair_matches_sql_when_gaps_exceed_task_size(small_tasks, data_dir):
    small_tasks.conf.set("spark.skyledger.taskRows", 500)
    assert_matches_sql(
        QUERIES["gap_repair"](small_tasks, data_dir), loads_sql.GAP_REPAIR, data_dir
    )


def test_large_load_scans_daily_table_once_for_metrics_and_merge(
    small_tasks, data_dir, monkeypatch
):
    get_daily = Warehouse.daily.fget
    original_scan = KeyedTable._scan
    scanned_tables = []

    def scan_spy(table, partitions):
        scanned_tables.append(table.name)
        return original_scan(table, partitions)

    daily_without_broadcast = property(
        lambda warehouse: replace(get_daily(warehouse), broadcast_rows=0)
    )
    monkeypatch.setattr(Warehouse, "daily", daily_without_broadcast)
    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    load_metrics_df = QUERIES["period_load"](small_tasks, data_dir)
    assert scanned_tables.count("daily_weather") == 1
    assert_matches_sql(load_metrics_df, loads_sql.PERIOD_LOAD, data_dir)


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_merge_callback_receives_pre_merge_rows(spark, warehouse, broadcast_rows):
    table = replace(warehouse.daily, broadcast_rows=broadcast_rows)
    captured = []

    def capture_changes(df):
        captured.append(
            make.collect_sorted_tuples(
                df.select("temp_mean", col("before.temp_mean").alias("old"))
            )
        )

    first_date, second_date = make.date_range("2024-01-01", 2)
    table.merge(
        make.make_batches_df(spark, make.reading(first_date, 1, 1)), capture_changes
    )
    new_readings = make.reading(first_date, 2, 2), make.reading(second_date, 3, 2)
    table.merge(make.make_batches_df(spark, *new_readings), capture_changes)
    assert captured == [[(1, None)], [(2, 1), (3, None)]]
    assert make.collect_sorted_tuples(table.read(), "temp_mean") == [(2,), (3,)]


@pytest.mark.parametrize("name", ["rain_spells", "temperature_spells"])
def test_spell_partitions_are_balanced(small_tasks, data_dir, name):
    assert_balanced_and_matches_sql(
        small_tasks, data_dir, name, getattr(climate_sql, name.upper())
    )
