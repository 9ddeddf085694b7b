"""Tests for batch jobs and their warehouse output, using synthetic archive responses."""

import datetime as dt
from pathlib import Path

import pytest

from skyledger.jobs import loading, publishing, upkeep
from skyledger.jobs.concurrency import run_concurrently
from skyledger.operators import views
from skyledger.plans import changes_sql, shared_sql
from skyledger.sources.tables import Tables
from tests.builders import (
    make_batches_df,
    body,
    make_daily_df,
    date_range,
    day,
    make_locations_df,
    place,
    reading,
    response,
    make_responses_df,
    run,
    make_runs_df,
    collect_sorted_tuples,
)
from tests.comparison import assert_matches_sql

DAYS = date_range("2024-02-28", 3)


def read_report(warehouse, name):
    return warehouse.spark.read.parquet(warehouse.path(f"reports/{name}"))


def test_failed_location_loads_no_rows_and_does_not_block_others(spark, warehouse):
    locations_df = make_locations_df(
        spark, *map(place, range(1, 8)), place(8, lon=None)
    )
    responses_df = make_responses_df(
        spark,
        response(body([*DAYS, "2024-03-02"], [13.2, None, 13, 50]), 1),
        response(None, 1, 2, http_status=None, transport_error="timeout"),
        response(body(DAYS), 2, http_status=500),
        response("<html>", 3),
        response('{"error": true}', 4),
        response(body(DAYS, [1, 2]), 5),
        response(body([*DAYS[:2], "2024-02-30"]), 6),
        response(body(DAYS), 8),
        response(body(DAYS), 99),
    )
    for _ in range(2):
        report = loading.refresh(
            warehouse, locations_df, make_runs_df(spark, run(1)), responses_df
        )
        assert (report.succeeded, report.failed, report.exit_code) == (1, 7, 1)
        stored_rows = collect_sorted_tuples(
            warehouse.daily.read(), "location_id", "date", "temp_mean"
        )
        assert stored_rows == [
            (1, date, temp) for date, temp in zip(DAYS, [13.2, None, 13])
        ]
        assert collect_sorted_tuples(
            warehouse.load_status.read(), "location_id", "records", "error_kind"
        ) == [
            (1, 4, None),
            (2, None, "API error"),
            (3, None, "API error"),
            (4, None, "Data error"),
            (5, None, "Unexpected"),
            (6, None, "DB error"),
            (7, None, "API error"),
            (8, None, "Data error"),
        ]
    assert report.failures.filter("startswith(error, error_kind || ': ')").count() == 7


def test_failed_write_does_not_record_success(spark, warehouse):
    # Put a corrupt file in the partition that the load has to rewrite.
    loading.import_days(warehouse, make_daily_df(spark, day("2024-01-01", 5)))
    (partition,) = Path(warehouse.path("daily_weather")).glob(
        "p_year=*/p_bucket=*/p_recent=*"
    )
    (partition / "part-0.parquet").write_text("not Parquet")

    locations_df = make_locations_df(spark, place(1))
    responses_df = make_responses_df(spark, response(body(DAYS)))
    with pytest.raises(Exception, match="part-0.parquet"):
        loading.refresh(
            warehouse, locations_df, make_runs_df(spark, run(1)), responses_df
        )
    assert warehouse.load_status.read().isEmpty()


def test_backfill_filters_by_period_and_run_kind(spark, warehouse):
    responses_df = make_responses_df(
        spark,
        response(body(DAYS, [1, 2, 3])),
        response(body(DAYS), batch_seq=2, run_id=2),
    )
    runs_df = make_runs_df(spark, run(1, "backfill"), run(2, "refresh"))
    locations_df = make_locations_df(spark, place(1))
    report = loading.backfill(
        warehouse, locations_df, runs_df, responses_df, start=DAYS[1], end=DAYS[2]
    )
    assert (report.succeeded, report.exit_code) == (1, 0)
    assert collect_sorted_tuples(warehouse.daily.read(), "temp_mean") == [(2,), (3,)]


def test_views_on_empty_warehouse_reflect_later_loads_across_year_boundary(
    spark, warehouse
):
    locations_df = make_locations_df(spark, place(1))
    loading.initialize_warehouse(
        warehouse, locations_df, make_runs_df(spark), make_responses_df(spark)
    )
    assert spark.table(publishing.MONTHLY_VIEW).isEmpty()

    for run_id, start_date in enumerate(["2023-12-29", "2023-12-30"], start=1):
        run_row = run(run_id, started_at=dt.datetime(2024, 1, run_id, 6, tzinfo=dt.UTC))
        response_row = response(
            body(date_range(start_date, 3), [3 * run_id] * 3),
            batch_seq=run_id,
            run_id=run_id,
        )
        loading.refresh(
            warehouse,
            locations_df,
            make_runs_df(spark, run_row),
            make_responses_df(spark, response_row),
        )
    monthly_df = spark.sql(f"SELECT year, avg_temp FROM {publishing.MONTHLY_VIEW}")
    assert collect_sorted_tuples(monthly_df) == [(2023, 5), (2024, 6)]
    assert [spark.table(name).count() for name in publishing.VIEWS] == [4, 2, 4]
    assert collect_sorted_tuples(warehouse.load_status.read(), "run_id") == [(1,), (2,)]


def test_catalog_views_reflect_later_loads_in_other_sessions(spark, warehouse):
    spark.sql("CREATE DATABASE IF NOT EXISTS shared")
    publishing.publish_catalog_views(warehouse, "shared")
    reader_session = spark.newSession()
    view_names = [f"shared.{name}" for name in publishing.VIEWS]
    assert all(reader_session.table(name).isEmpty() for name in view_names)

    for batch_seq, name in enumerate(["First", "Renamed"]):
        temps = zip(range(2020, 2024), [10, 10, 10, 10 + batch_seq / 10])
        rows = (
            reading(f"{year}-01-01", temp, batch_seq, precipitation=1)
            for year, temp in temps
        )
        loading.upsert_batches(warehouse, make_batches_df(spark, *rows))
        warehouse.locations.merge(make_locations_df(spark, place(1, name=name)))
        for view_df, build_view in zip(
            map(reader_session.table, view_names), publishing.VIEWS.values()
        ):
            expected_df = build_view(warehouse.daily.read(), warehouse.locations.read())
            assert (view_df.dtypes, view_df.collect()) == (
                expected_df.dtypes,
                expected_df.collect(),
            )
            assert view_df.first().location_name == name


def test_repair_fills_only_gaps_and_is_idempotent(spark, warehouse):
    week = date_range("2020-01-01", 7)
    loading.import_days(
        warehouse, make_daily_df(spark, day(week[1], 9), day(week[5], 9))
    )
    locations_df = make_locations_df(spark, place(1), place(2), place(3, lat=None))
    payload = body([*week[:3], *week[4:]])
    responses_df = make_responses_df(
        spark, response(payload), response("{", 2), response(payload, 3)
    )
    assert collect_sorted_tuples(
        loading.repair_gaps(warehouse, locations_df, responses_df)
    ) == [
        (1, week[0], week[0], 1, 1, 0, 0, "closed"),
        (1, week[2], week[4], 3, 2, 0, 1, "partial"),
        (2, week[0], week[5], 6, 0, 0, 6, "open"),
        (3, week[0], week[5], 6, 0, 0, 6, "no_coordinates"),
    ]
    loading.repair_gaps(warehouse, locations_df, responses_df)
    stored_rows = collect_sorted_tuples(warehouse.daily.read(), "date", "temp_mean")
    assert [temp for _, temp in stored_rows] == [1.5, 9, 1.5, 1.5, 9]


def test_batch_with_null_date_is_fully_rejected_and_reported(spark, warehouse):
    batches_df = make_batches_df(
        spark,
        reading(DAYS[0], 1, 1),
        reading(DAYS[0], 2, 2),
        reading(None, 2, 2, row_pos=1),
    )
    loading.upsert_batches(warehouse, batches_df)
    assert collect_sorted_tuples(warehouse.daily.read(), "temp_mean") == [(1,)]
    assert collect_sorted_tuples(read_report(warehouse, "rejected_batches")) == [
        (1, 2, 1)
    ]


def test_failed_responses_are_deduplicated_and_quarantined_with_body(spark, warehouse):
    responses_df = make_responses_df(
        spark, response(body(DAYS)), *[response("<html>", 2)] * 2
    )
    upkeep.validate_responses(warehouse, responses_df)
    quarantine_df = read_report(warehouse, "response_quarantine")
    assert collect_sorted_tuples(
        quarantine_df, "location_id", "body", "error_kind"
    ) == [(2, "<html>", "API error")]


def test_every_day_is_either_clean_or_quarantined(spark, warehouse):
    daily_df = make_daily_df(
        spark, day(DAYS[0], 10.1), day(DAYS[1], 20.1), day(DAYS[2], 9, humidity=101)
    )
    upkeep.screen_readings(warehouse, daily_df)
    clean_df = read_report(warehouse, "screened_days/verdict=clean")
    quarantine_df = read_report(warehouse, "screened_days/verdict=quarantine")
    assert collect_sorted_tuples(clean_df, "date") == [(DAYS[0],), (DAYS[1],)]
    failed_rules = ["humidity_out_of_range", "temp_jump"]
    assert collect_sorted_tuples(quarantine_df, "date", "rules") == [
        (DAYS[2], failed_rules)
    ]


def test_sync_locations_is_idempotent(spark, warehouse, data_dir):
    tables = Tables(spark, data_dir)
    first_sync_df = upkeep.sync_locations(
        warehouse, tables.location_config, tables.locations
    )
    second_sync_df = upkeep.sync_locations(warehouse, tables.location_config)
    assert collect_sorted_tuples(warehouse.locations.read()) == collect_sorted_tuples(
        first_sync_df.drop("change")
    )
    assert set(collect_sorted_tuples(second_sync_df, "change")) == {("unchanged",)}
    assert not read_report(warehouse, "invalid_location_entries").isEmpty()


def test_incremental_monthly_summary_is_idempotent_and_matches_full_recompute(
    spark, warehouse, data_dir
):
    tables = Tables(spark, data_dir)
    summary_table = upkeep.monthly_summary_table(warehouse)
    summary_table.merge(views.monthly_summary(tables.daily, tables.locations))
    for _ in range(2):
        changes_df = upkeep.update_monthly_summary(
            warehouse, tables.daily, tables.batches, tables.locations
        )
    assert set(collect_sorted_tuples(changes_df, "change")) == {("unchanged",)}
    recompute_sql = (
        f"SELECT * EXCLUDE (change) FROM ({changes_sql.MONTHLY_SUMMARY_UPDATE})"
    )
    assert_matches_sql(summary_table.read(), recompute_sql, data_dir)


def test_incremental_moving_stats_match_full_recompute(spark, warehouse, data_dir):
    tables = Tables(spark, data_dir)
    stats_table = upkeep.moving_stats_table(warehouse)
    stats_table.merge(views.moving_stats(tables.daily, tables.locations))
    upkeep.update_moving_stats(
        warehouse, tables.daily, tables.batches, tables.locations
    )
    recompute_sql = shared_sql.build_moving_stats_sql(
        shared_sql.build_upsert_sql(shared_sql.ACCEPTED_ROWS)
    )
    assert_matches_sql(stats_table.read(), f"FROM {recompute_sql}", data_dir)


def test_run_concurrently_finishes_other_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: results.append(spark.range(3).count()))
    assert results == [3]
