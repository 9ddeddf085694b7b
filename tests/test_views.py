"""Tests for the three views and the dashboard tables against hand-computed results."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.jobs import publishing
from skyledger.operators import dashboard, views
from skyledger.sources.tables import Tables, replace_nan_with_null
from tests.builders import (
    NAN,
    make_daily_df,
    date,
    date_range,
    day,
    make_locations_df,
    place,
    collect_sorted_tuples,
)


@pytest.fixture
def locations(spark):
    return make_locations_df(spark, place(1), place(2))


@pytest.fixture
def three_januaries(spark):
    return make_daily_df(
        spark,
        day("2023-01-01", 10, temp_max=15, temp_min=5, precipitation=1),
        day("2023-01-02", 11, temp_max=16, temp_min=6),
        day("2023-01-31", None, temp_max=18, temp_min=6, precipitation=2.5),
        day("2023-02-01", 15, temp_max=20, temp_min=10),
        day("2024-01-15", 12, temp_max=17, temp_min=7, precipitation=4),
        day("2026-01-15", 14, temp_max=19, temp_min=9, precipitation=0),
        day("2023-01-01", 30, location_id=99),
    )


def test_moving_windows_are_row_based_and_ignore_nulls(spark, locations):
    dates = [*date_range("2024-01-01", 8), date("2024-01-20")]
    temps = [10, 12, None, 14, 16, 18, 20, 22, 30]
    rain = [None, 1, 2, 0, 3, 0, 4, 5, 6]
    daily_df = make_daily_df(
        spark, *(day(d, t, precipitation=r) for d, t, r in zip(dates, temps, rain))
    )
    stats = views.moving_stats(daily_df, locations).toArrow().to_pydict()
    assert stats["temp_mean_7d_avg"] == [10, 11, 11, 12, 13, 14, 15, 17, 20]
    assert stats["temp_mean_30d_avg"] == [10, 11, 11, 12, 13, 14, 15, 16, 17.75]
    assert stats["precipitation_7d_sum"] == [None, 1, 3, 3, 6, 6, 10, 15, 20]


def test_30d_window_spans_thirty_rows(spark, locations):
    daily_df = make_daily_df(
        spark, *(day(d, d.day) for d in date_range("2024-01-01", 31))
    )
    last_two = views.moving_stats(daily_df, locations).tail(2)
    assert [row.temp_mean_30d_avg for row in last_two] == [15.5, 16.5]


def test_anomaly_subtracts_before_rounding_and_uses_separate_leap_day_baseline(
    spark, locations
):
    expected = [
        ("2021-01-15", 10.0, 10.03, -0.03),
        ("2022-01-15", 10.0, 10.03, -0.03),
        ("2022-03-01", 12.0, 13.0, -1.0),
        ("2023-01-15", 10.0, 10.03, -0.03),
        ("2023-03-01", NAN, 13.0, None),
        ("2024-01-15", 10.1, 10.03, 0.08),
        ("2024-02-29", 15.0, 15.0, 0.0),
        ("2024-03-01", 14.0, 13.0, 1.0),
        ("2024-04-01", None, None, None),
    ]
    daily_df = replace_nan_with_null(
        make_daily_df(spark, *(day(d, temp) for d, temp, _, _ in expected))
    )
    rows = views.temperature_anomaly(daily_df, locations).collect()
    assert [(r.historical_avg_temp, r.temp_anomaly) for r in rows] == [
        e[2:] for e in expected
    ]


def test_monthly_summary_drops_unknown_locations_and_keeps_null_sums(
    three_januaries, locations
):
    assert [
        row[2:] for row in views.monthly_summary(three_januaries, locations).collect()
    ] == [
        (2023, 1, 10.5, 16.33, 5.67, 3.5),
        (2023, 2, 15.0, 20.0, 10.0, None),
        (2024, 1, 12.0, 17.0, 7.0, 4.0),
        (2026, 1, 14.0, 19.0, 9.0, 0.0),
    ]


def test_year_over_year_change_is_null_when_prior_year_is_missing(
    three_januaries, locations
):
    yoy_df = dashboard.with_yoy_change(
        views.monthly_summary(three_januaries, locations)
    )
    assert collect_sorted_tuples(
        yoy_df.filter("month = 1"), "year", "avg_temp_delta", "precipitation_delta"
    ) == [
        (2023, None, None),
        (2024, 1.5, 0.5),
        (2026, None, None),
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-900, 600), min_size=4, max_size=8),
        min_size=60,
        max_size=80,
    )
)
def test_rounding_matches_decimal_arithmetic(spark, months_in_tenths):
    rows = [
        day(d, tenths / 10, location_id)
        for location_id, temps in enumerate(months_in_tenths)
        for d, tenths in zip(date_range("2024-01-01", 31), temps)
    ]
    expected = [
        float(
            (Decimal(sum(temps)) / (10 * len(temps))).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )
        for temps in months_in_tenths
    ]
    summary_df = views.summarize_months(make_daily_df(spark, *rows))
    assert collect_sorted_tuples(summary_df, "location_id", "avg_temp") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("name", publishing.VIEWS)
def test_views_are_ordered_across_partitions(shuffling_spark, data_dir, name):
    tables = Tables(shuffling_spark, data_dir)
    publishing.register_views(tables.daily, tables.locations)
    rows = shuffling_spark.sql(f"SELECT * FROM {name}").toArrow()
    sort_keys = [
        c for c in ("location_id", "date", "year", "month") if c in rows.column_names
    ]
    assert rows.select(sort_keys).equals(
        rows.select(sort_keys).sort_by([(c, "ascending") for c in sort_keys])
    )


def test_republishing_overwrites_output(spark, warehouse, three_januaries):
    name = ' Añ"o, é '
    locations_df = make_locations_df(spark, place(1, name=name))
    assert publishing.publish(warehouse, three_januaries, locations_df).count() == 6

    combined_df = publishing.publish(
        warehouse, make_daily_df(spark, day("2030-05-05", 7)), locations_df
    )
    assert collect_sorted_tuples(combined_df, "location_name", "avg_temp") == [
        (name, 7.0)
    ]
    for view in publishing.VIEWS:
        published_df = spark.read.parquet(warehouse.path(f"reports/{view}"))
        assert published_df.collect() == spark.table(view).collect()


def test_lookback_report_for_past_date_matches_views(spark, data_dir):
    tables = Tables(spark, data_dir)
    report_df = dashboard.build_lookback_report(
        tables.daily, tables.locations, date("2024-03-02"), days=4
    )
    enriched_df = views.with_location_name(tables.daily, tables.locations)
    full_history_df = views.with_trailing_stats(views.with_anomaly(enriched_df))
    expected_df = full_history_df.filter("date BETWEEN '2024-02-27' AND '2024-03-01'")
    assert collect_sorted_tuples(report_df) == collect_sorted_tuples(
        expected_df, *report_df.columns
    )


def test_pivot_by_location_selects_locations_and_validates_measure(spark):
    daily_df = make_daily_df(
        spark,
        day("2024-01-01", humidity=50),
        day("2024-01-02", location_id=2, humidity=60),
        day("2024-01-03", location_id=3, humidity=70),
    )
    assert collect_sorted_tuples(
        dashboard.pivot_by_location(daily_df, [2, 1], "humidity")
    ) == [
        (date("2024-01-01"), None, 50),
        (date("2024-01-02"), 60, None),
    ]
    with pytest.raises(ValueError, match="unknown measure"):
        dashboard.pivot_by_location(daily_df, [1], "date")
