"""Small synthetic inputs and hand-computed expected results for the catalog queries.

Each example function is named after its query and covers its edge cases: ties, leap days,
year boundaries, nulls that break a streak and values exactly on a threshold.
"""

import datetime as dt
import math
from collections.abc import Callable
from dataclasses import dataclass

from tests.builders import (
    NAN,
    NOON,
    body,
    date,
    date_range,
    day,
    place,
    reading,
    response,
    run,
)


@dataclass(frozen=True)
class Example:
    """Input rows by table, and the expected output for ``columns`` after filtering by ``where``."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


EXAMPLES: dict[str, Example] = {}


def example(build: Callable[[], Example]) -> None:
    EXAMPLES[build.__name__] = build()


def make_daily_series(
    start_date: str, values: list, measure="temp_mean", location_id: int = 1
) -> list[dict]:
    dated_values = zip(date_range(start_date, len(values)), values)
    return [
        day(d, location_id=location_id, **{measure: value}) for d, value in dated_values
    ]


def make_yearly_series(
    month_day: str, values: list, measure: str = "temp_mean", location_id: int = 1
) -> list[dict]:
    """Build one row per year on the given month and day, starting in 2020."""
    yearly_values = enumerate(values, 2020)
    return [
        day(f"{year}-{month_day}", location_id=location_id, **{measure: value})
        for year, value in yearly_values
    ]


def stored(
    daily_rows: list[dict], *locations: dict, **extra_tables: list[dict]
) -> dict[str, list[dict]]:
    return {
        "daily_weather": daily_rows,
        "locations": list(locations) or [place(1)],
        **extra_tables,
    }


def make_refresh_runs(*day_offsets: int) -> list[dict]:
    """Build refresh runs, numbered from 1, at the given day offsets from 2 March 2024."""
    return [
        run(n, started_at=NOON + dt.timedelta(offset))
        for n, offset in enumerate(day_offsets, 1)
    ]


@example
def top_anomalies():
    rows = (
        make_yearly_series("01-01", [7, 13])
        + make_yearly_series("06-01", [14, 10, NAN])
        + make_daily_series("2020-07-01", [5] * 9)
    )
    largest = [(1, "2020-01-01", -3), (2, "2021-01-01", 3)]
    largest += [(3, "2020-06-01", 2), (4, "2021-06-01", -2)]
    zeros = [(4 + n, f"2020-07-0{n}", 0) for n in range(1, 7)]
    return Example(stored(rows), "rank date temp_anomaly", largest + zeros)


@example
def precipitation_pattern():
    rows = make_daily_series("2020-01-01", [0.1, 0.2], "precipitation")
    rows += make_daily_series("2021-01-31", [None, NAN], "precipitation")
    rows += make_daily_series("2023-01-05", [10], "precipitation")
    columns = "month years avg_total_precipitation min_total max_total"
    return Example(
        stored(rows), columns, [(1, 2, 5.15, 0.3, 10), (2, 0, None, None, None)]
    )


@example
def country_rollup():
    rows = make_daily_series("2023-12-31", [1, 2]) + [
        day("2024-01-01", 9, 2),
        day("2024-01-01", 50, 3),
    ]
    expected = [
        ("all", None, None, None, 2, 3, 4),
        ("country", None, None, None, 1, 1, 9),
        ("country", "Aland", None, None, 1, 2, 1.5),
        ("month", None, 2024, 1, 1, 1, 9),
        ("month", "Aland", 2023, 12, 1, 1, 1),
        ("month", "Aland", 2024, 1, 1, 1, 2),
        ("year", None, 2024, None, 1, 1, 9),
        ("year", "Aland", 2023, None, 1, 1, 1),
        ("year", "Aland", 2024, None, 1, 1, 2),
    ]
    tables = stored(rows, place(1), place(2, country=None))
    return Example(tables, "level country year month locations days avg_temp", expected)


@example
def anomaly_map_grid():
    rows = make_yearly_series("01-01", [0, 2]) + make_yearly_series("01-02", [0, 6])
    rows += [
        *make_yearly_series("01-01", [0, 10], location_id=2),
        day("2020-01-01", 5, 3),
    ]
    tables = stored(rows, place(1, -0.5, 0), place(2, -1, 0.99), place(3, 91, 0))
    columns = "cell_lat cell_lon year locations avg_anomaly min_anomaly max_anomaly"
    return Example(
        tables, columns, [(-1, 0, 2020, 2, -3.5, -5, -2), (-1, 0, 2021, 2, 3.5, 2, 5)]
    )


@example
def country_daily_anomaly():
    rows = make_yearly_series("01-01", [0, 4]) + make_yearly_series(
        "01-01", [4, 0], location_id=2
    )
    rows += make_yearly_series("01-01", [0, 3.9], location_id=3)
    columns = "date locations avg_anomaly warm_locations cold_locations "
    columns += "peak_location_id peak_anomaly"
    expected = [
        ("2020-01-01", 3, -0.65, 1, 1, 1, -2),
        ("2021-01-01", 3, 0.65, 1, 1, 1, 2),
    ]
    return Example(stored(rows, *map(place, (1, 2, 3))), columns, expected)


@example
def location_rankings():
    measurements = [(10.004, 1), (10, None), (9, 1), (None, 7), (0, 0)]
    rows = [
        day("2024-01-01", t, n, precipitation=p)
        for n, (t, p) in enumerate(measurements, 1)
    ]
    tables = stored(rows, *map(place, (1, 2, 3, 4)), place(5, country="aland"))
    expected = [
        (1, 1, 2, 4),
        (2, 1, None, 4),
        (3, 3, 2, 4),
        (4, None, 1, 4),
        (5, 1, 1, 1),
    ]
    return Example(tables, "location_id warm_rank wet_rank peers", expected)


@example
def calendar_moving_stats():
    rows = [
        day(f"2024-01-{n:02}", t)
        for n, t in [(1, 2), (7, 4), (8, 9), (30, None), (31, 2)]
    ]
    columns = "date temp_mean_7d_avg temp_days_7d temp_mean_30d_avg temp_days_30d"
    expected = [
        ("2024-01-01", 2, 1, 2, 1),
        ("2024-01-07", 3, 2, 3, 2),
        ("2024-01-08", 6.5, 2, 5, 3),
        ("2024-01-30", None, 0, 5, 3),
        ("2024-01-31", 2, 1, 5, 3),
    ]
    return Example(stored(rows), columns, expected)


@example
def precipitation_year_to_date():
    rain = {
        "2023-02-28": 1,
        "2023-03-01": 2,
        "2024-01-01": None,
        "2024-02-29": 4,
        "2025-02-28": 8,
    }
    rain |= {"2025-03-01": 16, "2027-12-31": 32}
    expected = [
        ("2023-02-28", 1, None, None),
        ("2023-03-01", 3, None, None),
        ("2024-01-01", None, None, None),
        ("2024-02-29", 4, 1, 3),
        ("2025-02-28", 8, None, None),
        ("2025-03-01", 24, 4, 20),
        ("2027-12-31", 32, None, None),
    ]
    tables = stored([day(d, precipitation=amount) for d, amount in rain.items()])
    return Example(
        tables, "date ytd_precipitation prior_ytd_precipitation ytd_delta", expected
    )


@example
def precipitation_deficit():
    winters = [(2019, [1] * 75), (2020, [2] * 75), (2021, [3] * 75), (2022, [9] * 74)]
    rows = [
        row
        for year, rain in winters
        for row in make_daily_series(f"{year}-11-01", rain, "precipitation")
    ]
    expected = [
        (2020, 1, 75, 2, 3, 50),
        (2021, 1, 75, 2, 3, 100),
        (2022, 1, 75, 2, 3, 150),
    ]
    return Example(
        stored(rows), "year month days normal years percent_of_normal", expected
    )


@example
def anomaly_scores():
    # One 30 and 29 zeros have mean 1 and sample variance 30. Location 2 is one sample short.
    rows = [
        *make_daily_series("2020-12-24", [0] * 17),
        *make_daily_series("2021-12-25", [0] * 7 + [30] + [0] * 7),
        *make_daily_series("2020-12-25", [0] * 14, location_id=2),
        *make_daily_series("2021-12-25", [0] * 7 + [30] + [0] * 7, location_id=2),
    ]
    expected = [(1, 30, 1, 29 / math.sqrt(30), True), (2, 29, 30 / 29, None, False)]
    columns = "location_id peers peer_mean z_score extreme"
    return Example(stored(rows), columns, expected, "temp_mean > 0")


@example
def robust_baseline():
    # A single outlier among n equal values has a z-score of sqrt(n): exactly 3 in February.
    rows = make_daily_series("2024-01-01", [0] * 10 + [10, 1000]) + make_daily_series(
        "2024-02-01", [0] * 9 + [10]
    )
    columns = "month rounds kept discarded baseline_temp baseline_stddev"
    return Example(stored(rows), columns, [(1, 2, 10, 2, 0, 0), (2, 0, 10, 0, 1, 3)])


@example
def annual_climate_indices():
    rows = make_daily_series("2023-12-28", [0.9, 1, 2, 3, 4, None, 50], "precipitation")
    rows += [day("2024-06-01", 16, temp_min=0, temp_max=25)]
    rows += [day("2024-06-02", 21, temp_min=-0.1, temp_max=25.1)]
    columns = "year days frost_days summer_days wet_days max_5day_precipitation "
    columns += "heating_degree_days cooling_degree_days"
    expected = [(2023, 4, 0, 0, 3, None, None, None), (2024, 5, 1, 1, 2, 10.9, 2, 3)]
    return Example(stored(rows), columns, expected)


@example
def record_days():
    rows = make_yearly_series("03-01", [1, 2, None, 5, 5, 6], "temp_max")
    rows += make_yearly_series("05-01", [3, 2, 2, 1], "temp_min")
    rows += [day("2024-02-29", temp_max=99)]
    expected = [
        ("2023-05-01", "coldest", 1, 2, "2021-05-01"),
        ("2025-03-01", "warmest", 6, 5, "2023-03-01"),
    ]
    return Example(
        stored(rows), "date kind value previous_record previous_date", expected
    )


@example
def temperature_spells():
    # The threshold is the 28th of 31 sorted values, so at most three days per month exceed it.
    rows = make_daily_series(
        "2023-12-01", [10] * 29 + [20, 22, 21, None, 30] + [10] * 28, "temp_max"
    )
    rows += make_daily_series("2024-03-01", [10] * 27 + [20] * 4, "temp_max")
    rows += make_daily_series("2024-05-01", [-1, -3, -2] + [5] * 28, "temp_min")
    expected = [
        ("cold", "2024-05-01", "2024-05-03", 3, -3),
        ("hot", "2023-12-30", "2024-01-01", 3, 22),
    ]
    return Example(stored(rows), "kind start_date end_date days peak", expected)


@example
def rain_spells():
    rain = [0, *[1] * 5, *[0.9] * 5, None, *[0] * 4]
    expected = [("2023-12-29", "wet", 5, 5, True), ("2024-01-03", "dry", 5, 4.5, False)]
    tables = stored(make_daily_series("2023-12-28", rain, "precipitation"))
    return Example(tables, "start_date kind days total_precipitation closed", expected)


@example
def warming_trend():
    # Pairwise slopes are 1, 2 and 2.5 in January, 0 in February, -1 in March and 3 in April.
    rows = (
        make_yearly_series("01-01", [0, 1, None, 6])
        + make_yearly_series("02-28", [4, 4])
        + [day("2020-02-29", 50)]
    )
    rows += make_yearly_series("03-01", [1, 0]) + make_yearly_series("04-01", [0, 3])
    return Example(
        stored(rows), "pairs rising falling tau trend_per_decade", [(6, 4, 1, 0.5, 15)]
    )


@example
def level_shifts():
    # Anomalies are -1 for 24 months and 2 for 12. One month of location 2 has only 19 values.
    months = [(year, month) for year in (2020, 2021, 2022) for month in range(1, 13)]
    rows = [
        row
        for id_ in (1, 2)
        for year, month in months
        for row in make_daily_series(
            f"{year}-{month:02}-01", [3 * (year == 2022)] * 20, location_id=id_
        )
    ]
    expected = [(1, 36, "2022-01-01", 3, 9 * 24 * 12 / 36)]
    return Example(
        stored(rows[:-1]), "location_id months shift_month shift score", expected
    )


@example
def stuck_readings():
    rows = make_daily_series("2023-12-30", [7] * 5 + [NAN] * 5 + [7] * 4, "humidity")
    rows += make_daily_series("2024-02-26", [0] * 5, "wind_speed")
    rows += make_daily_series("2024-04-01", [0] * 9, "precipitation")
    rows += make_daily_series("2024-05-01", [3] * 3) + make_daily_series(
        "2024-05-05", [3] * 3
    )
    expected = [
        ("humidity", "2023-12-30", "2024-01-03", 7),
        ("wind_speed", "2024-02-26", "2024-03-01", 0),
    ]
    return Example(stored(rows), "measure start_date end_date value", expected)


@example
def series_gaps():
    rows = [day("2020-01-02"), day("2020-03-01"), day("2020-03-03", location_id=9)]
    expected = [
        (1, "2020-01-01", "2020-01-01", 1, "leading"),
        (1, "2020-01-03", "2020-02-29", 58, "inner"),
        (1, "2020-03-02", "2020-03-03", 2, "trailing"),
        (2, "2020-01-01", "2020-03-03", 63, "empty"),
    ]
    tables = stored(rows, place(1), place(2))
    return Example(tables, "location_id start_date end_date days kind", expected)


@example
def repair_requests():
    missing_dates = set(map(date, ["2020-02-29", "2020-12-31", "2021-01-01"]))
    rows = [day(d) for d in date_range("2020-01-01", 370) if d not in missing_dates]
    expected = [(1, "2020-02-29", "2020-12-31", 2), (1, "2021-01-01", "2021-01-01", 1)]
    tables = stored(rows, place(1), place(2, lon=None))
    return Example(tables, "location_id start_date end_date missing_days", expected)


@example
def monthly_coverage():
    other_measures = dict.fromkeys(
        ["temp_max", "temp_min", "precipitation", "humidity", "wind_speed"], 1
    )
    rows = [
        day("2023-12-31", NAN),
        *(day(d, 1, **other_measures) for d in date_range("2024-02-01", 29)),
    ]
    expected = [
        (2023, 12, 31, 1, 0, False),
        (2024, 1, 31, 0, 0, False),
        (2024, 2, 29, 29, 29, True),
    ]
    columns = "year month calendar_days stored_days temp_mean_days complete"
    return Example(stored(rows), columns, expected)


@example
def gap_interpolation():
    rows = [
        day(f"2024-01-{n:02}", t)
        for n, t in [(1, None), (2, 0), (5, NAN), (10, 8), (19, 1)]
    ]
    temps = [None, *range(9), *[None] * 8, 1]
    sources = ["missing", "observed", *["interpolated"] * 7, "observed"]
    sources += [*["missing"] * 8, "observed"]
    expected = list(zip(map(str, date_range("2024-01-01", 19)), temps, sources))
    return Example(stored(rows), "date temp_mean source", expected)


@example
def refresh_missed_days():
    responses = [response(body(date_range("2024-02-29", 4)))]
    responses += [response(body(["2024-03-04"], [None]), batch_seq=2, run_id=2)]
    expected = [
        ("2024-02-28", 1, "not_delivered"),
        ("2024-03-02", 0, "no_run"),
        ("2024-03-03", 2, "not_delivered"),
        ("2024-03-05", 2, "not_delivered"),
    ]
    tables = stored(
        [],
        place(1),
        place(2, None),
        load_runs=make_refresh_runs(0, 4, 4),
        responses=responses,
    )
    return Example(tables, "date covering_runs cause", expected)


@example
def failure_streaks():
    successes = [(1, 4), (2, 3), (3, 4)]
    responses = [
        response(body(["2024-01-01"]), id_, run_id=run_id) for id_, run_id in successes
    ]
    locations = place(1), place(2), place(3, lat=None)
    tables = stored(
        [],
        *locations,
        load_runs=make_refresh_runs(1, 0, 5, 6, 7, 7),
        responses=responses,
    )
    expected = [(1, 2, 3, 3, False), (2, 4, 6, 3, True), (3, 2, 6, 6, True)]
    return Example(
        tables, "location_id first_run_id last_run_id runs ongoing", expected
    )


def make_response_day(date_str: str, temp_mean: float | None) -> dict:
    """Build a daily row whose other measures match the values in ``builders.body``."""
    other_measures = dict.fromkeys(
        ["temp_max", "temp_min", "precipitation", "humidity", "wind_speed"], 1.5
    )
    return day(date_str, temp_mean, **other_measures)


@example
def archive_reconciliation():
    rows = [
        day("2023-12-29"),
        make_response_day("2023-12-30", NAN),
        make_response_day("2023-12-31", 5),
    ]
    responses = [response(body(date_range("2023-12-30", 3), [None, 5, 1]))]
    responses += [response(body(["2023-12-31"] * 2, [9, 3]), batch_seq=2)]
    columns = (
        "year stored_only archive_only equal_days differing_days max_temp_difference"
    )
    expected = [(2023, 1, 0, 1, 1, 2), (2024, 0, 1, 0, 0, None)]
    return Example(stored(rows, responses=responses), columns, expected)


@example
def period_load():
    rows = [make_response_day("2024-02-29", NAN), make_response_day("2024-03-01", 5)]
    responses = [response(body(date_range("2024-02-28", 3), [1, None, 5]))] * 2
    responses += [
        response(
            body(["2020-02-29", "2024-03-01", "2026-12-31"]), batch_seq=2, run_id=2
        )
    ]
    tables = stored(rows, responses=responses, load_runs=[run(1), run(2, "backfill")])
    columns = "run_id received out_of_range superseded inserted updated unchanged"
    return Example(tables, columns, [(1, 3, 1, 1, 0, 0, 1), (2, 3, 1, 0, 1, 1, 0)])


@example
def location_audit():
    names = [
        (1, "Old"),
        (1, " place 1"),
        (2, "Plácé 2"),
        (3, "Plaza 3"),
        (None, "Nowhere"),
    ]
    config = [
        {"entry_id": n, "id": id_, "name": name} for n, (id_, name) in enumerate(names)
    ]
    rows = [day("2024-01-01"), day("2024-01-01", location_id=4)]
    expected = [
        (1, True, True, 1, 0, "variant", False),
        (2, True, True, 0, 0, "same", True),
        (3, True, True, 0, 0, "different", False),
        (4, False, False, 1, 1, None, None),
    ]
    tables = stored(
        rows, place(1), place(2, None, None), place(3), location_config=config
    )
    columns = "location_id configured listed stored_days hidden_days name_match coordinates_match"
    return Example(tables, columns, expected)


@example
def upsert_change_feed():
    rows = make_daily_series("2024-01-01", [NAN, 5, 5])
    batch = [
        reading("2024-01-01", None, 1),
        reading("2024-01-02", NAN, 1, 1, humidity=3),
    ]
    batch += [reading("2024-01-04", None, 1, 2)]
    batch += [reading("2024-01-03", 9, 2), reading(None, 9, 2, 1)]
    expected = [("2024-01-02", "update", 2, 1, 5), ("2024-01-04", "insert", 0, 0, None)]
    columns = "date change changed_measures lost_measures old_temp_mean"
    return Example(stored(rows, weather_batches=batch), columns, expected)


@example
def anomaly_restatement():
    rows = (
        make_yearly_series("01-01", [10, 10])
        + make_yearly_series("02-29", [4])
        + make_yearly_series("03-01", [1, 2])
    )
    batch = [reading("2021-01-01", None, 1), reading("2024-02-29", 6, 1, 1)]
    expected = [("2020-02-29", 0, -1, "baseline"), ("2021-01-01", 0, None, "reading")]
    tables = stored(rows, weather_batches=batch)
    return Example(tables, "date old_anomaly new_anomaly cause", expected)


@example
def monthly_summary_update():
    rows = [*make_daily_series("2023-12-30", [1, 3, 5]), day("2023-06-01", 8)]
    batch = [
        reading(d, t, 1, t) for d, t in zip(date_range("2023-12-30", 4), [3, 1, 5, 6])
    ]
    tables = stored(rows, weather_batches=[*batch, reading("2024-02-29", None, 2)])
    expected = [
        (2023, 6, 8, "unchanged"),
        (2023, 12, 2, "unchanged"),
        (2024, 1, 5.5, "update"),
        (2024, 2, None, "insert"),
    ]
    return Example(tables, "year month avg_temp change", expected)


@example
def moving_stats_update():
    alternate_dates = date_range("2024-01-01", 140)[::2]
    batch = [
        reading(alternate_dates[30], 210, 1),
        reading(alternate_dates[65], 0, 1, 1),
    ]
    expected = [(str(d), 30 * (n < 7), 7) for n, d in enumerate(alternate_dates[30:60])]
    tables = stored([day(d, 0) for d in alternate_dates], weather_batches=batch)
    return Example(tables, "date temp_mean_7d_avg temp_mean_30d_avg", expected)


@example
def weather_as_of():
    cutoff = dt.datetime(2026, 10, 1, tzinfo=dt.UTC)
    after_cutoff = cutoff + dt.timedelta(microseconds=1)
    first_date, second_date, third_date = date_range("2026-09-01", 3)
    versions = [(first_date, 1, 1, cutoff), (second_date, NAN, 1, cutoff)]
    versions += [(first_date, 2, 2, after_cutoff), (second_date, 2, 2, after_cutoff)]
    versions += [(second_date, None, 3, after_cutoff), (third_date, 1, 3, after_cutoff)]
    batches = [reading(d, temp, n, d.day, fetched_at=ts) for d, temp, n, ts in versions]
    expected = [("2026-09-01", 1, 1, True), ("2026-09-02", 1, None, False)]
    return Example(
        {"weather_batches": batches}, "date batch_seq temp_mean revised_since", expected
    )


@example
def revision_by_lag():
    # At 04:00 UTC it is still the day before in Bogotá.
    fetches = [
        (None, NOON.replace(hour=4)),
        (10, NOON),
        (13, NOON),
        (13, NOON + dt.timedelta(1)),
    ]
    batches = [
        reading("2024-03-01", t, n, fetched_at=ts) for n, (t, ts) in enumerate(fetches)
    ]
    expected = [(0, 1, 1, 1, 1, None), (1, 2, 0, 2, 1, 1.5), (2, 1, 0, 0, 0, None)]
    columns = "lag_days readings missing superseded revised mean_abs_revision"
    return Example({"weather_batches": batches * 2}, columns, expected)


@example
def neighbour_check():
    temps = {1: [106, 105, 89], 2: [0, 0, 0], 3: [1, 0, -1], 4: [9, 9, 9], 5: [2, 0]}
    rows = [
        row
        for id_ in temps
        for row in make_daily_series("2024-01-01", temps[id_], location_id=id_)
    ]
    expected = [(1, "2024-01-01", 6, 4, 0.5, 5.5), (1, "2024-01-03", -11, 3, 0, -11)]
    columns = "location_id date departure neighbours neighbour_median residual"
    return Example(stored(rows, *map(place, temps)), columns, expected)


@example
def neighbour_correlation():
    rising = list(range(30))
    temps = {1: rising, 2: rising[::-1], 3: [4.5] * 30, 4: rising[:29], 5: []}
    rows = [
        row
        for id_ in temps
        for row in make_daily_series("2024-01-01", temps[id_], location_id=id_)
    ]
    expected = [(2, 30, 0, -1), (3, 30, 10, None), (4, 29, 0, None), (5, 0, None, None)]
    columns = "neighbour_id shared_days mean_difference correlation"
    return Example(
        stored(rows, *map(place, temps)), columns, expected, "location_id = 1"
    )


@example
def stream_monthly_summary():
    batches = [
        reading(d, t, 1, t) for d, t in zip(date_range("2023-12-30", 3), [1, 2, 3])
    ]
    batches += [reading("2023-12-31", 4.05, 2), reading(None, 9, 2, 1)]
    batches += [reading("2024-01-01", NAN, 2, 2)]
    expected = [(2023, 12, 2, 2.53), (2024, 1, 1, None)]
    return Example(
        stored([], weather_batches=batches), "year month days avg_temp", expected
    )


@example
def stream_latest_conditions():
    alternate_dates = date_range("2024-01-01", 62)[::2]
    batches = [
        reading(d, n, 1, n, precipitation=1) for n, d in enumerate(alternate_dates)
    ]
    batches += [
        reading(alternate_dates[-1], None, 2),
        reading(alternate_dates[0], 999, 3),
    ]
    columns = "date temp_mean temp_mean_7d_avg temp_mean_30d_avg precipitation_7d_sum"
    return Example(
        {"weather_batches": batches}, columns, [("2024-03-01", None, 26.5, 15, 6)]
    )
