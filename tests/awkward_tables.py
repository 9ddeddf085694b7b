"""A full set of small input tables covering the edge cases that the jobs must handle.

All data here, including the corrupted response bodies, is synthetic.
"""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from skyledger import schemas
from tests.builders import (
    NAN,
    arrow_table,
    make_daily_payload,
    date_range,
    day,
    place,
    reading,
    response,
    run,
)

LOWEST_ID = -(2**63)
HIGHEST_ID = 2**63 - 1
UNLISTED_ID = 77

SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "location_config": schemas.LOCATION_CONFIG,
    "daily_weather": schemas.DAILY_WEATHER,
    "load_runs": schemas.LOAD_RUNS,
    "responses": schemas.RESPONSES,
    "weather_batches": schemas.WEATHER_BATCHES,
}

LOCATIONS = [
    place(LOWEST_ID, 10.0, 179.99, name=' "Quoted", spaced '),
    place(0, 10.01, -179.98, name=None, country=None),
    place(1, 89.99, 20.0, name="Café"),
    place(2, 89.97, -161.0, country="aland"),
    place(3, -0.5, -0.5, name="Twin"),
    place(4, -0.5, -0.5, name="Twin", country=None),
    place(5, None, 3.0, country="Aland "),
    place(6, 95.0, 3.0),
    place(7, -33.3, 18.1, country=""),
    place(8, -0.55, -0.43),
    place(HIGHEST_ID, 51.2, 0.3),
]
IDS = [location["id"] for location in LOCATIONS] + [UNLISTED_ID]

CONFIG = [
    dict(zip(("entry_id", "id", "name", "lat", "lon"), (entry_id, *entry)))
    for entry_id, entry in enumerate(
        [
            (1, " CAFÉ ", 89.99, 20.0),
            (0, "Named at last", 10.01, -179.98),
            (3, "Moved", 1.0, 1.0),
            (3, "Twin", -0.5, -0.5),
            (4, "Valid but older", 2.0, 2.0),
            (4, "   ", 2.0, 2.0),
            (5, None, None, 3.0),
            (6, "Plácé 6", 95.0, 3.0),
            (7, "\t", -90.0, 180.0),
            (None, "Nobody", 1.0, 1.0),
            (UNLISTED_ID, "New", 7.0, 7.0),
            (78, "Never valid", 0.0, 181.0),
        ]
    )
]


def _at(timestamp: str) -> dt.datetime:
    return dt.datetime.fromisoformat(timestamp).replace(tzinfo=dt.UTC)


RUNS = [
    run(90, "backfill", _at("2026-12-20 15:00")),
    run(8, "refresh", _at("2026-12-21 04:59:59")),
    run(7, "refresh", _at("2026-12-21 05:00")),
    run(3, "refresh", _at("2026-12-21 05:00")),
    run(50, "audit", _at("2026-12-22 06:00")),
    run(12, "refresh", _at("2026-12-28 06:00")),
    run(11, "refresh", _at("2026-12-31 06:00")),
    run(13, "refresh", _at("2027-01-02 06:00")),
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    tables = {
        "locations": LOCATIONS,
        "location_config": CONFIG,
        "daily_weather": _days(rng),
        "load_runs": [*RUNS, run(14, "backfill", _at("2027-01-03 06:00"))],
        "responses": _random_responses(rng),
        "weather_batches": _random_batches(rng),
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            table = arrow_table(SCHEMAS[name], shuffled[part::2])
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(arrow_table(schema, []), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_measures(rng: random.Random) -> dict:
    """Sample measures from a small set of values, giving frequent ties and occasional outliers."""
    values = [None, NAN, 101.0, 20.1, 10.1, 7.5, -2.5, 0.0, -0.0, 0.005, 1.015, 1.0]
    weights = [4, 4, 1, 2, 6, 8, 10, 10, 5, 10, 10, 30]
    return dict(
        zip(schemas.MEASURES, rng.choices(values, weights, k=len(schemas.MEASURES)))
    )


def _days(rng: random.Random) -> list[dict]:
    dates_by_location = {
        LOWEST_ID: date_range("2019-12-01", 1600),
        0: date_range("2020-01-01", 400) + date_range("2023-02-01", 400),
        1: date_range("2023-01-01", 500),
        4: date_range("2022-06-01", 700),
        5: date_range("1969-12-25", 14),
        6: date_range("2024-02-29", 1),
        UNLISTED_ID: date_range("2024-01-01", 137),
    }
    rows = [
        day(obs_date, location_id=id_, **_random_measures(rng))
        for id_, dates in dates_by_location.items()
        for obs_date in dates
        if obs_date in (dates[0], dates[-1]) or rng.random() > 0.04
    ]
    constant = dict.fromkeys(schemas.MEASURES, 25.3) | {"precipitation": 0.0}
    rows += [
        day(obs_date, location_id=3, **constant)
        for obs_date in date_range("2020-01-01", 1598)
    ]
    rows += [
        day(obs_date, location_id=HIGHEST_ID)
        for obs_date in date_range("2024-04-01", 45)
    ]
    return rows


def _random_responses(rng: random.Random) -> list[dict]:
    rows = []
    for batch_seq in rng.sample(range(-50, 10_000), 170):
        load_run = rng.choice(RUNS)
        start_date = load_run["started_at"].date() - dt.timedelta(rng.randint(2, 5))
        dates = date_range(
            "2026-07-20" if load_run["kind"] == "backfill" else str(start_date), 12
        )
        sampled_dates = rng.choices(dates, k=rng.randint(1, 12))
        payload = make_daily_payload(
            sampled_dates, rng.choices([None, 3, 10.1, -0.05], k=len(sampled_dates))
        )
        payload |= rng.choice(
            [{}] * 8
            + [
                {"precipitation_sum": value}
                for value in (None, [], "1", ["1"] * len(sampled_dates))
            ]
            + [
                {"time": ["2026-02-30"] * len(sampled_dates)},
                {"Time": None},
                {"sky": [1] * 20},
            ]
        )
        units = rng.choice(
            [{"time": "iso8601", "precipitation_sum": None}, {"sky": "°"}, None]
        )
        text = json.dumps(
            {"daily_units": units, "daily": payload}, indent=rng.choice([None, 1])
        )
        text = rng.choice(
            [text] * 12 + [text[:-1], text + "]", "[]", '{"daily":7}', "", None]
        )
        error_fields = rng.choice(
            [{}] * 12
            + [{"http_status": status} for status in (None, 399, 400, 429)]
            + [{"transport_error": "", "http_status": 429}]
        )
        metadata = {
            "run_id": load_run["run_id"],
            "fetched_at": load_run["started_at"]
            + dt.timedelta(minutes=rng.randint(0, 90)),
            "elapsed_ms": rng.choice([None, 5, 2**31 - 1]),
        }
        row = response(text, rng.choice(IDS), batch_seq, **metadata, **error_fields)
        rows += [row] * rng.choice([1, 1, 3])
    return rows


def _random_batches(rng: random.Random) -> list[dict]:
    rows, baseline = [], _random_measures(rng)
    for batch_seq in rng.sample(range(-50, 10_000), 200):
        id_ = rng.choice([*IDS, 1, 1, 1])
        start_date = rng.choice(["2023-12-29", "2024-02-27"])
        fetched_at = _at("2026-10-01 00:00") + dt.timedelta(hours=rng.randint(-8, 8))
        for row_pos, obs_date in enumerate(
            rng.choices(date_range(start_date, 6), k=rng.randint(1, 6))
        ):
            measures = rng.choice(
                [baseline, baseline, _random_measures(rng), {"temp_mean": None}]
            )
            row = reading(
                None if rng.random() < 0.03 else obs_date,
                batch_seq=batch_seq,
                row_pos=row_pos,
                location_id=id_,
                fetched_at=fetched_at,
                **measures,
            )
            rows += [row] * rng.choice([1, 1, 2])
    return rows
