"""Tests for request planning and fetching to the landing zone, using fake transports."""

import datetime as dt
import io
import urllib.error
import urllib.request
import uuid

import pytest

from skyledger.operators import runs
from skyledger.sources import archive
from tests.builders import (
    date,
    make_locations_df,
    place,
    run,
    make_runs_df,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("started_at", "days", "period"),
    [
        ("2024-03-02T05:00:00Z", 3, ("2024-02-28", "2024-03-01")),
        ("2024-03-02T04:59:59Z", 3, ("2024-02-27", "2024-02-29")),
        ("2023-03-02T12:00:00Z", 3, ("2023-02-27", "2023-03-01")),
        ("2000-01-02T12:00:00Z", 3, ("1999-12-30", "2000-01-01")),
        ("2024-03-02T12:00:00Z", 1, ("2024-03-01", "2024-03-01")),
    ],
)
def test_refresh_period_ends_on_previous_local_day(spark, started_at, days, period):
    runs_df = make_runs_df(
        spark, run(1, started_at=dt.datetime.fromisoformat(started_at))
    )
    planned_df = runs.plan_runs(runs_df, lookback_days=days)
    assert collect_sorted_tuples(planned_df, "start_date", "end_date") == [
        tuple(map(date, period))
    ]


def test_plan_runs_rejects_invalid_periods(spark):
    with pytest.raises(ValueError, match="lookback"):
        runs.plan_runs(make_runs_df(spark), lookback_days=0)
    with pytest.raises(ValueError, match="after its end"):
        runs.plan_runs(make_runs_df(spark), date("2024-01-02"), date("2024-01-01"))


def test_fetch_sends_each_request_once_and_records_failures(spark, tmp_path):
    request_log_dir = tmp_path / "sent"
    request_log_dir.mkdir()

    def fake_transport(params, timeout):
        (request_log_dir / uuid.uuid4().hex).touch()
        if params["latitude"] == 2:
            raise ConnectionResetError("gone")
        return 200, f"{timeout} {params['end_date']} {params['timezone']}"

    def fetch_locations(*locations):
        planned_df = runs.plan_runs(make_runs_df(spark, run(1)))
        requests_df = runs.build_request_table(
            make_locations_df(spark, *locations), planned_df
        )
        return archive.fetch_to_landing(
            requests_df, fake_transport, str(tmp_path / "landing"), tasks=2
        )

    responses_df = fetch_locations(
        place(1, lat=1.0), place(2, lat=2.0), place(3, lat=None)
    )
    assert collect_sorted_tuples(archive.with_failure_flag(responses_df)) == [
        (1, 200, "30 2024-03-01 America/Bogota", None, False),
        (2, None, None, "ConnectionResetError: gone", True),
    ]
    assert responses_df.count() == len(list(request_log_dir.iterdir())) == 2

    resumed_df = fetch_locations(place(1, lat=1.0), place(2, lat=2.0), place(4))
    assert resumed_df.count() == len(list(request_log_dir.iterdir())) == 3


def test_interrupted_fetch_keeps_completed_slices_and_resumes_remaining(
    spark, tmp_path
):
    request_log_dir = tmp_path / "sent"
    landing_dir = str(tmp_path / "landing")
    request_log_dir.mkdir()

    def fake_transport(params, timeout):
        (request_log_dir / uuid.uuid4().hex).touch()
        if len(list(request_log_dir.iterdir())) == 40:
            raise SystemExit("the worker is gone")
        return 200, "{}"

    planned_df = runs.plan_runs(make_runs_df(spark, run(1)))
    requests_df = runs.build_request_table(
        make_locations_df(spark, *map(place, range(40))), planned_df
    )
    with pytest.raises(Exception, match="the worker is gone"):
        archive.fetch_to_landing(
            requests_df, fake_transport, landing_dir, tasks=1, connections_per_task=1
        )
    committed_count = spark.read.parquet(landing_dir).count()
    assert 20 < committed_count < 40

    responses_df = archive.fetch_to_landing(
        requests_df, fake_transport, landing_dir, tasks=1
    )
    assert collect_sorted_tuples(responses_df, "location_id") == [
        (id_,) for id_ in range(40)
    ]
    assert len(list(request_log_dir.iterdir())) == 40 + (40 - committed_count)


def test_http_transport_returns_http_errors_as_responses(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        raise urllib.error.HTTPError(
            url, 429, "slow down", None, io.BytesIO("é".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = archive.http_transport("https://archive.invalid/days?plan=free")
    assert transport({"daily": "a,b", "latitude": -1.5}, 30) == (429, "é")
    assert calls == [
        ("https://archive.invalid/days?plan=free&daily=a%2Cb&latitude=-1.5", 30)
    ]
