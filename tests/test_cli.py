"""End-to-end CLI tests, from an empty warehouse to published views, using a fake archive API."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from skyledger import cli, schemas
from skyledger.jobs import fetching
from skyledger.sources import archive
from tests.builders import (
    arrow_table,
    body,
    date_range,
    day,
    place,
    reading,
    response,
    run,
    collect_sorted_tuples,
)

ARCHIVE_ARGS = ("--archive-url", "https://archive.invalid", "--tasks", 1)


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    def fake_transport(params, timeout):
        if params["latitude"] < 0:
            return 503, "busy"
        start, end = (
            dt.date.fromisoformat(params[key]) for key in ("start_date", "end_date")
        )
        days = [str(start + dt.timedelta(n)) for n in range((end - start).days + 1)]
        metrics = dict.fromkeys(params["daily"].split(","), [len(days)] * len(days))
        return 200, json.dumps({"daily": {"time": days, **metrics}})

    monkeypatch.setattr(archive, "http_transport", lambda url: fake_transport)
    root = str(tmp_path / "warehouse")
    return lambda name, *options: cli.main(
        [name, root, *map(str, options)], spark.newSession()
    )


@pytest.fixture
def table(tmp_path):
    """Return a helper that writes rows to a new Parquet file and returns its path."""

    def write(schema, *rows):
        path = tmp_path / f"input-{len(list(tmp_path.iterdir()))}.parquet"
        pq.write_table(arrow_table(schema, rows), path)
        return path

    return write


def test_end_to_end_from_location_config_to_published_views(spark, tmp_path, command):
    config = tmp_path / "config.csv"
    config.write_text("entry_id,id,name,lat,lon\n1,1,North,5,5\n")
    assert command("sync-locations", "--config", config) == 0
    assert (
        command(
            "backfill", *ARCHIVE_ARGS, "--start", "2024-01-01", "--end", "2024-01-10"
        )
        == 0
    )

    config.write_text("entry_id,id,name,lat,lon\n2,2,South,-5,5\n")
    assert command("sync-locations", "--config", config) == 0
    assert command("refresh", *ARCHIVE_ARGS, "--as-of", "2024-01-12") == 1
    assert command("refresh", *ARCHIVE_ARGS, "--resume", 2) == 1

    statement = "SELECT run_id, location, records, error FROM load_status"
    assert command("sql", statement, "--output", tmp_path / "statuses") == 0
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "statuses"))) == [
        (1, "North", 10, None),
        (2, "North", 3, None),
        (2, "South", None, "API error: HTTP 503"),
    ]
    assert command("publish") == 0
    monthly_df = spark.read.parquet(
        str(tmp_path / "warehouse/reports/vw_weather_yoy_monthly")
    )
    assert collect_sorted_tuples(
        monthly_df, "location_name", "total_precipitation"
    ) == [("North", 8 * 10 + 3 * 3)]

    options = [
        "--data",
        str(tmp_path / "warehouse"),
        "--output",
        str(tmp_path / "runs"),
    ]
    assert cli.main(["query", "run_summary", *options], spark) == 0
    summary_df = spark.read.parquet(str(tmp_path / "runs"))
    # The query evaluates all runs against current locations, so South also fails the backfill.
    assert collect_sorted_tuples(summary_df, "kind", "records", "failed") == [
        ("backfill", 10, 1),
        ("refresh", 3, 1),
    ]

    landing_dir = tmp_path / "warehouse/responses"
    assert command("follow", "--landing", landing_dir, "--stream", "fetch-health") == 0
    health_df = spark.read.parquet(str(tmp_path / "warehouse/fetch_health"))
    assert tuple(health_df.groupBy().sum("fetches", "http_failures").first()) == (3, 1)


def test_resumed_run_loads_original_period(spark, tmp_path, command, monkeypatch):
    config = tmp_path / "config.csv"
    config.write_text("entry_id,id,name,lat,lon\n1,1,North,5,5\n")
    command("sync-locations", "--config", config)

    def interrupt_load(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fetching, "load", interrupt_load)
        command(
            "backfill", *ARCHIVE_ARGS, "--start", "2019-05-01", "--end", "2019-05-04"
        )
    assert command("backfill", *ARCHIVE_ARGS, "--resume", 1) == 0
    daily_df = spark.read.parquet(str(tmp_path / "warehouse/daily_weather"))
    assert collect_sorted_tuples(daily_df, "date") == [
        (date,) for date in date_range("2019-05-01", 4)
    ]


def test_fetches_and_corrections_apply_in_sequence_order(
    spark, tmp_path, command, table, capsys
):
    target_date = "2024-03-01"
    backfill_args = (
        "backfill",
        *ARCHIVE_ARGS,
        "--start",
        "2024-02-29",
        "--end",
        target_date,
    )

    def run_and_read_temp(*args):
        assert command(*args) == 0
        daily_df = spark.read.parquet(str(tmp_path / "warehouse/daily_weather"))
        return daily_df.filter(f"date = '{target_date}'").first().temp_mean

    def write_batch(temp, batch_seq):
        return table(schemas.WEATHER_BATCHES, reading(target_date, temp, batch_seq))

    def write_response(temp, batch_seq):
        return table(
            schemas.RESPONSES,
            response(body([target_date], [temp]), batch_seq=batch_seq, run_id=50),
        )

    command("import-tables", "--locations", table(schemas.LOCATIONS, place(1)))
    assert run_and_read_temp(*backfill_args) == 2
    assert run_and_read_temp("upsert", "--batches", write_batch(91, 1)) == 91
    runs_path = table(schemas.LOAD_RUNS, run(50))
    assert (
        run_and_read_temp(
            "load", "--runs", runs_path, "--responses", write_response(92, 2)
        )
        == 92
    )
    assert run_and_read_temp(*backfill_args) == 2
    assert run_and_read_temp("follow", "--landing", write_response(93, 3)) == 93

    capsys.readouterr()
    assert run_and_read_temp("backfill", *ARCHIVE_ARGS, "--resume", 2) == 93
    assert run_and_read_temp("upsert", "--batches", write_batch(90, 0)) == 93
    assert capsys.readouterr().out.count("1 stale days") == 2


def test_load_filters_by_period_and_counts_out_of_range_days(
    spark, tmp_path, command, table, capsys
):
    days = date_range("2026-07-28", 3)
    responses_path = table(schemas.RESPONSES, response(body(days)))
    load_args = (
        "load",
        "--runs",
        table(schemas.LOAD_RUNS, run(1, "backfill")),
        "--responses",
        responses_path,
    )
    command("import-tables", "--locations", table(schemas.LOCATIONS, place(1)))
    command(*load_args)
    assert "2 days left out" in capsys.readouterr().out

    command(*load_args, "--end", "2026-12-31")
    assert spark.read.parquet(str(tmp_path / "warehouse/daily_weather")).count() == 3
    day_counts_df = spark.read.parquet(str(tmp_path / "warehouse/reports/day_accounts"))
    assert collect_sorted_tuples(
        day_counts_df, "received", "out_of_range", "inserted", "unchanged"
    ) == [(3, 0, 2, 1)]


def test_import_rejects_daily_rows_with_null_keys(command, table):
    with pytest.raises(ValueError, match="without location_id or date"):
        command("import-tables", "--daily", table(schemas.DAILY_WEATHER, day(None, 5)))


def test_resume_rejects_unknown_run(command):
    with pytest.raises(ValueError, match="no refresh run 7"):
        command("refresh", *ARCHIVE_ARGS, "--resume", 7)


def test_builtin_query_exports_to_csv(spark, data_dir, tmp_path):
    output = str(tmp_path / "overview")
    options = ["--data", data_dir, "--output", output, "--format", "csv"]
    assert cli.main(["query", "location_overview", *options], spark) == 0
    assert spark.read.csv(output, header=True).columns[:2] == [
        "location_id",
        "location_name",
    ]
