"""Streaming tests for restarts, replays and late data. Hand-written API responses are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger import schemas
from skyledger.jobs import loading
from skyledger.plans import streams_sql
from skyledger.plans.workspace import stored_days
from skyledger.sources.tables import Tables
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import readings, responses
from skyledger.streaming.landing import Landing
from tests.awkward_tables import write_edge_case_tables
from tests.builders import (
    NOON,
    arrow_table,
    body,
    make_daily_df,
    date_range,
    day,
    make_locations_df,
    place,
    reading,
    response,
    collect_sorted_tuples,
)
from tests.comparison import assert_matches_sql

# Stream name -> (source table, start function, result reader, SQL for the expected result).
STREAMS = {
    "upsert": (
        "responses",
        lambda warehouse, landing, _: responses.start_upsert_stream(warehouse, landing),
        stored_days,
        streams_sql.STREAMING_UPSERT,
    ),
    "fetch_health": (
        "responses",
        lambda warehouse, landing, _: responses.start_fetch_health_stream(
            warehouse, landing
        ),
        lambda warehouse: responses.fetch_health_table(warehouse).read(),
        streams_sql.STREAM_FETCH_HEALTH,
    ),
    "monthly_summary": (
        "weather_batches",
        lambda warehouse, landing, tables: readings.start_monthly_summary_stream(
            warehouse, landing, lambda: tables.locations
        ),
        lambda warehouse: readings.live_summary_table(warehouse).read(),
        streams_sql.STREAM_MONTHLY_SUMMARY,
    ),
    "latest_conditions": (
        "weather_batches",
        lambda warehouse, landing, _: readings.start_latest_conditions_stream(
            warehouse, landing
        ),
        lambda warehouse: readings.latest_conditions_table(warehouse)
        .read()
        .drop("recent"),
        streams_sql.STREAM_LATEST_CONDITIONS,
    ),
    "anomaly_alerts": (
        "weather_batches",
        lambda warehouse, landing, tables: readings.start_anomaly_alerts_stream(
            warehouse, landing, tables.daily
        ),
        lambda warehouse: readings.alert_table(warehouse).read(),
        streams_sql.STREAM_ANOMALY_ALERTS,
    ),
}


class CrashingWarehouse(Warehouse):
    """Fails right after a table write, before the stream can commit the batch to its checkpoint."""

    def refresh(self):
        raise RuntimeError("stopped")


@pytest.fixture
def landing(tmp_path) -> Landing:
    (tmp_path / "landing").mkdir()
    return Landing(str(tmp_path / "landing"), batch_bytes=1)


def write_landing_file(landing: Landing, table) -> None:
    file_index = len(list(Path(landing.path).iterdir()))
    pq.write_table(table, Path(landing.path, f"arrival-{file_index}.parquet"))


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root.path).rglob("*.parquet"))


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, tmp_path, landing, name
):
    source, start_stream, read_result, expected_sql = STREAMS[name]
    tables = Tables(spark, write_edge_case_tables(tmp_path))
    root = str(tmp_path / "warehouse")
    warehouse = Warehouse(spark, root, "year" if name == "upsert" else "day")
    if name == "upsert":
        loading.import_days(warehouse, tables.daily)
    rows = pq.read_table(tables.path(source))
    first, second, third = (rows.take(np.arange(n, rows.num_rows, 3)) for n in range(3))

    write_landing_file(landing, first)
    start_stream(warehouse, landing, tables).awaitTermination()
    write_landing_file(landing, second)
    with pytest.raises(StreamingQueryException, match="stopped"):
        start_stream(CrashingWarehouse(spark, root), landing, tables).awaitTermination()
    write_landing_file(landing, third.slice(1))
    write_landing_file(landing, third.slice(0, 1))
    start_stream(warehouse, landing, tables).awaitTermination()
    assert_matches_sql(read_result(warehouse), expected_sql, tables.folder)

    files_before = list_data_files(warehouse)
    start_stream(warehouse, landing, tables).awaitTermination()
    assert list_data_files(warehouse) == files_before


def test_late_arriving_older_fetch_does_not_overwrite_correction(warehouse, landing):
    older = response(body(date_range("2024-02-28", 3), [13.2, None, 13]), batch_seq=1)
    newer = response(body(date_range("2024-02-29", 3), [13.6, 13.1, 12.8]), batch_seq=2)
    for batch in ([newer], [older, newer, response("{", batch_seq=3)]):
        write_landing_file(landing, arrow_table(schemas.RESPONSES, batch))
        responses.start_upsert_stream(warehouse, landing).awaitTermination()

    stored_rows = collect_sorted_tuples(warehouse.daily.read(), "date", "temp_mean")
    assert [temp for _, temp in stored_rows] == [13.2, 13.6, 13.1, 12.8]
    status_df = responses.response_status_table(warehouse).read()
    assert collect_sorted_tuples(status_df, "batch_seq", "records", "error_kind") == [
        (1, 3, None),
        (2, 3, None),
        (3, None, "API error"),
    ]


def test_alert_baselines_are_not_recomputed_on_restart(spark, warehouse, landing):
    for batch_seq, baseline_temp in enumerate([10, 15]):
        history_df = make_daily_df(
            spark, *(day(f"{year}-07-01", baseline_temp) for year in (2020, 2021, 2022))
        )
        write_landing_file(
            landing,
            arrow_table(
                schemas.WEATHER_BATCHES, [reading("2024-07-01", 15, batch_seq)]
            ),
        )
        readings.start_anomaly_alerts_stream(
            warehouse, landing, history_df
        ).awaitTermination()
    assert collect_sorted_tuples(
        readings.alert_table(warehouse).read(), "temp_anomaly"
    ) == [(5,), (5,)]


def test_polling_stream_processes_new_files_while_running(warehouse, landing):
    stream = responses.start_fetch_health_stream(
        warehouse, Landing(landing.path, "200 milliseconds")
    )
    try:
        stream.processAllAvailable()
        write_landing_file(
            landing, arrow_table(schemas.RESPONSES, [response(None, http_status=429)])
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    health_df = responses.fetch_health_table(warehouse).read()
    assert collect_sorted_tuples(health_df, "throttled", "alert") == [(1, True)]


def corrupt_files(files) -> None:
    """Overwrite files with invalid Parquet data so that any job reading them fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_text("not Parquet")


def test_alert_stream_prunes_baseline_partitions_by_day(
    shuffling_spark, tmp_path, landing
):
    warehouse = Warehouse(shuffling_spark, str(tmp_path / "warehouse"))
    july_rows = (
        day(f"{year}-07-0{n}", 10) for year in (2020, 2021, 2022) for n in (1, 2, 3)
    )
    history_df = make_daily_df(shuffling_spark, *july_rows)
    readings.start_anomaly_alerts_stream(
        warehouse, landing, history_df
    ).awaitTermination()
    corrupt_files(
        Path(warehouse.report_path("alert_baselines")).glob(
            "month=7/day=[13]/*.parquet"
        )
    )

    write_landing_file(
        landing, arrow_table(schemas.WEATHER_BATCHES, [reading("2024-07-02", 4, 1)])
    )
    readings.start_anomaly_alerts_stream(
        warehouse, landing, history_df
    ).awaitTermination()
    assert collect_sorted_tuples(
        readings.alert_table(warehouse).read(), "temp_anomaly"
    ) == [(-6,)]


def test_fetch_health_stream_prunes_log_partitions_by_hour(
    shuffling_spark, tmp_path, landing
):
    warehouse = Warehouse(shuffling_spark, str(tmp_path / "warehouse"))
    hourly_rows = [
        response("", batch_seq=n, fetched_at=NOON.replace(hour=n)) for n in (1, 2, 3)
    ]
    write_landing_file(landing, arrow_table(schemas.RESPONSES, hourly_rows))
    responses.start_fetch_health_stream(warehouse, landing).awaitTermination()
    corrupt_files(Path(warehouse.path("fetch_log")).glob("*/p_hour=[13]/*.parquet"))

    write_landing_file(
        landing,
        arrow_table(
            schemas.RESPONSES, [hourly_rows[1], hourly_rows[1] | {"batch_seq": 9}]
        ),
    )
    responses.start_fetch_health_stream(warehouse, landing).awaitTermination()
    health_rows = collect_sorted_tuples(
        responses.fetch_health_table(warehouse).read(), "hour_start", "fetches"
    )
    assert [fetches for _, fetches in health_rows] == [1, 2, 1]


def test_monthly_summary_stream_picks_up_dimension_updates(spark, warehouse, landing):
    stream = readings.start_monthly_summary_stream(
        warehouse, Landing(landing.path, "200 milliseconds")
    )
    try:
        for month, name in [(1, "First"), (2, "Renamed")]:
            warehouse.locations.merge(make_locations_df(spark, place(1, name=name)))
            new_reading = reading(f"2024-0{month}-01", 5, 1)
            write_landing_file(
                landing, arrow_table(schemas.WEATHER_BATCHES, [new_reading])
            )
            stream.processAllAvailable()
    finally:
        stream.stop()
    summary_df = readings.live_summary_table(warehouse).read()
    assert collect_sorted_tuples(summary_df, "month", "location_name") == [
        (1, "First"),
        (2, "Renamed"),
    ]
