"""Test keyed tables, the warehouse and the shared scratch directory."""

import itertools
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger import schemas
from skyledger.jobs import loading
from skyledger.sources import scratch, staging
from skyledger.sources.folders import Folder
from skyledger.sources.tables import Tables, read_table
from skyledger.sources.warehouse import GRAINS, Warehouse
from tests.builders import (
    make_batches_df,
    make_daily_df,
    date,
    date_range,
    day,
    reading,
    collect_sorted_tuples,
)

STORED = [
    day("2022-06-01", 9),
    day("2023-12-30", 10),
    day("2023-12-31", 11),
    day("2023-12-31", 20, location_id=2),
]
BATCH = [
    reading("2023-12-30", 10.5, 1, 0),
    reading("2023-12-31", None, 1, 1),
    reading("2024-01-01", 12, 1, 2),
    reading("2024-01-01", 13, 1, 3),
]
MERGED = [
    (1, date("2022-06-01"), 9),
    (1, date("2023-12-30"), 10.5),
    (1, date("2023-12-31"), None),
    (1, date("2024-01-01"), 13),
    (2, date("2023-12-31"), 20),
]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def read_temperatures(warehouse):
    return collect_sorted_tuples(
        warehouse.daily.read(), "location_id", "date", "temp_mean"
    )


@pytest.mark.parametrize("grain", GRAINS)
def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, grain
):
    warehouse = Warehouse(spark, str(tmp_path), grain)
    loading.import_days(warehouse, make_daily_df(spark, *STORED))
    unaffected_files = set(
        tmp_path.glob(f"daily_weather/p_{grain}=2022*/*/*/*.parquet")
    )
    for _ in range(2):
        warehouse.daily.upsert(make_batches_df(spark, *BATCH))
        assert read_temperatures(warehouse) == MERGED
    assert unaffected_files and unaffected_files == set(
        tmp_path.glob("daily_weather/*=2022*/*/*/*.parquet")
    )
    assert spark.read.parquet(warehouse.path("daily_weather")).count() == len(MERGED)
    assert not list(tmp_path.glob("_staged/daily_weather/*"))


def inject_crash_after_steps(patch, steps: int) -> None:
    """Allow ``steps`` moves or marker writes, then raise ``SimulatedCrash`` on the next one."""
    counter = itertools.count()

    def with_crash_injection(operation):
        def wrapper(*args):
            if next(counter) == steps:
                raise SimulatedCrash
            operation(*args)

        return wrapper

    patch.setattr(Folder, "move_to", with_crash_injection(Folder.move_to))
    patch.setattr(Folder, "mark", with_crash_injection(Folder.mark))


# Crash points cover three marker writes, moving one file out, moving one in three directories
# deep, adding a new partition, and archiving the staging directory.
@pytest.mark.parametrize("steps", range(10))
def test_write_recovers_from_crash_at_any_step(spark, warehouse, monkeypatch, steps):
    loading.import_days(warehouse, make_daily_df(spark, *STORED))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_after_steps(patch, steps)
        warehouse.daily.upsert(make_batches_df(spark, *BATCH))
    if steps > 1:
        with pytest.raises(RuntimeError, match="middle of a write"):
            warehouse.daily.read()
    else:
        assert warehouse.daily.read().count() == len(STORED)

    warehouse.daily.upsert(make_batches_df(spark, *BATCH, reading("2023-12-30", 99, 2)))
    # Staged data left by the crashed writer must not overwrite the later write.
    warehouse.daily.recover()
    assert read_temperatures(warehouse) == [
        MERGED[0],
        (1, date("2023-12-30"), 99),
        *MERGED[2:],
    ]


@pytest.mark.parametrize("direction", ["out", "in"])
def test_recovers_from_non_atomic_object_store_partition_move(
    spark, tmp_path, monkeypatch, direction
):
    table_dir = Folder(spark, str(tmp_path / "table"))
    original_move = Folder.move_to

    def write_partition(*file_names):
        with staging.staged(table_dir, ["p=1"]) as staging_dir:
            for name in file_names:
                (staging_dir / "p=1").mark(name)

    def crash_mid_move(source, target):
        if (source if direction == "out" else target).path == f"{table_dir.path}/p=1":
            moved_file, copied_file, _ = source.names()
            original_move(source / moved_file, target / moved_file)
            target.mark(copied_file)
            raise SimulatedCrash
        original_move(source, target)

    write_partition("old1", "old2", "old3")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_to", crash_mid_move)
        write_partition("new1", "new2", "new3")
    staging.recover_pending_swaps(table_dir)
    assert (table_dir / "p=1").names() == ["new1", "new2", "new3"]


def test_incomplete_staged_write_is_ignored(spark, warehouse):
    loading.import_days(warehouse, make_daily_df(spark, *STORED))
    partition = "p_year=2023/p_bucket=1/p_recent=1"
    incomplete_path = warehouse.path(f"_staged/daily_weather/abandoned/new/{partition}")
    make_batches_df(spark, reading("2023-12-30", -1, 9)).write.parquet(incomplete_path)
    warehouse.daily.upsert(make_batches_df(spark, *BATCH))
    assert read_temperatures(warehouse) == MERGED


def test_replaced_files_are_archived_not_deleted(spark, warehouse):
    loading.import_days(warehouse, make_daily_df(spark, *STORED))
    warehouse.daily.upsert(make_batches_df(spark, *BATCH))
    (archived_path,) = Path(warehouse.path("_replaced")).glob(
        "daily_weather/*/old-*/p_year=2023*"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(archived_path)), "temp_mean"
    ) == [(10,), (11,)]


def count_rows_by_file(table) -> dict[Path, int]:
    files = Path(table.folder.path).rglob("*.parquet")
    return {file: pq.read_metadata(file).num_rows for file in files}


def count_rows_written(table, updates_df) -> int:
    files_before = count_rows_by_file(table)
    table.upsert(updates_df)
    return sum(
        count
        for file, count in count_rows_by_file(table).items()
        if file not in files_before
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_upsert_write_amplification_is_bounded(spark, warehouse, broadcast_rows):
    year_dates = date_range("2023-01-01", 360)
    ids = range(50)
    daily_df = make_daily_df(
        spark, *(day(obs_date, 0, id_) for id_ in ids for obs_date in year_dates)
    )
    loading.import_days(warehouse, daily_df)
    table = replace(warehouse.daily, broadcast_rows=broadcast_rows)

    def make_batch(batch_seq, location_ids, dates):
        keys = itertools.product(location_ids, dates)
        rows = (
            reading(obs_date, batch_seq, batch_seq, location_id=id_)
            for id_, obs_date in keys
        )
        return make_batches_df(spark, *rows)

    assert count_rows_written(table, make_batch(1, [7], year_dates)) < 0.2 * 50 * 360
    assert count_rows_written(table, make_batch(2, [7], year_dates)) == 360
    assert (
        count_rows_written(table, make_batch(3, ids, date_range("2023-12-25", 3)))
        < 0.1 * 50 * 360
    )
    assert (
        count_rows_written(table, make_batch(4, ids, date_range("2023-12-26", 3)))
        == 50 * 4
    )
    expected = [(0, 49 * 358), (2, 358), (3, 50), (4, 150)]
    assert collect_sorted_tuples(table.read().groupBy("temp_mean").count()) == expected

    assert table.compact() > 0 == table.compact()
    assert len(count_rows_by_file(table)) == len(
        {file.parent for file in count_rows_by_file(table)}
    )
    assert collect_sorted_tuples(table.read().groupBy("temp_mean").count()) == expected


def test_stale_rows_are_reported_without_rewriting_files(spark, warehouse):
    table = warehouse.daily
    assert table.upsert(make_batches_df(spark, reading("2024-01-01", 5, 9))) == 0
    files_before = count_rows_by_file(table)
    late_batch_df = make_batches_df(
        spark, reading("2024-01-01", 4, 8), reading("2024-01-02", 6, 8)
    )
    assert table.upsert(late_batch_df) == 1
    assert files_before.keys() < count_rows_by_file(table).keys()
    assert collect_sorted_tuples(table.read(), "temp_mean") == [(5,), (6,)]
    assert collect_sorted_tuples(
        spark.read.parquet(table.stale_path), "batch_seq", "temp_mean"
    ) == [(8, 4)]


def test_initial_import_deduplicates_days(spark, warehouse):
    loading.import_days(
        warehouse, make_daily_df(spark, day("2024-01-01", 1), day("2024-01-01", 2))
    )
    assert warehouse.daily.read().count() == 1


def test_failed_report_write_preserves_previous_version(spark, warehouse):
    warehouse.write_report("numbers", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.write_report(
            "numbers", spark.range(3).selectExpr("1 / id AS inverse")
        )
    assert spark.read.parquet(warehouse.path("reports/numbers")).count() == 3


READINGS = st.tuples(
    st.integers(1, 2),
    st.sampled_from(date_range("2023-12-30", 4)),
    st.none() | st.integers(0, 3),
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(READINGS, min_size=2, max_size=9), min_size=3, max_size=3),
    st.data(),
)
def test_upserts_are_order_independent(spark, tmp_path_factory, batches, data):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("ordered")))
    for batch_seq, batch in data.draw(st.permutations(list(enumerate(batches)))):
        rows = (
            reading(obs_date, temp, batch_seq, row_pos, location_id=id_)
            for row_pos, (id_, obs_date, temp) in enumerate(batch)
        )
        warehouse.daily.upsert(make_batches_df(spark, *rows))
    latest_by_key = {
        (id_, obs_date): temp for batch in batches for id_, obs_date, temp in batch
    }
    assert read_temperatures(warehouse) == [
        (*key, latest_by_key[key]) for key in sorted(latest_by_key)
    ]


def test_import_does_not_overwrite_upserted_rows(spark, warehouse):
    warehouse.daily.upsert(make_batches_df(spark, *BATCH))
    loading.import_days(warehouse, make_daily_df(spark, *STORED))
    assert read_temperatures(warehouse) == MERGED


def test_warehouse_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "reports").mkdir()
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        Warehouse(spark, str(tmp_path))


def test_reopened_warehouse_keeps_partition_layout(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "day", buckets=3)
    reopened = Warehouse(spark, str(tmp_path), "year")
    assert (reopened.grain, reopened.buckets) == ("day", 3)


def test_warehouse_can_be_read_as_input_tables(spark, warehouse):
    daily_df = make_daily_df(spark, *STORED)
    loading.import_days(warehouse, daily_df)
    assert collect_sorted_tuples(
        Tables(spark, warehouse.root.path).daily
    ) == collect_sorted_tuples(daily_df)


def test_csv_input_preserves_quotes_and_line_breaks(spark, tmp_path):
    path = tmp_path / "places.csv"
    path.write_text(
        'id,name,country,lat,lon\n1,"A ""b"",\né",,1.5,\n', encoding="utf-8"
    )
    locations_df = read_table(spark, str(path), schemas.LOCATIONS)
    assert collect_sorted_tuples(locations_df) == [(1, 'A "b",\né', None, 1.5, None)]


def make_fake_session(master: str, checkpoint_dir: str | None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_cluster_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_fake_session("yarn", "hdfs:///shared")
    assert scratch.new_scratch_path(session).startswith("hdfs:///shared/")
    assert recorded_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    session, _ = make_fake_session("yarn", None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(session)
