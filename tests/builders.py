"""Builders for small test tables. All locations, readings and archive responses are synthetic."""

import datetime as dt
import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas

NAN = float("nan")
NOON = dt.datetime(2024, 3, 2, 17, tzinfo=dt.UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def date(day: str | dt.date | None) -> dt.date | None:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def date_range(start_date: str, num_days: int) -> list[dt.date]:
    return [date(start_date) + dt.timedelta(offset) for offset in range(num_days)]


def arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from a DDL schema and dict rows. Missing columns are null."""
    columns = (column.split() for column in schema.split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema((n, _ARROW_TYPES[t]) for n, t in columns)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def place(id_: int, lat: float | None = 4.0, lon: float | None = -74.0, **more) -> dict:
    return {
        "id": id_,
        "name": f"Plácé {id_}",
        "country": "Aland",
        "lat": lat,
        "lon": lon,
        **more,
    }


def day(
    obs_date, temp_mean: float | None = None, location_id: int = 1, **measures
) -> dict:
    return {
        "location_id": location_id,
        "date": date(obs_date),
        "temp_mean": temp_mean,
        **measures,
    }


def reading(obs_date, temp_mean, batch_seq: int, row_pos: int = 0, **more) -> dict:
    return {
        "fetched_at": NOON,
        **day(obs_date, temp_mean, batch_seq=batch_seq, row_pos=row_pos, **more),
    }


def run(run_id: int, kind: str = "refresh", started_at: dt.datetime = NOON) -> dict:
    return {"run_id": run_id, "kind": kind, "started_at": started_at}


def make_daily_payload(
    days: Sequence, temp_mean: Sequence | None = None, **overrides
) -> dict:
    """Build the seven daily arrays of a valid response, with optional overrides."""
    arrays = {field: [1.5] * len(days) for field in schemas.ARCHIVE_FIELDS.values()}
    if temp_mean is not None:
        arrays["temperature_2m_mean"] = list(temp_mean)
    return {"time": [str(obs_date) for obs_date in days], **arrays, **overrides}


def body(days: Sequence, temp_mean: Sequence | None = None, **overrides) -> str:
    return json.dumps({"daily": make_daily_payload(days, temp_mean, **overrides)})


def response(
    text: str | None, location_id: int = 1, batch_seq: int = 1, **more
) -> dict:
    metadata = {
        "location_id": location_id,
        "batch_seq": batch_seq,
        "run_id": 1,
        "fetched_at": NOON,
    }
    return {**metadata, "http_status": 200, "body": text, **more}


def make_locations_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return frame(spark, schemas.LOCATIONS, rows)


def make_daily_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return frame(spark, schemas.DAILY_WEATHER, rows)


def make_batches_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return frame(spark, schemas.WEATHER_BATCHES, rows)


def make_runs_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return frame(spark, schemas.LOAD_RUNS, rows)


def make_responses_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return frame(spark, schemas.RESPONSES, rows)
