"""Streaming queries over archive API responses: continuous upsert and fetch health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    isnull,
    pmod,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions.dates import utc_date, utc_hour
from skyledger.operators.responses import validate_responses, explode_days
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.scratch import cached
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.landing import Landing

_FETCH_SCHEMA = "location_id BIGINT, batch_seq BIGINT, fetched_at TIMESTAMP"


def response_status_table(warehouse: Warehouse) -> KeyedTable:
    """Return the status table: one row per streamed response, with its record count or error."""
    schema = f"{_FETCH_SCHEMA}, run_id BIGINT, records BIGINT, error_kind STRING, error STRING"
    partitioning = warehouse.by_period(utc_date("fetched_at"), "day")
    return warehouse.table("response_status", schema, schemas.FETCH_KEY, partitioning)


def fetch_health_table(warehouse: Warehouse) -> KeyedTable:
    """Return the fetch health table: one row per UTC hour with at least one fetch."""
    schema = (
        "hour_start TIMESTAMP, fetches BIGINT, transport_failures BIGINT, http_failures BIGINT, "
        "throttled BIGINT, avg_elapsed_ms DOUBLE, alert BOOLEAN"
    )
    partitioning = warehouse.by_period(utc_date("hour_start"))
    return warehouse.table("fetch_health", schema, ("hour_start",), partitioning)


def start_upsert_stream(warehouse: Warehouse, source: Landing) -> StreamingQuery:
    """Upsert readings from valid responses into the daily table, allowing out-of-order arrival."""
    status_table = response_status_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(validate_responses(batch_df).drop("body")) as validated_df:
            warehouse.daily.upsert(explode_days(validated_df))
            status_table.insert_new(validated_df)

    stream_df = source.read(warehouse.spark, schemas.RESPONSES)
    return source.follow(stream_df, process_batch, warehouse, "upsert")


def start_fetch_health_stream(warehouse: Warehouse, source: Landing) -> StreamingQuery:
    """Maintain hourly health metrics from a deduplicated fetch log that omits response bodies.

    The log is partitioned by hour, so each micro-batch reads and aggregates only affected hours.
    """
    log_schema = f"{_FETCH_SCHEMA}, answered_status INT, elapsed_ms INT"
    hour_of_day = pmod(floor(unix_seconds("fetched_at") / 3600), 24)
    partitioning = {
        **warehouse.by_period(utc_date("fetched_at"), "day"),
        "p_hour": hour_of_day,
    }
    fetch_log = warehouse.table(
        "fetch_log", log_schema, schemas.FETCH_KEY, partitioning
    )
    health_table = fetch_health_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        fetch_log.insert_new(batch_df)
        health_table.merge(_aggregate_hourly_health(fetch_log.read_near(batch_df)))

    status = when(isnull("transport_error"), col("http_status"))
    stream_df = (
        source.read(warehouse.spark, schemas.RESPONSES)
        .withColumn("answered_status", status)
        .select(*fetch_log.columns)
    )
    return source.follow(stream_df, process_batch, warehouse, "fetch_health")


def _aggregate_hourly_health(fetches_df: DataFrame) -> DataFrame:
    """Aggregate fetch metrics by UTC hour, setting ``alert`` if the failure rate exceeds 20%."""
    status = col("answered_status")
    hourly_df = fetches_df.groupBy(utc_hour("fetched_at").alias("hour_start")).agg(
        count("*").alias("fetches"),
        count_if(status.isNull()).alias("transport_failures"),
        count_if(status >= 400).alias("http_failures"),
        count_if(status == 429).alias("throttled"),
        avg("elapsed_ms").alias("avg_elapsed_ms"),
    )
    failure_count = col("transport_failures") + col("http_failures")
    return hourly_df.withColumn("alert", 5 * failure_count > col("fetches"))
