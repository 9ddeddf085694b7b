"""Streaming queries over daily readings: live monthly summary, latest conditions and alerts.

Rows with a null date are dropped; the rest of their batch is still processed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions.dates import calendar_day
from skyledger.operators import views
from skyledger.operators.keys import get_top_n_per_key
from skyledger.operators.restatements import (
    filter_to_months,
    month_bounds,
    get_affected_months,
)
from skyledger.operators.skew import prepare_lookup, filter_by_keys
from skyledger.operators.upsert import get_latest_readings
from skyledger.schemas import DAY_KEY, FETCH_KEY, MEASURES, READING_ORDER
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.landing import Landing

_READING_COLUMNS = ("date", *MEASURES, *READING_ORDER)


def live_summary_table(warehouse: Warehouse) -> KeyedTable:
    """Return the monthly summary table for streamed daily readings."""
    return warehouse.month_table(
        "live_monthly_summary", f"{schemas.MONTHLY_SUMMARY}, days BIGINT"
    )


def latest_conditions_table(warehouse: Warehouse) -> KeyedTable:
    """Return the latest conditions table, with one row per location.

    ``recent`` contains the readings used to compute the trailing statistics.
    """
    daily_schema = f"date DATE, {schemas.MEASURE_COLUMNS}"
    schema = (
        f"location_id BIGINT, {daily_schema}, {schemas.TRAILING_COLUMNS}, "
        f"recent ARRAY<STRUCT<{daily_schema}, batch_seq BIGINT, row_pos INT>>"
    )
    partitioning = warehouse.by_location("location_id")
    return warehouse.table("latest_conditions", schema, ("location_id",), partitioning)


def alert_table(warehouse: Warehouse) -> KeyedTable:
    """Return the alert table, with one row per anomalous streamed reading."""
    schema = (
        "location_id BIGINT, batch_seq BIGINT, row_pos INT, date DATE, temp_mean DOUBLE, "
        "historical_avg_temp DOUBLE, temp_anomaly DOUBLE"
    )
    partitioning = warehouse.by_period("date")
    return warehouse.table(
        "anomaly_alerts", schema, (*FETCH_KEY, "row_pos"), partitioning
    )


def start_monthly_summary_stream(
    warehouse: Warehouse,
    source: Landing,
    read_locations: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert the latest reading for each day and recompute the summaries of affected months.

    The location dimension (the warehouse's by default) is reloaded for each micro-batch.
    """
    daily_table = warehouse.day_table("live_days")
    summary_table = live_summary_table(warehouse)
    read_locations = read_locations or warehouse.locations.read

    def process_batch(batch_df: DataFrame) -> None:
        daily_table.upsert(batch_df)
        affected_months = get_affected_months(batch_df)
        dates_df = affected_months.select(
            "location_id", explode(sequence(*month_bounds())).alias("date")
        )
        daily_df = filter_to_months(daily_table.read_near(dates_df), affected_months)
        summary_table.merge(
            views.with_location_name(views.summarize_months(daily_df), read_locations())
        )

    return source.follow(
        _read_dated_readings(warehouse, source),
        process_batch,
        warehouse,
        "monthly_summary",
    )


def start_latest_conditions_stream(
    warehouse: Warehouse, source: Landing
) -> StreamingQuery:
    """Maintain the latest daily reading and trailing statistics for each location.

    Days are never deleted, so a day that drops out of the latest 30 can never re-enter the window.
    State is therefore bounded at 30 readings per location.
    """
    table = latest_conditions_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        table.recover()
        location_ids = prepare_lookup(batch_df.select("location_id").distinct())
        state_df = filter_by_keys(table.read_near(location_ids), location_ids)
        daily_df = get_latest_readings(
            state_df.select("location_id", inline("recent")).unionByName(batch_df)
        )
        table.merge(_compute_latest_conditions(daily_df))

    return source.follow(
        _read_dated_readings(warehouse, source),
        process_batch,
        warehouse,
        "latest_conditions",
    )


def start_anomaly_alerts_stream(
    warehouse: Warehouse,
    source: Landing,
    daily_df: DataFrame,
    threshold: float = 5,
    min_years: int = 3,
) -> StreamingQuery:
    """Append one alert for each reading at least ``threshold`` degrees from its baseline.

    Baselines are computed from ``daily_df`` on the first run and reused across restarts. They are
    partitioned by calendar day, so each micro-batch reads only the days it contains.
    """
    partition_columns = ["month", "day"]
    baselines_df = warehouse.write_report_once(
        "alert_baselines",
        views.calendar_baseline(daily_df)
        .filter(col("years") >= min_years)
        .withColumnRenamed("historical_avg_temp", "baseline")
        .hint("rebalance", *partition_columns),
        split_by=partition_columns,
    )
    table = alert_table(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        # Deduplicate so that a repeatedly polled day is evaluated once per distinct temperature.
        join_keys = [*DAY_KEY, "temp_mean"]
        readings_df = prepare_lookup(
            batch_df.select(*join_keys, calendar_day().alias("calendar_day")).distinct()
        )
        days_sql = ", ".join(
            str(day)
            for (day,) in readings_df.select("calendar_day").distinct().collect()
        )
        batch_baselines = baselines_df.withColumn(
            "calendar_day", col("month") * 100 + col("day")
        )
        batch_baselines = batch_baselines.filter(
            f"calendar_day IN ({days_sql or 'NULL'})"
        )
        anomalies_df = views.against_baseline(
            batch_baselines.join(readings_df, ["location_id", "calendar_day"])
        )
        alerts_df = prepare_lookup(
            anomalies_df.filter(F.abs("temp_anomaly") >= threshold)
        )
        table.insert_new(batch_df.join(alerts_df, join_keys))

    return source.follow(
        _read_dated_readings(warehouse, source),
        process_batch,
        warehouse,
        "anomaly_alerts",
    )


def _read_dated_readings(warehouse: Warehouse, source: Landing) -> DataFrame:
    stream_df = source.read(warehouse.spark, schemas.WEATHER_BATCHES)
    return stream_df.filter(isnotnull("date")).select("location_id", *_READING_COLUMNS)


def _compute_latest_conditions(daily_df: DataFrame) -> DataFrame:
    """Return the latest reading and trailing statistics for each location."""
    in_week_window = col("rank") <= views.WEEK_ROWS
    return (
        get_top_n_per_key(daily_df, ["location_id"], [desc("date")], views.MONTH_ROWS)
        .groupBy("location_id")
        .agg(
            sort_array(collect_list(struct(*_READING_COLUMNS)), asc=False).alias(
                "recent"
            ),
            avg(when(in_week_window, col("temp_mean"))).alias("temp_mean_7d_avg"),
            avg("temp_mean").alias("temp_mean_30d_avg"),
            F.sum(when(in_week_window, col("precipitation"))).alias(
                "precipitation_7d_sum"
            ),
        )
        .withColumn("newest", get("recent", 0))
        .select("location_id", "newest.*", *views.TRAILING_STATS, "recent")
    )
