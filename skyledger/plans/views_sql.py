"""DuckDB reference queries for the ``views`` plans."""

from skyledger.plans.ingest_sql import LOCATION_SYNC
from skyledger.plans.loads_sql import BATCH_UPSERT
from skyledger.plans.shared_sql import (
    DAYS,
    TRAILING_COLUMNS,
    build_anomalies_sql,
    build_monthly_summary_sql,
    build_moving_stats_sql,
)

TEMPERATURE_ANOMALY = f"SELECT * FROM {build_anomalies_sql(DAYS)}"

MONTHLY_SUMMARY = f"SELECT * EXCLUDE (days) FROM {build_monthly_summary_sql(DAYS)}"

MOVING_STATS = f"SELECT * FROM {build_moving_stats_sql(DAYS)}"

CALENDAR_BASELINE = f"""
SELECT location_id, month(date)::INT AS month, day(date)::INT AS day,
    avg(temp_mean) AS historical_avg_temp, count(temp_mean) AS years
FROM {DAYS} GROUP BY ALL
"""

PUBLISH_VIEWS = f"""
SELECT a.location_id, a.location_name, a.date, a.temp_mean, temp_anomaly,
    avg_temp, total_precipitation, {TRAILING_COLUMNS}
FROM {build_anomalies_sql(DAYS)} a
JOIN {build_moving_stats_sql(DAYS)} t ON (t.location_id, t.date) = (a.location_id, a.date)
JOIN {build_monthly_summary_sql(DAYS)} m
    ON m.location_id = a.location_id AND m.year = year(a.date) AND m.month = month(a.date)
"""

SHARED_VIEWS = f"""
WITH upserted AS MATERIALIZED ({BATCH_UPSERT}), synced AS MATERIALIZED ({LOCATION_SYNC})
FROM (WITH daily_weather AS (FROM upserted), locations AS (FROM synced) {PUBLISH_VIEWS})
"""
