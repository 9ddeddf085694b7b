"""DuckDB reference queries for the final output of the ``streams`` plans."""

from skyledger.plans.shared_sql import (
    DATED_ROWS,
    DECODED_ROWS,
    MEASURE_LIST,
    TEMPS,
    TRAILING_COLUMNS,
    to_millionths,
    build_monthly_summary_sql,
    newest,
    build_trailing_stats_sql,
    rounded_quotient,
    build_upsert_sql,
)

STREAMING_UPSERT = f"SELECT * FROM {build_upsert_sql(DECODED_ROWS)}"

STREAM_FETCH_HEALTH = """
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS fetches,
    count(*) FILTER (transport_error IS NOT NULL OR http_status IS NULL) AS transport_failures,
    count(*) FILTER (transport_error IS NULL AND http_status >= 400) AS http_failures,
    count(*) FILTER (transport_error IS NULL AND http_status = 429) AS throttled,
    avg(elapsed_ms) AS avg_elapsed_ms, (transport_failures + http_failures) * 5 > fetches AS alert
FROM (SELECT DISTINCT * FROM responses) GROUP BY 1
"""

STREAM_MONTHLY_SUMMARY = (
    f"SELECT * FROM {build_monthly_summary_sql(newest(DATED_ROWS))}"
)

STREAM_LATEST_CONDITIONS = f"""
SELECT location_id, date, {MEASURE_LIST}, {TRAILING_COLUMNS} FROM {build_trailing_stats_sql(newest(DATED_ROWS))}
QUALIFY date = max(date) OVER (PARTITION BY location_id)
"""

STREAM_ANOMALY_ALERTS = f"""
WITH baselines AS (
    SELECT location_id, strftime(date, '%m-%d') AS calendar_day, count(*) AS n,
        sum({to_millionths("temp_mean")}) AS total
    FROM {TEMPS} GROUP BY ALL HAVING n >= 3
)
SELECT DISTINCT location_id, batch_seq, row_pos, date, temp_mean,
    {rounded_quotient("total", "n")} AS historical_avg_temp,
    {rounded_quotient(to_millionths("temp_mean") + " * n - total", "n")} AS temp_anomaly
FROM (SELECT *, strftime(date, '%m-%d') AS calendar_day FROM {DATED_ROWS})
JOIN baselines USING (location_id, calendar_day) WHERE abs(temp_anomaly) >= 5
"""
