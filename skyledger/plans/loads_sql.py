"""DuckDB SQL equivalents of the ``loads`` plans."""

from skyledger.plans.quality_sql import SERIES_GAPS
from skyledger.plans.shared_sql import (
    ACCEPTED_ROWS,
    DAYS,
    DECODED_ROWS,
    LOADED_ROWS,
    LOCATION_DIM,
    PLANNED_RUNS,
    REQUESTED_LOCATIONS,
    MEASURE_LIST,
    build_anomalies_sql,
    build_monthly_summary_sql,
    build_moving_stats_sql,
    newest,
    build_upsert_sql,
)

_BACKFILL_ROWS = f"(FROM {LOADED_ROWS} WHERE kind = 'backfill')"
_REFRESH_ROWS = f"(FROM {LOADED_ROWS} WHERE kind = 'refresh')"

HISTORICAL_BACKFILL = f"SELECT * FROM {build_upsert_sql(_BACKFILL_ROWS)}"

INCREMENTAL_REFRESH = f"SELECT * FROM {build_upsert_sql(_REFRESH_ROWS)}"

BATCH_UPSERT = f"SELECT * FROM {build_upsert_sql(ACCEPTED_ROWS)}"

FIRST_LOAD_TO_VIEWS = f"""
WITH loaded AS {newest(LOADED_ROWS)},
peaks AS (
    SELECT location_id, year(date) AS year, month(date) AS month,
        max(abs(temp_anomaly)) AS max_abs_anomaly, max(precipitation_7d_sum) AS max_precipitation_7d
    FROM {build_anomalies_sql("loaded")} JOIN {build_moving_stats_sql("loaded")} USING (location_id, date) GROUP BY ALL
)
SELECT m.*, max_abs_anomaly, max_precipitation_7d
FROM {build_monthly_summary_sql("loaded")} m JOIN peaks USING (location_id, year, month)
"""

PERIOD_LOAD = f"""
WITH taken AS (
    SELECT *, [{MEASURE_LIST}] AS reading, CASE kind
        WHEN 'backfill' THEN date BETWEEN DATE '2020-03-01' AND DATE '2026-12-31'
        ELSE date IN (end_date - 1, end_date) END AS covered
    FROM {DECODED_ROWS} JOIN {PLANNED_RUNS} USING (run_id) SEMI JOIN {REQUESTED_LOCATIONS} USING (location_id)
), fates AS (
    SELECT run_id, location_id, CASE
        WHEN NOT covered THEN 'out_of_range'
        WHEN 1 < row_number() OVER (
            PARTITION BY location_id, date, covered ORDER BY batch_seq DESC, row_pos DESC
        ) THEN 'superseded'
        WHEN before IS NULL THEN 'inserted'
        WHEN before IS DISTINCT FROM reading THEN 'updated'
        ELSE 'unchanged' END AS fate
    FROM taken
    LEFT JOIN (SELECT location_id, date, [{MEASURE_LIST}] AS before FROM {DAYS}) USING (location_id, date)
)
SELECT run_id, location_id, count(*) AS received,
    count(*) FILTER (fate = 'out_of_range') AS out_of_range,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'updated') AS updated,
    count(*) FILTER (fate = 'unchanged') AS unchanged
FROM fates GROUP BY ALL
"""

GAP_REPAIR = f"""
SELECT g.location_id, start_date, end_date, days, count(date) AS repaired_days,
    count(date) FILTER (coalesce({MEASURE_LIST}) IS NULL) AS blank_days,
    days - repaired_days AS remaining_days,
    CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates' WHEN remaining_days = 0 THEN 'closed'
        WHEN repaired_days = 0 THEN 'open' ELSE 'partial' END AS status
FROM ({SERIES_GAPS}) g JOIN {LOCATION_DIM} USING (location_id)
LEFT JOIN (FROM {newest(DECODED_ROWS)} SEMI JOIN {REQUESTED_LOCATIONS} USING (location_id)) a
    ON a.location_id = g.location_id AND date BETWEEN start_date AND end_date
GROUP BY g.location_id, start_date, end_date, days, lat, lon
"""
