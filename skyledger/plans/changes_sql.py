"""DuckDB SQL equivalents of the ``changes`` plans."""

from skyledger.plans.shared_sql import (
    ACCEPTED_ROWS,
    DAYS,
    MEASURE_LIST,
    build_anomalies_sql,
    build_monthly_summary_sql,
    build_moving_stats_sql,
    newest,
    build_upsert_sql,
)
from skyledger.schemas import MEASURES

_UPSERTED_DAYS = build_upsert_sql(ACCEPTED_ROWS)
_CHANGED_COUNT = " + ".join(f"(n.{m} IS DISTINCT FROM o.{m})::INT" for m in MEASURES)
_NULLED_COUNT = " + ".join(
    f"(n.{m} IS NULL AND o.{m} IS NOT NULL)::INT" for m in MEASURES
)
_READINGS = f"""(FROM {ACCEPTED_ROWS} QUALIFY row_number()
    OVER (PARTITION BY location_id, date, batch_seq ORDER BY row_pos DESC) = 1)"""

UPSERT_CHANGE_FEED = f"""
SELECT n.location_id, n.date, if(o.date IS NULL, 'insert', 'update') AS change,
    {_CHANGED_COUNT} AS changed_measures, {_NULLED_COUNT} AS lost_measures, n.* EXCLUDE (location_id, date),
    o.temp_mean AS old_temp_mean, o.precipitation AS old_precipitation
FROM {_UPSERTED_DAYS} n LEFT JOIN {DAYS} o ON o.location_id = n.location_id AND o.date = n.date
WHERE change = 'insert' OR changed_measures > 0
"""

ANOMALY_RESTATEMENT = f"""
SELECT location_id, date, o.temp_anomaly AS old_anomaly, n.temp_anomaly AS new_anomaly,
    if(n.temp_mean IS DISTINCT FROM o.temp_mean, 'reading', 'baseline') AS cause
FROM {build_anomalies_sql(DAYS)} o JOIN {build_anomalies_sql(_UPSERTED_DAYS)} n USING (location_id, date)
WHERE old_anomaly IS DISTINCT FROM new_anomaly
"""

MONTHLY_SUMMARY_UPDATE = f"""
SELECT n.* EXCLUDE (days), CASE WHEN o.days IS NULL THEN 'insert'
    WHEN [n.avg_temp, n.avg_temp_max, n.avg_temp_min, n.total_precipitation] IS DISTINCT FROM
        [o.avg_temp, o.avg_temp_max, o.avg_temp_min, o.total_precipitation] THEN 'update'
    ELSE 'unchanged' END AS change
FROM {build_monthly_summary_sql(_UPSERTED_DAYS)} n LEFT JOIN {build_monthly_summary_sql(DAYS)} o USING (location_id, year, month)
"""

MOVING_STATS_UPDATE = f"""
WITH current AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date) AS place FROM {_UPSERTED_DAYS}
), reached AS (
    SELECT n.location_id, place + unnest(range(30)) AS place
    FROM current n LEFT JOIN {DAYS} o ON o.location_id = n.location_id AND o.date = n.date
    WHERE o.date IS NULL OR n.temp_mean IS DISTINCT FROM o.temp_mean
        OR n.precipitation IS DISTINCT FROM o.precipitation
)
SELECT * FROM {build_moving_stats_sql("current")}
SEMI JOIN (FROM current SEMI JOIN reached USING (location_id, place)) USING (location_id, date)
"""

READING_HISTORY = f"""
WITH marked AS (
    SELECT *, [{MEASURE_LIST}] IS DISTINCT FROM lag([{MEASURE_LIST}])
        OVER (PARTITION BY location_id, date ORDER BY batch_seq) AS starts
    FROM {_READINGS}
), versions AS (
    SELECT location_id, date, version, {MEASURE_LIST}, min(batch_seq) AS from_seq,
        min_by(fetched_at, batch_seq) AS valid_from, count(*) AS times_seen
    FROM (
        SELECT *, sum(starts::INT) OVER (PARTITION BY location_id, date ORDER BY batch_seq)::INT
            AS version
        FROM marked
    ) GROUP BY ALL
)
SELECT location_id, date, version, {MEASURE_LIST}, from_seq, lead(from_seq) OVER day AS to_seq,
    valid_from, lead(valid_from) OVER day AS valid_to, times_seen
FROM versions WINDOW day AS (PARTITION BY location_id, date ORDER BY version)
"""

_AS_OF_ROWS = (
    f"(FROM {ACCEPTED_ROWS} WHERE fetched_at <= TIMESTAMPTZ '2026-10-01 00:00:00+00')"
)
_AS_OF_MEASURES = ", ".join(f"o.{measure}" for measure in MEASURES)
WEATHER_AS_OF = f"""
SELECT location_id, date, o.batch_seq, {_AS_OF_MEASURES},
    {_CHANGED_COUNT} > 0 AS revised_since
FROM {newest(_AS_OF_ROWS)} o JOIN {newest(ACCEPTED_ROWS)} n USING (location_id, date)
"""

REVISION_BY_LAG = f"""
SELECT (timezone('America/Bogota', r.fetched_at)::DATE - date)::INT AS lag_days,
    count(*) AS readings, count(*) FILTER (r.temp_mean IS NULL) AS missing,
    count(*) FILTER (r.batch_seq < f.batch_seq) AS superseded,
    count(*) FILTER (r.temp_mean IS DISTINCT FROM f.temp_mean) AS revised,
    avg(abs(r.temp_mean - f.temp_mean)) FILTER (r.batch_seq < f.batch_seq) AS mean_abs_revision
FROM {_READINGS} r JOIN {newest(ACCEPTED_ROWS)} f USING (location_id, date) GROUP BY 1
"""
