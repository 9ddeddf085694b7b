"""DuckDB SQL equivalents of the ``ingest`` plans."""

from skyledger.plans.shared_sql import (
    ARRAY_NAMES,
    CHECKED_RESPONSES,
    DAYS,
    DECODED_ROWS,
    LOADED_ROWS,
    HAS_VALID_COORDINATES,
    PARSED_RESPONSES,
    PLANNED_RUNS,
    REQUESTED_LOCATIONS,
    MEASURE_LIST,
    newest,
)

_REFRESH_RUNS = f"(FROM {PLANNED_RUNS} WHERE kind = 'refresh')"
_UNNEST_RUN_IDS = "unnest((SELECT list(run_id) FROM load_runs)) AS run_id"

REQUEST_TABLE = f"""
SELECT run_id, location_id, lat, lon, start_date, end_date,
    array_to_string([{ARRAY_NAMES}][2:], ',') AS variables, 'America/Bogota' AS timezone
FROM (SELECT *, {_UNNEST_RUN_IDS} FROM {REQUESTED_LOCATIONS}) JOIN {PLANNED_RUNS} USING (run_id)
"""

RESPONSE_VALIDATION = (
    f"SELECT location_id, batch_seq, error_kind, records FROM {CHECKED_RESPONSES}"
)

DECODE_RESPONSES = f"SELECT * EXCLUDE (run_id) FROM {DECODED_ROWS}"

RESPONSE_SCHEMA_DRIFT = f"""
WITH fields AS (
    SELECT *, unnest(list_distinct(json_keys(document, '$.daily'))) AS field FROM {PARSED_RESPONSES}
)
SELECT run_id, field, coalesce(document ->> ('$.daily_units."' || field || '"'), '') AS unit,
    field IN ({ARRAY_NAMES}) AS expected, count(*) AS responses,
    count(DISTINCT location_id) AS locations,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields GROUP BY ALL
"""

# Load statuses, excluding the free-text messages.
LOAD_OUTCOMES = f"""
WITH answers AS (
    SELECT run_id, location_id, max_by(records, batch_seq) FILTER (error_kind IS NULL) AS received,
        max_by(error_kind, batch_seq) AS last_error
    FROM {CHECKED_RESPONSES} GROUP BY ALL
), outcomes AS (
    SELECT *, CASE WHEN lat IS NULL OR lon IS NULL THEN 'Data error'
        WHEN received IS NULL THEN coalesce(last_error, 'API error') END AS error_kind
    FROM (SELECT *, id AS location_id, {_UNNEST_RUN_IDS} FROM locations)
    LEFT JOIN answers USING (run_id, location_id)
)
SELECT run_id, location_id, name AS location, if(error_kind IS NULL, 'success', 'failed') AS status,
    if(error_kind IS NULL, received, NULL) AS records, error_kind
FROM outcomes
"""

RUN_SUMMARY = f"""
SELECT run_id, kind, count(*) FILTER (status = 'success') AS succeeded,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (error_kind = 'API error') AS api_errors,
    count(*) FILTER (error_kind = 'Data error') AS data_errors,
    count(*) FILTER (error_kind = 'Unexpected') AS unexpected_errors,
    count(*) FILTER (error_kind = 'DB error') AS db_errors,
    coalesce(sum(records), 0)::BIGINT AS records, (failed > 0)::INT AS exit_code
FROM load_runs LEFT JOIN ({LOAD_OUTCOMES}) USING (run_id) GROUP BY run_id, kind
"""

REFRESH_MISSED_DAYS = f"""
WITH span AS (
    SELECT generate_series(min(start_date), max(end_date), INTERVAL 1 DAY) FROM {_REFRESH_RUNS}
), expected AS (SELECT location_id, unnest((FROM span))::DATE AS date FROM {REQUESTED_LOCATIONS})
SELECT *, if(covering_runs = 0, 'no_run', 'not_delivered') AS cause FROM (
    SELECT location_id, date,
        (SELECT count(*) FROM {_REFRESH_RUNS} WHERE date BETWEEN start_date AND end_date)
            AS covering_runs
    FROM expected ANTI JOIN (FROM {LOADED_ROWS} WHERE kind = 'refresh') USING (location_id, date)
)
"""

FAILURE_STREAKS = f"""
WITH schedule AS (
    SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS place,
        count(*) OVER () AS final_place
    FROM {_REFRESH_RUNS}
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY location_id ORDER BY place) AS streak
    FROM ({LOAD_OUTCOMES}) JOIN schedule USING (run_id) WHERE status = 'failed'
)
SELECT location_id, min_by(run_id, place) AS first_run_id, max_by(run_id, place) AS last_run_id,
    count(*) AS runs, bool_or(place = final_place) AS ongoing
FROM failures GROUP BY location_id, streak HAVING runs >= 3
"""

ARCHIVE_RECONCILIATION = f"""
WITH stored AS (SELECT location_id, date, temp_mean, [{MEASURE_LIST}] AS six FROM {DAYS}),
archive AS (SELECT location_id, date, temp_mean, [{MEASURE_LIST}] AS six FROM {newest(DECODED_ROWS)})
SELECT location_id, year(date)::INT AS year,
    count(*) FILTER (a.six IS NULL) AS stored_only, count(*) FILTER (s.six IS NULL) AS archive_only,
    count(*) FILTER (a.six IS NOT DISTINCT FROM s.six) AS equal_days,
    count(*) - stored_only - archive_only - equal_days AS differing_days,
    max(abs(a.temp_mean - s.temp_mean)) AS max_temp_difference
FROM stored s FULL JOIN archive a USING (location_id, date) GROUP BY 1, 2
"""

_QUALIFY_LATEST_ENTRY = "QUALIFY entry_id = max(entry_id) OVER (PARTITION BY id)"

LOCATION_SYNC = f"""
WITH entries AS (
    FROM location_config
    WHERE id IS NOT NULL AND replace(name, ' ', '') <> '' AND {HAS_VALID_COORDINATES} {_QUALIFY_LATEST_ENTRY}
)
SELECT e.id, e.name, l.country, e.lat, e.lon, CASE WHEN l.id IS NULL THEN 'insert'
    WHEN e.name = l.name AND e.lat = l.lat AND e.lon = l.lon THEN 'unchanged' ELSE 'update' END
    AS change
FROM entries e LEFT JOIN locations l ON l.id = e.id
UNION ALL
SELECT id, name, country, lat, lon, 'unchanged' FROM locations ANTI JOIN entries USING (id)
"""

LOCATION_AUDIT = f"""
WITH entries AS (FROM location_config WHERE id IS NOT NULL {_QUALIFY_LATEST_ENTRY}),
stored AS (SELECT location_id AS id, count(*) AS days FROM daily_weather GROUP BY 1),
known AS (SELECT id FROM entries UNION SELECT id FROM locations UNION SELECT id FROM stored)
SELECT k.id AS location_id, e.id IS NOT NULL AS configured, l.id IS NOT NULL AS listed,
    coalesce(days, 0) AS stored_days, if(listed, 0, stored_days) AS hidden_days,
    CASE WHEN e.name IS NULL OR l.name IS NULL THEN NULL WHEN e.name = l.name THEN 'same'
        WHEN trim(lower(strip_accents(e.name)), ' ') = trim(lower(strip_accents(l.name)), ' ')
        THEN 'variant' ELSE 'different' END AS name_match,
    CASE WHEN configured AND listed THEN [e.lat, e.lon] IS NOT DISTINCT FROM [l.lat, l.lon] END
        AS coordinates_match
FROM known k LEFT JOIN entries e ON e.id = k.id LEFT JOIN locations l ON l.id = k.id
LEFT JOIN stored s ON s.id = k.id
"""
