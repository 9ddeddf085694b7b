"""SQL fragments shared by the DuckDB reference queries.

The queries favour clear correctness over performance and, where possible, use a different approach
from the Spark code: integer arithmetic for rounding, and joins instead of window functions.
"""

from skyledger.schemas import ARCHIVE_FIELDS, MEASURES


def to_millionths(expr: str) -> str:
    """Return SQL that converts a reading to an exact integer number of millionths."""
    return f"round({expr} * 1e6)::HUGEINT"


def rounded_quotient(total: str, count: str = "1") -> str:
    """Return SQL for ``total`` (in millionths) / ``count``, rounded half away from zero to 0.01."""
    return f"(sign({total}) * ((abs({total}) + 5000 * {count}) // (10000 * {count})))::DOUBLE / 100"


def exact_mean(expr: str) -> str:
    return rounded_quotient(f"sum({to_millionths(expr)})", f"count({expr})")


def exact_sum(expr: str) -> str:
    return rounded_quotient(f"sum({to_millionths(expr)})")


def newest(rows_sql: str) -> str:
    """Return SQL that selects the latest reading for each location and date."""
    return f"""(SELECT * FROM {rows_sql} QUALIFY row_number()
        OVER (PARTITION BY location_id, date ORDER BY batch_seq DESC, row_pos DESC) = 1)"""


def build_upsert_sql(updates_sql: str) -> str:
    """Return SQL for the contents of the daily table after upserting the given rows."""
    return f"""(WITH sent AS (SELECT location_id, date, {MEASURE_LIST} FROM {newest(updates_sql)})
        SELECT * FROM sent
        UNION ALL SELECT * FROM {DAYS} ANTI JOIN sent USING (location_id, date))"""


def build_anomalies_sql(daily_sql: str) -> str:
    anomaly_expr = rounded_quotient(f"{to_millionths('temp_mean')} * n - total", "n")
    return f"""(
        WITH series AS (SELECT *, strftime(date, '%m-%d') AS calendar_day FROM {daily_sql}),
        sums AS (
            SELECT location_id, calendar_day, count(temp_mean) AS n,
                sum({to_millionths("temp_mean")}) AS total
            FROM series GROUP BY ALL
        )
        SELECT location_id, location_name, date, temp_mean,
            {rounded_quotient("total", "n")} AS historical_avg_temp, {anomaly_expr} AS temp_anomaly
        FROM series JOIN sums USING (location_id, calendar_day)
        JOIN {LOCATION_DIM} USING (location_id))"""


def build_monthly_summary_sql(daily_sql: str) -> str:
    return f"""(
        SELECT location_id, location_name, year(date)::INT AS year, month(date)::INT AS month,
            {exact_mean("temp_mean")} AS avg_temp, {exact_mean("temp_max")} AS avg_temp_max,
            {exact_mean("temp_min")} AS avg_temp_min,
            {exact_sum("precipitation")} AS total_precipitation, count(*) AS days
        FROM {daily_sql} JOIN {LOCATION_DIM} USING (location_id) GROUP BY 1, 2, 3, 4)"""


def build_trailing_stats_sql(daily_sql: str) -> str:
    return f"""(
        SELECT * EXCLUDE (temps, rain), list_avg(temps[:7]) AS temp_mean_7d_avg,
            list_avg(temps) AS temp_mean_30d_avg, list_sum(rain[:7]) AS precipitation_7d_sum
        FROM (
            SELECT *, list(temp_mean) OVER back AS temps, list(precipitation) OVER back AS rain
            FROM {daily_sql} WINDOW back AS (
                PARTITION BY location_id ORDER BY date DESC
                ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)))"""


def build_moving_stats_sql(daily_sql: str) -> str:
    return f"""(SELECT location_id, location_name, date, temp_mean, precipitation, {TRAILING_COLUMNS}
        FROM {build_trailing_stats_sql(daily_sql)} JOIN {LOCATION_DIM} USING (location_id))"""


MEASURE_LIST = ", ".join(MEASURES)
TRAILING_COLUMNS = "temp_mean_7d_avg, temp_mean_30d_avg, precipitation_7d_sum"
_NAN_AS_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in MEASURES
)

LOCATION_DIM = "(SELECT id AS location_id, name AS location_name, country, lat, lon FROM locations)"
HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
DAYS = f"(SELECT location_id, date, {_NAN_AS_NULL} FROM daily_weather)"
TEMPS = f"(SELECT location_id, date, temp_mean FROM {DAYS} WHERE temp_mean IS NOT NULL)"
DATED_ROWS = (
    f"(SELECT * REPLACE ({_NAN_AS_NULL}) FROM weather_batches WHERE date IS NOT NULL)"
)
ACCEPTED_ROWS = f"""(SELECT * FROM {DATED_ROWS}
    ANTI JOIN (FROM weather_batches WHERE date IS NULL) USING (location_id, batch_seq))"""

ARRAY_NAMES = ", ".join(map(repr, ("time", *ARCHIVE_FIELDS.values())))
PARSED_RESPONSES = """(
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM responses)"""

CHECKED_RESPONSES = f"""(
    WITH members AS (
        SELECT *, [json_extract(document, '$.daily.' || field) FOR field IN [{ARRAY_NAMES}]] AS raw
        FROM {PARSED_RESPONSES}
    ), unpacked AS (
        SELECT *, [CASE WHEN json_type(r) = 'ARRAY' THEN json_extract(r, '$[*]') END FOR r IN raw]
            AS arrays
        FROM members
    ), measured AS (
        SELECT *, [len(a) FOR a IN arrays] AS sizes, [d ->> '$' FOR d IN arrays[1]] AS dates
        FROM unpacked
    ), judged AS (
        SELECT location_id, batch_seq, run_id, arrays, dates, CASE
            WHEN transport_error IS NOT NULL OR http_status IS NULL OR http_status >= 400
                OR document IS NULL THEN 'API error'
            WHEN NOT list_contains(json_keys(document), 'daily') THEN 'Data error'
            WHEN list_min(sizes) <> list_max(sizes) THEN 'Unexpected'
            WHEN list_count(sizes) < 7 OR sizes[1] = 0
                OR len([d FOR d IN dates IF length(d) IS DISTINCT FROM 10
                    OR try_cast(d AS DATE)::VARCHAR IS DISTINCT FROM d]) > 0
                OR len([v FOR v IN flatten(arrays[2:])
                    IF json_type(v) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')]) > 0
                THEN 'DB error'
            END AS error_kind
        FROM measured
    )
    SELECT *, CASE WHEN error_kind IS NULL THEN len(dates) END AS records FROM judged)"""

_UNNESTED_MEASURES = ", ".join(
    f"unnest(arrays[{i}])::DOUBLE AS {name}" for i, name in enumerate(MEASURES, 2)
)
DECODED_ROWS = f"""(
    SELECT location_id, batch_seq, unnest(range(records))::INT AS row_pos,
        unnest(dates)::DATE AS date, {_UNNESTED_MEASURES}, run_id
    FROM {CHECKED_RESPONSES} WHERE error_kind IS NULL)"""

PLANNED_RUNS = """(
    SELECT run_id, kind, started_at,
        CASE kind WHEN 'backfill' THEN DATE '2020-01-01' ELSE today - 3 END AS start_date,
        CASE kind WHEN 'backfill' THEN DATE '2026-07-28' ELSE today - 1 END AS end_date
    FROM (SELECT *, timezone('America/Bogota', started_at)::DATE AS today FROM load_runs)
    WHERE kind IN ('backfill', 'refresh'))"""
REQUESTED_LOCATIONS = f"(FROM {LOCATION_DIM} WHERE lat IS NOT NULL AND lon IS NOT NULL)"
LOADED_ROWS = f"""(
    FROM {DECODED_ROWS} JOIN {PLANNED_RUNS} USING (run_id)
    SEMI JOIN {REQUESTED_LOCATIONS} USING (location_id)
    WHERE date BETWEEN start_date AND end_date)"""
