"""DuckDB reference queries for the ``quality`` plans."""

from skyledger.plans.shared_sql import (
    DAYS,
    REQUESTED_LOCATIONS,
    MEASURE_LIST,
    TEMPS,
    to_millionths,
)
from skyledger.schemas import ARCHIVE_FIELDS, MEASURES

QUALITY_SCREEN = f"""
WITH previous AS (SELECT location_id, date + 1 AS date, temp_mean AS previous_temp FROM {TEMPS})
SELECT * FROM (
    SELECT location_id, date, unnest([
        CASE WHEN temp_min > temp_max THEN 'min_above_max' END,
        CASE WHEN temp_mean < temp_min OR temp_mean > temp_max THEN 'mean_outside_range' END,
        CASE WHEN precipitation < 0 THEN 'negative_precipitation' END,
        CASE WHEN wind_speed < 0 THEN 'negative_wind' END,
        CASE WHEN humidity < 0 OR humidity > 100 THEN 'humidity_out_of_range' END,
        CASE WHEN list_count([{MEASURE_LIST}]) = 0 THEN 'all_missing' END,
        CASE WHEN abs({to_millionths("temp_mean")} - {to_millionths("previous_temp")}) > 10000000
            THEN 'temp_jump' END
    ]) AS rule
    FROM {DAYS} LEFT JOIN previous USING (location_id, date)
) WHERE rule IS NOT NULL
"""

STUCK_READINGS = f"""
WITH readings AS (UNPIVOT {DAYS} ON {MEASURE_LIST} INTO NAME measure VALUE value),
runs AS (
    SELECT *, date - (row_number()
        OVER (PARTITION BY location_id, measure, value ORDER BY date))::INT AS run
    FROM readings WHERE NOT (measure = 'precipitation' AND value = 0)
)
SELECT location_id, measure, min(date) AS start_date, max(date) AS end_date, count(*) AS days, value
FROM runs GROUP BY location_id, measure, value, run HAVING days >= 5
"""

SERIES_GAPS = """
WITH period AS (
    SELECT generate_series(DATE '2020-01-01', max(date), INTERVAL 1 DAY) FROM daily_weather
), absent AS (
    SELECT *, date - (row_number() OVER (PARTITION BY location_id ORDER BY date))::INT AS run
    FROM (SELECT id AS location_id, unnest((FROM period))::DATE AS date FROM locations)
    ANTI JOIN daily_weather USING (location_id, date)
), gaps AS (
    SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
        min(date) = DATE '2020-01-01' AS from_first,
        max(date) = (SELECT max(date) FROM daily_weather) AS to_last
    FROM absent GROUP BY location_id, run
)
SELECT * EXCLUDE (from_first, to_last), CASE WHEN from_first AND to_last THEN 'empty'
    WHEN from_first THEN 'leading' WHEN to_last THEN 'trailing' ELSE 'inner' END AS kind
FROM gaps
"""

REPAIR_REQUESTS = f"""
WITH period AS (
    SELECT generate_series(DATE '2020-01-01', max(date), INTERVAL 1 DAY) FROM daily_weather
)
SELECT location_id, lat, lon, min(date) AS start_date, max(date) AS end_date,
    '{",".join(ARCHIVE_FIELDS.values())}' AS variables, 'America/Bogota' AS timezone,
    count(*) AS missing_days
FROM (SELECT *, unnest((FROM period))::DATE AS date FROM {REQUESTED_LOCATIONS})
ANTI JOIN daily_weather USING (location_id, date)
GROUP BY location_id, lat, lon, year(date)
"""

_VALUE_COUNTS = ", ".join(f"count({measure}) AS {measure}_days" for measure in MEASURES)
MONTHLY_COVERAGE = f"""
WITH days AS (SELECT *, date_trunc('month', date)::DATE AS start FROM {DAYS}),
months AS (
    SELECT location_id,
        unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH))::DATE AS start
    FROM days GROUP BY location_id
)
SELECT location_id, year(start)::INT AS year, month(start)::INT AS month,
    day(last_day(start))::INT AS calendar_days, count(date) AS stored_days, {_VALUE_COUNTS},
    sum(list_count([{MEASURE_LIST}])) = 6 * day(last_day(start)) AS complete
FROM months LEFT JOIN days USING (location_id, start) GROUP BY location_id, start
"""

GAP_INTERPOLATION = f"""
WITH calendar AS (
    SELECT location_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_weather GROUP BY location_id
), observed AS (SELECT *, {{'date': date, 'temp': temp_mean}} AS reading FROM {TEMPS})
SELECT location_id, date,
    CASE WHEN b.date = date THEN b.temp WHEN a.date - b.date <= 8 THEN
        (b.temp * (a.date - date) + a.temp * (date - b.date)) / (a.date - b.date)
    END AS temp_mean,
    CASE WHEN b.date = date THEN 'observed' WHEN a.date - b.date <= 8 THEN 'interpolated'
        ELSE 'missing' END AS source
FROM (
    SELECT location_id, date, max(reading) OVER (PARTITION BY location_id ORDER BY date) AS b,
        min(reading) OVER (PARTITION BY location_id ORDER BY date DESC) AS a
    FROM calendar LEFT JOIN observed USING (location_id, date)
)
"""
