"""DuckDB SQL equivalents of the ``dashboard`` plans."""

from skyledger.plans.shared_sql import (
    DAYS,
    HAS_VALID_COORDINATES,
    LOCATION_DIM,
    TEMPS,
    TRAILING_COLUMNS,
    build_anomalies_sql,
    exact_mean,
    exact_sum,
    build_monthly_summary_sql,
    build_moving_stats_sql,
)

_ANOMALIES = build_anomalies_sql(DAYS)
_MONTHS = build_monthly_summary_sql(DAYS)

LOOKBACK_REPORT = f"""
SELECT location_id, a.location_name, date, a.temp_mean, temp_anomaly, {TRAILING_COLUMNS}
FROM {_ANOMALIES} a JOIN {build_moving_stats_sql(DAYS)} USING (location_id, date)
WHERE date > (SELECT max(date) - 3 FROM daily_weather)
"""

YOY_CHANGE = f"""
WITH months AS (SELECT * EXCLUDE (days) FROM {_MONTHS})
SELECT m.*, round(m.avg_temp - e.avg_temp, 2) AS avg_temp_delta,
    round(m.total_precipitation - e.total_precipitation, 2) AS precipitation_delta
FROM months m LEFT JOIN months e
    ON e.location_id = m.location_id AND e.month = m.month AND e.year = m.year - 1
"""

_PIVOT_COLUMNS = ", ".join(
    f"max(temp_mean) FILTER (place = {n}) AS location_{n}" for n in range(1, 6)
)
LOCATION_COMPARISON = f"""
WITH chosen AS (
    SELECT id AS location_id, row_number() OVER (ORDER BY id) AS place
    FROM locations QUALIFY place <= 5
)
SELECT date, {_PIVOT_COLUMNS} FROM {DAYS} JOIN chosen USING (location_id) GROUP BY date
"""

LOCATION_OVERVIEW = f"""
SELECT location_id, location_name, country, lat, lon, min(date) AS first_date,
    max(date) AS last_date, count(*) AS days, {exact_mean("temp_mean")} AS avg_temp,
    {exact_sum("precipitation")} AS total_precipitation
FROM {DAYS} JOIN {LOCATION_DIM} USING (location_id) GROUP BY 1, 2, 3, 4, 5
"""

PRECIPITATION_PATTERN = f"""
SELECT location_id, location_name, month, count(total_precipitation) AS years,
    avg(total_precipitation) AS avg_total_precipitation,
    min(total_precipitation) AS min_total, max(total_precipitation) AS max_total
FROM {_MONTHS} GROUP BY ALL
"""

TOP_ANOMALIES = f"""
SELECT location_id, location_name,
    row_number() OVER (PARTITION BY location_id ORDER BY abs(temp_anomaly) DESC, date)::INT AS rank,
    date, temp_mean, historical_avg_temp, temp_anomaly
FROM {_ANOMALIES} WHERE temp_anomaly IS NOT NULL QUALIFY rank <= 10
"""

COUNTRY_ROLLUP = f"""
SELECT CASE grouping(country, year, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'all' END AS level,
    country, year, month, count(DISTINCT location_id) AS locations, count(*) AS days,
    avg(temp_mean) AS avg_temp, avg(precipitation) AS avg_daily_precipitation,
    max(temp_max) AS highest_temp, min(temp_min) AS lowest_temp
FROM (SELECT *, year(date)::INT AS year, month(date)::INT AS month FROM {DAYS})
JOIN {LOCATION_DIM} USING (location_id) GROUP BY ROLLUP (country, year, month) HAVING days > 0
"""

ANOMALY_MAP_GRID = f"""
WITH days AS (
    SELECT *, temp_mean - avg(temp_mean) OVER (PARTITION BY location_id, month(date), day(date))
        AS anomaly
    FROM {TEMPS}
), months AS (
    SELECT location_id, year(date)::INT AS year, month(date)::INT AS month, avg(anomaly) AS anomaly
    FROM days GROUP BY ALL
)
SELECT floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon, year, month, count(*) AS locations,
    avg(anomaly) AS avg_anomaly, min(anomaly) AS min_anomaly, max(anomaly) AS max_anomaly
FROM months JOIN {LOCATION_DIM} USING (location_id) WHERE {HAS_VALID_COORDINATES} GROUP BY ALL
"""

COUNTRY_DAILY_ANOMALY = f"""
SELECT country, date, count(*) AS locations, avg(temp_anomaly) AS avg_anomaly,
    count(*) FILTER (temp_anomaly >= 2) AS warm_locations,
    count(*) FILTER (temp_anomaly <= -2) AS cold_locations,
    first(location_id ORDER BY abs(temp_anomaly) DESC, location_id) AS peak_location_id,
    first(temp_anomaly ORDER BY abs(temp_anomaly) DESC, location_id) AS peak_anomaly
FROM {_ANOMALIES} JOIN {LOCATION_DIM} USING (location_id) WHERE temp_anomaly IS NOT NULL GROUP BY 1, 2
"""

LOCATION_RANKINGS = f"""
SELECT location_id, year, month, country, avg_temp, total_precipitation,
    if(avg_temp IS NULL, NULL, rank() OVER (contest ORDER BY avg_temp DESC NULLS LAST))::INT
        AS warm_rank,
    if(total_precipitation IS NULL, NULL,
        rank() OVER (contest ORDER BY total_precipitation DESC NULLS LAST))::INT AS wet_rank,
    count(*) OVER contest AS peers
FROM {_MONTHS} JOIN {LOCATION_DIM} USING (location_id)
WINDOW contest AS (PARTITION BY country, year, month)
"""
