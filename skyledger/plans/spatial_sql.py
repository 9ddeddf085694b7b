"""Brute-force DuckDB reference queries for the ``spatial`` plans, intended for small tables."""

from skyledger.plans.shared_sql import HAS_VALID_COORDINATES, TEMPS

_DISTANCES = f"""(
    WITH placed AS (
        SELECT id, radians(lat) AS phi, radians(lon) AS lam FROM locations WHERE {HAS_VALID_COORDINATES}
    )
    SELECT a.id AS location_id, b.id AS neighbour_id, 2 * 6371 * asin(least(1, sqrt(
        sin((b.phi - a.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ** 2
    ))) AS distance_km
    FROM placed a JOIN placed b ON a.id <> b.id)"""

_DEPARTURES = f"""(
    SELECT *, temp_mean - avg(temp_mean) OVER (PARTITION BY location_id, year(date), month(date))
        AS departure
    FROM {TEMPS})"""

NEAREST_LOCATIONS = f"""
SELECT location_id, row_number()
        OVER (PARTITION BY location_id ORDER BY round(distance_km, 8), neighbour_id)::INT AS rank,
    neighbour_id, distance_km
FROM {_DISTANCES} QUALIFY rank <= 5
"""

LOCATION_GROUPS = f"""
WITH RECURSIVE links AS (FROM {_DISTANCES} WHERE distance_km <= 10),
reached AS (
    SELECT id AS origin, id AS location_id FROM locations
    UNION SELECT origin, neighbour_id FROM reached JOIN links USING (location_id)
)
SELECT origin AS location_id, min(location_id) AS group_id, count(*) AS group_size
FROM reached GROUP BY origin
"""

_SHARED_DAYS = f"""(
    SELECT l.location_id, neighbour_id, a.date, a.departure AS own, b.departure AS other,
        a.temp_mean - b.temp_mean AS difference
    FROM ({NEAREST_LOCATIONS}) l JOIN {_DEPARTURES} a ON a.location_id = l.location_id
    JOIN {_DEPARTURES} b ON b.location_id = neighbour_id AND b.date = a.date)"""

NEIGHBOUR_CHECK = f"""
SELECT location_id, date, own AS departure, count(*) AS neighbours,
    median(other) AS neighbour_median, own - median(other) AS residual
FROM {_SHARED_DAYS} GROUP BY 1, 2, 3 HAVING neighbours >= 3 AND round(abs(residual), 6) > 5
"""

NEIGHBOUR_CORRELATION = f"""
SELECT location_id, neighbour_id, count(date) AS shared_days, avg(difference) AS mean_difference,
    CASE WHEN shared_days >= 30 AND max(own) - min(own) >= 1e-6 AND max(other) - min(other) >= 1e-6
        THEN corr(own, other) END AS correlation
FROM ({NEAREST_LOCATIONS}) LEFT JOIN {_SHARED_DAYS} USING (location_id, neighbour_id) GROUP BY 1, 2
"""

NEIGHBOUR_GAP_FILL = f"""
WITH beside AS (
    SELECT l.location_id, l.neighbour_id, other.date, other.temp_mean AS their_temp,
        own.temp_mean - other.temp_mean AS difference, month(other.date) AS month
    FROM ({NEAREST_LOCATIONS}) l
    JOIN {TEMPS} other ON other.location_id = l.neighbour_id
    LEFT JOIN {TEMPS} own ON own.location_id = l.location_id AND own.date = other.date
), seasons AS (
    SELECT location_id, neighbour_id, month, avg(difference) AS usual
    FROM beside GROUP BY ALL HAVING count(difference) >= 10
), offers AS (
    SELECT location_id, date, their_temp + usual AS offer
    FROM beside JOIN seasons USING (location_id, neighbour_id, month)
), spanned AS (
    SELECT location_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_weather GROUP BY location_id
)
SELECT location_id, date, median(offer) AS estimated_temp, count(offer) AS neighbours
FROM spanned ANTI JOIN {TEMPS} USING (location_id, date) LEFT JOIN offers USING (location_id, date)
GROUP BY ALL
"""
