"""DuckDB SQL equivalents of the ``climate`` plans."""

from skyledger.plans.shared_sql import (
    DAYS,
    TEMPS,
    exact_sum,
    to_millionths,
    rounded_quotient,
)

_RUN = "date - (row_number() OVER (PARTITION BY location_id, kind ORDER BY date))::INT AS run"

CALENDAR_MOVING_STATS = f"""
WITH spans AS (SELECT location_id, date, unnest(range(30))::INT AS back FROM daily_weather)
SELECT s.location_id, s.date, avg(temp_mean) FILTER (back < 7) AS temp_mean_7d_avg,
    avg(temp_mean) AS temp_mean_30d_avg,
    sum(precipitation) FILTER (back < 7) AS precipitation_7d_sum,
    count(temp_mean) FILTER (back < 7) AS temp_days_7d, count(temp_mean) AS temp_days_30d
FROM spans s JOIN {DAYS} d ON d.location_id = s.location_id AND d.date = s.date - back
GROUP BY 1, 2
"""

PRECIPITATION_YEAR_TO_DATE = f"""
WITH totals AS (
    SELECT location_id, date, year(date) AS year, (date - INTERVAL 1 YEAR)::DATE AS year_ago,
        sum({to_millionths("precipitation")})
            OVER (PARTITION BY location_id, year(date) ORDER BY date) AS total
    FROM {DAYS}
)
SELECT t.location_id, t.date, {rounded_quotient("t.total")} AS ytd_precipitation,
    {rounded_quotient("p.total")} AS prior_ytd_precipitation,
    {rounded_quotient("t.total - p.total")} AS ytd_delta
FROM totals t ASOF LEFT JOIN totals p
    ON p.location_id = t.location_id AND p.year = t.year - 1 AND t.year_ago >= p.date
"""

PRECIPITATION_DEFICIT = f"""
WITH seasons AS (
    SELECT location_id, year(ending)::INT AS year, month(ending)::INT AS month, count(*) AS days,
        avg(precipitation) AS daily_precipitation
    FROM (
        SELECT *, date_trunc('month', date) + to_months(unnest([0, 1, 2])) AS ending
        FROM {DAYS} WHERE precipitation IS NOT NULL
    )
    GROUP BY 1, 2, 3 HAVING days >= 75
)
SELECT *, avg(daily_precipitation) OVER same AS normal, count(*) OVER same AS years,
    CASE WHEN years >= 3 AND normal >= 0.001 THEN 100 * daily_precipitation / normal END
        AS percent_of_normal
FROM seasons WINDOW same AS (PARTITION BY location_id, month)
"""

ANOMALY_SCORES = f"""
WITH days AS (SELECT *, dayofyear(make_date(2024, month(date), day(date))) AS place FROM {TEMPS}),
pools AS (
    SELECT location_id, (place + step + 365) % 366 + 1 AS place, count(*) AS peers,
        avg(temp_mean) AS peer_mean,
        CASE WHEN peers >= 30 AND min(temp_mean) < max(temp_mean) THEN stddev_samp(temp_mean) END
            AS spread
    FROM (SELECT *, unnest(range(-7, 8)) AS step FROM days) GROUP BY 1, 2
)
SELECT location_id, date, temp_mean, peers, peer_mean, (temp_mean - peer_mean) / spread AS z_score,
    coalesce(round(abs(z_score), 6) >= 3, false) AS extreme
FROM days JOIN pools USING (location_id, place)
"""

ROBUST_BASELINE = f"""
WITH RECURSIVE clipping AS (
    SELECT location_id, month(date)::INT AS month, 0 AS rounds, count(*) AS n,
        list(temp_mean) AS remaining
    FROM {TEMPS} GROUP BY 1, 2
    UNION ALL
    SELECT location_id, month, rounds + 1, n, inliers FROM (
        SELECT *, [t FOR t IN remaining IF abs(t - mean) - 3 * spread <= 1e-9] AS inliers
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS spread
            FROM clipping)
    ) WHERE len(inliers) < len(remaining)
)
SELECT location_id, month, rounds, len(remaining) AS kept, n - kept AS discarded,
    list_avg(remaining) AS baseline_temp, list_stddev_pop(remaining) AS baseline_stddev
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY location_id, month)
"""

ANNUAL_CLIMATE_INDICES = f"""
WITH five_days AS (
    SELECT location_id, date + step AS date, sum(precipitation) AS five_day_sum
    FROM (SELECT *, unnest(range(5))::INT AS step FROM {DAYS})
    GROUP BY 1, 2 HAVING count(precipitation) = 5
)
SELECT location_id, year(date)::INT AS year, count(*) AS days,
    count(*) FILTER (temp_min < 0) AS frost_days, count(*) FILTER (temp_max > 25) AS summer_days,
    count(*) FILTER (precipitation >= 1) AS wet_days, max(precipitation) AS max_1day_precipitation,
    max(five_day_sum) AS max_5day_precipitation,
    sum(greatest(18 - temp_mean, 0)) FILTER (temp_mean IS NOT NULL) AS heating_degree_days,
    sum(greatest(temp_mean - 18, 0)) FILTER (temp_mean IS NOT NULL) AS cooling_degree_days,
    avg(humidity) AS avg_humidity, max(wind_speed) AS max_wind_speed
FROM {DAYS} LEFT JOIN five_days USING (location_id, date) GROUP BY 1, 2
"""

RECORD_DAYS = f"""
WITH readings AS (
    SELECT location_id, date, unnest(['warmest', 'coldest', 'wettest', 'windiest']) AS kind,
        unnest([temp_max, temp_min, precipitation, wind_speed]) AS value,
        unnest([-1, 1, -1, -1]) AS direction
    FROM {DAYS}
), contests AS (
    SELECT *, count(*) OVER earlier AS years,
        min({{'standing': direction * value, 'date': date, 'value': value}}) OVER earlier AS best
    FROM readings WHERE value IS NOT NULL
    WINDOW earlier AS (PARTITION BY location_id, kind, month(date), day(date) ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT location_id, date, kind, value, best.value AS previous_record, best.date AS previous_date
FROM contests WHERE years >= 3 AND direction * value < best.standing
"""

TEMPERATURE_SPELLS = f"""
WITH limits AS (
    SELECT location_id, month(date) AS month,
        list(temp_max ORDER BY temp_max NULLS LAST)[ceil(9 * count(temp_max) / 10)::INT] AS hot,
        list(temp_min ORDER BY temp_min NULLS LAST)[ceil(count(temp_min) / 10)::INT] AS cold
    FROM {DAYS} GROUP BY 1, 2
), days AS (
    FROM (SELECT *, month(date) AS month FROM {DAYS}) JOIN limits USING (location_id, month)
), extremes AS (
    SELECT location_id, date, 'hot' AS kind, temp_max AS temp FROM days WHERE temp_max > hot
    UNION ALL SELECT location_id, date, 'cold', temp_min FROM days WHERE temp_min < cold
)
SELECT location_id, kind, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
    if(kind = 'hot', max(temp), min(temp)) AS peak
FROM (SELECT *, {_RUN} FROM extremes) GROUP BY location_id, kind, run HAVING count(*) >= 3
"""

RAIN_SPELLS = f"""
WITH known AS (
    SELECT *, if(precipitation >= 1, 'wet', 'dry') AS kind
    FROM {DAYS} WHERE precipitation IS NOT NULL
), spells AS (
    SELECT location_id, min(date) AS start_date, max(date) AS end_date, kind, count(*) AS days,
        {exact_sum("precipitation")} AS total_precipitation
    FROM (SELECT *, {_RUN} FROM known) GROUP BY location_id, kind, run HAVING days >= 5
)
SELECT s.*, b.date IS NOT NULL AND a.date IS NOT NULL AS closed FROM spells s
LEFT JOIN known b ON b.location_id = s.location_id AND b.date = s.start_date - 1
LEFT JOIN known a ON a.location_id = s.location_id AND a.date = s.end_date + 1
"""

WARMING_TREND = f"""
WITH days AS (SELECT *, year(date) AS year, strftime(date, '%m-%d') AS calendar_day FROM {TEMPS}),
slopes AS (
    SELECT location_id, (b.temp_mean - a.temp_mean) / (b.year - a.year) AS slope
    FROM days a JOIN days b USING (location_id, calendar_day) WHERE b.year > a.year
)
SELECT location_id, count(*) AS pairs, count(*) FILTER (slope > 0) AS rising,
    count(*) FILTER (slope < 0) AS falling, (rising - falling) / pairs AS tau,
    10 * median(slope) AS trend_per_decade
FROM slopes GROUP BY location_id
"""

LEVEL_SHIFTS = f"""
WITH means AS (
    SELECT location_id, date_trunc('month', date)::DATE AS start, avg(temp_mean) AS mean
    FROM {TEMPS} GROUP BY 1, 2 HAVING count(*) >= 20
), anomalies AS (
    SELECT *, mean - avg(mean) OVER (PARTITION BY location_id, month(start)) AS anomaly FROM means
), splits AS (
    SELECT location_id, start, count(*) OVER earlier AS n1, count(*) OVER later AS n2,
        avg(anomaly) OVER later - avg(anomaly) OVER earlier AS shift
    FROM anomalies
    WINDOW series AS (PARTITION BY location_id ORDER BY start),
        earlier AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT location_id, n1 + n2 AS months, start AS shift_month, shift,
        shift * shift * n1 * n2 / (n1 + n2) AS score
    FROM splits WHERE n1 >= 6 AND n2 >= 6 AND n1 + n2 >= 36
    QUALIFY score >= max(score) OVER (PARTITION BY location_id) - 1e-9
)
SELECT * FROM best QUALIFY shift_month = min(shift_month) OVER (PARTITION BY location_id)
"""
