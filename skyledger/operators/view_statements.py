"""Spark SQL definitions of the three analyses in ``views``, since a catalog stores views as text.

``{daily}`` and ``{locations}`` are placeholders for the two tables, and ``{ranges}`` for the
arguments of the ``REPARTITION_BY_RANGE`` hint.
"""

from skyledger.functions.numbers import FLOAT_TOLERANCE
from skyledger.operators.views import MONTH_ROWS, WEEK_ROWS


def _round_sql(value: str) -> str:
    return f"rint(({value} + signum({value}) * {FLOAT_TOLERANCE}D) * 100) / 100 + 0D"


def _trailing_window_sql(num_rows: int) -> str:
    return f"(PARTITION BY location_id ORDER BY date ROWS {num_rows - 1} PRECEDING)"


# As in ``views``, the dimension is unioned in as one extra row per location, which sorts first and
# affects no window aggregate. The name lookup, windows and sort therefore share one shuffle.
_DAYS_UNION_LOCATIONS = """(
    SELECT /*+ REPARTITION_BY_RANGE({ranges}) */ * FROM (
        SELECT location_id, date, temp_mean, precipitation, NULL AS entry FROM {daily}
        UNION ALL SELECT id, NULL, NULL, NULL, struct(name) FROM {locations}
    )
)"""
_LOCATION_ENTRY_EXPR = "first(entry) OVER (PARTITION BY location_id ORDER BY date ROWS UNBOUNDED PRECEDING)"

TEMPERATURE_ANOMALY = f"""
SELECT location_id, listed.name AS location_name, date, temp_mean,
    {_round_sql("baseline")} AS historical_avg_temp,
    {_round_sql("temp_mean - baseline")} AS temp_anomaly
FROM (
    SELECT *, {_LOCATION_ENTRY_EXPR} AS listed
    FROM (
        SELECT *, avg(temp_mean) OVER (PARTITION BY location_id, month(date), day(date)) AS baseline
        FROM {_DAYS_UNION_LOCATIONS}
    )
)
WHERE listed IS NOT NULL AND entry IS NULL
ORDER BY location_id, date
"""

MONTHLY_SUMMARY = f"""
SELECT location_id, name AS location_name, year, month,
    avg_temp, avg_temp_max, avg_temp_min, total_precipitation
FROM (
    SELECT location_id, year(date) AS year, month(date) AS month,
        {_round_sql("avg(temp_mean)")} AS avg_temp,
        {_round_sql("avg(temp_max)")} AS avg_temp_max,
        {_round_sql("avg(temp_min)")} AS avg_temp_min,
        {_round_sql("sum(precipitation)")} AS total_precipitation
    FROM {{daily}} GROUP BY location_id, year(date), month(date)
) JOIN {{locations}} ON id = location_id
ORDER BY location_id, year, month
"""

MOVING_STATS = f"""
SELECT location_id, listed.name AS location_name, date, temp_mean, precipitation,
    temp_mean_7d_avg, temp_mean_30d_avg, precipitation_7d_sum
FROM (
    SELECT *, {_LOCATION_ENTRY_EXPR} AS listed,
        avg(temp_mean) OVER {_trailing_window_sql(WEEK_ROWS)} AS temp_mean_7d_avg,
        avg(temp_mean) OVER {_trailing_window_sql(MONTH_ROWS)} AS temp_mean_30d_avg,
        sum(precipitation) OVER {_trailing_window_sql(WEEK_ROWS)} AS precipitation_7d_sum
    FROM {_DAYS_UNION_LOCATIONS}
)
WHERE listed IS NOT NULL AND entry IS NULL
ORDER BY location_id, date
"""
