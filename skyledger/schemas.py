"""Column names and schemas for the tables that jobs read and write."""

# Maps each daily measure column to its field name in the archive API.
ARCHIVE_FIELDS = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "temp_mean": "temperature_2m_mean",
    "precipitation": "precipitation_sum",
    "humidity": "relative_humidity_2m_mean",
    "wind_speed": "wind_speed_10m_max",
}
MEASURES = tuple(ARCHIVE_FIELDS)

# Stored dates are local to this time zone.
DATA_TIME_ZONE = "America/Bogota"

DAY_KEY = ("location_id", "date")
MONTH_KEY = ("location_id", "year", "month")
FETCH_KEY = ("location_id", "batch_seq")
# Sort key for readings with the same location and date; higher values are newer.
READING_ORDER = ("batch_seq", "row_pos")

MEASURE_COLUMNS = ", ".join(f"{measure} DOUBLE" for measure in MEASURES)

LOCATIONS = "id BIGINT, name STRING, country STRING, lat DOUBLE, lon DOUBLE"
LOCATION_CONFIG = "entry_id BIGINT, id BIGINT, name STRING, lat DOUBLE, lon DOUBLE"
DAILY_WEATHER = f"location_id BIGINT, date DATE, {MEASURE_COLUMNS}"
LOAD_RUNS = "run_id BIGINT, kind STRING, started_at TIMESTAMP"
RESPONSES = (
    "location_id BIGINT, batch_seq BIGINT, http_status INT, body STRING, "
    "transport_error STRING, run_id BIGINT, fetched_at TIMESTAMP, elapsed_ms INT"
)
WEATHER_BATCHES = (
    "location_id BIGINT, batch_seq BIGINT, row_pos INT, date DATE, "
    f"{MEASURE_COLUMNS}, fetched_at TIMESTAMP"
)

# Each stored row tracks its source fetch, so an older fetch never overwrites a newer one.
STORED_DAYS = f"{DAILY_WEATHER}, batch_seq BIGINT, row_pos INT"
PLANNED_RUNS = f"{LOAD_RUNS}, start_date DATE, end_date DATE"
LOAD_STATUS = (
    "run_id BIGINT, location_id BIGINT, location STRING, status STRING, records BIGINT, "
    "error_kind STRING, error STRING, started_at TIMESTAMP"
)
MONTHLY_SUMMARY = (
    "location_id BIGINT, location_name STRING, year INT, month INT, avg_temp DOUBLE, "
    "avg_temp_max DOUBLE, avg_temp_min DOUBLE, total_precipitation DOUBLE"
)
TRAILING_COLUMNS = (
    "temp_mean_7d_avg DOUBLE, temp_mean_30d_avg DOUBLE, precipitation_7d_sum DOUBLE"
)
MOVING_STATS = (
    "location_id BIGINT, location_name STRING, date DATE, temp_mean DOUBLE, "
    f"precipitation DOUBLE, {TRAILING_COLUMNS}"
)
