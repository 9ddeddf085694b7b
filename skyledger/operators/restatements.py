"""Incrementally compute the rows that an upsert changes in each of the three views.

``daily`` is the table before the upsert and ``batches`` holds the incoming rows (see ``upsert``).
Only the stored rows that an incoming row can affect are read and shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    day,
    expr,
    get,
    getbit,
    isnull,
    last_day,
    lit,
    make_date,
    row_number,
    struct,
    when,
)

from skyledger.functions.dates import year_and_month
from skyledger.functions.numbers import is_distinct_from, round_half_up
from skyledger.functions.windows import (
    ALL_ROWS,
    CUMULATIVE_ROWS,
    by_date,
    same_calendar_day,
)
from skyledger.operators import views
from skyledger.operators.skew import (
    prepare_lookup,
    filter_by_keys,
    filter_by_key_ranges,
)
from skyledger.operators.upsert import (
    upsert_with_old_values,
    apply_upsert,
    get_upsert_rows,
)
from skyledger.schemas import DAY_KEY, MONTH_KEY


def restated_anomalies(
    daily: DataFrame, batches: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return stored days whose rounded anomaly changes due to an updated reading or baseline."""
    old_temp = col("old_temp_mean")
    new_temp = col("temp_mean")
    baseline_window = same_calendar_day()
    affected_days = _filter_to_affected_calendar_days(daily, batches)
    upserted = upsert_with_old_values(
        affected_days, get_upsert_rows(batches), ["temp_mean"], batches.count()
    )
    anomalies = upserted.select(
        *DAY_KEY,
        "stored",
        round_half_up(old_temp - avg(old_temp).over(baseline_window)).alias(
            "old_anomaly"
        ),
        round_half_up(new_temp - avg(new_temp).over(baseline_window)).alias(
            "new_anomaly"
        ),
        when(is_distinct_from(old_temp, new_temp), "reading")
        .otherwise("baseline")
        .alias("cause"),
    )
    restated = anomalies.filter(
        col("stored") & is_distinct_from("old_anomaly", "new_anomaly")
    )
    return views.with_location(restated.drop("stored"), locations)


def restated_moving_stats(
    daily: DataFrame, batches: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the ``views.moving_stats`` rows whose longest window contains a new or changed day.

    Window aggregates are expensive, so they are not computed for days before the first change.
    """
    is_changed = (
        ~col("stored")
        | is_distinct_from("temp_mean", "old_temp_mean")
        | is_distinct_from("precipitation", "old_precipitation")
    )
    row_num, date_window = col("place"), by_date()
    changed_row_num = when(is_changed, row_num)
    location_history = filter_by_keys(
        daily, prepare_lookup(batches.select("location_id").distinct())
    )
    measures = ["temp_mean", "precipitation"]
    window_input = (
        upsert_with_old_values(
            location_history, get_upsert_rows(batches), measures, batches.count()
        )
        .withColumn("place", row_number().over(date_window))
        .select(
            "*",
            F.min(changed_row_num)
            .over(date_window.rowsBetween(*ALL_ROWS))
            .alias("first_change"),
            F.max(changed_row_num)
            .over(date_window.rowsBetween(*CUMULATIVE_ROWS))
            .alias("last_change"),
        )
        .filter(row_num > col("first_change") - views.MONTH_ROWS)
    )
    is_affected = row_num < col("last_change") + views.MONTH_ROWS
    return views.with_location_name(
        views.with_trailing_stats(window_input).filter(is_affected), locations
    ).select(
        "location_id",
        "location_name",
        "date",
        "temp_mean",
        "precipitation",
        *views.TRAILING_STATS,
    )


def restated_months(
    summary: DataFrame, daily: DataFrame, batches: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the rows to merge into a monthly summary, marked 'insert' or 'update' in ``change``.

    Only months with incoming rows are re-aggregated.
    """
    months = get_affected_months(batches)
    upserted = apply_upsert(
        filter_to_months(daily, months), get_upsert_rows(batches), batches.count()
    )
    summary = filter_by_keys(summary, months, year=(col("year"), col("year")))
    metrics = struct(*views.MONTHLY_METRICS)
    return (
        views.monthly_summary(upserted, locations, ordered=False)
        .join(
            summary.select(*MONTH_KEY, metrics.alias("earlier")),
            list(MONTH_KEY),
            "left",
        )
        .filter(is_distinct_from(metrics, "earlier"))
        .withColumn("change", when(isnull("earlier"), "insert").otherwise("update"))
        .drop("earlier")
    )


def get_affected_months(incoming: DataFrame) -> DataFrame:
    """Return the distinct ``location_id, year, month`` keys in ``incoming`` as a lookup table."""
    return prepare_lookup(incoming.select("location_id", *year_and_month()).distinct())


def month_bounds() -> tuple[Column, Column]:
    """Return the first and last day of the month given by the ``year`` and ``month`` columns."""
    first_day = make_date("year", "month", lit(1))
    return first_day, last_day(first_day)


def filter_to_months(daily: DataFrame, months: DataFrame) -> DataFrame:
    """Filter ``daily`` to the ``months`` returned by ``get_affected_months``."""
    filtered = filter_by_keys(
        daily.select("*", *year_and_month()), months, date=month_bounds()
    )
    return filtered.select(*daily.columns)


def _filter_to_affected_calendar_days(
    daily: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Filter ``daily`` to rows matching an incoming row's location, month and day, in any year.

    Calendar days are encoded as bitmasks, so the lookup table has one row per location.
    """
    masks_by_month = incoming.groupBy(
        "location_id", F.month("date").alias("month")
    ).agg(bit_or(expr("shiftleft(1, day(date))")).alias("days"))
    mask_cols = (
        F.max(when(col("month") == month, col("days"))) for month in range(1, 13)
    )
    mask_lookup = prepare_lookup(
        masks_by_month.groupBy("location_id").agg(array(*mask_cols).alias("months"))
    )
    return (
        filter_by_key_ranges(daily, mask_lookup)
        .join(mask_lookup, "location_id")
        .filter(getbit(get("months", F.month("date") - 1), day("date")) == 1)
        .select(*daily.columns)
    )
