"""Comparing each location's temperatures with those of its neighbours.

``links`` holds ``location_id`` and ``neighbour_id``, as from ``nearest.nearest_locations``.
A day's departure is its temperature minus the location's mean in that year and month.
Readings travel as one array per month, so the joins move a thirtieth of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    date_add,
    explode,
    get,
    isnotnull,
    last_day,
    least,
    lit,
    median,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    trunc,
    var_pop,
    when,
    zip_with,
)

from skyledger.functions.dates import month_index, month_start
from skyledger.functions.numbers import array_sum, count_true, round_half_up
from skyledger.operators.nearest import NEIGHBOURS
from skyledger.operators.skew import salted_join
from skyledger.operators.views import select_temperatures
from skyledger.schemas import DAY_KEY
from skyledger.sources.scratch import checkpoint

PAIR_KEY = ("location_id", "neighbour_id")

# All locations on a crowded spot share the same few neighbours.
_LINKS_PER_SHARD = 2_000
_MONTH_KEY = ("location_id", "month_start")
# Departures that span less than this many degrees count as constant.
_MIN_SPAN = 1e-6


def join_neighbour_series(
    series: DataFrame, links: DataFrame, *shared: str
) -> DataFrame:
    """Per link, each of the neighbour's rows in ``series``.

    The ``shared`` columns keep their names; all others are packed into the struct ``theirs``.
    """
    packed = (name for name in series.columns if name not in ("location_id", *shared))
    theirs = series.select(
        col("location_id").alias("neighbour_id"),
        *shared,
        struct(*packed).alias("theirs"),
    )
    pairs = links.select(*PAIR_KEY)
    return salted_join(pairs, theirs, "neighbour_id", "location_id", _LINKS_PER_SHARD)


def find_spatial_outliers(
    daily: DataFrame,
    links: DataFrame,
    k: int = NEIGHBOURS,
    min_neighbours: int = 3,
    tolerance: float = 5,
) -> DataFrame:
    """Days whose departure is more than ``tolerance`` from the median of the neighbours'.

    Real weather moves the neighbours too; a faulty reading stands alone. Of the ranked
    ``links``, the first ``k`` of each location are used.
    """
    months = _collect_month_arrays(daily)
    around = (
        join_neighbour_series(
            months, checkpoint(links.filter(col("rank") <= k)), "month_start"
        )
        .groupBy(*_MONTH_KEY)
        .agg(collect_list("theirs").alias("around"))
        .filter(array_size("around") >= min_neighbours)
    )
    departures = [_departure(get("around", place)) for place in range(k)]
    days = _explode_month_arrays(months.join(around, list(_MONTH_KEY))).select(
        "location_id",
        date_add("month_start", "day").alias("date"),
        "departure",
        count_true(map(isnotnull, departures)).cast("long").alias("neighbours"),
        # In descending order, the missing departures come last.
        sort_array(array(*departures), asc=False).alias("sorted"),
    )
    known = col("neighbours")
    lower, upper = (
        get("sorted", (place / 2).cast("int")) for place in (known, known - 1)
    )
    # As the output of a generator the median is not worked out again inside the last filter.
    return (
        days.filter(known >= min_neighbours)
        .withColumn("neighbour_median", explode(array((lower + upper) / 2)))
        .withColumn("residual", col("departure") - col("neighbour_median"))
        .filter(round_half_up(F.abs("residual"), 6) > tolerance)
        .drop("sorted")
    )


def compute_neighbour_correlation(
    daily: DataFrame, links: DataFrame, min_days: int = 30
) -> DataFrame:
    """Per link: how much warmer the location is, and the correlation of the departures."""
    months = _collect_month_arrays(daily)
    links = checkpoint(links.select(*PAIR_KEY))
    paired = join_neighbour_series(months, links, "month_start").join(
        months, list(_MONTH_KEY)
    )
    own = col("departure")
    other = col("their_departure")
    shared = (
        _explode_month_arrays(paired)
        .withColumn("their_departure", _departure(col("theirs")))
        .filter(other.isNotNull())
    )
    both_vary = least(F.max(own) - F.min(own), F.max(other) - F.min(other)) >= _MIN_SPAN
    # The built-in correlation would fail the job on a constant series under ANSI rules.
    pearson = covar_pop(own, other) / sqrt(var_pop(own) * var_pop(other))
    compared = shared.groupBy(*PAIR_KEY).agg(
        count("*").alias("shared_days"),
        avg(col("temp") - get("theirs.temps", "day")).alias("mean_difference"),
        when((count("*") >= min_days) & both_vary, pearson).alias("correlation"),
    )
    return links.join(compared, list(PAIR_KEY), "left").fillna(0, ["shared_days"])


def impute_from_neighbours(
    daily: DataFrame, links: DataFrame, min_days: int = 10
) -> DataFrame:
    """Estimates for the days without a temperature between a location's first and last row.

    A neighbour offers its own reading plus the usual difference between the two in that
    calendar month, if at least ``min_days`` shared days stand behind it. ``estimated_temp``
    is the median of the offers, which one faulty neighbour cannot drag along, and ``neighbours``
    their number. A day without an offer has a null estimate.
    """
    months = _collect_month_arrays(daily)
    spans = daily.groupBy("location_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    apart = array_compact(
        zip_with("temps", "theirs.temps", lambda own, other: own - other)
    )
    same_season = Window.partitionBy(*PAIR_KEY, F.month("month_start"))
    shared_days = F.sum(array_size("apart")).over(same_season)
    usual = F.sum(array_sum("apart")).over(same_season) / shared_days
    offers = (
        join_neighbour_series(
            months, checkpoint(links.select(*PAIR_KEY)), "month_start"
        )
        .join(months, list(_MONTH_KEY), "left")
        .repartition("location_id")
        .withColumn("apart", apart)
        .withColumn("usual", when(shared_days >= min_days, usual))
        .filter(isnotnull("usual"))
        .join(spans, "location_id")
        .select("*", posexplode("theirs.temps").alias("day", "their_temp"))
        .filter(isnotnull("their_temp") & get("temps", "day").isNull())
        .withColumn("date", date_add("month_start", "day"))
        .filter(col("date").between(col("first_date"), col("last_date")))
    )
    offers = offers.select(*DAY_KEY, (col("their_temp") + col("usual")).alias("offer"))
    return (
        offers.unionByName(_find_missing_days(spans, months), allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(
            median("offer").alias("estimated_temp"), count("offer").alias("neighbours")
        )
    )


def _find_missing_days(spans: DataFrame, months: DataFrame) -> DataFrame:
    """The days from ``first_date`` to ``last_date`` on which a location has no temperature."""
    spanned = sequence(month_index("first_date"), month_index("last_date"))
    days = sequence(lit(0), F.day(last_day("month_start")) - 1)
    return (
        spans.withColumn("month", explode(spanned))
        .withColumn("month_start", month_start(col("month")))
        .join(months, list(_MONTH_KEY), "left")
        .withColumn(
            "day", explode(F.filter(days, lambda day: get("temps", day).isNull()))
        )
        .withColumn("date", date_add("month_start", "day"))
        .filter(col("date").between(col("first_date"), col("last_date")))
        .select(*DAY_KEY)
    )


def _collect_month_arrays(daily: DataFrame) -> DataFrame:
    """Per location and month: the ``mean`` and the 31 ``temps``, null where there is none."""
    day, temp = col("day"), col("temp_mean")
    slots = (F.max(when(day == number, temp)) for number in range(1, 32))
    return checkpoint(
        select_temperatures(daily)
        .withColumns({"month_start": trunc("date", "month"), "day": F.day("date")})
        .groupBy(*_MONTH_KEY)
        .agg(avg(temp).alias("mean"), array(*slots).alias("temps"))
    )


def _explode_month_arrays(months: DataFrame) -> DataFrame:
    """One row per known ``temp``, with its ``departure`` and its ``day``, counted from 0."""
    return (
        months.select("*", posexplode("temps").alias("day", "temp"))
        .filter(isnotnull("temp"))
        .withColumn("departure", col("temp") - col("mean"))
    )


def _departure(month: Column) -> Column:
    """The departure on ``day`` in a neighbour's packed month."""
    return get(month["temps"], "day") - month["mean"]
