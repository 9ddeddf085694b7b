"""Detect and correct artificial breaks in temperature series by comparison with neighbours.

The method follows pairwise homogenization (Menne and Williams, 2009). Subtracting two nearby
series cancels their shared weather signal, so a step change in the difference is artificial. The
step is attributed to the location that shows it against most of its neighbours. Values before the
step are then adjusted to the later level, and the segments on both sides are searched again.

A ``segment`` is indexed by the number of the location's known breaks that come after it.
"""

import itertools
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    isnotnull,
    map_from_entries,
    map_zip_with,
    median,
    row_number,
    size,
    sort_array,
    struct,
    transform_values,
    zeroifnull,
)

from skyledger.functions.dates import month_index, month_start
from skyledger.functions.numbers import array_sum, round_half_up
from skyledger.operators.keys import get_top_n_per_key
from skyledger.operators.monthly import compute_monthly_means, deseasonalize
from skyledger.operators.nearest import find_nearest_locations
from skyledger.operators.neighbours import PAIR_KEY, join_neighbour_series
from skyledger.operators.skew import apply_join_hint, prepare_lookup
from skyledger.operators.trends import find_best_split
from skyledger.schemas import DAY_KEY
from skyledger.sources.scratch import checkpoint, checkpoint_with_count

log = logging.getLogger(__name__)

MIN_SHARED_MONTHS = 36
MIN_SEGMENT_MONTHS = 6
# Tolerance, in months, within which neighbours are considered to agree on a step's date.
DATING_MONTHS = 2

_BREAKS_SCHEMA = "location_id BIGINT, break_month DATE, shift DOUBLE, votes BIGINT"
_SEGMENT_KEY = ("location_id", "segment")


def find_breaks(
    daily: DataFrame, locations: DataFrame, min_t: float = 5, min_shift: float = 0.3
) -> DataFrame:
    """Return each location's breaks with their ``break_month``, ``shift`` and neighbour ``votes``.

    A step must be at least ``min_shift`` degrees and ``min_t`` standard errors in magnitude.
    Neighbours are selected from the series that are long enough to compare.

    Each new break splits a segment in two, so the loop always terminates. After the first
    pass, only locations with a new break in their own or a neighbour's series are reprocessed.
    """
    means_by_month = map_from_entries(collect_list(struct("month_index", "mean_temp")))
    observed = checkpoint(
        compute_monthly_means(daily)
        .groupBy("location_id")
        .agg(means_by_month.alias("means"))
        .filter(size("means") >= MIN_SHARED_MONTHS)
    )
    eligible_locations = locations.join(
        observed, col("id") == col("location_id"), "left_semi"
    )
    links = checkpoint(find_nearest_locations(eligible_locations).select(*PAIR_KEY))

    breaks = daily.sparkSession.createDataFrame([], _BREAKS_SCHEMA).limit(0)
    differences = _compute_neighbour_differences(
        _adjust_monthly_means(observed, breaks), links
    )
    for pass_number in itertools.count(1):
        new_breaks, break_count = checkpoint_with_count(
            _find_consensus_steps(differences, min_t, min_shift)
        )
        log.info("pass %d found %d breaks", pass_number, break_count)
        if not break_count:
            break
        breaks = breaks.unionByName(new_breaks)
        affected_links = _filter_links_with_breaks(
            links, apply_join_hint(new_breaks, break_count)
        )
        differences = _compute_differences_for_locations(
            affected_links, observed, breaks, links
        )
    return _refit_breaks(
        breaks, _compute_differences_for_locations(breaks, observed, breaks, links)
    )


def homogenize(daily: DataFrame, breaks: DataFrame) -> DataFrame:
    """Adjust each daily temperature to its series' latest level and report the ``adjustment``."""
    adjustment = round_half_up(col("later_shifts"))
    return (
        _with_steps(daily, breaks)
        .withColumn("later_shifts", array_sum(_steps_after(month_index())["shift"]))
        .select(*DAY_KEY, "temp_mean", adjustment.alias("adjustment"))
        .withColumn("homogenized_temp", col("temp_mean") + col("adjustment"))
    )


def _with_steps(df: DataFrame, breaks: DataFrame) -> DataFrame:
    """Add the location's known breaks as the array column ``steps``."""
    step = struct(month_index("break_month").alias("month_index"), "shift")
    steps = breaks.groupBy("location_id").agg(
        sort_array(collect_list(step)).alias("steps")
    )
    joined = df.join(steps, "location_id", "left")
    return joined.withColumn("steps", coalesce("steps", array()))


def _steps_after(month: Column) -> Column:
    return F.filter("steps", lambda step: step["month_index"] > month)


def _adjust_monthly_means(observed: DataFrame, breaks: DataFrame) -> DataFrame:
    """Adjust each location's monthly ``means`` to the level of its latest segment."""
    adjusted_means = transform_values(
        "means", lambda month, mean: mean + array_sum(_steps_after(month)["shift"])
    )
    return _with_steps(observed, breaks).withColumn("means", adjusted_means)


def _compute_neighbour_differences(series: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the deseasonalized location-minus-neighbour ``anomaly`` per link and shared month.

    Series are joined as one row each, then exploded after repartitioning by location.
    """
    pairs = join_neighbour_series(series.drop("steps"), links).repartition(
        "location_id"
    )
    difference_map = map_zip_with(
        "means", "theirs.means", lambda _, mean, neighbour_mean: mean - neighbour_mean
    )
    monthly_differences = (
        pairs.join(series, "location_id")
        .select(
            *PAIR_KEY,
            "steps",
            explode(difference_map).alias("month_index", "difference")
        )
        .filter(isnotnull("difference"))
        .withColumn("segment", array_size(_steps_after(col("month_index"))))
        .drop("steps")
    )
    return deseasonalize(monthly_differences, PAIR_KEY, "difference")


def _compute_differences_for_locations(
    target_locations: DataFrame,
    observed: DataFrame,
    breaks: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Compute neighbour differences for a few locations, dropping unneeded series at the scan."""
    links = checkpoint(
        links.join(target_locations.select("location_id"), "location_id", "left_semi")
    )
    required_ids = links.select(
        explode(array(*PAIR_KEY)).alias("location_id")
    ).distinct()
    series = observed.join(prepare_lookup(required_ids), "location_id", "left_semi")
    return _compute_neighbour_differences(
        checkpoint(_adjust_monthly_means(series, breaks)), links
    )


def _find_consensus_steps(
    differences: DataFrame, min_t: float, min_shift: float
) -> DataFrame:
    """Select at most one step per segment by majority vote of neighbours, with at least two votes.

    A neighbour is eligible to vote only if its own series spans the step.
    """
    shared_months, score, shift, votes = map(col, ("shared", "score", "shift", "votes"))
    with_overlap = differences.withColumn(
        "shared", count("*").over(Window.partitionBy(*PAIR_KEY))
    )
    comparable = with_overlap.filter(shared_months >= MIN_SHARED_MONTHS)
    steps = find_best_split(
        comparable, [*PAIR_KEY, "shared", "segment"], MIN_SEGMENT_MONTHS
    )

    # Account for the two levels fitted to the segment and the 12 seasonal means fitted to the pair.
    degrees_of_freedom = (col("months") - 2) * (shared_months - 12) / shared_months
    is_significant = score * degrees_of_freedom >= min_t**2 * (col("variation") - score)
    vote_window = (
        Window.partitionBy(*_SEGMENT_KEY, shift > 0)
        .orderBy("month_index")
        .rangeBetween(-DATING_MONTHS, DATING_MONTHS)
    )
    spans = collect_list(struct("first_cut", "last_cut"))
    eligible_voters = F.filter(
        "spans",
        lambda span: col("month_index").between(span["first_cut"], span["last_cut"]),
    )
    candidates = (
        steps.withColumn("spans", spans.over(Window.partitionBy(*_SEGMENT_KEY)))
        .filter(is_significant & (F.abs(shift) >= min_shift))
        .select(
            "*",
            count("*").over(vote_window).alias("votes"),
            sort_array(collect_list("month_index").over(vote_window)).alias("dated"),
            avg(shift).over(vote_window).alias("agreed_shift"),
        )
        .filter((votes >= 2) & (2 * votes > array_size(eligible_voters)))
    )
    best_steps = get_top_n_per_key(
        candidates, _SEGMENT_KEY, [votes.desc(), "month_index", "neighbour_id"], 1
    )
    return best_steps.select(
        "location_id",
        month_start(get("dated", (votes / 2).cast("int"))).alias("break_month"),
        round_half_up(col("agreed_shift")).alias("shift"),
        "votes",
    )


def _filter_links_with_breaks(links: DataFrame, breaks: DataFrame) -> DataFrame:
    """Return the links that have a break at either endpoint."""
    endpoints = links.withColumn("end", explode(array(*PAIR_KEY)))
    return endpoints.join(
        breaks.select(col("location_id").alias("end")), "end", "left_semi"
    )


def _refit_breaks(breaks: DataFrame, differences: DataFrame) -> DataFrame:
    """Re-estimate each break's shift using only its two adjacent segments.

    Shifts from earlier passes were estimated across breaks that had not been detected yet.
    """
    next_segment_window = (
        Window.partitionBy(*PAIR_KEY).orderBy("segment").rangeBetween(-1, -1)
    )
    residuals = (
        differences.groupBy(*PAIR_KEY, "segment")
        .agg(avg("anomaly").alias("level"))
        .withColumn("step", F.max("level").over(next_segment_window) - col("level"))
        .groupBy(*_SEGMENT_KEY)
        .agg(median("step").alias("leftover"))
    )
    latest_first_window = Window.partitionBy("location_id").orderBy(desc("break_month"))
    refitted_shift = round_half_up(col("shift") + zeroifnull("leftover"))
    return (
        breaks.withColumn("segment", row_number().over(latest_first_window))
        .join(residuals, list(_SEGMENT_KEY), "left")
        .select("location_id", "break_month", refitted_shift.alias("shift"), "votes")
    )
