"""Single-pass estimates from mergeable sketches, with a fixed size per group regardless of skew."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    month,
    spark_partition_id,
    struct,
    substring_index,
    xxhash64,
)

from skyledger.functions.dates import utc_date
from skyledger.operators.views import with_location
from skyledger.schemas import DAY_KEY, MEASURES

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A KLL sketch of this size has a rank error within 0.07% at 99% confidence.
_KLL_SIZE = 4096
# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_MERGE_TASKS = 64


def estimate_measure_quantiles(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate each measure's ``QUANTILES`` per country and calendar month, with exact counts."""
    summaries = (
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n"),
            kll_sketch_agg_double(measure, _KLL_SIZE).alias("sketch"),
        )
        for measure in MEASURES
    )
    quantiles = kll_sketch_get_quantile_double("sketch", lit(list(QUANTILES.values())))
    quantile_cols = (
        get("quantiles", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        with_location(daily, locations, "country")
        .groupBy("country", month("date").alias("month"))
        .agg(array(*summaries).alias("summaries"))
        .select("country", "month", inline("summaries"))
        .filter(col("n") > 0)
        .withColumn("quantiles", quantiles)
        .select("country", "month", "measure", "n", *quantile_cols)
    )


def estimate_refetch_volume(batches: DataFrame) -> DataFrame:
    """Count rows received and estimate distinct days and locations per UTC day, month and overall.

    Rows are sketched once, by fetch date. Monthly and overall estimates merge those sketches.
    """
    daily_sketches = (
        batches.filter(isnotnull("date"))
        .groupBy(utc_date("fetched_at").alias("fetched_on"))
        .agg(
            count("*").alias("received"),
            hll_sketch_agg(xxhash64(*DAY_KEY), _HLL_LG_CONFIG_K).alias("days"),
            hll_sketch_agg("location_id", _HLL_LG_CONFIG_K).alias("locations"),
        )
    )
    day = col("fetched_on").cast("string")
    periods = {"day": day, "month": substring_index(day, "-", 2), "all": lit("all")}
    return (
        daily_sketches.withColumns(periods)
        .unpivot(["received", "days", "locations"], list(periods), "level", "period")
        .groupBy("level", "period")
        .agg(
            F.sum("received").alias("rows_received"),
            hll_sketch_estimate(hll_union_agg("days")).alias("distinct_days"),
            hll_sketch_estimate(hll_union_agg("locations")).alias("distinct_locations"),
        )
    )


def find_hot_locations(batches: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find locations with at least ``min_share`` of all rows, using a frequent-items sketch.

    The count error is under 5% of the threshold, so no location at the threshold
    is missed and none below 90% of it is reported.
    """
    # The sketch's error is at most 3.5 rows per `max_tracked` rows.
    max_tracked = math.ceil(100 / min_share)
    k = math.ceil(1.2 / min_share)
    partial_sketches = batches.groupBy(spark_partition_id() % _MERGE_TASKS).agg(
        expr(f"approx_top_k_accumulate(location_id, {max_tracked})").alias("sketch"),
        count("*").alias("seen"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(top_k.alias("top"), F.sum("seen").alias("total_rows"))
        .select(inline("top").alias("location_id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * (0.95 * min_share))
    )
