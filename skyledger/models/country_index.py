"""Monthly temperature index per country, adjusted for changes in location coverage.

Each monthly mean is modelled with two-way fixed effects: a month level plus a location offset.
Eliminating the offsets per location leaves a small linear system over each country's months.
Spark aggregates that system across all locations, and it is then solved exactly.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    sqrt,
    struct,
)

from skyledger.functions.dates import month_start, year_and_month
from skyledger.models.month_matrix import sum_outer_products, to_dense
from skyledger.operators.monthly import compute_monthly_means
from skyledger.operators.views import with_location
from skyledger.sources.scratch import checkpoint

_LEVELS_SCHEMA = (
    "label STRING, month_index INT, locations BIGINT, plain_mean DOUBLE, level DOUBLE"
)


def country_temperature_index(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Return ``plain_mean`` and the fitted level, ``adjusted_mean``, per country and month.

    Offsets sum to zero within each group of locations connected through shared months.
    """
    per_location = (
        compute_monthly_means(daily)
        .groupBy("location_id")
        .agg(
            collect_list(struct("month_index", "mean_temp")).alias("cells"),
            avg("mean_temp").alias("own_mean"),
            count("*").cast("int").alias("own_months"),
        )
    )
    locations_with_country = locations.where(isnotnull("country"))
    series = checkpoint(
        with_location(
            per_location, locations_with_country, col("country").alias("label")
        )
    )

    weights = array_repeat(1 / sqrt("own_months"), "own_months")
    overlap = sum_outer_products(
        series.withColumns({"months": col("cells.month_index"), "values": weights})
    )
    monthly_stats = (
        series.select("label", "own_mean", "own_months", inline("cells"))
        .groupBy("label", "month_index")
        .agg(
            count("*").alias("locations"),
            avg("mean_temp").alias("plain_mean"),
            F.sum(col("mean_temp") - col("own_mean")).alias("departure"),
            F.sum(col("own_mean") / col("own_months")).alias("anchor"),
        )
    )
    cogrouped = monthly_stats.groupBy("label").cogroup(overlap.groupBy("label"))
    return cogrouped.applyInPandas(_solve_levels, _LEVELS_SCHEMA).select(
        col("label").alias("country"),
        *year_and_month(month_start(col("month_index"))),
        "locations",
        "plain_mean",
        col("level").alias("adjusted_mean"),
    )


def _solve_levels(months: pd.DataFrame, overlap_cells: pd.DataFrame) -> pd.DataFrame:
    """Solve for one country's levels from its monthly aggregates and sparse overlap matrix."""
    months = months.sort_values("month_index")
    _, overlap = to_dense(overlap_cells)
    normal_matrix = np.diag(months["locations"]) - overlap

    reachable = np.sign(overlap)
    while not np.array_equal(
        next_reachable := np.sign(reachable @ reachable), reachable
    ):
        reachable = next_reachable
    # The normal equations determine the levels only up to a constant per connected component.
    # Adding each component's zero-sum offset constraint to its equations makes them nonsingular.
    levels = np.linalg.solve(
        normal_matrix + reachable * np.diag(overlap),
        months["departure"].to_numpy() + reachable @ months["anchor"].to_numpy(),
    )
    return months.drop(columns=["departure", "anchor"]).assign(level=levels)
