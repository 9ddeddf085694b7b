"""Principal components of monthly temperature anomalies across locations.

The patterns are the empirical orthogonal functions (EOFs) of the location-by-month anomaly
matrix. The matrix is tall and skinny, so Spark reduces it to a small month-by-month Gram
matrix, whose eigenvectors are the patterns.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    inline,
    lit,
    sort_array,
    struct,
    zeroifnull,
    zip_with,
)

from skyledger.functions.numbers import array_sum
from skyledger.models.month_matrix import sum_outer_products, to_dense
from skyledger.operators.monthly import compute_monthly_anomalies
from skyledger.sources.scratch import checkpoint

_MIN_SINGULAR_VALUE = 1e-6
_SCHEMA = "location_id BIGINT, pattern INT, loading DOUBLE, explained_share DOUBLE"


def compute_anomaly_patterns(daily: DataFrame, num_patterns: int = 3) -> DataFrame:
    """Compute the per-location ``loading`` and explained variance ratio of each leading pattern.

    Each pattern's sign is chosen so that its largest-magnitude month is positive.
    """
    series = checkpoint(
        compute_monthly_anomalies(daily)
        .groupBy("location_id")
        .agg(sort_array(collect_list(struct("month_index", "anomaly"))).alias("cells"))
        .withColumns(
            {"months": col("cells.month_index"), "values": col("cells.anomaly")}
        )
        .drop("cells")
    )
    gram = sum_outer_products(series.withColumn("label", lit("all")))
    months, matrix = to_dense(gram.toArrow().to_pandas())

    loadings = [
        struct(
            lit(rank).alias("pattern"),
            _loading(months, vector).alias("loading"),
            lit(variance_ratio).alias("explained_share"),
        )
        for rank, (variance_ratio, vector) in enumerate(
            _top_principal_components(matrix, num_patterns), start=1
        )
    ]
    if not loadings:
        return daily.sparkSession.createDataFrame([], _SCHEMA)
    return series.select("location_id", inline(array(*loadings)))


def _loading(months: np.ndarray, vector: np.ndarray) -> Column:
    """Return the dot product of a series and ``vector``, which is aligned with sorted ``months``.

    Months whose anomalies are all zero are absent from ``months`` and get zero weight.
    """
    first_month = int(months[0])
    dense_vector = np.zeros(months[-1] - first_month + 1)
    dense_vector[months - first_month] = vector
    weights = lit(dense_vector)

    def apply_weight(month: Column, value: Column) -> Column:
        return value * zeroifnull(get(weights, month - first_month))

    return array_sum(zip_with("months", "values", apply_weight))


def _top_principal_components(
    gram: np.ndarray, num_components: int
) -> list[tuple[float, np.ndarray]]:
    """Return (explained variance ratio, signed unit vector) of top components above the noise floor."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    noise_floor = eigenvalues.max(initial=0) * eigenvalues.size * np.finfo(float).eps
    components = []
    for eigenvalue, vector in zip(
        eigenvalues[::-1][:num_components], eigenvectors.T[::-1]
    ):
        if eigenvalue >= max(_MIN_SINGULAR_VALUE**2, noise_floor):
            peak_idx = np.argmax(np.abs(vector) >= np.abs(vector).max() - 1e-12)
            components.append(
                (eigenvalue / np.trace(gram), vector * np.sign(vector[peak_idx]))
            )
    return components
