"""Ordinary least squares for any number of groups in a single aggregation.

Spark reduces each group to its means and covariances, so only those are shuffled. Each group
then requires solving only a small linear system.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, pandas_udf, var_pop

from skyledger.functions.numbers import added, is_finite

# A feature is collinear if its residual variance is below this fraction of its mean square.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A single linear model fitted over all rows."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], target: str) -> "LinearModel":
        """Fit on rows with finite features and target. If there are none, the model predicts 0."""
        valid_df = df.where(is_finite(added(map(col, (*features, target)))))
        stats = valid_df.agg(*moments(features, target)).first()
        if not stats.n:
            return cls(0.0, dict.fromkeys(features, 0.0))
        (fitted,) = _fit(np.array([stats.means]), np.array([stats.covariances]))
        # Round off floating-point noise from summation order so predictions are reproducible.
        intercept, *weights, _ = fitted.round(6).tolist()
        return cls(intercept, dict(zip(features, weights)))

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        return self.intercept + added(
            weight * col(name) for name, weight in self.weights.items()
        )


def moments(features: Sequence[str], target: str) -> list[Column]:
    """Return the aggregate expressions ``solve`` needs, so callers can add their own alongside."""
    columns = [col(name) for name in (*features, target)]
    means = [avg(column) for column in columns]
    covariances = (
        (
            var_pop(columns[i])
            if i == j
            else avg(columns[i] * columns[j]) - means[i] * means[j]
        )
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    )
    return [
        count("*").alias("n"),
        array(*means).alias("means"),
        array(*covariances).alias("covariances"),
    ]


def solve(
    moments_df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``intercept``, feature coefficients and ``rmse`` for each row of ``moments``.

    Features and target must be finite. Constant or collinear features get a
    coefficient of 0.
    """
    output_cols = ["intercept", *features, "rmse"]

    @pandas_udf(", ".join(f"{name} DOUBLE" for name in output_cols))
    def fit(means: pd.Series, covariances: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            _fit(np.stack(means.array), np.stack(covariances.array)),
            columns=output_cols,
        )

    return moments_df.withColumn("fit", fit("means", "covariances")).select(
        *by, "n", "fit.*"
    )


def _fit(means: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    """Compute intercept, coefficients and RMSE per group by vectorized Gauss-Jordan elimination."""
    num_groups, num_vars = means.shape
    matrix = np.empty((num_groups, num_vars, num_vars))
    rows, columns = np.triu_indices(num_vars)
    matrix[:, rows, columns] = matrix[:, columns, rows] = covariances
    mean_squares = matrix.diagonal(axis1=1, axis2=2) + means**2
    for feature in range(num_vars - 1):
        pivot = matrix[:, feature, feature]
        is_independent = pivot > _COLLINEARITY_TOLERANCE * mean_squares[:, feature]
        pivot_row = (
            matrix[:, feature] / np.where(is_independent, pivot, np.inf)[:, None]
        )
        matrix -= matrix[:, :, feature, None] * pivot_row[:, None, :]
        matrix[:, feature] = pivot_row
    weights = matrix[:, :-1, -1]
    intercept = means[:, -1] - (weights * means[:, :-1]).sum(axis=1)
    return np.column_stack(
        [intercept, weights, np.sqrt(np.maximum(matrix[:, -1, -1], 0))]
    )
