"""Month-by-month matrices summed over locations. Their size depends only on the month count."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRODUCTS_SCHEMA = "label STRING, row_month INT, column_month INT, part DOUBLE"


def sum_outer_products(series: DataFrame) -> DataFrame:
    """Sum each series' outer product with itself per ``label`` and return the upper triangle.

    Each input row has a string ``label`` and equal-length ``months`` (indexes) and ``values``
    arrays. The result is sparse, with a ``total`` for each nonzero entry where
    ``row_month <= column_month``. Each task multiplies its series in dense blocks and shuffles
    only the partial sums, so skewed labels are safe.
    """
    sorted_series = series.select("label", "months", "values").sortWithinPartitions(
        "label"
    )
    partial_sums = sorted_series.mapInPandas(_compute_block_products, _PRODUCTS_SCHEMA)
    return partial_sums.groupBy("label", "row_month", "column_month").agg(
        F.sum("part").alias("total")
    )


def to_dense(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted months and the dense symmetric matrix for one label's cells."""
    months = np.union1d(cells["row_month"], cells["column_month"])
    rows = np.searchsorted(months, cells["row_month"])
    columns = np.searchsorted(months, cells["column_month"])
    matrix = np.zeros((months.size, months.size))
    matrix[rows, columns] = matrix[columns, rows] = cells["total"]
    return months, matrix


def _compute_block_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for label, series in batch.groupby("label"):
            months, month_idx = np.unique(
                np.concatenate(series["months"].array), return_inverse=True
            )
            series_idx = np.repeat(np.arange(len(series)), series["months"].map(len))
            block = np.zeros((len(series), months.size))
            block[series_idx, month_idx] = np.concatenate(series["values"].array)
            product = np.triu(block.T @ block)
            rows, columns = np.nonzero(product)
            yield pd.DataFrame(
                {
                    "label": label,
                    "row_month": months[rows],
                    "column_month": months[columns],
                    "part": product[rows, columns],
                }
            )
