"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, row_number, struct, when

from skyledger.operators.sizing import spread, get_rows_per_task, estimate_num_tasks


def get_top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based ``rank``.

    Spark applies the limit both before and after the shuffle, so a hot key shuffles at most
    ``n`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``; nulls count as oldest.

    Counts the rows first. Large inputs are repartitioned before sorting, since an input partition
    can hold far more rows than a task should sort. To avoid skew, values of the first key column
    that exceed one task's row limit are deduplicated separately beforehand.
    """

    def deduplicate(candidates: DataFrame) -> DataFrame:
        return get_top_n_per_key(
            candidates, key_cols, [desc(column) for column in order_by], 1
        ).drop("rank")

    spark = df.sparkSession
    leading_key = col(key_cols[0])
    rows_per_key = col("count")
    hot_key_entry = when(
        rows_per_key > get_rows_per_task(spark), struct(leading_key, rows_per_key)
    )
    row_count, hot_keys = (
        df.groupBy(leading_key)
        .count()
        .agg(F.sum(rows_per_key), collect_list(hot_key_entry))
        .first()
    )
    if not estimate_num_tasks(spark, row_count or 0):
        return deduplicate(df)
    if hot_keys:
        hot_values, hot_counts = zip(*hot_keys)
        is_hot = leading_key.isNull() | leading_key.isin(*hot_values).eqNullSafe(True)
        latest_hot_rows = deduplicate(
            spread(df.filter(is_hot), sum(hot_counts), *key_cols, *order_by)
        )
        df = df.filter(~is_hot).unionByName(latest_hot_rows)
    return deduplicate(spread(df, row_count, *key_cols))
