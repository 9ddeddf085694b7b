"""Size shuffle partitions by row count.

By default, Spark sizes tasks by compressed bytes and caps their number at
``spark.sql.shuffle.partitions``. Readings are about 30 times larger in sorts and hash tables
than in a shuffle, so those tasks exceed their memory. Sizing affects query plans, never results.
"""

import math

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.skyledger.taskRows"
TASK_ROWS = 500_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def estimate_num_tasks(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count needed for ``row_count`` rows, or None if Spark's default suffices."""
    num_tasks = math.ceil(row_count / get_rows_per_task(spark))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_tasks
        if num_tasks > min(partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def spread(
    df: DataFrame, row_count: int, *key_cols: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition by key, using the approximate ``row_count`` to bound partition size."""
    repartition = df.repartitionByRange if in_ranges else df.repartition
    num_tasks = estimate_num_tasks(df.sparkSession, row_count)
    return repartition(num_tasks, *key_cols) if num_tasks else repartition(*key_cols)
