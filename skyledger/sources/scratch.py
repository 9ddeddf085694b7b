"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from skyledger.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or active_dir
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="skyledger-")
    if not active_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/skyledger-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, keeping: Column | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute aggregate ``metrics`` in the same pass.

    ``keeping`` filters the checkpointed rows; the metrics always cover all input rows.
    """
    observation = Observation()
    rows = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return (
        checkpoint(rows if keeping is None else rows.filter(keeping)),
        observation.get,
    )


def checkpoint_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint all rows and count those matching ``condition`` (default: all) in the same pass."""
    count_expr = count("*") if condition is None else count_if(condition)
    checkpointed_df, metrics = checkpoint_with_metrics(rows, matches=count_expr)
    return checkpointed_df, metrics["matches"]


def stored(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but materialize to a Parquet table kept until the application ends.

    Intended for wide rows: the table is compressed, supports column pruning, and its upstream
    shuffle files are cleaned up as soon as it is written.
    """
    spark = rows.sparkSession
    table_dir = Folder(spark, new_scratch_path(spark))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(table_dir.path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    table_dir.expire_with_application()
    return spark.read.schema(rows.schema).parquet(table_dir.path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame to Parquet and count its rows in the same pass."""
    observation = Observation()
    materialized_df = stored(rows.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
