"""Streaming source for Parquet files in a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources.tables import replace_nan_with_null
from skyledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Landing:
    """A landing directory and its trigger settings.

    Without ``poll_every`` (e.g. '1 minute'), the stream processes the available files and stops.
    Each micro-batch writes its own files, so a backlog is cheapest to process in a single batch.
    Set ``batch_bytes`` to get results sooner, at the cost of more and smaller output files.
    """

    path: str
    poll_every: str | None = None
    batch_bytes: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream the landing directory recursively, without inferring partition columns."""
        # Spark's file source needs a directory or a glob; a glob can also match a single file.
        parent, separator, basename = str(self.path).rstrip("/").rpartition("/")
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        # By default, Spark ignores files more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if self.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        return replace_nan_with_null(
            reader.parquet(f"{parent}{separator}{{{basename}}}")
        )

    def follow(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        warehouse: Warehouse,
        name: str,
    ) -> StreamingQuery:
        """Start running ``process_batch`` on each micro-batch, resuming from ``checkpoints/<name>``."""
        trigger_options = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: process_batch(batch_df)
            )
            .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
            .trigger(**trigger_options)
            .start()
        )
