"""Read a corpus and apply filtering or resampling decisions computed on narrow projections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from skyledger.operators.keys import get_top_n_per_key
from skyledger.operators.skew import apply_join_hint
from skyledger.sources.scratch import materialize_with_count

BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few megabytes.

    Spark's default 64 MB batches are held off-heap in both the JVM and Python, in multiple copies.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Apply ``configure_arrow_batch_size`` to the session and read ``<data_dir>/<table>.parquet``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return a 64-bit digest of ``text``, treating null as an empty string."""
    return xxhash64(text_or_empty())


def row_key(*extra_cols: str) -> Column:
    """Build a document key that tolerates null or duplicate IDs. Duplicate rows share a key."""
    return struct(col("doc_id"), text_digest().alias("digest"), *extra_cols)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, to be broadcast in joins if small and shuffled otherwise."""
    return apply_join_hint(*materialize_with_count(df))


def resample_documents(
    docs_df: DataFrame, key: Column, decisions_df: DataFrame, copies_agg: Column
) -> DataFrame:
    """Drop, keep or replicate documents, leaving their columns unchanged.

    ``decisions_df`` has one row per document, with its ``key`` in ``row_key``. The aggregate
    ``copies_agg`` gives the number of output rows per key. Only keys whose input or output row
    count is not 1 are joined, which avoids shuffling the texts as long as there are few such keys.
    """
    counts_df = decisions_df.groupBy("row_key").agg(
        count("*").alias("rows"), copies_agg.alias("copies")
    )
    overrides_df = prepare_lookup(counts_df.filter("rows != 1 OR copies != 1"))
    keyed_df = docs_df.select(struct("*").alias("document"), key.alias("row_key"))
    joined_df = keyed_df.join(overrides_df, "row_key", "left").fillna(
        1, ["rows", "copies"]
    )
    if not overrides_df.filter("rows > 1").isEmpty():
        deterministic_order = [xxhash64(col("document").cast("string"))]
        deduplicated_df = get_top_n_per_key(
            joined_df.filter("rows > 1"), ["row_key"], deterministic_order, 1
        )
        joined_df = joined_df.filter("rows = 1").unionByName(
            deduplicated_df.drop("rank")
        )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return joined_df.select("document", exploded_copies).select("document.*")


def filter_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is marked ``kept``, deduplicated by that key."""
    return resample_documents(
        docs_df, row_key(), decisions_df, F.max(col("kept").cast("int"))
    )
