"""Mix sources to target weights using balanced sampling of whole documents."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from skyledger.llm.corpus import (
    prepare_lookup,
    row_key,
    resample_documents,
    text_or_empty,
)
from skyledger.llm.cube import MAX_LANDING_UNITS, run_flight_phase, run_landing_phase
from skyledger.sources.scratch import stored


def word_count() -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(docs_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sorted_df = docs_df.select("source").distinct().orderBy(asc_nulls_last("source"))
    partition_id = spark_partition_id()
    position = monotonically_increasing_id()
    indexed_df = stored(
        sorted_df.withColumns({"part": partition_id, "position": position})
    )
    partitions_df = indexed_df.groupBy("part").agg(
        count("*").alias("rows"), F.max("position").alias("end")
    )
    last_rank = F.sum("rows").over(Window.orderBy("part")) - 1
    offsets_df = partitions_df.select("part", (last_rank - col("end")).alias("shift"))
    weight_index = ((col("position") + col("shift")) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return indexed_df.join(offsets_df, "part").select("source", weight.alias("weight"))


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    A budget of ``volume`` times the corpus size is allocated to sources according to
    ``weights_df`` (``source, weight``). Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources. Full epochs include every document
    of a source. The final, partial epoch is sampled with the cube method, which balances on both
    the expected size and document count. The flight phase runs per source in blocks of about
    ``block_rows`` rows. The few undecided documents from each block are regrouped and processed
    again until a single block remains for the landing phase.

    Returns one row per document: ``doc_id, source, size, source_size, target, copies, taken`` and
    ``row_key``. ``size`` defaults to the word count. The result depends on the seed, not on
    partitioning. Null is treated as a regular source, sources without a weight get zero copies,
    and null text has size 0. Duplicate rows are sampled separately. Other columns are ignored,
    and empty input produces an empty result.
    """
    if block_rows < 2 * MAX_LANDING_UNITS:
        raise ValueError(f"block_rows must be at least {2 * MAX_LANDING_UNITS}")
    size = word_count() if size is None else coalesce(size.cast("long"), lit(0))
    sizes_df = stored(
        docs_df.select(row_key("source").alias("row_key"), "source", size.alias("size"))
    )
    targets_df = prepare_lookup(
        _compute_source_targets(sizes_df, weights_df, volume, max_epochs)
    )

    epochs = least(
        expr("coalesce(try_divide(target, source_size), 0)"), lit(max_epochs)
    )
    pending_df = sizes_df.join(
        targets_df, col("source").eqNullSafe(col("name"))
    ).select(
        *sizes_df.columns,
        "source_size",
        "target",
        floor(epochs).alias("whole_epochs"),
        (epochs - floor(epochs)).alias("chance"),
        xxhash64("row_key", lit(seed)).alias("lot"),
        ceil(col("source_rows") / block_rows).alias("blocks"),
    )
    decided_dfs = []
    while not decided_dfs or not pending_df.isEmpty():
        blocks = pending_df.withColumn("block", pmod("lot", "blocks")).groupBy(
            "source", "block"
        )
        sampled_df = stored(blocks.applyInArrow(_sample_block, pending_df.schema))
        decided_dfs.append(sampled_df.filter("chance IN (0, 1)"))
        next_block_count = ceil(col("blocks") * MAX_LANDING_UNITS / block_rows)
        pending_df = sampled_df.filter("chance NOT IN (0, 1)").withColumn(
            "blocks", next_block_count
        )

    copies = col("whole_epochs") + col("chance").cast("long")
    return reduce(DataFrame.unionByName, decided_dfs).select(
        "row_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "row_key",
    )


def apply_mix(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Resample documents using the copy counts from ``plan_mix``, preserving all columns."""
    return resample_documents(docs_df, row_key("source"), plan_df, F.sum("copies"))


def _compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute targets by raising the size per unit weight until uncapped sources use the budget."""
    totals_df = sizes_df.groupBy(col("source").alias("name")).agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    weights_df = weights_df.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_df = totals_df.join(
        weights_df, col("name").eqNullSafe(col("source")), "left"
    )
    sources_df = stored(
        weighted_df.withColumn("weight", greatest("weight", lit(0.0))).drop("source")
    )

    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= cap
        remaining_budget = F.sum("source_size") * volume - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        scale_df = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        )
        previous_scale = scale
        scale = max(scale, scale_df.first()[0] or 0.0)
        if scale <= previous_scale * (1 + 1e-12):
            return sources_df.withColumn("target", least(col("weight") * scale, cap))


def _sample_block(block: pa.Table) -> pa.Table:
    # Sort so that inclusion probability is transferred between documents of similar size, which
    # also preserves the length distribution.
    block = block.drop_columns("block").sort_by(
        [("size", "descending"), ("lot", "ascending"), ("chance", "ascending")]
    )
    rng = np.random.default_rng(block["lot"].to_numpy().view(np.uint64).sum())
    sizes = block["size"].to_numpy()
    inclusion_probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if block["blocks"][0].as_py() == 1:
        inclusion_probs = run_landing_phase(inclusion_probs, sizes, rng)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(inclusion_probs)
    )
