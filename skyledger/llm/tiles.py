"""Partition pairwise comparisons within a group into tiles of bounded size."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from skyledger.llm.corpus import prepare_lookup


def group_into_tiles(
    df: DataFrame, group_col: str, is_passive: Column, weight: Column, limit: int
) -> GroupedData:
    """Group rows into tiles so that each pair within a group is compared in exactly one tile.

    Rows are hash-partitioned by ``node`` into blocks with a total ``weight`` of about ``limit``.
    A tile holds one or two blocks, so a group of any size is spread across tasks with bounded
    memory. Pairs in which both rows satisfy ``is_passive`` are never compared.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, least(weight, lit(limit))).otherwise(0)) / limit
        )

    block_counts = df.groupBy(group_col).agg(
        count_blocks(~is_passive).alias("active_blocks"),
        count_blocks(is_passive).alias("passive_blocks"),
    )
    active_blocks = col("active_blocks")
    passive_blocks = col("passive_blocks")
    node_hash = xxhash64("node")
    block = when(is_passive, active_blocks + pmod(node_hash, passive_blocks)).otherwise(
        pmod(node_hash, active_blocks)
    )
    n_replicas = when(is_passive, active_blocks).otherwise(
        active_blocks + passive_blocks
    )
    replicated = df.join(
        prepare_lookup(block_counts.filter(active_blocks > 0)), group_col
    ).select(
        *df.columns,
        block.alias("block"),
        explode(sequence(lit(0), n_replicas - 1)).alias("partner"),
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return (
        replicated.withColumns(tile_keys)
        .drop("partner")
        .groupBy(group_col, "low", "high")
    )


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its two blocks, the first of which is never passive.

    For a single-block tile, the same object is returned twice.
    """
    left = tile.filter(pc.equal(tile["block"], tile["low"]))
    if tile["low"][0] == tile["high"][0]:
        return left, left
    return left, tile.filter(pc.equal(tile["block"], tile["high"]))
