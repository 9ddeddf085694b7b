"""Exact deduplication using a sharded cuckoo-filter index of text digests.

The index only identifies candidate duplicates. Candidates are then grouped by digest and compared
by full text, so filter false positives and hash collisions never merge distinct texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sha2, xxhash64

from skyledger.llm.corpus import (
    filter_documents,
    prepare_lookup,
    row_key,
    text_digest,
    text_or_empty,
)
from skyledger.llm.cuckoo import CuckooFilter, matching_slots
from skyledger.sources.scratch import stored, materialize_with_count

DIGESTS_PER_SHARD = 250_000

_SHARDS = "shard BIGINT, fingerprints BINARY, digests BINARY, counts BINARY, repeated ARRAY<BIGINT>"


def compute_digests(docs_df: DataFrame) -> DataFrame:
    """Return each document's text ``digest``, the input to ``DigestIndex`` operations."""
    return docs_df.select(text_digest().alias("digest"))


@dataclass(frozen=True)
class DigestIndex:
    """An index of document digests, stored as a table with one cuckoo filter per row.

    Updates return a new index and leave this one unchanged, so failed tasks are safe to retry.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int) -> Self:
        """Create an empty index sharded for ``expected_documents``. Each shard grows as needed."""
        min_shards = -(-expected_documents // DIGESTS_PER_SHARD)
        shard_count = max(
            min_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        empty_df = spark.range(0).select(
            lit(None).cast(f"STRUCT<{_SHARDS}>").alias("row")
        )
        return cls(empty_df.select("row.*"), shard_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        shard_count = spark.read.parquet(f"{path}/layout").first()["shard_count"]
        return cls(spark.read.schema(_SHARDS).parquet(f"{path}/shards"), shard_count)

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.shards.write.parquet(f"{path}/shards")
        layout_df = self.shards.sparkSession.range(
            self.shard_count, self.shard_count + 1
        )
        layout_df.toDF("shard_count").write.parquet(f"{path}/layout")

    def insert(self, digests: DataFrame) -> Self:
        """Increment the document count for each row's ``digest``."""
        return self._changed(digests, CuckooFilter.insert)

    def delete(self, digests: DataFrame) -> Self:
        """Decrement the document count for each row's ``digest``, removing the digest at zero."""
        return self._changed(digests, CuckooFilter.delete)

    def repeated(self) -> DataFrame:
        """Return the digests shared by more than one indexed document."""
        return self.shards.select(explode("repeated").alias("digest"))

    def probe(self, digests: DataFrame) -> DataFrame:
        """Return the distinct input digests that may be indexed. Reads only the fingerprints."""

        def probe_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            matches = []
            for state in shard["fingerprints"].to_pylist():
                fingerprints = memoryview(state).cast("H")
                unique_digests = queries["digest"].unique().to_pylist()
                matches += [
                    key
                    for key in unique_digests
                    if list(matching_slots(fingerprints, key))
                ]
            return pa.table({"digest": pa.array(matches, pa.int64())})

        grouped_filters = self.shards.select("shard", "fingerprints").groupBy("shard")
        grouped_queries = self._dealt(digests).groupBy("shard")
        return grouped_queries.cogroup(grouped_filters).applyInArrow(
            probe_shard, "digest BIGINT"
        )

    def _changed(self, digests: DataFrame, change: Callable[..., None]) -> Self:
        def update_shard(
            key: tuple[pa.Scalar], updates: pa.Table, shard: pa.Table
        ) -> pa.Table:
            states = shard.drop_columns("shard").to_pylist()
            cuckoo_filter = CuckooFilter(**states[0]) if states else CuckooFilter()
            for digest, count in zip(
                updates["digest"].to_pylist(), updates["count"].to_pylist()
            ):
                change(cuckoo_filter, digest, count)
            duplicate_digests = [
                digest for digest, count in cuckoo_filter.items() if count > 1
            ]
            return pa.table(
                {
                    "shard": [key[0].as_py()],
                    "fingerprints": [cuckoo_filter.fingerprints.tobytes()],
                    "digests": [cuckoo_filter.digests.tobytes()],
                    "counts": [cuckoo_filter.counts.tobytes()],
                    "repeated": pa.array([duplicate_digests], pa.list_(pa.int64())),
                }
            )

        grouped_filters = self.shards.drop("repeated").groupBy("shard")
        updated_df = (
            self._dealt(digests)
            .groupBy("shard")
            .cogroup(grouped_filters)
            .applyInArrow(update_shard, _SHARDS)
        )
        return type(self)(stored(updated_df), self.shard_count)

    def _dealt(self, digests: DataFrame) -> DataFrame:
        counts_df = digests.select("digest").mapInArrow(
            _count_digests, "digest BIGINT, count BIGINT"
        )
        return counts_df.withColumn("shard", pmod(xxhash64("digest"), self.shard_count))


def find_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Group identical texts and mark the document with the largest ID in each group as ``kept``.

    Returns one row per document: ``doc_id, keep_id, group_size, kept, text_sha256, row_key``.
    Null text is treated as empty, and null IDs sort lowest. Duplicates of the retained row are
    all marked ``kept``. Other columns are ignored, and empty input produces empty output.
    """
    sha256 = sha2(text_or_empty(), 256).alias("text_sha256")
    keys_df, num_docs = materialize_with_count(
        docs_df.select(row_key().alias("row_key"), sha256)
    )
    index = DigestIndex.empty(docs_df.sparkSession, num_docs).insert(
        keys_df.select("row_key.digest")
    )
    groups_df = (
        _get_matched_texts(prepare_lookup(index.repeated()), docs_df)
        .filter("group_size > 1")
        .select(sha256, "keep_id", "group_size")
    )
    doc_id = col("row_key.doc_id")
    keep_id = coalesce("keep_id", doc_id)
    return keys_df.join(prepare_lookup(groups_df), "text_sha256", "left").select(
        doc_id,
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate documents by text, preserving all columns. See ``find_exact_duplicates``."""
    return filter_documents(docs_df, find_exact_duplicates(docs_df))


def find_indexed_duplicates(
    incoming_df: DataFrame, index: DigestIndex, indexed_df: DataFrame
) -> DataFrame:
    """Return ``doc_id, keep_id`` for incoming documents whose text matches an indexed document."""
    matched_digests_df = prepare_lookup(index.probe(compute_digests(incoming_df)))
    candidates_df = _with_digest(incoming_df).join(
        matched_digests_df, "digest", "left_semi"
    )
    verified_df = candidates_df.join(
        _get_matched_texts(matched_digests_df, indexed_df), ["digest", "text"]
    )
    return verified_df.select("doc_id", "keep_id")


def _get_matched_texts(matched_digests_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Return the distinct texts for the matched digests, with ``keep_id`` and ``group_size``.

    Partial aggregation collapses duplicates before the shuffle.
    """
    return (
        _with_digest(docs_df)
        .join(matched_digests_df, "digest", "left_semi")
        .groupBy("digest", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )


def _with_digest(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
    )


def _count_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate digest counts per batch so a heavily duplicated text does not skew its shard."""
    for batch in batches:
        digests, counts = np.unique(batch["digest"].to_numpy(), return_counts=True)
        yield pa.record_batch({"digest": digests, "count": counts})
