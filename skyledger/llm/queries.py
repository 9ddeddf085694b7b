"""Predefined reports over a directory containing ``documents.parquet`` and ``embeddings.parquet``.

Each report applies one operator to a whole table and summarizes large outputs as counts and hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
)

from skyledger.llm import language, licenses, mixing, pii, tokenizing
from skyledger.llm.corpus import read_corpus
from skyledger.llm.exact_duplicates import find_exact_duplicates
from skyledger.llm.license_rules import FAMILY_RULES, RULES
from skyledger.llm.near_duplicates import find_near_duplicates
from skyledger.llm.piece_model import load_piece_model
from skyledger.llm.pii_examples import generate_synthetic_examples
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.semantic_duplicates import find_semantic_duplicates


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with cyclic weights 5, 2, 1 and at most two epochs."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 hashes of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix takes from each document, with its source's target."""
    plan = plan_standard_mix(read_corpus(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeats of at least 200 bytes."""
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` fold."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = language.fit_language_model(
        docs.filter("NOT held_out"), load_piece_model().text_pieces()
    )
    return language.identify_languages(docs, model).drop("text", "lang")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate class at 0.8 similarity over five-word shingles."""
    return find_near_duplicates(read_corpus(spark, data_dir)).drop("row_key")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions the MIT, Apache or GPL family, and all licenses found."""
    family_rule_ids = [RULES.index(rule) for rule in FAMILY_RULES]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(family_rule_ids)
    )
    scanned = licenses.scan_licenses(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    base_labels = licenses.distinct_labels(col("base"))
    return scanned.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join(sort_array(array_union(base_labels, "licenses")), ",").alias(
            "labels"
        ),
        "score",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with hashes of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    encoded = tokenizing.encode(
        docs, load_piece_model(), ("ids", "starts", "ends", "decoded")
    )
    span_length = try_element_at("ends", lit(-1)) - get("starts", 0)
    n_source_bytes = coalesce(span_length.cast("long"), lit(0)).alias("n_source_bytes")
    return encoded.select("doc_id", *token_digests(), n_source_bytes)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest document with identical text."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop("row_key")


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's neighbor count and connected component at cosine similarity >= 0.95."""
    return find_semantic_duplicates(read_corpus(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts of well-formed PII by kind, and all spans to redact."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching = F.filter("base", lambda span: span.kind == kind)
        return size(matching).cast("long").alias(f"n_{kind}")

    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    detections = pii.detect_pii(
        docs, pii.fit_span_model(generate_synthetic_examples(docs))
    )
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
