"""Convert raw documents to token ids: language filtering, deduplication, mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Every stage takes ``(spark, docs, sf_dir)`` and depends only on its own input. All but the last
return input rows unmodified, including extra columns. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import language, mixing, tokenizing
from skyledger.llm.corpus import read_corpus, configure_arrow_batch_size
from skyledger.llm.exact_duplicates import drop_exact_duplicates
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.piece_model import load_piece_model
from skyledger.llm.queries import plan_standard_mix, token_digests
from skyledger.session import build_session
from skyledger.sources.scratch import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a top language score below 0.5.

    The model is trained on documents that have a ``lang``; unlabeled documents are scored too.
    """
    configure_arrow_batch_size(spark)
    model = language.fit_language_model(docs, load_piece_model().text_pieces())
    return language.filter_by_language_score(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicate texts."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that every source, including null, meets its target weight."""
    return mixing.apply_mix(docs, plan_standard_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` with digests of the ids and decoded text. Null text has no ids."""
    configure_arrow_batch_size(spark)
    selected = docs.select("doc_id", "lang", "source", "text")
    encoded = tokenizing.encode(selected, load_piece_model(), ("ids", "decoded"))
    return encoded.select("doc_id", *token_digests(), "lang", "source", "ids")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output)
