"""Small corpora for the tests. All text is synthetic."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row_key",
        "document",
        "copies",
        "rows",
        "col",
        "rank",
        "count",
        "size",
        "digest",
        "node",
    ),
    *(
        "bucket",
        "owner",
        "given",
        "added",
        "verdict",
        "kept",
        "score",
        "spans",
        "ids",
        "a.b",
    ),
)


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "ou", "st"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (-1, None, None, None, None),
    (-2, "", "en", "src1", 0),
    (-3, " \t\n\x0b ", "en", "Ünïcode", 5),
    (-4, "12 + 34 = 46 !!!", None, "src1", None),
    (-5, "▁a  b \x00 <s> 漢字 😀 é �\r\n" + " " * 40, None, None, 1),
    (-6, generate_text(60_000, seed=1), "en", "src2", 1),
    (-7, "ab" * 30_000, None, "src2", 1),
    (None, generate_text(80, seed=2), "en", "src3", 1),
    (None, generate_text(80, seed=3), "en", "src3", 1),
    (-8, generate_text(80, seed=4), "en", "src3", 1),
    (-8, generate_text(80, seed=4), "en", "src3", 1),
    (-8, generate_text(80, seed=5), "en", "src4", 1),
]


def write_table(
    output_dir: Path, name: str, rows: list[dict], schema: pa.Schema
) -> str:
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with ids from 0 and extra columns to test name collisions."""
    return with_conflicting_columns(frame(spark, enumerate(texts), DOCUMENTS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for source, target in edges:
        low, high = sorted((labels[source], labels[target]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
