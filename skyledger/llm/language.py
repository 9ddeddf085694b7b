"""Language identification using unigram models over a shared vocabulary of subword pieces.

Each language has its own piece probabilities, learned by expectation-maximization. A text's
likelihood is summed over all its segmentations, so no language depends on the segmentation of a
tokenizer trained for another language. The vocabulary itself is never modified.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, pmod, struct, xxhash64

from skyledger.llm.batches import (
    map_texts,
    split_words,
    slice_text_batches,
    with_struct_fields,
)
from skyledger.llm.corpus import BATCH_BYTES, prepare_lookup, row_key
from skyledger.llm.lattice import Lattice, Vocabulary
from skyledger.llm.normalizer import WORD_BOUNDARY_MARKER
from skyledger.sources.scratch import stored

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 2000
# Every task holds the model in memory, at 8 bytes per piece per language.
MAX_LANGUAGES = 1000

_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
# Probability mass distributed uniformly so that no piece has zero probability.
_SMOOTHING = 1e-3
# Larger slices rescore fewer words, but need memory for a score per distinct word and language.
_SLICE_BYTES_TIMES_LANGUAGES = 128 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has shape ``(pieces, languages)``."""

    languages: tuple[str, ...]
    vocabulary: Vocabulary
    probabilities: np.ndarray


def fit_language_model(
    labeled_df: DataFrame,
    pieces: Iterable[str],
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    iterations: int = 4,
) -> LanguageModel:
    """Fit piece probabilities from ``text`` and ``lang``, skipping rows where either is null.

    Each language is trained on the full text of about ``examples_per_language`` documents, sampled
    by hash. Only the expected counts, at most one per piece and language, are collected to the
    driver. If there is no labeled text, the model has no languages.
    """
    vocabulary = Vocabulary.of(
        piece.replace(WORD_BOUNDARY_MARKER, " ") for piece in pieces
    )
    labeled_df = labeled_df.filter("lang IS NOT NULL").select("doc_id", "lang", "text")
    is_sampled = pmod(xxhash64(row_key()), col("count")) < examples_per_language
    sample_df = labeled_df.join(
        prepare_lookup(labeled_df.groupBy("lang").count()), "lang"
    ).filter(is_sampled)
    word_counts_df = stored(
        sample_df.filter("text IS NOT NULL")
        .select("lang", make_valid_utf8("text").alias("text"))
        .mapInArrow(_count_words, "lang STRING, word STRING, count BIGINT")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("lang")
    )
    labels = (
        word_counts_df.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it the right column?"
        )
    languages = tuple(row.lang for row in labels)

    counts = np.ones((len(vocabulary.pieces), len(languages)))
    for _ in range(iterations):
        model = LanguageModel(languages, vocabulary, _smoothed_probabilities(counts))
        expected_counts_df = word_counts_df.mapInArrow(
            partial(_compute_expected_counts, model), "piece INT, lang INT, uses DOUBLE"
        )
        piece_ids, lang_ids, totals = (
            expected_counts_df.groupBy("piece", "lang").sum("uses").toArrow().columns
        )
        counts = np.zeros_like(counts)
        counts[piece_ids.to_numpy(), lang_ids.to_numpy()] = totals.to_numpy()
    return LanguageModel(languages, vocabulary, _smoothed_probabilities(counts))


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full text.

    Uses a uniform prior and breaks ties alphabetically. Texts that are null or contain no letters
    are labeled ``und`` with score 0, as are all texts if the model has no languages. All rows are
    preserved, including duplicates. Existing ``lang_pred`` and ``score`` columns are replaced.
    """
    return with_struct_fields(docs_df, _prediction_column(model))


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that are not ``und`` and score at least ``min_score``, with all their columns.

    A model with no languages cannot score texts, so every text containing a letter is kept.
    """
    if not model.languages:
        return docs_df.filter(col("text").rlike(r"\p{L}"))
    scored_df = docs_df.select(
        struct("*").alias("document"), _prediction_column(model).alias("verdict")
    )
    is_accepted = (col("verdict.lang_pred") != UNDETERMINED) & (
        col("verdict.score") >= min_score
    )
    return scored_df.filter(is_accepted).select("document.*")


def _prediction_column(model: LanguageModel) -> Column:
    max_bytes = min(
        _SLICE_BYTES_TIMES_LANGUAGES // max(len(model.languages), 1), BATCH_BYTES
    )
    return map_texts(partial(_predict, model), _PREDICTION_TYPE, max_bytes)


def _predict(model: LanguageModel, slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    lattice = Lattice(model.vocabulary)
    labels = pa.array([*model.languages, UNDETERMINED])
    for texts in slices:
        lang_ids = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if model.languages and has_letter.any():
            words = split_words(texts.filter(has_letter))
            word_log_probs = lattice.log_likelihoods(
                words.distinct, model.probabilities
            )
            text_log_probs = np.array(
                [
                    np.add.reduceat(column[words.codes], words.bounds[:-1])
                    for column in word_log_probs.T
                ]
            )
            lang_ids[has_letter] = text_log_probs.argmax(axis=0)
            scores[has_letter] = 1 / np.exp(
                text_log_probs - text_log_probs.max(axis=0)
            ).sum(axis=0)
        yield pa.StructArray.from_arrays(
            [labels.take(lang_ids), scores], fields=list(_PREDICTION_TYPE)
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        for language, rows in _group_by_language(batch):
            words = split_words(rows["text"])
            labels = pa.repeat(language, len(words.distinct))
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {"lang": labels, "word": words.distinct, "count": counts}
            )


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lattice = Lattice(model.vocabulary)
    counts = np.zeros_like(model.probabilities)
    for batch in batches:
        for language, rows in _group_by_language(batch):
            lang_id = model.languages.index(language)
            counts[:, lang_id] += lattice.expected_counts(
                rows["word"],
                rows["count"].to_numpy(),
                model.probabilities[:, lang_id].copy(),
            )
    piece_ids, lang_ids = (indices.astype(np.int32) for indices in np.nonzero(counts))
    yield pa.record_batch(
        {"piece": piece_ids, "lang": lang_ids, "uses": counts[piece_ids, lang_ids]}
    )


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert counts to smoothed probabilities. Row 0, the missing-piece sentinel, stays zero."""
    frequencies = counts[1:] / counts[1:].sum(axis=0)
    probabilities = (1 - _SMOOTHING) * frequencies + _SMOOTHING / len(frequencies)
    return np.vstack([np.zeros_like(counts[:1]), probabilities])
