import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import language, queries
from skyledger.llm.lattice import Lattice, Vocabulary
from tests.llm.corpora import DOCUMENTS, documents, frame, write_table

VOCABULARY = Vocabulary.of([" a", " ab", "ab", "ba", "abab", "bb", "é", "Bé"])
WORDS = ["a", "abab", "bbabbé", "x", "ababababab"]
PROBABILITIES = np.random.default_rng(0).random((len(VOCABULARY.pieces), 2)) / 10
PROBABILITIES[0] = 0


def segmentations(suffix: bytes) -> Iterator[list[int]]:
    if not suffix:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if piece and suffix.startswith(piece):
            yield from (
                [piece_id, *tail] for tail in segmentations(suffix[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark, piece_model):
    rows = [
        (1, "the weather is fine, the sky is clear", "en"),
        (2, "der Himmel ist schön", "de"),
    ]
    rows += [(3, None, "fr"), (4, "sin etiqueta", None), (5, " ", "it")]
    return language.fit_language_model(
        frame(spark, rows, DOCUMENTS), piece_model.text_pieces()
    )


def test_forward_pass_sums_over_all_segmentations():
    expected = [
        np.log(
            sum(
                PROBABILITIES[path].prod(axis=0)
                for path in segmentations(f" {word}".encode())
            )
        )
        for word in WORDS
    ]
    actual = Lattice(VOCABULARY).log_likelihoods(pa.array(WORDS), PROBABILITIES)
    np.testing.assert_allclose(actual, expected)


def test_expected_counts_weight_segmentations_by_posterior():
    probs = PROBABILITIES[:, 0]
    frequencies = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(probs))
    for word, frequency in zip(WORDS, frequencies):
        paths = list(segmentations(f" {word}".encode()))
        total = sum(probs[path].prod() for path in paths)
        for path in paths:
            np.add.at(expected, path, frequency * probs[path].prod() / total)
    actual = Lattice(VOCABULARY).expected_counts(pa.array(WORDS), frequencies, probs)
    np.testing.assert_allclose(actual, expected)


def test_every_byte_of_a_very_long_word_is_scored():
    actual = Lattice(VOCABULARY).log_likelihoods(
        pa.array(["x" * 100_000]), PROBABILITIES
    )
    space_prob, letter_prob = (
        PROBABILITIES[VOCABULARY.pieces.index(byte), 0] for byte in (b" ", b"x")
    )
    assert actual[0, 0] == pytest.approx(
        math.log(space_prob) + 100_000 * math.log(letter_prob)
    )


def test_held_out_documents_are_identified_without_their_labels(
    spark, corpus_rows, tmp_path
):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2

    masked = [
        row | {"lang": "xx"} if is_held_out(row["doc_id"]) else row
        for row in corpus_rows
    ]
    input_dir = write_table(tmp_path, "documents", masked, DOCUMENTS)
    actual = queries.document_languages(spark, input_dir).collect()
    true_labels = {row["doc_id"]: row["lang"] for row in corpus_rows}

    assert len(actual) == len(corpus_rows)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in actual
    )
    assert {row.lang_pred for row in actual} == {"de", "en", "es", "fr", "und"}
    assert {row.doc_id for row in actual if row.lang_pred == "und"} == {-1, -2, -3, -4}
    held_out_rows = [row for row in actual if row.held_out and row.doc_id >= 0]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out_rows])
        > 0.99
    )


def test_prediction_uses_full_text_and_preserves_other_columns(spark, model):
    docs = documents(
        spark, ["THE SKY", "the sky " * 5000 + "der Himmel " * 9000, None, "123"]
    )
    actual = sorted(language.identify_languages(docs, model).collect())
    assert model.languages == ("de", "en")
    assert [row.lang_pred for row in actual] == ["en", "de", "und", "und"]
    assert [round(row.score) for row in actual] == [1, 1, 0, 0]
    assert {row.verdict for row in actual} == {"mine"}
    assert language.filter_by_language_score(docs, model).collect() == docs.take(2)


def test_untrained_model_predicts_undetermined_and_keeps_text_with_words(
    spark, piece_model
):
    docs = documents(spark, ["some words", "123", None])
    untrained = language.fit_language_model(docs, piece_model.text_pieces())
    predictions = language.identify_languages(docs, untrained).collect()
    assert {row.lang_pred for row in predictions} == {"und"}
    assert [
        row.doc_id
        for row in language.filter_by_language_score(docs, untrained).collect()
    ] == [0]
