"""Detect and redact PII by scoring high-recall candidate spans with boosted trees."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, xxhash64

from skyledger.llm.batches import map_texts, slice_text_batches, with_struct_fields
from skyledger.llm.boosting import (
    BoostedTrees,
    find_best_threshold,
    fit_calibration,
    fit_trees,
)
from skyledger.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Candidate,
    find_candidates,
    features,
)

MAX_TRAINING_CANDIDATES = 50_000

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "certain": pa.bool_(),
            "probability": pa.float64(),
        }
    )
)
_TRAINING_SCHEMA = pa.schema(
    {"kind": pa.string(), "features": pa.list_(pa.float64()), "label": pa.bool_()}
)
_CANDIDATES_PER_STEP = 4096


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, margin-to-probability calibration knots, and a threshold per PII kind."""

    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]
    thresholds: dict[str, float]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margins(feature_matrix), *self.calibration)


def fit_span_model(
    labelled_docs: DataFrame,
    false_negative_cost: float = 2.0,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> SpanModel:
    """Train a candidate classifier on ``text`` and its ground-truth ``spans`` (kind, start, end).

    Uses at most ``max_candidates`` candidates, sampled by text hash. Candidates from about 75% of
    the texts train the trees. The rest are held out to calibrate them and tune each kind's
    threshold, with one missed span costing as much as ``false_negative_cost`` false positives.
    """
    samples = (
        labelled_docs.filter("text IS NOT NULL")
        .select(
            make_valid_utf8("text").alias("text"),
            "spans",
            xxhash64("text").alias("lot"),
        )
        .mapInArrow(
            _build_training_rows,
            "kind STRING, features ARRAY<DOUBLE>, label BOOLEAN, lot BIGINT",
        )
        .orderBy("lot", "features", "label")
        .limit(max_candidates)
        .toArrow()
    )
    held_out = samples["lot"].to_numpy() % 4 == 0
    if held_out.all() or not held_out.any():
        raise ValueError(
            "the labelled texts hold too few candidates to fit and calibrate a model"
        )
    feature_matrix = (
        samples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(samples), -1)
    )
    labels, kinds = samples["label"].to_numpy(), samples["kind"].to_numpy()

    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(feature_matrix[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = fit_calibration(margins, labels)
    probabilities = np.interp(margins, *calibration)
    thresholds = {
        kind: find_best_threshold(
            probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def detect_pii(docs: DataFrame, model: SpanModel, redact: bool = False) -> DataFrame:
    """Add ``spans`` with ``kind``, ``start, end`` in code points, ``certain`` and ``probability``.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are
    ``certain`` and always included, even if they overlap. Other candidates must meet their kind's
    threshold and are selected greedily by descending probability, skipping any that overlap a
    selected span. Spans are ordered by start, then kind. With ``redact``, they are replaced in
    ``text`` by placeholders such as ``[EMAIL]``.

    Null text is treated as empty. All rows are kept, including duplicates. An existing ``spans``
    column is overwritten.
    """
    result = pa.struct(
        {"text": pa.string(), "spans": _SPANS_TYPE}
        if redact
        else {"spans": _SPANS_TYPE}
    )
    return with_struct_fields(docs, map_texts(partial(_find, model, result), result))


def _find(
    model: SpanModel, result: pa.StructType, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in slices:
        spans = [[] for _ in range(len(texts))]
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        for row, text in zip(
            candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist()
        ):
            spans[row] = _select_spans(text, model)
        columns = [pa.array(spans, _SPANS_TYPE)]
        if "text" in result.names:
            columns.insert(
                0, pa.array(map(_redact_spans, texts.to_pylist(), spans), pa.string())
            )
        yield pa.StructArray.from_arrays(columns, fields=list(result))


def _select_spans(text: str, model: SpanModel) -> list[tuple]:
    candidates = iter(find_candidates(text))
    accepted = []
    while batch := list(islice(candidates, _CANDIDATES_PER_STEP)):
        probabilities = model.probabilities(
            np.array([features(text, candidate) for candidate in batch], float)
        )
        accepted += [
            (candidate, probability)
            for candidate, probability in zip(batch, probabilities.tolist())
            if candidate.certain or probability >= model.thresholds[candidate.kind]
        ]

    def priority_key(scored_candidate: tuple[Candidate, float]) -> tuple:
        candidate, probability = scored_candidate
        return (
            not candidate.certain,
            -probability,
            candidate.start - candidate.end,
            candidate.start,
        )

    spans, is_covered = [], np.zeros(len(text), bool)
    for candidate, probability in sorted(accepted, key=priority_key):
        if candidate.certain or not is_covered[candidate.start : candidate.end].any():
            is_covered[candidate.start : candidate.end] = True
            spans.append((*candidate, probability))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each candidate's features and label it by exact match with a ground-truth span."""
    for batch in slice_text_batches(batches):
        samples, text_hashes = [], []
        for text, spans, text_hash in zip(*batch.to_pydict().values()):
            true_spans = {
                (span["kind"], span["start"], span["end"]) for span in spans or ()
            }
            for candidate in find_candidates(text):
                feature_row = list(map(float, features(text, candidate)))
                samples.append(
                    {
                        "kind": candidate.kind,
                        "features": feature_row,
                        "label": candidate[:3] in true_spans,
                    }
                )
                text_hashes.append(text_hash)
        training_batch = pa.RecordBatch.from_pylist(samples, _TRAINING_SCHEMA)
        yield training_batch.append_column("lot", pa.array(text_hashes, pa.int64()))
