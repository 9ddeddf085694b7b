"""Detect license statements using prioritized regex rules."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    lit,
    sort_array,
)

from skyledger.llm.batches import map_texts, with_struct_fields
from skyledger.llm.license_rules import RULES, Rule

_DETECTION_TYPE = pa.struct(
    {
        "rule": pa.int32(),
        "label": pa.string(),
        "priority": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)


def scan_licenses(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, all ``detections``, the unsuppressed ``licenses`` and a ``score``.

    Text is normalized to words, so punctuation, line breaks and comment markers are ignored.
    A single keyword pass selects candidate rules, and only their patterns are evaluated. Each
    detection has a ``rule`` (index into ``rules``), ``label``, ``priority`` and word span
    ``start:end``. It is ``suppressed`` if it is contained in a detection from a higher-priority
    rule, or from an earlier rule of equal priority. The score is the highest priority divided by
    100, or 0 if there are no detections.

    Null text is treated as empty. All rows are preserved, including duplicates. Existing columns
    with the same names as the added columns are overwritten.
    """
    scanned_df = with_struct_fields(
        docs_df, map_texts(partial(_scan, tuple(rules)), _SCAN_RESULT_TYPE)
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    score = coalesce(array_max("detections.priority"), lit(0)) / 100
    return scanned_df.withColumns(
        {"licenses": distinct_labels(unsuppressed), "score": score}
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct, non-null labels from an array of detections."""
    return sort_array(array_distinct(array_compact(detections["label"])))


def _scan(rules: Sequence[Rule], slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    keyword_index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        keyword_index[" " + _as_byte_text(rule.keyword)].append(rule_id)
    automaton = ahocorasick.Automaton()
    for keyword, rule_ids in keyword_index.items():
        automaton.add_word(keyword, tuple(rule_ids))
    automaton.make_automaton()

    def scan_text(raw_text: bytes) -> tuple[int, list[tuple]]:
        data = np.frombuffer(
            b" %s " % raw_text.translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = data != ord(" ")
        text = " " + data[1:][in_word[1:] | in_word[:-1]].tobytes().decode("latin-1")
        candidates = (
            set().union(*{ids for _, ids in automaton.iter(text)})
            if keyword_index
            else ()
        )
        return text.count(" ") - 1, (
            _match_rules(text, rules, candidates) if candidates else []
        )

    for texts in slices:
        yield pa.array(
            map(scan_text, texts.cast(pa.large_binary()).to_pylist()), _SCAN_RESULT_TYPE
        )


def _match_rules(text: str, rules: Sequence[Rule], candidates: set[int]) -> list[tuple]:
    """Match candidate rules, highest priority first, on text with one space before each word."""
    space_offsets = np.flatnonzero(
        np.frombuffer(text.encode("latin-1"), np.uint8) == ord(" ")
    )
    # For each word, the maximum end of the higher-precedence detections starting at or before it.
    max_ends = np.zeros(len(space_offsets), np.int64)
    detections = []
    for rule_id in sorted(
        candidates, key=lambda rule_id: (-rules[rule_id].priority, rule_id)
    ):
        label, priority, _, pattern = rules[rule_id]
        matches = re.finditer(f" (?:{_as_byte_text(pattern)})(?= )", text)
        if spans := [match.span() for match in matches]:
            starts, ends = np.searchsorted(space_offsets, spans).T
            hits = zip(
                starts.tolist(), ends.tolist(), (max_ends[starts] >= ends).tolist()
            )
            detections += [(rule_id, label, priority, *hit) for hit in hits]
            np.maximum.at(max_ends, starts, ends)
            max_ends = np.maximum.accumulate(max_ends)
    return sorted(detections, key=lambda detection: detection[3])


def _as_byte_text(text: str) -> str:
    """Convert to one character per UTF-8 byte, the representation used for normalized text."""
    return text.encode().decode("latin-1")
