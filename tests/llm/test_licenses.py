"""The license notices here are synthetic test data and do not grant any license."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.license_rules import RULES
from skyledger.llm.licenses import scan_licenses
from tests.llm.corpora import DOCUMENTS, row_multiset, documents, write_table

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    "Released under the MIT\n * License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by the Free Software Foundation, "
    "either version 3 of the License": ["agpl-3.0"],
    "Dual: GPLv2 or the 3-Clause BSD License": ["bsd-3-clause", "gpl-2.0"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "CC BY-NC 4.0, and elsewhere CC BY 4.0": ["cc-by", "cc-by-nc"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "© 2020. Tous droits réservés.": ["proprietary"],
    "This file is not licensed under the MIT License.": [],
    "Please submit license plates. Wir fahren mit Lizenz. émit license, MİT license": [],
    "": [],
}


def expected_license_report(doc_id: int | None, text: str | None) -> tuple:
    lowered = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    }
    offset_bounds = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *offset_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def test_license_families_match_brute_force(spark, corpus_rows, tmp_path):
    texts = [*NOTICES, "mit_license MIT LICENSE " * 3000]
    rows = corpus_rows + [
        {"doc_id": 5000 + n, "text": text} for n, text in enumerate(texts)
    ]
    input_dir = write_table(tmp_path, "documents", rows, DOCUMENTS)
    actual = queries.license_mentions(spark, input_dir).collect()
    assert row_multiset(row[:6] for row in actual) == row_multiset(
        expected_license_report(r["doc_id"], r["text"]) for r in rows
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_most_specific_rule_suppresses_contained_matches(spark):
    actual = scan_licenses(documents(spark, NOTICES)).collect()
    assert {row.text: row.licenses for row in actual} == NOTICES
    lgpl_row = next(row for row in actual if "Lesser" in row.text)
    assert [
        (match.label, match.start, match.end, match.suppressed)
        for match in lgpl_row.detections
    ] == [
        ("lgpl-2.1", 2, 8, False),
        ("lgpl", 2, 6, True),
        ("gpl-2.0", 3, 7, True),
        ("gpl", 3, 6, True),
    ]


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.sampled_from(RULES), st.data())
def test_no_rule_can_match_without_its_keyword(rule, data):
    assert f" {rule.keyword}" in " " + data.draw(
        st.from_regex(rule.pattern, fullmatch=True)
    )
