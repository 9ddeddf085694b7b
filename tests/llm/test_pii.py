"""All addresses and numbers in this module are synthetic test data."""

import random
import re

import numpy as np
import pytest

from skyledger.llm import boosting, pii, queries
from skyledger.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import (
    DOCUMENTS,
    row_multiset,
    documents,
    generate_text,
    sha256,
    write_table,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTIONS = {
    "😀 Mail ann@example.org from 10.0.0.7.": "😀 Mail [EMAIL] from [IP].",
    "Write to ann [at] example [dot] org today": "Write to [EMAIL] today",
    "Call (415) 555-0134 or +44 20 7946 0958": "Call [PHONE] or [PHONE]",
    "Telefon: 4155550134": "Telefon: [PHONE]",
    "Her card is 4111.1111.1111.1111 now": "Her card is [CARD] now",
    "SSN 219-09-9999, born 14/03/1985": "SSN [SSN], born [BIRTH_DATE]",
    "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to [IBAN] soon",
    "seen at 2001:db8:85a3:12:8a2e:1370:733:4abc twice": "seen at [IP] twice",
}
NON_PII_TEXTS = [
    "Invoice 4155550134 was published 14/03/1985 at 12:30:45.",
    "From 1990-2010 the price rose by 1234.50, see ISBN 978-0-12-345678-9.",
    "Licensed under version 2.0; the counter stood at 9807915762804491 then.",
]


def is_valid(kind: str, span: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", span)]
    luhn = sum(
        d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))
    )
    return {
        "email": True,
        "ip": all(int(octet) <= 255 for octet in re.findall("[0-9]+", span)),
        "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def find_strict_pii_spans(text: str) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern) in enumerate(PII_PATTERNS.items())
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return [span for *_, span in sorted(spans)]


def test_well_formed_pii_matches_reference_regexes(spark, corpus_rows, tmp_path):
    rng = random.Random(1)
    parts = [
        *"@.. -+_()\né😀a1",
        "b@c.d",
        "25",
        "0256",
        "1.2.3",
        "4111",
        "0000",
        "+1 ",
        "555",
    ]
    fuzz_texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    rows = [row for row in corpus_rows if row["doc_id"] != -7]
    rows += [{"doc_id": 5000 + n, "text": text} for n, text in enumerate(fuzz_texts)]
    strict_spans = [
        (row["doc_id"], find_strict_pii_spans(row["text"] or "")) for row in rows
    ]

    input_dir = write_table(tmp_path, "documents", rows, DOCUMENTS)
    actual = queries.personal_data(spark, input_dir).collect()
    assert row_multiset(row[:6] for row in actual) == row_multiset(
        (doc_id, *map(",".join(spans).count, PII_PATTERNS), sha256(",".join(spans)))
        for doc_id, spans in strict_spans
    )
    strict_spans = dict(strict_spans)
    assert all(
        set(strict_spans[row.doc_id]) <= set(row.spans.split(",")) for row in actual
    )
    non_pii_rows = [
        row
        for row in actual
        if row.doc_id in range(1000) and not strict_spans[row.doc_id]
    ]
    assert [row.doc_id for row in non_pii_rows if row.spans] == []


def test_redaction_depends_on_context_and_format(spark):
    model = pii.fit_span_model(
        generate_synthetic_examples(documents(spark, [generate_text(500, 1), None]))
    )
    long_texts = ["a" * 300_000 + "@", "7" * 300_000, "1 " * 100_000]
    docs = documents(spark, [*REDACTIONS, *NON_PII_TEXTS, *long_texts, None])
    actual = sorted(pii.detect_pii(docs, model, redact=True).collect())
    assert [row.text for row in actual] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
        *long_texts,
        "",
    ]


def test_trees_learn_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (9000, 4)).astype(float)
    xor_mask = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    labels = rng.random(len(features)) < np.where(xor_mask, 0.9, 0.2)
    trees = boosting.fit_trees(features[:3000], labels[:3000])
    knots = boosting.fit_calibration(
        trees.margins(features[3000:6000]), labels[3000:6000]
    )

    probs = np.interp(trees.margins(features[6000:]), *knots)
    assert probs[xor_mask[6000:]].mean() == pytest.approx(0.9, abs=0.04)
    assert probs[~xor_mask[6000:]].mean() == pytest.approx(0.2, abs=0.04)
    assert boosting.find_best_threshold(probs, labels[6000:], miss_cost=20) < 0.2
    assert boosting.find_best_threshold(probs, labels[6000:], miss_cost=1) > 0.2
