"""Test response validation and decoding. The malformed response bodies are synthetic."""

import datetime as dt
import json
import random
import re

from skyledger.operators import responses
from skyledger.operators.responses import (
    API_ERROR,
    DATA_ERROR,
    DB_ERROR,
    UNEXPECTED_ERROR,
)
from skyledger.schemas import ARCHIVE_FIELDS
from tests.builders import (
    body,
    make_daily_payload,
    date,
    response,
    make_responses_df,
    collect_sorted_tuples,
)

DAYS = ["2024-02-28", "2024-02-29", "2024-03-01"]
VALID_BODY = body(DAYS, [13.2, None, 13])


def without(field: str, **overrides) -> str:
    daily_payload = make_daily_payload(DAYS, **overrides)
    del daily_payload[field]
    return json.dumps({"daily": daily_payload})


CASES = [
    (VALID_BODY, None),
    (f"\n {json.dumps(json.loads(VALID_BODY), indent=2, sort_keys=True)}\t", None),
    (VALID_BODY.replace('"daily"', '"\\u0064aily"'), None),
    (
        '{"note": 1, "note": {"daily": 2}, "seal": [], "mistyped": "x", '
        + VALID_BODY[1:],
        None,
    ),
    (body(DAYS, sky=[1]), None),
    (body(DAYS, [1e3, -0.0, 10**30]), None),
    *(
        (text, API_ERROR)
        for text in (
            None,
            "",
            " ",
            "<html>",
            VALID_BODY[:-1],
            VALID_BODY + "x",
            VALID_BODY + VALID_BODY,
        )
    ),
    *(
        (VALID_BODY + suffix, API_ERROR)
        for suffix in ("]", "]}", ",1", ',{"seal":1}]}')
    ),
    (VALID_BODY.replace('"', "'"), API_ERROR),
    (VALID_BODY.replace("null", "NaN"), API_ERROR),
    (VALID_BODY.replace("13.2", "013"), API_ERROR),
    *(
        (text, DATA_ERROR)
        for text in ("null", "5", '"daily"', "[]", "{}", f"[{VALID_BODY}]")
    ),
    (VALID_BODY.replace("daily", "Daily"), DATA_ERROR),
    (json.dumps(VALID_BODY), DATA_ERROR),
    (body(DAYS, [1, 2]), UNEXPECTED_ERROR),
    (body(DAYS, []), UNEXPECTED_ERROR),
    (body(DAYS, ["1", {"a": [2]}]), UNEXPECTED_ERROR),
    (body(DAYS, [1, 2], time={"a": []}), UNEXPECTED_ERROR),
    (without("time", temp_mean=[1]), UNEXPECTED_ERROR),
    *(
        (json.dumps({"daily": value}), DB_ERROR)
        for value in (None, 1, "", [], {}, [[1], []])
    ),
    (json.dumps({"daily": json.dumps(make_daily_payload(DAYS))}), DB_ERROR),
    (without("precipitation_sum"), DB_ERROR),
    (body([]), DB_ERROR),
    *(
        (body(DAYS, precipitation_sum=value), DB_ERROR)
        for value in (None, 1, "[1]", {})
    ),
    *(
        (body(DAYS, [1, value, 1]), DB_ERROR)
        for value in ("1.5", "NaN", "", True, [1], {})
    ),
    *(
        (body(DAYS, time=[*DAYS[:2], invalid_date]), DB_ERROR)
        for invalid_date in (
            None,
            20240301,
            "2023-02-29",
            "2024",
            "2024-3-1",
            "2024-03-1 ",
            "0000-01-01",
        )
    ),
    (body(DAYS, time=[*DAYS[:2], "2024-03-01T00:00"]), DB_ERROR),
]


def reference_error_kind(text: str | None) -> str | None:
    """Classify a response body using the same validation rules and Python's JSON parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    def is_iso_date(value) -> bool:
        try:
            return bool(
                re.fullmatch(r"\d{4}-\d\d-\d\d", value) and dt.date.fromisoformat(value)
            )
        except (TypeError, ValueError):
            return False

    try:
        document = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return API_ERROR
    if not isinstance(document, dict) or "daily" not in document:
        return DATA_ERROR
    daily_payload = document["daily"] if isinstance(document["daily"], dict) else {}
    values = [daily_payload.get(field) for field in ("time", *ARCHIVE_FIELDS.values())]
    arrays = [value for value in values if isinstance(value, list)]
    if len(set(map(len, arrays))) > 1:
        return UNEXPECTED_ERROR
    if len(arrays) < 7 or not arrays[0] or not all(map(is_iso_date, arrays[0])):
        return DB_ERROR
    all_numeric = all(
        type(v) in (int, float, type(None)) for array in arrays[1:] for v in array
    )
    return None if all_numeric else DB_ERROR


def spark_error_kinds(spark, bodies) -> list:
    responses_df = make_responses_df(
        spark, *(response(text, batch_seq=n) for n, text in enumerate(bodies))
    )
    return [
        kind
        for _, kind in collect_sorted_tuples(
            responses.validate_responses(responses_df), "batch_seq", "error_kind"
        )
    ]


def test_each_body_gets_expected_error_kind(spark):
    bodies = [text for text, _ in CASES]
    assert list(zip(bodies, spark_error_kinds(spark, bodies))) == CASES
    assert [(text, reference_error_kind(text)) for text in bodies] == CASES


def test_fuzzed_body_validation_matches_python_reference(spark):
    rng = random.Random(1)
    tokens = re.findall(
        r'"[^"]*"|[\w.]+|.', '{"place": {"at": [1, "x"]}, ' + VALID_BODY[1:]
    )
    fuzz_tokens = [
        *tokens,
        "",
        "",
        "",
        "true",
        "-",
        "1e",
        "\\",
        "\n",
        "[]",
        "{}",
        '""',
        '"\t"',
        "'",
    ]
    bodies = []
    for _ in range(6000):
        mutated_tokens = list(tokens)
        for index in rng.sample(range(len(tokens)), rng.choice([1, 1, 2, 3])):
            mutated_tokens[index] = rng.choice(["", tokens[index]]) + rng.choice(
                fuzz_tokens
            )
        bodies.append("".join(mutated_tokens))
    error_kinds = spark_error_kinds(spark, bodies)
    assert set(error_kinds) == {None, API_ERROR, DATA_ERROR, UNEXPECTED_ERROR, DB_ERROR}
    assert [
        (text, kind)
        for text, kind in zip(bodies, error_kinds)
        if kind != reference_error_kind(text)
    ] == []


def test_failed_fetch_is_an_error_even_with_valid_body(spark):
    responses_df = make_responses_df(
        spark,
        response(VALID_BODY, 1, http_status=399),
        response(VALID_BODY, 2, http_status=503),
        response(VALID_BODY, 3, http_status=None),
        response(VALID_BODY, 4, transport_error="reset: by peer"),
    )
    assert collect_sorted_tuples(
        responses.validate_responses(responses_df), "location_id", "records", "error"
    ) == [
        (1, 3, None),
        (2, None, "API error: HTTP 503"),
        (3, None, "API error: no answer"),
        (4, None, "API error: reset: by peer"),
    ]


def test_decode_preserves_row_positions_and_deduplicates_responses(spark):
    partially_valid_body = body(["2024-01-01", "2024-02-30"])
    responses_df = make_responses_df(
        spark,
        response(VALID_BODY),
        response(VALID_BODY),
        response(partially_valid_body, 2),
    )
    assert collect_sorted_tuples(
        responses.decode(responses_df), "location_id", "row_pos", "date", "temp_mean"
    ) == [
        (1, 0, date(DAYS[0]), 13.2),
        (1, 1, date(DAYS[1]), None),
        (1, 2, date(DAYS[2]), 13.0),
    ]


def test_schema_drift_deduplicates_fields_and_ignores_invalid_json(spark):
    responses_df = make_responses_df(
        spark,
        response(
            '{"daily": {"time": null, "sky": 1, "sky": 2}, "daily_units": {"sky": "okta"}}'
        ),
        response('{"daily_units": 5, "daily": {"time": []}}', 2, http_status=500),
        response('{"daily": {"time": []}} and more', 3),
    )
    assert collect_sorted_tuples(
        responses.detect_schema_drift(responses_df),
        "field",
        "unit",
        "expected",
        "responses",
    ) == [
        ("sky", "okta", False, 1),
        ("time", "", True, 2),
    ]
