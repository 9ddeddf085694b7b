"""Find candidate PII spans and extract features from their format and context."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birth_date")


class Candidate(NamedTuple):
    """A span of code points ``start:end``. Strict matches are ``certain`` and always redacted."""

    kind: str
    start: int
    end: int
    certain: bool


_LOCAL_PART_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehinds do not affect the matches. They stop a search from retrying within a long run.
_EMAIL_FROM_RUN_START = re.compile(rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_STRICT_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_OBFUSCATED_AT = r"(?: ?[\[({] ?(?i:at) ?[\])}] ?| @ | (?i:at) )"
_OBFUSCATED_DOT = r"(?: ?[\[({] ?(?i:dot) ?[\])}] ?| (?i:dot) )"
_OBFUSCATED_HOST = rf"[\w-]{{1,63}}(?:(?:{_OBFUSCATED_DOT}|\.)\w{{2,63}})+"
_OBFUSCATION_MARKER = re.compile(r"[\[({] ?(?i:at|dot) ?[\])}]| @ | (?i:dot) ")
_DIGIT = re.compile(r"[0-9]")
_COLONS = re.compile(r":[0-9A-Fa-f]{0,4}:")
# High-recall patterns, each with a cheaper prefilter that a line must match first.
_LOOSE_PATTERNS = (
    (
        "email",
        _OBFUSCATION_MARKER,
        rf"{_LOCAL_PART_CHAR}{{1,64}}+{_OBFUSCATED_AT}{_OBFUSCATED_HOST}",
    ),
    ("ip", _COLONS, r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"),
    ("ip", _DIGIT, r"[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\.)[0-9]{1,3}){3}"),
    ("card", _DIGIT, r"[0-9]{4}([ ./-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    ("card", _DIGIT, r"[0-9]{4}([ .-]?)[0-9]{6}\1[0-9]{5}"),
    (
        "phone",
        _DIGIT,
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,3}",
    ),
    ("ssn", _DIGIT, r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
    ("iban", _DIGIT, r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
    (
        "birth_date",
        _DIGIT,
        r"[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}",
    ),
)
_LOOSE_MATCHERS = tuple(
    (kind, prefilter, re.compile(rf"(?<![\w+])(?:{pattern})(?!\w)"))
    for kind, prefilter, pattern in _LOOSE_PATTERNS
)
# Every candidate contains a match for this pattern, and no candidate spans multiple lines.
PREFILTER_PATTERN = rf"[0-9@]|{_OBFUSCATION_MARKER.pattern}|{_COLONS.pattern}"
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)

# Keywords in four languages that indicate each kind of PII, or a non-PII value.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "login", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer", "insured"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "harmless": (
        *(
            "order",
            "invoice",
            "serial",
            "isbn",
            "version",
            "build",
            "ticket",
            "item",
            "page",
        ),
        *("total", "price", "published", "updated", "rechnung", "commande", "pedido"),
    ),
}
_CONTEXT_CHARACTERS = 48
_SEPARATOR_CHARS = " .-/:(["


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidate spans, which may overlap, from lines that match the prefilter."""
    candidates, line_end = [], 0
    while prefilter_match := _PREFILTER_REGEX.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start())
        line_end = len(text) if line_end < 0 else line_end
        line = text[line_start:line_end]
        matches = [(kind, match, True) for kind, match in _find_strict_matches(line)]
        for kind, prefilter, pattern in _LOOSE_MATCHERS:
            if prefilter.search(line):
                matches += [(kind, match, False) for match in pattern.finditer(line)]
        candidates += [
            Candidate(
                kind, line_start + match.start(), line_start + match.end(), certain
            )
            for kind, match, certain in matches
        ]
    return candidates


def features(text: str, candidate: Candidate) -> list[float]:
    """Build a feature vector from the span's kind, format, checksums and context keywords."""
    kind, start, end, _ = candidate
    span = text[start:end]
    digit_groups = re.findall("[0-9]+", span) or [""]
    digits = "".join(digit_groups)
    before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    after = text[end : end + _CONTEXT_CHARACTERS]
    words_before = re.findall(r"[^\W\d]+", before.lower())[::-1][:4]
    words_after = re.findall(r"[^\W\d]+", after.lower())[:2]
    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        len(span),
        len(digits),
        len(set(digits)),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        int(digits[:1] or -1),
        sum(map(str.isalpha, span)),
        *map(span.count, _SEPARATOR_CHARS),
        passes_luhn(digits),
        kind == "iban" and iban_remainder(span) == 1,
        all(map(_is_octet, digit_groups)),
        len(_OBFUSCATION_MARKER.findall(span)),
        bool(re.search(r"[0-9][ .,:/-]$", before)),
        bool(re.match(r"[ .,:/-][0-9]", after)),
        bool(re.search(r"[$€£#] ?$", before) or re.match(r" ?[$€£%]", after)),
        _keyword_proximity(words_before, CONTEXT_KEYWORDS[kind]),
        _keyword_proximity(words_after, CONTEXT_KEYWORDS[kind]),
        _keyword_proximity(words_before, CONTEXT_KEYWORDS["harmless"]),
        max(
            _keyword_proximity(words_before, CONTEXT_KEYWORDS[other])
            for other in PII_KINDS
            if other != kind
        ),
    ]


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _find_strict_matches(line: str) -> Iterator[tuple[str, re.Match]]:
    """Yield the leftmost non-overlapping matches of each strict pattern, skipping invalid ones."""
    position = 0
    while line.find("@", position) >= 0 and (
        match := _EMAIL.match(line, position)
        or _EMAIL_FROM_RUN_START.search(line, position)
    ):
        yield "email", match
        position = match.end()
    for kind, pattern in _STRICT_PATTERNS.items():
        yield from (
            (kind, match)
            for match in pattern.finditer(line)
            if _is_valid(kind, match[0])
        )


def _is_valid(kind: str, span: str) -> bool:
    if kind == "ip":
        return all(map(_is_octet, span.split(".")))
    digits = re.sub("[^0-9]", "", span)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _keyword_proximity(words: list[str], keywords: tuple[str, ...]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords),
        0.0,
    )
