"""Generate labelled PII examples by inserting synthetic values into an unlabelled corpus's text.

All values are randomly generated from templates. None is taken from a real person.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.corpus import row_key, text_or_empty
from skyledger.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    iban_remainder,
    passes_luhn,
)

EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)

# Template placeholders: # is a digit, % a digit from 2 to 9, h a hex digit, o an octet, w a word.
# These templates are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "w [at] w [dot] com",
        "w.w(at)w.org",
        "w at w dot net",
        "w# @ w.de",
        "w{AT}w{DOT}fr",
    ),
    "ip": (
        "2hhh:hhh:hhhh:hh:hhhh:hhhh:hhh:hhhh",
        "2hhh:hhh::hhh:h",
        "o[.]o[.]o[.]o",
        "o.o.o[.]o",
    ),
    "card": (
        "4###.####.####.####",
        "5###/####/####/####",
        "37##.######.#####",
        "4" + "#" * 15,
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "0%## #######",
    ),
    "ssn": ("%##-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00" + "#" * 23,
        "GB00 BANK #### #### #### ##",
    ),
}
# These templates are PII only after a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4### #### #### ####", "5###-####-####-####", "%" + "#" * 15),
    "phone": ("%#########", "%##-####", "%## ### ###"),
    "ssn": ("%########", "%## ## ####"),
    "birth_date": ("1#/0%/19##", "2#.0%.19##", "19##-0%-1#", "%/1#/200#"),
}
# Hard negatives: values that look like PII but are not.
_NON_PII_TEMPLATES = (
    *(
        "1#:3#:0#",
        "hh:hh:hh",
        "19##-20##",
        "%### %###",
        "%#.##",
        "%###.##",
        "%# %# %#",
        "20##",
    ),
    *(
        "978-#-##-######-#",
        "%##.%##.%##.%##",
        "%####",
        "%######",
        "#" * 13,
        "#" * 15,
        "#" * 16,
    ),
    *(
        "AB## #### #### ####",
        "XK##" + "#" * 12,
        "w at w.com dot",
        "%#-%#",
        "%##.###.###",
        "%#/##",
    ),
)
_CONTEXT_WORDS = 6


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 8000, max_source_texts: int = 200
) -> DataFrame:
    """Generate ``num_examples`` short texts with ground-truth ``spans`` for ``fit_span_model``.

    Context words come from at most ``max_source_texts`` texts, sampled by hash, so the model sees
    incidental keywords as often as it will in the corpus. An empty corpus yields values with no
    surrounding corpus text.
    """
    sampled_docs = docs.where(
        pmod(xxhash64(row_key()), max(docs.count(), 1)) < max_source_texts
    )
    texts_df = sampled_docs.select(
        make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    texts_df = texts_df.orderBy(xxhash64("text")).limit(max_source_texts)
    blank_df = docs.sparkSession.range(1, numPartitions=1).select(lit("").alias("text"))

    def generate_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_texts = sorted(
            text for batch in batches for text in batch["text"].to_pylist()
        )
        rng = random.Random(0)
        rows = [
            _generate_example(rng.choice(source_texts), rng)
            for _ in range(num_examples)
        ]
        yield pa.RecordBatch.from_pylist(rows, EXAMPLE_SCHEMA)

    return (
        texts_df.unionByName(blank_df)
        .repartition(1)
        .mapInArrow(generate_batch, from_arrow_schema(EXAMPLE_SCHEMA))
    )


def _generate_example(source_text: str, rng: random.Random) -> dict:
    kind = rng.choice(PII_KINDS)
    pii_keyword = rng.choice(CONTEXT_KEYWORDS[kind])
    non_pii_keyword = rng.choice(CONTEXT_KEYWORDS["harmless"])
    random_value = rng.random()
    if random_value < 0.3:
        kind = None
        keyword = rng.choice(["", "", non_pii_keyword])
        value = _fill_template(_NON_PII_TEMPLATES, rng)
    elif kind in _UNAMBIGUOUS_TEMPLATES and (
        random_value < 0.6 or kind not in _AMBIGUOUS_TEMPLATES
    ):
        keyword = rng.choice(["", pii_keyword])
        value = _with_check_digits(
            kind, _fill_template(_UNAMBIGUOUS_TEMPLATES[kind], rng)
        )
    else:
        keyword = rng.choice(["", pii_keyword, non_pii_keyword])
        value = _fill_template(_AMBIGUOUS_TEMPLATES[kind], rng)
        is_valid_card = kind == "card" and value == _with_check_digits(kind, value)
        kind = kind if keyword == pii_keyword or is_valid_card else None

    offset = rng.randrange(len(source_text) + 1)
    words = [
        word
        for word in source_text[offset : offset + 200].split()
        if not re.search("[0-9@]", word)
    ]
    words_before = words[: rng.randint(0, _CONTEXT_WORDS)]
    words_after = words[-_CONTEXT_WORDS:]
    if keyword:
        keyword_suffix = rng.choice(["", ":", " is", " no.", " me on"])
        words_before.append(rng.choice([keyword, keyword.title()]) + keyword_suffix)
    prefix = "".join(f"{word} " for word in words_before)
    spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return {
        "text": prefix + value + rng.choice([" ", ". ", ", "]) + " ".join(words_after),
        "spans": spans,
    }


def _fill_template(templates: tuple[str, ...], rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.digits[2:]),
        "h": lambda: rng.choice(string.hexdigits[:16]),
        "o": lambda: str(rng.randrange(256)),
        "w": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
    }
    return re.sub(
        r"[#%hw]|\bo\b", lambda match: generators[match[0]](), rng.choice(templates)
    )


def _with_check_digits(kind: str, value: str) -> str:
    """Return the value with valid check digits, or unchanged if its kind has none."""
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            card for card in candidates if passes_luhn(re.sub("[^0-9]", "", card))
        )
    return value
