import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from skyledger.llm import queries, repeats
from skyledger.llm.anchors import split_into_pieces
from skyledger.llm.suffix_array import Suffix, left_diverse_intervals
from tests.llm.corpora import row_multiset, documents, generate_text, sha256


def brute_force_removal_masks(texts: list[bytes], window: int) -> list[np.ndarray]:
    hashes = [
        [hash(text[i : i + window]) for i in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(value for values in hashes for value in values)
    masks = [np.zeros(len(text), bool) for text in texts]
    for mask, values in zip(masks, hashes):
        for start, value in enumerate(values):
            if counts[value] > 1:
                mask[start : start + window] = True
    return masks


def kept_bytes(text: bytes, removed: np.ndarray) -> bytes:
    return np.frombuffer(text, np.uint8)[~removed].tobytes()


@given(st.text("ab", min_size=1, max_size=25).map(str.encode))
def test_left_diverse_intervals_match_maximal_repeats(text):
    def preceding_byte(offset: int) -> int:
        return text[offset - 1] if offset else -1

    occurrences = defaultdict(set)
    for start in range(len(text)):
        for end in range(start + 2, len(text) + 1):
            occurrences[text[start:end]].add(start)
    expected = {
        repeat: starts
        for repeat, starts in occurrences.items()
        if len(set(map(preceding_byte, starts))) > 1
        and len({text[start + len(repeat) :][:1] for start in starts}) > 1
    }
    suffixes = sorted(
        Suffix(text[start:], 0, start, preceding_byte(start))
        for start in range(len(text))
    )
    assert expected == {
        suffixes[first].content[:depth]: {
            suffix.offset for suffix in suffixes[first:stop]
        }
        for depth, first, stop in left_diverse_intervals(suffixes, shortest=2)
    }


def test_each_window_belongs_to_exactly_one_piece():
    texts = [
        b"",
        generate_text(15_000, 1).encode(),
        b"x" * 199,
        b"y" * 200,
        b"",
        b"ab" * 300,
        b"z",
    ]
    pieces = split_into_pieces(pa.array(texts), 200)
    assert [
        (text_idx, start)
        for text_idx, piece_start, piece_end in zip(
            pieces.text, pieces.start, pieces.end
        )
        for start in range(piece_start, piece_end - 199)
    ] == [
        (text_idx, start)
        for text_idx, text in enumerate(texts)
        for start in range(len(text) - 199)
    ]


def test_repeated_passages_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    texts = [(row["text"] or "").encode() for row in corpus_rows]
    expected = [
        (
            row["doc_id"],
            len(text),
            mask.sum(),
            np.sum(np.diff(mask.astype(int), prepend=0) == 1),
            sha256(kept_bytes(text, mask)),
        )
        for row, text, mask in zip(
            corpus_rows, texts, brute_force_removal_masks(texts, 200)
        )
    ]
    assert row_multiset(queries.repeated_passages(spark, corpus_dir)) == row_multiset(
        expected
    )


def test_skewed_buckets_are_split_without_changing_result(spark):
    rng = random.Random(1)

    def random_padding() -> str:
        return "".join(rng.choices("abé", k=rng.randrange(30)))

    texts = [
        random_padding()
        + generate_text(9, seed=0)[: rng.randint(30, 42)]
        + random_padding()
        for _ in range(300)
    ]
    docs_df = documents(spark, texts)
    encoded = [text.encode() for text in texts]
    actual = dict(
        repeats.remove_repeats(docs_df, 40, 3).select("doc_id", "kept").collect()
    )
    assert actual == dict(
        enumerate(map(kept_bytes, encoded, brute_force_removal_masks(encoded, 40)))
    )

    bucket_sizes_df = (
        repeats._find_shared_pieces(docs_df, 40, 3)
        .groupBy("bucket")
        .agg(count_distinct("piece"))
    )
    assert max(piece_count for _, piece_count in bucket_sizes_df.collect()) <= 3


def collect_repeat_groups(
    spark, texts: list[str | None], **options
) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in repeats.find_repeat_groups(documents(spark, texts), **options).collect():
        groups[row.repeat_id, row.n_occurrences].append(
            (row.doc_id, row.start, row.end)
        )
    assert all(size == len(occurrences) for (_, size), occurrences in groups.items())
    return sorted(map(sorted, groups.values()))


def test_repeat_group_lists_all_occurrences_of_full_passage(spark):
    long = generate_text(400, 1)[:1500]
    exact = generate_text(99, 2)[:200]
    short = generate_text(99, 3)[:199]
    texts = [
        f"1{long}2{exact}3{short}4",
        f"{long}55{long}",
        f"666{exact}7{short}8",
        long[500:900],
    ]
    assert collect_repeat_groups(spark, [*texts, None]) == [
        [(0, 1, 1501), (1, 0, 1500), (1, 1502, 3002)],
        [(0, 501, 901), (1, 500, 900), (1, 2002, 2402), (3, 0, 400)],
        [(0, 1502, 1702), (2, 3, 203)],
    ]


def test_groups_are_maximal_complete_and_cover_all_repeated_bytes(spark):
    rng = random.Random(2)
    blocks = [generate_text(rng.randint(1, 9), seed) for seed in range(8)] + ["ab" * 20]
    texts = ["".join(rng.choices(blocks, k=rng.randrange(6))) for _ in range(40)]
    coverage_masks = [np.zeros(len(text), bool) for text in texts]
    for occurrences in collect_repeat_groups(spark, texts, min_bytes=24):
        (passage,) = {texts[doc_id][start:end] for doc_id, start, end in occurrences}
        assert [occurrence[:2] for occurrence in occurrences] == [
            (doc_id, start)
            for doc_id, text in enumerate(texts)
            for start in range(len(text))
            if text.startswith(passage, start)
        ]
        assert (
            len(
                {
                    texts[doc_id][:start][-1:] or doc_id
                    for doc_id, start, _ in occurrences
                }
            )
            > 1
        )
        assert (
            len({texts[doc_id][end:][:1] or doc_id for doc_id, _, end in occurrences})
            > 1
        )
        for doc_id, start, end in occurrences:
            coverage_masks[doc_id][start:end] = True
    expected = brute_force_removal_masks([text.encode() for text in texts], 24)
    assert np.array_equal(np.concatenate(coverage_masks), np.concatenate(expected))
