import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from skyledger.llm import queries, tokenizing
from skyledger.llm.piece_model import BYTE, USER_DEFINED, load_piece_model
from tests.llm.corpora import row_multiset, documents, frame, sha256

FRAGMENTS = [
    *(
        "the",
        "Über",
        "ing",
        " ",
        " ",
        "   ",
        "\n",
        "\t",
        "▁",
        "ﬁ",
        "Ａ",
        "①",
        "é",
        "ｶﾞ",
        "ｶ",
    ),
    *(" ", "​", "\x01", "\x00", "¨", "ﷺ", "漢", "🦜", "�", "<s>", "<Ａ>", "12"),
]


def mixed_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(count)]


@pytest.fixture(params=["as published", "with character map", "without byte pieces"])
def variant_path(request, model_path, tmp_path) -> str:
    """Write the published model or a variant that adds NFKC normalization, and return its path."""
    with open(model_path, "rb") as file:
        proto = ModelProto.FromString(file.read())
    if request.param != "as published":
        nfkc_rules = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
        character_map = ModelProto.FromString(
            nfkc_rules
        ).normalizer_spec.precompiled_charsmap
        proto.normalizer_spec.precompiled_charsmap = character_map
        proto.pieces.add(piece="<Ａ>", type=USER_DEFINED)
    if request.param == "with character map":
        proto.normalizer_spec.remove_extra_whitespaces = True
    if request.param == "without byte pieces":
        non_byte_pieces = [piece for piece in proto.pieces if piece.type != BYTE]
        del proto.pieces[:]
        proto.pieces.extend(non_byte_pieces)
        proto.trainer_spec.byte_fallback = False
    (tmp_path / "variant.model").write_bytes(proto.SerializeToString())
    return str(tmp_path / "variant.model")


def test_corpus_round_trip_matches_sentencepiece(
    spark, corpus_dir, corpus_rows, model_path
):
    reference = SentencePieceProcessor(model_file=model_path)
    texts = [row["text"] or "" for row in corpus_rows]
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(reference.decode(ids) or ""),
            len(text.encode()),
        )
        for row, text, ids in zip(corpus_rows, texts, reference.encode(texts))
    ]
    assert row_multiset(queries.token_round_trip(spark, corpus_dir)) == row_multiset(
        expected
    )


def test_token_ids_and_source_spans_match_sentencepiece(spark, variant_path):
    reference = SentencePieceProcessor(model_file=variant_path)
    texts = mixed_texts(3000)
    outputs = ("ids", "starts", "ends", "decoded")
    encoded_df = tokenizing.encode(
        documents(spark, texts), load_piece_model(variant_path), outputs
    )
    for row in encoded_df.collect():
        pieces = reference.encode_as_proto(row.text).pieces
        expected = [(piece.id, piece.begin, piece.end) for piece in pieces]
        assert list(zip(row.ids, row.starts, row.ends)) == expected, row.text
        assert row.decoded == (reference.decode(row.ids) or ""), row.text


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, variant_path):
    reference = SentencePieceProcessor(model_file=variant_path)
    rng = random.Random(2)
    candidate_ids = [*range(400), *[0, 1, 2, reference.piece_to_id("▁")] * 30]
    sequences = [rng.choices(candidate_ids, k=rng.randint(1, 6)) for _ in range(3000)]
    edge_cases = [None, [], [None, -1, 10**6]]
    ids_df = frame(
        spark, zip(sequences + edge_cases), pa.schema({"ids": pa.list_(pa.int32())})
    )
    decoded = ids_df.select(
        tokenizing.decode("ids", load_piece_model(variant_path))
    ).collect()
    expected = [*map(reference.decode, sequences), "", "", reference.decode([0, 0, 0])]
    assert [text for (text,) in decoded] == expected
