"""Reading a SentencePiece model file into plain values that travel with the tasks."""

import os
from dataclasses import dataclass
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto

from skyledger.llm.normalizer import Normalizer

DEFAULT_MODEL = "piece_bpe_32k.model"

# The kinds of piece, numbered as in the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary and its normaliser. ``segmenter`` is the model with normalisation off."""

    pieces: tuple[str, ...]
    kinds: tuple[int, ...]
    unknown_surface: str
    normalizer: Normalizer
    segmenter: bytes

    def text_pieces(self) -> list[str]:
        """The pieces that stand for their own spelling."""
        spelled = (NORMAL, USER_DEFINED, UNUSED)
        return [
            piece for piece, kind in zip(self.pieces, self.kinds) if kind in spelled
        ]


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a model where the application runs; by default the one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    proto = ModelProto.FromString(file.read_bytes())
    if proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("models that put white space after words are not supported")
    if proto.denormalizer_spec.precompiled_charsmap:
        raise ValueError("models with denormalisation rules are not supported")
    spec = proto.normalizer_spec
    normalizer = Normalizer(
        spec.precompiled_charsmap,
        tuple(
            entry.piece.encode() for entry in proto.pieces if entry.type == USER_DEFINED
        ),
        spec.add_dummy_prefix,
        spec.remove_extra_whitespaces,
        spec.escape_whitespaces,
    )
    spec.precompiled_charsmap = b""
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
    return PieceModel(
        tuple(entry.piece for entry in proto.pieces),
        tuple(entry.type for entry in proto.pieces),
        proto.trainer_spec.unk_surface,
        normalizer,
        proto.SerializeToString(),
    )
