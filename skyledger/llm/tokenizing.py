"""SentencePiece encoding and decoding, with source byte offsets for every token.

This module handles normalization and alignment. The ``sentencepiece`` library only segments the
normalized words, once per distinct word in each slice of texts.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    split_ranges_by_size,
    with_struct_fields,
)
from skyledger.llm.normalizer import WORD_BOUNDARY_MARKER
from skyledger.llm.piece_model import BYTE, CONTROL, UNKNOWN, PieceModel

_OUTPUT_TYPES = {
    "ids": pa.list_(pa.int32()),
    "starts": pa.list_(pa.int32()),
    "ends": pa.list_(pa.int32()),
    "decoded": pa.string(),
}


def encode(
    docs: DataFrame,
    model: PieceModel,
    outputs: Sequence[str] = ("ids", "starts", "ends"),
) -> DataFrame:
    """Tokenize each text and add its SentencePiece ``ids``, without BOS or EOS tokens.

    Token ``i`` maps to the UTF-8 bytes ``starts[i]:ends[i]`` of the original text. When a character
    produces several tokens, the last gets its span and the others get empty spans. If ``outputs``
    includes ``"decoded"``, the ids are also decoded in the same pass.
    Null and empty texts produce no tokens. All rows are preserved, including duplicates, and
    existing columns with the same name as an output are overwritten.
    """
    fields = [pa.field(name, _OUTPUT_TYPES[name]) for name in outputs]

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)
        for texts in batches:
            columns = encoder.encode(texts)
            if "decoded" in outputs:
                columns["decoded"] = decoder.decode(columns["ids"])
            yield pa.StructArray.from_arrays(
                [columns[name] for name in outputs], fields=fields
            )

    return with_struct_fields(docs, map_texts(encode_batches, pa.struct(fields)))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, matching the SentencePiece library's output.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are treated as unknown.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for row_range in split_ranges_by_size(lengths, SLICE_BYTES):
                yield decoder.decode(batch[row_range])

    return arrow_udf(decode_batches, "string")(ids)


class _Encoder:
    def __init__(self, model: PieceModel):
        self.normalizer = model.normalizer
        self.segmenter = SentencePieceProcessor(
            model_proto=model.segmenter, num_threads=1
        )
        widths = [len(piece.encode()) for piece in model.pieces]
        self.widths = np.where(np.array(model.kinds) == BYTE, 1, widths).astype(
            np.int32
        )
        has_inner_marker = (
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in model.text_pieces()
        )
        self.pieces_cross_words = any(has_inner_marker)

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalized, alignments = zip(*map(self.normalizer.normalize, raw_texts))
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_bounds = lengths_to_offsets(list(map(len, normalized)))
        word_bounds = self._word_bounds(data, text_bounds)

        words = unflatten_bytes(data, word_bounds).dictionary_encode()
        ids, widths = (
            column.take(words.indices) for column in self._segment(words.dictionary)
        )
        piece_bounds = ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)]

        # Each text's alignment has one entry per normalized byte, plus one for the end offset.
        widths = widths.flatten().to_numpy()
        ends = np.cumsum(widths) + np.repeat(
            np.arange(len(texts)), np.diff(piece_bounds)
        )
        alignments = np.concatenate(alignments)
        flat_columns = {
            "ids": ids.flatten(),
            "starts": alignments[ends - widths],
            "ends": alignments[ends],
        }
        return {
            name: pa.ListArray.from_arrays(piece_bounds, flat_columns[name])
            for name in flat_columns
        }

    def _word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return offsets that no token crosses: text boundaries and the starts of runs of spaces."""
        is_boundary = np.zeros(len(data) + 3, bool)
        if not self.pieces_cross_words:
            first, second, third = WORD_BOUNDARY_MARKER.encode()
            is_marker = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[: len(is_marker)] = is_marker
            is_boundary[3 : len(is_marker) + 3] &= ~is_marker
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _segment(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each word's token ids and the length of each token in normalized bytes."""
        word_bytes = words.to_numpy(zero_copy_only=False).tolist()
        ids_per_word = self.segmenter.encode(word_bytes) if word_bytes else []
        bounds = lengths_to_offsets(list(map(len, ids_per_word))).astype(np.int32)
        ids = np.fromiter(chain.from_iterable(ids_per_word), np.int32, bounds[-1])
        widths = self.widths[ids]
        unk_positions = np.flatnonzero(ids == self.segmenter.unk_id())
        for word_idx in np.unique(np.searchsorted(bounds, unk_positions, "right") - 1):
            surfaces = self.segmenter.encode_as_pieces(word_bytes[word_idx].decode())
            widths[bounds[word_idx] : bounds[word_idx + 1]] = [
                len(surface.encode()) for surface in surfaces
            ]
        return pa.ListArray.from_arrays(bounds, ids), pa.ListArray.from_arrays(
            bounds, widths
        )


class _Decoder:
    def __init__(self, model: PieceModel):
        special_surfaces = {CONTROL: b"", UNKNOWN: model.unknown_surface.encode()}
        surfaces = [
            (
                bytes([int(piece[1:-1], 16)])
                if kind == BYTE
                else special_surfaces.get(
                    kind, piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
                )
            )
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.model = model
        self.is_control = np.array(model.kinds) == CONTROL
        self.unknown = model.kinds.index(UNKNOWN)

    def decode(self, sequences: pa.Array) -> pa.Array:
        bounds = lengths_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        ids = sequences.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        data, offsets = flatten_bytes(self.surfaces.take(ids))
        # Control tokens emit no text, but the bytes on either side must not merge into a character.
        control_positions = np.flatnonzero(self.is_control[ids])
        texts = []
        for first, stop in pairwise(bounds):
            row_controls = control_positions[
                slice(*np.searchsorted(control_positions, (first, stop)))
            ]
            start = offsets[first] + self._added_spaces(ids[first:stop])
            split_points = [
                start,
                *np.maximum(offsets[row_controls], start),
                offsets[stop],
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[a:b].tobytes()) for a, b in pairwise(split_points)
                )
            )
        return pa.array(texts, pa.string())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the encoding rather than the original text."""
        normalizer, n_spaces = self.model.normalizer, 0
        if normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces:
            for piece in (
                self.model.pieces[i] for i in ids if self.model.kinds[i] != CONTROL
            ):
                n_spaces += piece.startswith(WORD_BOUNDARY_MARKER)
                if (
                    piece != WORD_BOUNDARY_MARKER
                    or not normalizer.remove_extra_whitespaces
                ):
                    break
        return n_spaces


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )
