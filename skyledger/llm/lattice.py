"""Marginalize over all segmentations of words into subword pieces from a vocabulary.

The forward algorithm uses ratios for numerical stability. If ``alpha[j]`` is the marginal
probability of a word's first ``j`` bytes, only ``alpha[j] / alpha[j - 1]`` is stored, which avoids
underflow without computing logarithms in the inner loop.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    split_ranges_by_size,
)

# Longer runs without whitespace are split into chunks of this size and treated as separate words,
# so that scoring is vectorized across the chunks instead of proceeding one byte at a time.
MAX_WORD_BYTES = 1024

_BYTES_PER_BLOCK = 1 << 15
_DEAD, _ROOT = 0, 1
_NO_PIECE = 0

# One array per byte position in a block of words (sorted longest first), holding the IDs of the
# pieces that end at that position. Each array is indexed by [piece length - 1, word].
Edges = list[np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A byte trie of pieces with IDs starting at 1. A leading space marks the start of a word."""

    branches: np.ndarray
    piece_at: np.ndarray
    pieces: tuple[bytes, ...]

    @classmethod
    def of(cls, tokens: Iterable[str]) -> Self:
        """Build from the lowercased tokens, adding all single bytes so any word is segmentable."""
        single_bytes = {bytes([byte]) for byte in range(256)}
        pieces = (
            b"",
            *sorted(single_bytes.union(piece.lower().encode() for piece in tokens)),
        )
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece))}
        )
        leaves = sorted(set(pieces).difference(prefixes))
        nodes = {prefix: node for node, prefix in enumerate(prefixes + leaves, _ROOT)}
        branches = [
            (nodes[path[:-1]], path[-1], node) for path, node in nodes.items() if path
        ]
        piece_at = np.full(len(nodes) + _ROOT, _NO_PIECE, np.int32)
        piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        return cls(np.array(branches, np.int32), piece_at, pieces)


class Lattice:
    """Builds and scores segmentation lattices for batches of words. Created once per task."""

    def __init__(self, vocabulary: Vocabulary):
        parents, labels, children = vocabulary.branches.T
        # Leaves have no row in the transition table: their lookups clip to the final _DEAD entry.
        self._next = np.full((parents.max() + 1) * 256 + 1, _DEAD, np.int32)
        self._next[parents * 256 + labels] = children
        self._piece_at = vocabulary.piece_at

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return (word, model) log-likelihoods given a (piece, model) probability matrix."""
        totals = np.zeros((probabilities.shape[1], len(words)))
        for word_indices, edges in self._blocks(words):
            block_scores = np.zeros((len(word_indices), probabilities.shape[1]))
            for ratio in _forward_pass(
                probabilities.take(ids, axis=0) for ids in edges
            ):
                block_scores[: len(ratio)] += np.log(ratio)
            for model_totals, model_scores in zip(totals, block_scores.T):
                np.add.at(model_totals, word_indices, model_scores)
        return totals.T

    def expected_counts(
        self, words: pa.Array, frequencies: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations under one model."""
        counts = np.zeros(len(probabilities))
        for word_indices, edges in self._blocks(words):
            ratios = _forward_pass(probabilities[ids] for ids in edges)
            # Backward pass: propagate each word's frequency from its end to earlier boundaries.
            boundary_counts = np.zeros((len(edges) + 1, len(word_indices)))
            n_seeded = 0
            for end in reversed(range(len(edges))):
                width = len(ratios[end])
                boundary_counts[end + 1, n_seeded:width] = frequencies[
                    word_indices[n_seeded:width]
                ]
                n_seeded = width
                scaled_counts = boundary_counts[end + 1, :width]
                for offset, piece_ids in enumerate(edges[end]):
                    scaled_counts = scaled_counts / ratios[end - offset][:width]
                    edge_counts = scaled_counts * probabilities[piece_ids]
                    boundary_counts[end - offset, :width] += edge_counts
                    np.add.at(counts, piece_ids, edge_counts)
        return counts

    def _blocks(self, words: pa.Array) -> Iterator[tuple[np.ndarray, Edges]]:
        """Batch words by length and yield each block's indices into ``words`` and its edges."""
        data, offsets = flatten_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        n_chunks = -(-np.diff(offsets) // MAX_WORD_BYTES)
        word_indices = np.repeat(np.arange(len(words)), n_chunks)
        chunk_indices = (
            np.arange(len(word_indices)) - lengths_to_offsets(n_chunks)[word_indices]
        )
        starts = offsets[word_indices] + chunk_indices * MAX_WORD_BYTES
        lengths = np.diff(starts, append=len(data)).astype(np.int16)
        order = np.argsort(-lengths, kind="stable")
        for block in split_ranges_by_size(lengths[order], _BYTES_PER_BLOCK):
            selected = order[block]
            yield word_indices[selected], self._edges(
                data, starts[selected], lengths[selected]
            )

    def _edges(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Edges:
        edges = []
        nodes = np.zeros((0, len(starts)), np.int32)
        for position, width in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            nodes = np.vstack([np.full(width, _ROOT, np.int32), nodes[:, :width]])
            nodes = self._next.take(
                nodes * 256 + data[starts[:width] + position], mode="clip"
            )
            nodes = _trim_trailing_zeros(nodes)
            edges.append(_trim_trailing_zeros(self._piece_at.take(nodes)))
        return edges


def _forward_pass(edge_probabilities: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Compute ``alpha[j] / alpha[j - 1]`` per position using Horner's rule over piece lengths."""
    ratios = []
    for probs_by_length in edge_probabilities:
        ratio = probs_by_length[-1].copy()
        for offset in range(len(probs_by_length) - 1, 0, -1):
            ratio /= ratios[-offset][: len(ratio)]
            ratio += probs_by_length[offset - 1]
        ratios.append(ratio)
    return ratios


def _trim_trailing_zeros(rows: np.ndarray) -> np.ndarray:
    while not rows[-1].any():
        rows = rows[:-1]
    return rows
