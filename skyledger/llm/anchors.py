"""Split texts into overlapping pieces so that identical windows get the same key.

A window's anchor is its minimizer: the seed (a short substring) with the smallest hash. It
depends only on the window's bytes. Consecutive windows usually share an anchor, and the bytes
they span form a piece. Every window belongs to exactly one piece.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import flatten_bytes
from skyledger.llm.hashing import combine_hashes, mix64

MIN_WINDOW_BYTES = 8

_WINDOWS_PER_STEP = 1 << 15
_POSITION_BITS = 24


class Pieces(NamedTuple):
    """Parallel arrays holding each piece's text index, anchor hash and byte offsets."""

    text: np.ndarray
    key: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray


def get_seed_length(window_size: int) -> int:
    """Return a power-of-two seed length: long enough to be rare, short enough for few pieces."""
    return max(MIN_WINDOW_BYTES, 1 << (window_size // 3).bit_length() - 1)


def split_into_pieces(texts: pa.Array, window_size: int) -> Pieces:
    """Split all texts into pieces, in order. Texts shorter than ``window_size`` yield none."""
    data, offsets = flatten_bytes(texts)
    num_windows = len(data) - window_size + 1
    if num_windows <= 0:
        return Pieces(*np.zeros((5, 0), np.int64))
    chunks = [
        _find_anchor_runs(data, start, window_size)
        for start in range(0, num_windows, _WINDOWS_PER_STEP)
    ]
    run_starts, anchors, keys = (np.concatenate(column) for column in zip(*chunks))

    # Merge runs across chunk boundaries, and split them where a text begins or its windows end.
    starts = np.union1d(
        run_starts[np.diff(anchors, prepend=-1) != 0], offsets[offsets < num_windows]
    )
    run_idx = np.searchsorted(run_starts, starts, "right") - 1
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], num_windows) - 1 + window_size, offsets[text_idx + 1]
    )
    text_starts = offsets[text_idx]
    pieces = (
        text_idx,
        keys[run_idx].view(np.int64),
        starts - text_starts,
        anchors[run_idx] - text_starts,
        ends - text_starts,
    )
    return Pieces(*(column[ends - starts >= window_size] for column in pieces))


def _find_anchor_runs(
    data: np.ndarray, start: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the start, anchor offset and anchor hash of each run of windows sharing an anchor."""
    data = data[start : start + _WINDOWS_PER_STEP + window_size - 1]
    seed_length = get_seed_length(window_size)
    hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy())
    width = 8
    while width < seed_length:
        hashes = combine_hashes(hashes[:-width], hashes[width:])
        width *= 2

    # Pack the position into the low bits so the sliding minimum breaks ties by leftmost seed.
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_covered = 1
    num_seeds = window_size - seed_length + 1
    while num_covered < num_seeds:
        shift = min(num_covered, num_seeds - num_covered)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        num_covered += shift
    run_starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
    anchors = (minimizers[run_starts] & (1 << _POSITION_BITS) - 1).astype(np.int64)
    return run_starts + start, anchors + start, hashes[anchors]
