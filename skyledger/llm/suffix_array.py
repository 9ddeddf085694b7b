"""Find maximal repeats using an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

The array is built per bucket, a set of distinct text pieces that share an anchor. Suffixes can only
share a whole window if they have the same lead (distance from suffix start to anchor), so the array
is partitioned into one section per lead.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Left-context sentinel for a suffix at the start of its piece, or for an interval whose suffixes
# are preceded by different bytes.
_DIVERSE = -1


class Piece(NamedTuple):
    content: bytes
    anchor: int
    occurrences: int


class Suffix(NamedTuple):
    content: bytes
    piece: int
    offset: int
    preceded_by: int


class LcpInterval(NamedTuple):
    """A range ``[first, stop)`` of suffixes with a common prefix of ``depth`` bytes."""

    depth: int
    first: int
    stop: int


def find_maximal_repeats(
    pieces: Sequence[Piece], window: int
) -> Iterator[tuple[list[Suffix], list[LcpInterval]]]:
    """Yield each suffix array section with its maximal repeats of at least ``window`` bytes.

    A piece that occurs more than once is inserted twice so that it forms its own interval.
    """
    for lead in _branching_leads(pieces):
        suffixes = sorted(
            Suffix(
                content[offset:],
                piece_idx,
                offset,
                content[offset - 1] if offset else _DIVERSE,
            )
            for piece_idx, (content, anchor, occurrences) in enumerate(pieces)
            if 0 <= (offset := anchor - lead) <= len(content) - window
            for _ in range(min(occurrences, 2))
        )
        if intervals := list(left_diverse_intervals(suffixes, window)):
            yield suffixes, intervals


def left_diverse_intervals(
    suffixes: Sequence[Suffix], shortest: int
) -> Iterator[LcpInterval]:
    """Yield left-diverse longest common prefix (LCP) intervals of depth at least ``shortest``.

    Traverses the LCP interval tree bottom-up, using a stack over the sorted suffixes. Every interval
    is right-maximal. It is a maximal repeat if it is also left-maximal, that is, if its suffixes
    are not all preceded by the same byte.
    """
    lcp = [
        common_prefix_length(prev.content, curr.content)
        for prev, curr in pairwise(suffixes)
    ]
    stack = [(0, 0, _DIVERSE)]
    for rank, (suffix, depth) in enumerate(zip(suffixes, [*lcp, 0])):
        first, context = rank, suffix.preceded_by
        while stack and stack[-1][0] >= depth:
            open_depth, first, open_context = stack.pop()
            context = context if context == open_context else _DIVERSE
            if open_depth > depth and open_depth >= shortest and context == _DIVERSE:
                yield LcpInterval(open_depth, first, rank + 1)
        stack.append((depth, first, context))


def common_prefix_length(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _branching_leads(pieces: Sequence[Piece]) -> set[int]:
    """Return the leads where left contexts diverge; a maximal repeat can only start at these."""
    reversed_prefixes = sorted(piece.content[: piece.anchor][::-1] for piece in pieces)
    branch_points = {
        common_prefix_length(prev, curr) for prev, curr in pairwise(reversed_prefixes)
    }
    return branch_points | {piece.anchor for piece in pieces if piece.occurrences > 1}
