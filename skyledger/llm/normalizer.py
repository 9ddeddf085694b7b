"""SentencePiece normalisation that tracks the source offset of every output byte."""

import re
from dataclasses import dataclass

import numpy as np

WORD_BOUNDARY_MARKER = "▁"

_SPACE = ord(" ")

# Maps the start offset of a rule match to its end offset and replacement.
_Rules = dict[int, tuple[int, bytes]]


@dataclass(frozen=True)
class Normalizer:
    """A compiled character map, symbols exempt from normalisation, and whitespace options."""

    character_map: bytes
    verbatim: tuple[bytes, ...]
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    escape_whitespaces: bool

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the ``source`` offset of each byte, plus an end offset.

        All bytes produced by one character or rule match map to the start of that input.
        """
        data = np.frombuffer(source + b"\0", np.uint8)
        is_char_start = data & 0xC0 != 0x80
        rules = self._longest_rules(data, is_char_start) | self._verbatim_rules(source)
        text, offsets = _apply_rules(source, is_char_start, rules)
        start = 0
        if self.remove_extra_whitespaces:
            text, offsets = _collapse_spaces(text, offsets)
            while (rule := rules.get(start, (start + 1, source[start : start + 1])))[
                1
            ] == b" ":
                start = rule[0]
        if not (text if self.remove_extra_whitespaces else source):
            return b"", offsets
        if self.add_dummy_prefix:
            text = b" " + text
            offsets = np.append(np.int32(start), offsets)
        space = WORD_BOUNDARY_MARKER.encode() if self.escape_whitespaces else b" "
        widths = np.ones(len(offsets), np.intp)
        widths[:-1] += (np.frombuffer(text, np.uint8) == _SPACE) * (len(space) - 1)
        text = text.replace(b" ", space)
        offsets = np.repeat(offsets, widths)
        end = len(text)
        while self.remove_extra_whitespaces and text.endswith(space, 0, end):
            end -= len(space)
        return text[:end], offsets[: end + 1]

    def _verbatim_rules(self, source: bytes) -> _Rules:
        if not self.verbatim:
            return {}
        symbol_pattern = b"|".join(
            map(re.escape, sorted(self.verbatim, key=len, reverse=True))
        )
        matches = re.finditer(b"(?=(%s))" % symbol_pattern, source)
        return {match.start(): (match.end(1), match[1]) for match in matches}

    def _longest_rules(self, data: np.ndarray, is_char_start: np.ndarray) -> _Rules:
        """Find the longest matching character map rule, if any, at each character.

        The map consists of a length prefix, a double-array trie of that length, and
        null-terminated replacements. The trie is traversed from all characters at once; the null
        byte appended to the text stops the traversal.
        """
        if not self.character_map:
            return {}
        trie_bytes = int.from_bytes(self.character_map[:4], "little")
        units = np.frombuffer(self.character_map, "<u4", trie_bytes // 4, 4)
        starts = ends = np.flatnonzero(is_char_start[:-1])
        nodes = np.full(len(starts), _child_offsets(units[0]))
        longest_matches = {}
        while len(starts):
            labels = data[ends]
            nodes = nodes ^ labels
            is_match = (units[nodes] & 0x800000FF == labels) & (labels != 0)
            starts = starts[is_match]
            ends = ends[is_match] + 1
            nodes = nodes[is_match]
            is_rule = units[nodes] & 0x100 != 0
            nodes = nodes ^ _child_offsets(units[nodes])
            replacement_offsets = (units[nodes[is_rule]] & 0x7FFFFFFF) + 4 + trie_bytes
            rule_matches = zip(ends[is_rule].tolist(), replacement_offsets.tolist())
            longest_matches.update(zip(starts[is_rule].tolist(), rule_matches))
        return {
            start: (
                end,
                self.character_map[offset : self.character_map.index(0, offset)],
            )
            for start, (end, offset) in longest_matches.items()
        }


def _apply_rules(
    source: bytes, is_char_start: np.ndarray, rules: _Rules
) -> tuple[bytes, np.ndarray]:
    """Apply matching rules from left to right, copying unmatched characters unchanged."""
    positions = np.arange(len(is_char_start), dtype=np.int32)
    offsets = np.maximum.accumulate(positions * is_char_start)
    text_parts, offset_parts, cursor = [], [], 0
    for start, (end, replacement) in sorted(rules.items()):
        if start >= cursor:
            text_parts += [source[cursor:start], replacement]
            offset_parts += [
                offsets[cursor:start],
                np.full(len(replacement), start, np.int32),
            ]
            cursor = end
    return b"".join([*text_parts, source[cursor:]]), np.concatenate(
        [*offset_parts, offsets[cursor:]]
    )


def _child_offsets(units: np.ndarray) -> np.ndarray:
    """Decode the XOR offset from each double-array trie node to its children."""
    return units >> 10 << ((units & 0x200) >> 6)


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse consecutive spaces into one."""
    data = np.frombuffer(text, np.uint8)
    is_space = np.append(True, data == _SPACE)
    keep_mask = ~(is_space[1:] & is_space[:-1])
    return data[keep_mask].tobytes(), offsets[np.append(keep_mask, True)]
