"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE_MARKER = "▁".encode()


class CharacterMap:
    """A model's precompiled replacement rules.

    The binary format is the trie size, a double-array trie of the patterns, then the
    null-terminated replacements. It is empty if the model has no replacement rules.
    """

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._labels = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[trie_end:]

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray, int]:
        """Apply the replacement rules from left to right using longest-prefix matching.

        Returns the new text, the offset in `text` of the character or match that produced each
        output byte, and the offset of the first deleted match (`len(text)` if there is none).
        """
        data = np.frombuffer(text, np.uint8)
        is_char_start = (data & 0xC0) != 0x80
        offsets = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        if not len(self._labels):
            return text, offsets, len(text)
        parts = []
        offset_parts = []
        pos = 0
        deleted_at = len(text)
        for start, end, value in self._longest_rules(
            data, np.flatnonzero(is_char_start)
        ):
            if start >= pos:
                replacement = self._replacements[
                    value : self._replacements.index(0, value)
                ]
                parts += [text[pos:start], replacement]
                offset_parts += [
                    offsets[pos:start],
                    np.full(len(replacement), start, np.int32),
                ]
                pos = end
                deleted_at = deleted_at if replacement else min(deleted_at, start)
        return (
            b"".join([*parts, text[pos:]]),
            np.concatenate([*offset_parts, offsets[pos:]]),
            deleted_at,
        )

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Search the trie from all `starts` at once for the longest (start, end, value) matches."""
        ends = np.zeros_like(starts)
        values = np.zeros_like(starts)
        active, pos = np.arange(len(starts)), starts
        node = np.full(len(starts), self._children[0])
        while len(active):
            node = node ^ data[pos]
            matches = self._labels[node] == data[pos]
            active = active[matches]
            pos = pos[matches] + 1
            node = node[matches]
            found = self._ends_rule[node]
            node = node ^ self._children[node]
            ends[active[found]], values[active[found]] = (
                pos[found],
                self._values[node[found]],
            )
            in_bounds = pos < len(data)
            active = active[in_bounds]
            pos = pos[in_bounds]
            node = node[in_bounds]
        return zip(*(column[ends > 0].tolist() for column in (starts, ends, values)))


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's character map and whitespace rules."""

    character_map: CharacterMap
    adds_prefix: bool
    squeezes_spaces: bool
    marks_spaces: bool

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus the end offset."""
        text, offsets, deleted_at = self.character_map.apply(source)
        if self.squeezes_spaces:
            text, offsets = _collapse_spaces(text, offsets)
        offsets = np.append(offsets, np.int32(len(source)))
        if self.adds_prefix and source:
            text = b" " + text
            offsets = np.append(np.minimum(offsets[:1], deleted_at), offsets)
        space = SPACE_MARKER if self.marks_spaces else b" "
        widths = np.where(
            np.frombuffer(text + b"\0", np.uint8) == ord(" "), len(space), 1
        )
        text = text.replace(b" ", space)
        offsets = np.repeat(offsets, widths)
        end = len(text)
        while self.squeezes_spaces and text.endswith(space, 0, end):
            end -= len(space)
        return text[:end], offsets[: end + 1]


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse each run to the spaces from its first source character."""
    data = np.frombuffer(text, np.uint8)
    is_space = data == ord(" ")
    run_starts = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    keep_mask = ~is_space | (run_starts > 0) & (
        offsets == offsets.take(run_starts, mode="clip")
    )
    return data[keep_mask].tobytes(), offsets[keep_mask]
