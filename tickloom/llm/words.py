"""Vectorized word tokenization and feature hashing over chunks of texts, for the classifiers."""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex

# Characters that end a sentence.
SENTENCE_TERMINATORS = "\n.!?…。！？"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@cache
def case_folding_table() -> np.ndarray:
    """Build a code point lookup table: lowercase for letters, marks and digits, otherwise zero."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_range in unicode_ranges(r"[\p{L}\p{M}\p{Nd}]"):
        table[code_range] = [
            ord(chr(code).lower()[0])
            for code in range(code_range.start, code_range.stop)
        ]
    return table


def unicode_ranges(character_class: str) -> list[slice]:
    """Return the code point ranges matched by a regex character class."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = codes.tobytes().decode("utf-32-le", "surrogatepass")
    return [
        slice(*match.span())
        for match in regex.finditer(f"{character_class}+", all_chars)
    ]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` in a zero-copy Arrow binary array, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def expand_group_indices(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ranges `offsets[g]:offsets[g + 1]` of `groups`, and their sizes."""
    sizes = offsets[groups + 1] - offsets[groups]
    shifts = offsets[groups] - (np.cumsum(sizes) - sizes)
    return np.arange(sizes.sum()) + np.repeat(shifts, sizes), sizes


class Words:
    """A batch of texts tokenized into words, defined as runs of letters, marks and digits.

    `codes` holds the concatenated code points, with a newline after each text, and `origins` holds
    each text's start offset. Text t has words `firsts[t]:firsts[t + 1]`. `starts` and `ends` are
    word offsets, and `kinds` is each word's index in the dictionary of distinct lowercased words,
    so features are computed only once per distinct word.
    """

    def __init__(self, texts: Sequence[bytes], folding: np.ndarray) -> None:
        lines = [text.decode(errors="replace") + "\n" for text in texts]
        self.codes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
        self.origins = np.cumsum([0, *map(len, lines)])
        folded = folding.take(self.codes)
        boundaries = np.flatnonzero(np.diff(folded > 0, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, self.origins)

        # Dictionary-encode words directly from the buffer. Each includes its zero terminator.
        byte_offsets = 4 * np.append(
            np.column_stack([self.starts, self.ends + 1]), len(folded)
        )
        encoded = (
            binary_array(folded, byte_offsets)
            .take(np.arange(0, len(boundaries), 2))
            .dictionary_encode()
        )
        self.kinds = encoded.indices.to_numpy()
        dictionary_codes = np.frombuffer(
            encoded.dictionary.buffers()[2] or b"", np.uint32
        )
        self._spellings = np.concatenate([np.zeros(1, np.uint32), dictionary_codes])
        self._bounds = np.flatnonzero(self._spellings == 0)[
            : len(encoded.dictionary) + 1
        ]

    def highest(self, table: np.ndarray) -> np.ndarray:
        """Return the maximum lookup table value over the characters of each distinct word."""
        return np.maximum.reduceat(table.take(self._spellings), self._bounds[:-1])

    def features(self, orders: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Compute 64-bit hashes of each distinct word and its boundary-padded character n-grams.

        Returns (hashes, offsets), where distinct word k has `hashes[offsets[k]:offsets[k + 1]]`.
        """
        word_starts = self._bounds[:-1]
        lengths = np.diff(self._bounds)
        total_length = self._bounds[-1]
        codes = np.pad(
            self._spellings[:total_length].astype(np.uint64), (0, max(orders))
        )
        remaining = np.repeat(self._bounds[1:], lengths) - np.arange(total_length) + 1
        hashes = np.empty((total_length, len(orders) + 1), np.uint64)
        is_valid = np.zeros(hashes.shape, bool)
        rolling_hash = np.ones(total_length, np.uint64)
        for order in range(1, max(orders) + 1):
            rolling_hash = (
                rolling_hash + codes[order - 1 : order - 1 + total_length]
            ) * _HASH_MULTIPLIER
            if order in orders:
                column = orders.index(order)
                hashes[:, column], is_valid[:, column] = (
                    rolling_hash,
                    remaining >= order,
                )
        char_hashes = (
            codes[:total_length] + (remaining.astype(np.uint64) << 21)
        ) * _HASH_MULTIPLIER
        hashes[word_starts, -1] = np.add.reduceat(
            (char_hashes ^ char_hashes >> 32) * _HASH_MULTIPLIER, word_starts
        )
        is_valid[word_starts, -1] = True
        counts = 1 + sum(np.clip(lengths + 2 - order, 0, lengths) for order in orders)
        return hashes[is_valid], np.concatenate([[0], np.cumsum(counts)])
