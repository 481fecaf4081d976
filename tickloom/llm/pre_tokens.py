"""Batched normalisation and pre-tokenisation for BPE tokenizers."""

import re
import unicodedata
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.words import SENTENCE_TERMINATORS, binary_array, expand_group_indices

# The split pattern for word-level vocabularies: contractions, runs of letters, single digits and
# runs of other symbols. Whitespace is dropped.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WHITESPACE = b" \t\n\v\f\r"

# Character classes. _INTRICATE marks characters whose handling may depend on their neighbours.
_BLANK, _LETTER, _NUMBER, _SIGN, _INTRICATE = range(5)
_HANGUL_JAMO = range(0x1100, 0x1200)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts, with the indices in `numbers`.

    Dictionary entry k is `data[bounds[k] : bounds[k + 1]]` in UTF-8. Entries listed in `raw` are
    whole words that have not been normalised or split. End offsets are measured in pre-tokens.
    """

    numbers: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    raw: np.ndarray


class WordSplitter:
    """Applies a normaliser and WORD_PATTERN using per-character lookup tables.

    The lookup is exact for characters that normalise to one character of the same class, never
    combine, can't start a contraction or added token, and are stable across Unicode versions.
    Words with any other character pass through raw. A text can be split after any `boundary` match.
    """

    boundary = re.compile(b"[%s]" % WHITESPACE)

    def __init__(
        self, normalise: Callable[[str], str], added_tokens: Iterable[str]
    ) -> None:
        classes = np.full(2**16, _INTRICATE, np.uint8)
        for code in range(2**16):
            category = unicodedata.category(chr(code))[0]
            if (
                category in "LNPS"
                and category == unicodedata.ucd_3_2_0.category(chr(code))[0]
            ):
                classes[code] = {"L": _LETTER, "N": _NUMBER}.get(category, _SIGN)
        prefix_codes = [
            ord(text[0]) for text in ("'", *added_tokens) if ord(text[0]) < 2**16
        ]
        classes[[*prefix_codes, *_HANGUL_JAMO]] = _INTRICATE

        normalised = np.arange(2**16, dtype="<u2")
        simple = np.flatnonzero(classes != _INTRICATE)
        results = normalise(" ".join(map(chr, simple))).split(" ")
        for code, result in zip(simple.tolist(), results, strict=True):
            if (
                len(result) == 1
                and ord(result) < 2**16
                and classes[ord(result)] == classes[code]
            ):
                normalised[code] = ord(result)
            else:
                classes[code] = _INTRICATE
        classes[[*WHITESPACE]] = _BLANK
        self._kinds = classes
        self._normalised = normalised

    def split(self, texts: Iterable[bytes]) -> PreTokens:
        """Split UTF-8 texts into pre-tokens."""
        utf16_texts = [
            (text.decode(errors="replace") + " ").encode("utf-16-le") for text in texts
        ]
        codes = np.frombuffer(b"".join(utf16_texts), "<u2")
        classes = self._kinds[codes]
        normalised = self._normalised[codes]
        blanks = np.flatnonzero(classes == _BLANK)

        raw_words = np.unique(
            np.searchsorted(blanks, np.flatnonzero(classes == _INTRICATE))
        )
        raw_positions, _ = expand_group_indices(np.append(0, blanks + 1), raw_words)
        normalised[raw_positions], classes[raw_positions] = (
            codes[raw_positions],
            _INTRICATE,
        )
        classes[blanks[raw_words]] = _BLANK

        # A pre-token starts where the character class changes, and at every digit.
        nonblank = np.flatnonzero(classes != _BLANK)
        starts = np.flatnonzero(
            ((classes != np.roll(classes, 1)) | (classes == _NUMBER))[nonblank]
        )
        offsets = 2 * np.append(starts, len(nonblank))
        encoded = binary_array(normalised[nonblank], offsets).dictionary_encode()

        def count_tokens_before(blank_indices: np.ndarray) -> np.ndarray:
            return np.searchsorted(starts, blanks[blank_indices] - blank_indices)

        text_ends = np.cumsum([len(text) // 2 for text in utf16_texts]) - 1
        follows_terminator = np.isin(
            codes[blanks - 1], [*map(ord, SENTENCE_TERMINATORS)], kind="sort"
        )
        return PreTokens(
            encoded.indices.to_numpy(),
            count_tokens_before(np.searchsorted(blanks, text_ends)),
            count_tokens_before(
                np.flatnonzero(follows_terminator | (codes[blanks] == ord("\n")))
            ),
            *self._in_utf8(encoded.dictionary),
        )

    def _in_utf8(
        self, dictionary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Transcode a UTF-16 dictionary to UTF-8. Return its data, bounds and raw entry indices."""
        _, offsets, buffer = dictionary.buffers()
        utf16_bounds = np.frombuffer(offsets, np.int64, len(dictionary) + 1) // 2
        codes = np.frombuffer(buffer or b"", "<u2", utf16_bounds[-1])
        data = np.frombuffer(codes.tobytes().decode("utf-16-le").encode(), np.uint8)
        # Each half of a surrogate pair accounts for two UTF-8 bytes.
        widths = (
            np.uint8(1)
            + (codes >= 0x80)
            + ((codes >= 0x800) & (codes >> 11 != 0xD800 >> 11))
        )
        bounds = np.append(
            0, np.cumsum(np.add.reduceat(widths, utf16_bounds[:-1], dtype=np.int64))
        )
        raw_positions = np.flatnonzero(self._kinds[codes] == _INTRICATE)
        return data, bounds, np.searchsorted(utf16_bounds, raw_positions, "right") - 1


class ByteLevelSplitter:
    """Splits text for byte-level tokenizers, whose pre-tokens keep their leading whitespace.

    Pre-tokens never extend from a visible character into whitespace, so texts are split there.
    A simple word becomes one pre-token, and all other words pass through raw. A text can be split
    after any `boundary` match.
    """

    boundary = re.compile(rb"[!-~](?=[ \n])")
    _word = re.compile(r".+?(?:(?<=\S)(?=[ \n])|\Z)", re.DOTALL)

    def split(self, texts: Iterable[bytes]) -> PreTokens:
        """Split UTF-8 texts into pre-tokens."""
        words_per_text = [
            self._word.findall(text.decode(errors="replace")) for text in texts
        ]
        words = pa.array(words_per_text, pa.large_list(pa.large_string()))
        encoded = words.flatten().dictionary_encode()
        indices, (_, offsets, buffer) = (
            encoded.indices.to_numpy(),
            encoded.dictionary.buffers(),
        )
        bounds = np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1)

        def matches(pattern: str) -> np.ndarray:
            return np.array(pc.match_substring_regex(encoded.dictionary, pattern), bool)

        ends_sentence = matches(f"[{SENTENCE_TERMINATORS}]$")[indices]
        ends_sentence[:-1] |= matches(r"^ *\n")[indices[1:]]
        return PreTokens(
            indices,
            words.offsets.to_numpy()[1:],
            np.flatnonzero(ends_sentence) + 1,
            np.frombuffer(buffer or b"", np.uint8, bounds[-1]),
            bounds,
            np.flatnonzero(~matches("^ ?([A-Za-z]+|[0-9]+)$")),
        )
