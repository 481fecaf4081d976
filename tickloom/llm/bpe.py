"""Vectorised batch encoding for BPE tokenizer files from the tokenizers library."""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.merges import MAX_WORD_LENGTH, MergeRules, flatten_token_ids
from tickloom.llm.pre_tokens import (
    WORD_PATTERN,
    PreTokens,
    ByteLevelSplitter,
    WordSplitter,
)
from tickloom.llm.words import binary_array, expand_group_indices

_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalisers whose output for a word does not depend on its context.
_WORD_LEVEL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
# Bytes that map to themselves in the byte-level alphabet. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
_BLOCK_BYTES = 3 * 2**20


class EncodedBatch(NamedTuple):
    """Flattened token ids for a batch of texts, with the end offset of each text and sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


class BpeVocabulary:
    """BPE encoder that produces the same ids as the tokenizers library, without BOS/EOS tokens.

    Supports word-level files, which drop whitespace, and byte-level files, which preserve it.

    `whole_tokens` maps each pre-token that encodes as a single token to its id. Vocabulary
    membership doesn't guarantee this, because higher-priority merges may apply first, so each
    entry is encoded in isolation at construction. Only the remaining pre-tokens go through BPE
    merging later, deduplicated per block.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        if not (
            _is_plain_byte_bpe(config)
            and (_is_word_level(config) or _is_byte_level(config))
        ):
            raise ValueError(f"{path} isn't a byte-level BPE of space-separated words")
        self._normaliser = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        if _is_byte_level(config):
            self._splitter = ByteLevelSplitter()
        else:
            self._splitter = WordSplitter(self._normalise, self._added)

        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        substitute_chars = map(chr, count(0x100))
        alphabet = [
            chr(byte) if byte in _PRINTABLE_BYTES else next(substitute_chars)
            for byte in range(256)
        ]
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        merges = enumerate(config["model"]["merges"])
        self._rules = MergeRules(
            [(rank, vocab[a], vocab[b], vocab[a + b]) for rank, (a, b) in merges]
        )

        strings = sorted(
            {entry.removesuffix(suffix) for entry in vocab.keys() - self._added}
        )
        encodings = {string: self._model.tokenize(string) for string in strings}
        self.whole_tokens = {
            string: tokens[0].id
            for string, tokens in encodings.items()
            if len(tokens) == 1
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = [
            string.translate(char_to_byte).encode("latin-1")
            for string in self.whole_tokens
        ]
        self._whole_bytes = pa.array(token_bytes, pa.large_binary())
        self._whole_ids = np.array([*self.whole_tokens.values()])

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        token_counts = np.zeros(len(texts), np.int64)
        for text_indices, segments in _iter_text_blocks(texts, self._splitter.boundary):
            pre_tokens = self._splitter.split(segments)
            _, bounds = self._encode_distinct(pre_tokens)
            offsets = np.append(0, np.cumsum(np.diff(bounds)[pre_tokens.numbers]))
            np.add.at(
                token_counts,
                text_indices,
                np.diff(offsets[pre_tokens.text_ends], prepend=0),
            )
        return token_counts

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        """Encode one or more texts as token ids."""
        ids = []
        sentence_ends = []
        token_counts = np.zeros(len(texts), np.int64)
        for text_indices, segments in _iter_text_blocks(texts, self._splitter.boundary):
            pre_tokens = self._splitter.split(segments)
            distinct_ids, bounds = self._encode_distinct(pre_tokens)
            token_indices, sizes = expand_group_indices(bounds, pre_tokens.numbers)
            offsets = np.append(0, np.cumsum(sizes))
            ids.append(distinct_ids[token_indices])
            sentence_ends.append(token_counts.sum() + offsets[pre_tokens.sentence_ends])
            np.add.at(
                token_counts,
                text_indices,
                np.diff(offsets[pre_tokens.text_ends], prepend=0),
            )
        return EncodedBatch(
            np.concatenate(ids), np.cumsum(token_counts), np.concatenate(sentence_ends)
        )

    def _encode_distinct(self, pre_tokens: PreTokens) -> tuple[np.ndarray, np.ndarray]:
        """Encode the distinct pre-tokens, returning flattened token ids and their offsets."""
        data, bounds = pre_tokens.data, pre_tokens.bounds
        strings = binary_array(data, bounds)
        starts = bounds[:-1]
        sizes = np.diff(bounds)
        ids = self._inner_ids[data]
        ids[bounds[1:] - 1] = self._final_ids[data[bounds[1:] - 1]]
        needs_fallback = sizes > MAX_WORD_LENGTH
        needs_fallback[pre_tokens.raw] = True

        lookup_indices = (
            pc.index_in(strings, self._whole_bytes).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(lookup_indices >= 0)
        to_merge = np.flatnonzero((lookup_indices < 0) & ~needs_fallback)
        ids[starts[hits]], sizes[hits] = self._whole_ids[lookup_indices[hits]], 1
        sizes[to_merge] = self._rules.apply(ids, starts[to_merge], sizes[to_merge])
        fallback_words = zip(
            np.flatnonzero(needs_fallback),
            map(bytes.decode, strings.filter(needs_fallback).to_pylist()),
        )
        return flatten_token_ids(
            ids,
            starts,
            sizes,
            {i: self._encode_word(word) for i, word in fallback_words},
        )

    def _encode_word(self, word: str) -> list[int]:
        """Encode any word using the library's pre-tokenizer. Added tokens map directly to their ids."""
        ids = []
        for index, segment in enumerate(self._added_pattern.split(word)):
            if index % 2:
                ids.append(self._added[segment])
                continue
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(
                self._normalise(segment)
            ):
                if pre_token in self.whole_tokens:
                    ids.append(self.whole_tokens[pre_token])
                else:
                    ids += [token.id for token in self._model.tokenize(pre_token)]
        return ids

    def _normalise(self, text: str) -> str:
        return (
            text if self._normaliser is None else self._normaliser.normalize_str(text)
        )


def _iter_text_blocks(
    texts: Sequence[bytes], boundary: re.Pattern
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield (text indices, segments) in size-limited blocks, splitting long texts at spaces."""
    text_indices = []
    segments = []
    remaining_bytes = _BLOCK_BYTES
    for index, text in enumerate(texts):
        start = 0
        while match := boundary.search(text, start + max(remaining_bytes, 0)):
            yield [*text_indices, index], [*segments, text[start : match.end()]]
            text_indices = []
            segments = []
            remaining_bytes = _BLOCK_BYTES
            start = match.end()
        text_indices.append(index)
        segments.append(text[start:])
        remaining_bytes -= len(text) - start
    yield text_indices, segments


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the model is standard BPE over bytes and no added token spans words."""
    splitters = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    added_tokens = config["added_tokens"]
    expected_step = {"type": "ByteLevel", "add_prefix_space": False}
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        config["model"]["type"] == "BPE"
        and not any(config["model"][option] for option in model_options)
        and any(
            expected_step.items() <= last_step.items() for last_step in splitters[-1:]
        )
        and not any(token[option] for token in added_tokens for option in token_options)
        and not any(
            WordSplitter.boundary.search(token["content"].encode())
            for token in added_tokens
        )
    )


def _is_word_level(config: dict) -> bool:
    """Whether a text's ids are those of its space-separated words."""
    *splitters, byte_level_step = _get_stage_steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    return (
        splitters == [_WORD_SPLIT]
        and not byte_level_step["use_regex"]
        and all(
            s in _WORD_LEVEL_NORMALISERS
            for s in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and not any(token["normalized"] for token in config["added_tokens"])
    )


def _is_byte_level(config: dict) -> bool:
    """Return whether text is split by the built-in byte-level regex, without normalisation."""
    *splitters, byte_level_step = _get_stage_steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    return (
        not splitters
        and byte_level_step["use_regex"]
        and config["normalizer"] is None
        and len({token["normalized"] for token in config["added_tokens"]}) <= 1
    )


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []
