"""Tests that token counts and ids match the tokenizers library."""

import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import bpe, queries
from tickloom.llm.bpe import BpeVocabulary
from tickloom.llm.corpus import read_documents
from tickloom.llm.token_counts import count_tokens

WORD_TOKENIZER_PATH = queries.tokenizer_path(queries.WORD_TOKENIZER)
BYTE_TOKENIZER_PATH = queries.tokenizer_path("byte_bpe_50k.json")
STRIP_NORMALISER = {"type": "Strip", "strip_left": True, "strip_right": True}
TEXT_FRAGMENTS = st.one_of(
    st.sampled_from(
        [" ", "\n", ".", "?!", "'s", "'", "<|endoftext|>", "\u0301", "the"]
    ),
    st.text(st.characters(max_codepoint=0x530), max_size=4),
    st.text(max_size=2),
)


@pytest.fixture(
    scope="module",
    params=[WORD_TOKENIZER_PATH, BYTE_TOKENIZER_PATH],
    ids=["words", "bytes"],
)
def encoders(request):
    return BpeVocabulary(request.param), Tokenizer.from_file(request.param)


def brute_force(rows, path=WORD_TOKENIZER_PATH):
    reference = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_count = len(reference.encode(text or "", add_special_tokens=False))
        yield doc_id, len((text or "").encode()), token_count, token_count > 2048


def assert_same_ids(encoders, texts):
    vocabulary, reference = encoders
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids, end_offsets, _ = vocabulary.encode([text.encode() for text in texts])
    assert [
        text_ids.tolist() for text_ids in np.split(ids, end_offsets[:-1])
    ] == expected
    assert vocabulary.count([text.encode() for text in texts]).tolist() == [
        *map(len, expected)
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=3)
)
def test_ids_match_reference_on_arbitrary_texts(encoders, texts):
    assert_same_ids(encoders, texts)


def test_ids_match_reference_across_characters_and_contexts(encoders):
    characters = [*map(chr, range(0xD800)), *map(chr, range(0xE000, 0x10500))]
    assert_same_ids(encoders, [f"A{c}{c}e .{c}1{c}" for c in characters])
    assert_same_ids(
        encoders, [f" {c} \n{c}\n" for c in characters if not c.isprintable()]
    )
    assert_same_ids(encoders, [c * 41 for c in characters if c != c.lower()])


def test_ids_match_reference_across_block_boundaries(encoders, monkeypatch):
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 9)
    assert_same_ids(encoders, [text or "" for text in EDGE_CASE_TEXTS])


@pytest.mark.parametrize(
    "path, ends",
    [(WORD_TOKENIZER_PATH, [3, 4, 10, 14]), (BYTE_TOKENIZER_PATH, [3, 4, 11, 15])],
)
def test_sentences_end_at_punctuation_and_newlines(monkeypatch, path, ends):
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 9)
    encoded = BpeVocabulary(path).encode([b"a b. c\nd e.f g! h", b"i j? k"])
    assert encoded.sentence_ends.tolist() == ends


def test_whole_tokens_exclude_entries_unreachable_by_merges(tmp_path):
    # Synthetic merge rules: "bc" has the highest priority, so "abc" is unreachable.
    config = json.loads(Path(WORD_TOKENIZER_PATH).read_text("utf-8"))
    config["model"]["merges"] = [["b", "c</w>"], ["a", "b"], ["ab", "c</w>"]]
    (path := tmp_path / "changed.json").write_text(json.dumps(config))
    vocabulary = BpeVocabulary(str(path))
    assert "bc" in vocabulary.whole_tokens and "abc" not in vocabulary.whole_tokens
    assert_same_ids((vocabulary, Tokenizer.from_file(str(path))), ["abc bc abd"])


@pytest.mark.parametrize(
    "change",
    [
        {"pre_tokenizer": None},
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"normalizer": STRIP_NORMALISER},
    ],
)
def test_rejects_unsupported_tokenizer(tmp_path, change):
    config = json.loads(Path(BYTE_TOKENIZER_PATH).read_text("utf-8")) | change
    (path := tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="space-separated"):
        BpeVocabulary(str(path))


@pytest.mark.parametrize(
    "path", [WORD_TOKENIZER_PATH, BYTE_TOKENIZER_PATH], ids=["words", "bytes"]
)
def test_counts_match_reference_on_edge_cases(spark, path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a " * 2048),
        (1, "a " * 2049),
        (1, "a " * 2049),
    ]
    rows.append((99, generate_text(1, 2500) * 10))
    actual = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows), "n_tokens"), path
    ).collect()
    assert preserves_conflicting_columns(actual)
    counts = [(row.doc_id, row.n_bytes, row.n_tokens, row.over_limit) for row in actual]
    assert sort_rows(counts) == sort_rows(brute_force(rows, path))


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(make_documents_df(spark, []), WORD_TOKENIZER_PATH).collect() == []
    )


def test_query_matches_reference(spark, recorded):
    rows = collect_sorted(read_documents(spark, recorded), "doc_id", "text")
    assert collect_sorted(queries.token_counts(spark, recorded)) == list(
        brute_force(rows)
    )
