"""Tests that token ids, offsets and decoded text match the sentencepiece library."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.compare import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.corpus import read_documents
from tickloom.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)

MODEL_PATH = queries.tokenizer_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
TEXT_FRAGMENTS = st.one_of(
    st.sampled_from(["  ", *" \n▁\u3000\u0301\u0323\x7feｶﾞ¨"]),
    st.text(max_size=3),
)


@pytest.fixture(scope="module", params=["unchanged", "unigram", "nmt_nfkc", "nfkc_cf"])
def models(request):
    """Load our model and the reference: unchanged, as unigram, or with a compiled character map."""
    model_proto = Path(MODEL_PATH).read_bytes()
    variant = request.param
    if variant == "unigram":
        model_proto += b"\x12\x02\x18\x01"
    elif variant != "unchanged":
        normalize_whitespace = variant == "nmt_nfkc"
        normalizer = SentencePieceNormalizer(
            rule_name=variant,
            add_dummy_prefix=normalize_whitespace,
            escape_whitespaces=True,
            remove_extra_whitespaces=normalize_whitespace,
        )
        model_proto += normalizer.serialized_model_proto()
    return SentencePieceModel(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


def assert_same_encoding(models, texts):
    model, reference = models
    for text, (ids, offsets) in zip(
        texts, model.encode([*map(str.encode, texts)]), strict=True
    ):
        expected = reference.encode_as_offset_mapping(text)
        assert ids.tolist() == expected["ids"]
        byte_spans = [
            tuple(len(text[:pos].encode()) for pos in span)
            for span in expected["offsets"]
        ]
        assert list(zip(offsets[:-1], offsets[1:])) == byte_spans


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=3)
)
def test_ids_and_spans_match_reference_on_arbitrary_texts(models, texts):
    assert_same_encoding(models, texts)


def test_ids_and_spans_match_reference_on_edge_cases(models):
    repeated_texts = [
        unit * count for unit in ("a", "ab", "=", ". ", " ") for count in range(1, 45)
    ]
    assert_same_encoding(
        models, [text or "" for text in EDGE_CASE_TEXTS] + repeated_texts
    )


def test_spans_cover_text_and_ids_decode_on_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (99, generate_text(1, 2500) * 10),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "ids", "decoded")
    actual = decode_pieces(encode_pieces(docs_df, MODEL_PATH), MODEL_PATH).collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        source = (row.text or "").encode()
        assert row.ids == REFERENCE_TOKENIZER.encode(source)
        assert (
            b"".join(source[start:end] for start, end in zip(row.starts, row.ends))
            == source
        )
        assert row.decoded == REFERENCE_TOKENIZER.decode(row.ids)


def test_decode_ignores_null_ids(spark):
    rows = [(None,), ([None, *REFERENCE_TOKENIZER.encode("word")],)]
    decoded_df = decode_pieces(table(spark, rows, ids=pa.list_(pa.int32())), MODEL_PATH)
    assert collect_sorted(decoded_df, "decoded") == [("",), ("word",)]


def test_invalid_utf8_becomes_replacement_character(spark):
    # Deliberately corrupt input: the byte 0xFF is not valid UTF-8.
    docs_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert (
        encode_pieces(docs_df, MODEL_PATH, decode=True).select("decoded").first()[0]
        == "a\ufffdb"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(make_documents_df(spark, []), MODEL_PATH, decode=True).collect()
        == []
    )


def test_query_matches_reference(spark, recorded):
    def build_expected_row(doc_id, text):
        ids = REFERENCE_TOKENIZER.encode(text)
        hash_inputs = (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        return doc_id, len(ids), *digests, len(text.encode())

    rows = collect_sorted(read_documents(spark, recorded), "doc_id", "text")
    assert collect_sorted(queries.sentencepiece_round_trip(spark, recorded)) == [
        build_expected_row(*r) for r in rows
    ]
