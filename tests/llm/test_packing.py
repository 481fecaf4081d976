"""Tests that packing emits every token exactly once, in order, and chooses minimum-cost cuts."""

import zlib
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import packing, queries
from tickloom.llm.corpus import read_documents
from tickloom.llm.packing import (
    CutPenalties,
    assemble_sequences,
    choose_cuts,
    pack_documents,
)

TOKENIZER_PATH = queries.tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def encode_with_eos(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def validate_pieces(pieces_df, rows, window):
    """Assert that the pieces cover each row exactly and return (piece, expected IDs) pairs."""
    pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert min(lengths) > 0 and sum(lengths) <= window
    remaining, validated = iter(pieces), []
    for doc_id, text in rows:
        ids, position = encode_with_eos(text), 0
        while position < len(ids):
            piece = next(remaining)
            assert (piece.doc_id, piece.start, piece.doc_tokens) == (
                doc_id,
                position,
                len(ids),
            )
            position += piece.length
            validated.append((piece, ids[piece.start : position]))
        assert position == len(ids)
    assert len(validated) == len(pieces)
    return validated


@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_choose_cuts_minimises_total_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(cost for _, cost in steps)]))

    def compute_cost(cuts):
        segments = [(end - start, end) for start, end in pairwise(cuts)]
        return sum(
            8 - size + penalties[end] if size <= 8 else 10**6 for size, end in segments
        )

    candidates = (
        cuts
        for size in range(len(steps))
        for cuts in combinations(positions[1:-1], size)
    )
    chosen = choose_cuts(positions, list(penalties.values()), 8)
    assert (chosen[0], chosen[-1]) == (0, positions[-1])
    assert compute_cost(chosen) == min(
        compute_cost([0, *cuts, positions[-1]]) for cuts in candidates
    )


def test_packs_all_edge_case_tokens_in_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_RUN_BYTES", 2000)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "Twice."),
        (50, "Twice."),
    ]
    rows += [
        (60, "no full stop " * 4000),
        *((n, generate_text(n, n % 9)) for n in range(100, 200)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows[::-1]), "ids", "start"
    )
    pieces_df = pack_documents(docs, TOKENIZER_PATH, window=64, shard_bytes=5000)
    pieces = validate_pieces(pieces_df, rows, 64)
    assert all(unpack_ids(piece.ids) == ids for piece, ids in pieces)
    assert len({piece.sequence_id >> 32 for piece, _ in pieces}) > 2
    repacked_df = pack_documents(
        docs.repartition(5), TOKENIZER_PATH, window=64, shard_bytes=5000
    )
    assert repacked_df.orderBy("sequence_id", "offset").collect() == [
        piece for piece, _ in pieces
    ]


def test_splits_document_at_sentence_boundary_only_when_it_lowers_cost(spark):
    docs = make_documents_df(spark, [(n, "a b c. d e f g.") for n in range(3)])

    def pack_with_penalty(penalty):
        pieces_df = pack_documents(
            docs, TOKENIZER_PATH, window=16, penalties=CutPenalties(penalty)
        )
        return collect_sorted(pieces_df, "sequence_id", "doc_id", "length")

    assert pack_with_penalty(5) == [(0, 0, 10), (0, 1, 4), (1, 1, 6), (1, 2, 10)]
    assert pack_with_penalty(17) == [(0, 0, 10), (1, 1, 10), (2, 2, 10)]


def test_pads_sequences_unless_length_is_power_of_two(spark):
    texts = ["a b", "c d e", "f g h"]
    pieces_df = pack_documents(
        make_documents_df(spark, list(enumerate(texts))), TOKENIZER_PATH, window=7
    )
    actual = (
        assemble_sequences(pieces_df, window=9, pad_id=5)
        .orderBy("sequence_id")
        .collect()
    )
    assert [(row.length, row.offsets, unpack_ids(row.ids)) for row in actual] == [
        (7, [0, 3], [*encode_with_eos(texts[0]), *encode_with_eos(texts[1]), 5, 5]),
        (4, [0], encode_with_eos(texts[2])),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents_df(spark, []), TOKENIZER_PATH).collect() == []


def test_query_packs_all_documents_with_low_padding_overhead(spark, recorded_large):
    rows = collect_sorted(read_documents(spark, recorded_large), "doc_id", "text")
    pieces = validate_pieces(queries.packing(spark, recorded_large), rows, 4096)
    assert all(
        piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4")) for piece, ids in pieces
    )
    num_sequences = len({piece.sequence_id for piece, _ in pieces})
    assert sum(piece.length for piece, _ in pieces) > 0.985 * 4096 * num_sequences
