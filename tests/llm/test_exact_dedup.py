"""Tests that exact deduplication is correct for any chunk size, even if fingerprints collide."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    run_sql,
    with_conflicting_columns,
)
from tickloom.llm import exact_dedup, queries
from tickloom.llm.exact_dedup import HASH_BASE, HASH_MODULI, mark_exact_duplicates

ROWS = [
    *enumerate(["Same Text", "same text", "same text ", "É", "é", "a\0", "a\0\0"]),
    *enumerate((f"{n:06b}" for n in [*range(64), *range(20)]), 200),
    *enumerate(EDGE_CASE_TEXTS * 2, 100),
    (50, "repeated"),
    (50, "repeated"),
    (50, "REPEATED"),
    (50, "same id, other text"),
    (None, "same text"),
    (None, "no id"),
    (None, "no id"),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        ranked = sorted(
            ids, key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True
        )
        yield from (
            (doc_id, ranked[0], len(ids), not rank)
            for rank, doc_id in enumerate(ranked)
        )


@pytest.mark.parametrize(
    "chunk_bytes, moduli", [(2**16, HASH_MODULI), (3, HASH_MODULI), (2, (3,))]
)
def test_edge_case_rows_match_brute_force(spark, chunk_bytes, moduli):
    marked_df = mark_exact_duplicates(
        make_documents_df(spark, ROWS), chunk_bytes=chunk_bytes, moduli=moduli
    )
    assert collect_sorted(marked_df.drop("text")) == sort_rows(brute_force(ROWS))


def test_large_texts_differing_by_one_byte_are_not_duplicates(spark):
    text = "Lorem ipsum é " * 150_000
    variants = [text[:-1] + "!", text[:99_999] + "#" + text[100_000:]]
    rows = list(enumerate([text, text.lower(), *variants]))
    marked_df = mark_exact_duplicates(make_documents_df(spark, rows))
    assert collect_sorted(marked_df.drop("text")) == sort_rows(brute_force(rows))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    data = "composable é fingerprints ".encode() * 9
    texts_df = make_documents_df(spark, [(1, data.decode())]).withColumnRenamed(
        "doc_id", "row"
    )
    chunks_df = exact_dedup._split_into_chunks(texts_df, F.col("text"), chunk_bytes)
    full_hash = sum(byte * HASH_BASE**position for position, byte in enumerate(data))
    actual = (
        exact_dedup._compute_fingerprints(chunks_df, chunk_bytes, HASH_MODULI)
        .first()
        .fingerprint
    )
    assert actual == [len(data), *(full_hash % prime for prime in HASH_MODULI)]


def test_preserves_extra_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ROWS[:3]), "kept", "group_size"
    )
    actual = mark_exact_duplicates(docs).orderBy("doc_id").collect()
    assert preserves_conflicting_columns(actual)
    assert [(row.text, row.kept) for row in actual] == [
        (text, n > 0) for n, text in ROWS[:3]
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, recorded):
    expected = run_sql(queries.get_reference_sql("exact_dedup"), recorded)
    assert_same_rows(queries.exact_dedup(spark, recorded).toArrow(), expected)
