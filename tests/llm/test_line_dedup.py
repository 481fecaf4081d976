"""Tests that duplicate lines are removed from all but the first document containing them."""

from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    run_sql,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.line_dedup import drop_duplicate_lines

ROWS = [
    (
        5,
        "All rights reserved\nshort\nALL RIGHTS RESERVED\r\nown line of five\nown line of five",
    ),
    (3, " \tall rights reserved\f\nshort\nall rights reserved\n"),
    (4, "all rights reserved"),
    (6, "ÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀😀😀😀😀\n0123456789\n\u00a0all rights reserved"),
    (7, "éééééééééé\n😀😀😀😀😀😀😀😀😀\n\v0123456789"),
    (8, "only in a repeated row\nall rights reserved"),
    (8, "only in a repeated row\nall rights reserved"),
    (8, "all rights reserved\nonly in a repeated row\nsame id, other text"),
    (None, "only without an id\nown line of five"),
    (None, "only without an id"),
    (9, "\n".join(f"line number {n % 40_000}" for n in range(50_000))),
    (2, "\n".join(f"line number {n}" for n in range(0, 40_000, 2))),
    *enumerate(EDGE_CASE_TEXTS * 2, 100),
]


def brute_force(rows, min_docs):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalise(line)]
        return (
            len(normalise(line)) < 10
            or len(ids) < min_docs
            or doc_id == min(ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("min_docs", [2, 3])
def test_edge_case_rows_match_brute_force(spark, min_docs):
    deduped_df = drop_duplicate_lines(make_documents_df(spark, ROWS), min_docs)
    assert collect_sorted(deduped_df) == sort_rows(brute_force(ROWS, min_docs))


def test_preserves_extra_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ROWS[:3]).toDF("page", "body"), "N_LINES"
    )
    actual = (
        drop_duplicate_lines(docs, id_col="page", text_col="body")
        .orderBy("page")
        .collect()
    )
    assert preserves_conflicting_columns(actual)
    assert [(row.n_lines, row.n_dropped) for row in actual] == [(4, 0), (1, 1), (5, 2)]


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, recorded):
    expected = run_sql(queries.get_reference_sql("line_dedup"), recorded)
    assert_same_rows(queries.line_dedup(spark, recorded).toArrow(), expected)
