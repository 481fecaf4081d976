"""Tests that query plans avoid cross joins and unnecessary shuffles of the text column."""

import re

import pytest

from tickloom.llm import queries
from tickloom.llm.exact_dedup import mark_exact_duplicates
from tickloom.llm.line_dedup import drop_duplicate_lines
from tickloom.llm.packing import pack_documents
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.token_counts import count_tokens

TOKENIZER_PATH = queries.tokenizer_path(queries.WORD_TOKENIZER)


@pytest.mark.parametrize(
    "operator, arguments, shuffles",
    [
        (mark_exact_duplicates, (), 1),
        (drop_duplicate_lines, (), 1),
        (drop_near_duplicates, (), 1),
        (pack_documents, (TOKENIZER_PATH,), 1),
        (count_tokens, (TOKENIZER_PATH,), 0),
    ],
)
def test_plan_shuffles_text_column_at_most_once(
    spark, recorded, configure, capsys, operator, arguments, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    operator(spark.read.parquet(f"{recorded}/documents.parquet"), *arguments).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == shuffles
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
