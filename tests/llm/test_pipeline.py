"""End-to-end pipeline tests on a corpus seeded with known cases. The toxic word is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import collect_sorted
from tests.llm.samples import generate_text, with_conflicting_columns
from tickloom.llm.corpus import read_documents
from tickloom.sources.scratch import materialize

FOOTER = "Bako miren solba tuko."
LONG_TEXT = generate_text(500, 20_000)
EDGE_CASE_DOCS = [
    (200, generate_text(200, 5) + " Ba snarfle ko."),
    (201, None),
    (202, "12 34 ..."),
    (203, "αβγ δεζ ηθι"),
    (204, LONG_TEXT),
    (205, LONG_TEXT + " Ba."),
    (206, generate_text(206, 5)),
    (206, generate_text(206, 5)),
    (None, generate_text(207, 5)),
]


def write_corpus(corpus_dir, rows, labels):
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    document_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["aa" if n in labels else None for n in ids], pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    label_columns = {
        "doc_id": pa.array(labels, "int64"),
        "toxic": pa.array(labels.values(), "int32"),
    }
    pq.write_table(pa.table(document_columns), corpus_dir / "documents.parquet")
    pq.write_table(pa.table(label_columns), corpus_dir / "labels.parquet")
    return str(corpus_dir)


@pytest.fixture
def planted(tmp_path):
    labels = {n: int(n % 4 == 3) for n in range(100)}
    rows = [
        (n, generate_text(n, 6) + " Snarfle mi." * labels[n] + f"\n{FOOTER}")
        for n in labels
    ]
    return write_corpus(tmp_path, rows + EDGE_CASE_DOCS, labels)


def test_each_stage_transforms_previous_stage_output(spark, planted):
    df = read_documents(spark, planted)
    stage_outputs = {}
    expected_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == expected_dtypes
        docs = with_conflicting_columns(df, "score", "n_lines", "component_id", "ids")
        df = stage_outputs[name] = materialize(stage(spark, docs, planted), name)

    def collect_ids(name):
        return [doc_id for (doc_id,) in collect_sorted(stage_outputs[name], "doc_id")]

    non_toxic_ids = [n for n in range(100) if n % 4 != 3]
    assert collect_ids("toxicity") == [
        *non_toxic_ids,
        201,
        202,
        203,
        204,
        205,
        206,
        206,
        None,
    ]
    assert (
        collect_ids("language_id")
        == collect_ids("line_dedup")
        == [*non_toxic_ids, 204, 205, 206, 206, None]
    )
    deduped_rows = stage_outputs["line_dedup"].collect()
    assert [row.doc_id for row in deduped_rows if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in deduped_rows)
    assert collect_ids("simhash_dedup") == [*non_toxic_ids, 204, 206, None]
    assert collect_sorted(df.filter("start = 0"), "doc_id") == collect_sorted(
        stage_outputs["simhash_dedup"], "doc_id"
    )


def test_filters_without_training_data_keep_documents_with_letters(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, EDGE_CASE_DOCS[:4], {})
    docs = corpus_pipeline.filter_toxic_documents(
        spark, read_documents(spark, corpus_dir), corpus_dir
    )
    filtered_df = corpus_pipeline.filter_known_languages(spark, docs, corpus_dir)
    assert collect_sorted(filtered_df, "doc_id") == [(200,), (203,)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).collect() == []


def test_packs_most_recorded_documents_without_truncation(spark, recorded):
    totals_df = (
        corpus_pipeline.run(spark, recorded)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    totals = collect_sorted(totals_df)
    assert all(expected == actual for _, expected, actual in totals)
    assert 0.7 < len(totals) / read_documents(spark, recorded).count() < 0.95
