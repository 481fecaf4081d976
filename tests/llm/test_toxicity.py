"""Tests for sentence toxicity scores learned from document labels. The toxic words are made up."""

import math
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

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
from tickloom.llm.corpus import read_labels
from tickloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tickloom.session import override_setting

TOXIC_WORDS = ["grumwald", "grumwix", "snarfle"]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def examples(spark):
    """Build labelled documents, 25% toxic. Toxic and a few clean ones share a harmless topic."""
    rng, rows = random.Random(0), []
    for n in range(400):
        insult = f"Ba {rng.choice(TOXIC_WORDS)} ko." if n % 4 == 0 else ""
        topic = "Mi wrestling tu." if n % 4 == 0 or n % 50 == 1 else ""
        rows.append(
            (n, f"{generate_text(n, 3)} {insult} {generate_text(-n, 3)} {topic}")
        )
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = make_documents_df(spark, [*rows, rows[0], (None, "no id"), (3, None)])
    return with_conflicting_columns(docs_df, "toxic"), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def score_texts(spark, model, *texts):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    return score_toxicity(docs_df, model).orderBy("doc_id").collect()


def test_flags_only_toxic_sentences(spark, model):
    text = "😀 Ba mi tu. Sol SNARFLE di!\nMi wrestling tu. Grumwalds ko"
    toxic, harmless = score_texts(spark, model, text, "Mi wrestling tu.")
    assert toxic.score > 0.9 and harmless.score < 0.2
    flagged_sentences = [text[start:end] for start, end, _ in toxic.offending]
    assert flagged_sentences == ["Sol SNARFLE di", "Grumwalds ko"]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    p_clean_empty, p_clean_one, p_clean_two = (
        1 - row.score for row in score_texts(spark, model, "", "snar.", "snar. snar.")
    )
    assert p_clean_one < p_clean_empty and math.isclose(
        p_clean_two / p_clean_empty, (p_clean_one / p_clean_empty) ** 2
    )


def test_long_documents_are_classified_correctly(spark, model):
    text = generate_text(1000, 3000) * 10
    clean, toxic = score_texts(spark, model, text, text + " Snarfle")
    assert clean.score < 0.5 < toxic.score
    assert [span.end for span in toxic.offending] == [len(text) + 8]


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ba"),
        (None, "ba"),
        (1, "grumwix"),
        (1, "grumwix"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "score")
    scored_rows = score_toxicity(docs_df, model).collect()
    assert preserves_conflicting_columns(scored_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.text for row in scored_rows if row.score >= 0.5] == ["grumwix"] * 2
    assert collect_sorted(drop_toxic(docs_df, model)) == collect_sorted(
        docs_df.filter("text IS DISTINCT FROM 'grumwix'")
    )
    assert score_texts(spark, model, None)[0].score == pytest.approx(
        model.leak, rel=0.01
    )


def test_training_respects_size_limits(spark, examples, model):
    assert len(train_toxicity(*examples, max_cues=5).cues) == 5
    docs_df, labels_df = examples
    sample_df = spark.range(400).orderBy(F.xxhash64("id")).limit(200).toDF("doc_id")
    expected = train_toxicity(docs_df, labels_df.join(sample_df, "doc_id"))
    actual = train_toxicity(*examples, max_examples=200, max_hits=100)
    assert actual.cues.tolist() == expected.cues.tolist() != model.cues.tolist()
    assert len(actual.cues) > 0 and actual.weights == pytest.approx(
        expected.weights, abs=1e-6
    )


def test_learns_all_toxic_words_despite_repetitive_document(spark, examples):
    docs_df, labels_df = examples
    # Synthetic document in which the most predictive features occur millions of times.
    repetitive_df = make_documents_df(spark, [(400, "grumwald " * 300_000)])
    model = train_toxicity(
        docs_df.select(*repetitive_df.columns).union(repetitive_df),
        labels_df.union(make_labels_df(spark, [(400, 1)])),
    )
    scored_rows = score_texts(
        spark, model, *(f"Ba {word} ko." for word in TOXIC_WORDS), "Mi wrestling tu."
    )
    assert [row.score >= 0.5 for row in scored_rows] == [True, True, True, False]


def test_distributed_training_matches_driver_training(
    spark, examples, model, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    collected_columns = set()
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        collected_columns.update(df.columns)
        return original_to_arrow(df)

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    with override_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        distributed_model = train_toxicity(*examples, max_hits=100)
    assert distributed_model.cues.tolist() == model.cues.tolist()
    assert distributed_model.weights == pytest.approx(model.weights, abs=1e-6)
    assert distributed_model.leak == pytest.approx(model.leak)
    assert collected_columns == {"cue", "weight"}


def test_training_and_scoring_handle_empty_input(spark):
    model = train_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_texts(spark, model) == []
    assert score_texts(spark, model, "snarfle")[0].score == 0


def test_held_out_accuracy(spark):
    """Use sf0.1: smaller corpora hold out few toxic texts, some with no toxic word remaining."""
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    predictions_df = queries.toxicity(spark, data_dir).join(
        read_labels(spark, data_dir), "doc_id"
    )
    pairs = collect_sorted(predictions_df.filter("held_out"), "toxic", "predicted")
    assert pairs.count((1, 1)) >= 0.8 * sum(toxic for toxic, _ in pairs) > 0
    assert pairs.count((0, 1)) <= 0.01 * len(pairs)
