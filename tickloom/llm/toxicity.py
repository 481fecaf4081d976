"""Toxicity detection by multiple-instance learning: train on document labels, score sentences.

A document is toxic if any of its sentences is, modelled as a noisy-OR:
P = 1 - (1 - leak) * product of (1 - p(sentence)). A sentence's probability is a logistic function
of its cues (selected word and character n-gram features), shifted so that a sentence without cues
scores zero. Length alone therefore never makes a text toxic. Spark counts and selects the features,
and their weights are then fitted to the document labels through the noisy-OR.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.rows import text_or_empty, unique_column_name
from tickloom.llm.words import (
    SENTENCE_TERMINATORS,
    Words,
    case_folding_table,
    expand_group_indices,
)
from tickloom.llm.workers import map_texts, chunk_texts, broadcast_model
from tickloom.operators.placement import cached
from tickloom.sources.scratch import materialize

NGRAM_ORDERS = (4, 5)
# The sum of weights at which a sentence has a 50% probability of being toxic.
LOGIT_OFFSET = 8.0

_MIN_LOG_RATIO = 0.75
_MAX_TERM_FREQUENCY = 8
_PRIOR_STRENGTH = 0.25
_STEPS, _STEP_SIZE = 150, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes (`cues`), their weights, and a document's baseline hazard (`leak`)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float
    folding: np.ndarray = field(repr=False)

    def score(self, texts: list[bytes], threshold: float) -> Iterator[tuple]:
        """Yield each text's score and (start, end, score) for sentences at or above `threshold`."""
        sentences = _Sentences(Words(texts, self.folding))
        sentence_ids, cue_ids = sentences.hits(self.cues)
        hazards = _hazard(
            np.bincount(sentence_ids, self.weights[cue_ids], len(sentences.starts))
        )
        scores = -np.expm1(-hazards)
        for text_offset, (first, last) in zip(
            sentences.words.origins, pairwise(sentences.firsts)
        ):
            offending = first + np.flatnonzero(scores[first:last] >= threshold)
            starts = sentences.starts[offending] - text_offset
            ends = sentences.ends[offending] - text_offset
            spans = list(
                zip(starts.tolist(), ends.tolist(), scores[offending].tolist())
            )
            yield -np.expm1(-self.leak - hazards[first:last].sum()), spans


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 50_000,
    max_hits: int = 2_000_000,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a sentence-level toxicity model on documents whose id is labelled 0 or 1.

    At most `max_examples` labelled ids are sampled by hash, and the `max_cues` most predictive
    features are fitted on the whole sample. A hit is a distinct (sentence, cue) match. Up to
    `max_hits` hits are collected for training on the driver. Above that, training is distributed,
    which costs one Spark job per step and produces the same model. Text is never collected.

    Null ids and labels are ignored. Duplicate ids and texts count once, as toxic if any of their
    labels is toxic. Without toxic examples, the model classifies nothing as toxic.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("text")
    )
    sampled_df = (
        labels.select(
            F.col(id_col).alias("id"),
            (F.col(label_col).cast("int") == 1).alias("toxic"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
    )
    labelled_df = texts.join(F.broadcast(materialize(sampled_df, "labels")), "id")
    examples_df = materialize(
        labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
    )

    prior = _select_features(examples_df, max_cues)
    prior_bc = broadcast_model(docs.sparkSession, prior)
    schema = "sentences array<int>, cues array<int>"
    bags_df = map_texts(
        examples_df, F.col("text"), schema, partial(_build_bags, prior_bc)
    )
    bags_df = bags_df.select(
        F.xxhash64("text").alias("order"), "toxic", "sentences", "cues"
    )
    with cached(bags_df):
        any_toxic, num_hits = bags_df.agg(F.max("toxic"), F.sum(F.size("cues"))).first()
        if not any_toxic:
            return prior
        if num_hits > max_hits:
            return _fit_distributed(prior, bags_df)
        return _fit(
            prior, partial(_gradient, _flatten_bags(bags_df.toArrow().sort_by("order")))
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add a `score` from 0 to 1 and an `offending` array of sentences at or above `threshold`.

    Each entry holds the sentence's start and end offsets in code points, and its score.

    Text that is null or has no words gets the baseline score from the model's leak. Rows are scored
    independently, so ids may be null or duplicated. Texts are never truncated, other columns pass
    through, and empty input produces empty output.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    schema = (
        "score double, offending array<struct<start: long, end: long, score: double>>"
    )
    return map_texts(
        docs,
        text_or_empty(text_col),
        schema,
        lambda texts: model_bc.value.score(texts, threshold),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the unmodified rows whose `score_toxicity` score is below `threshold`."""
    model_bc = broadcast_model(docs.sparkSession, model)
    is_clean_col = unique_column_name(docs, "_is_clean")

    def flag_clean(texts: list[bytes]) -> list[tuple]:
        return [
            (score < threshold,) for score, _ in model_bc.value.score(texts, threshold)
        ]

    flagged_df = map_texts(
        docs, text_or_empty(text_col), f"{is_clean_col} boolean", flag_clean
    )
    return flagged_df.filter(is_clean_col).drop(is_clean_col)


class _Sentences:
    """Spans of sentences with at least one word. Text t has sentences `firsts[t]:firsts[t + 1]`."""

    def __init__(self, words: Words) -> None:
        self.words = words
        terminators = np.flatnonzero(
            np.isin(words.codes, list(map(ord, SENTENCE_TERMINATORS)), kind="sort")
        )
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[0] = is_boundary[np.searchsorted(words.starts, terminators)] = True
        self._bounds = np.flatnonzero(is_boundary)
        self.starts, self.ends = (
            words.starts[self._bounds[:-1]],
            words.ends[self._bounds[1:] - 1],
        )
        self.firsts = np.searchsorted(self._bounds, words.firsts)

    def hits(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each distinct (sentence, cue) match, sorted by sentence."""
        hashes, offsets = self.words.features(NGRAM_ORDERS)
        cue_ids = (
            pc.index_in(hashes.view(np.int64), pa.array(cues)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(cue_ids >= 0)
        indices, sizes = expand_group_indices(
            np.searchsorted(matched, offsets), self.words.kinds
        )
        word_to_sentence = np.repeat(np.arange(len(self.starts)), np.diff(self._bounds))
        sentence_ids = np.repeat(word_to_sentence, sizes)
        return _sum_counts_by_pair(
            sentence_ids, cue_ids[matched[indices]], np.ones_like(sentence_ids)
        )[:2]


def _select_features(examples_df: DataFrame, max_cues: int) -> ToxicityModel:
    """Select features that are significantly more frequent in toxic documents than in clean ones.

    The initial weight is the log frequency ratio minus two standard errors. Occurrences within a
    document aren't independent, so term frequency is capped and the error uses document frequency.
    """
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    folding = broadcast_model(examples_df.sparkSession, case_folding_table())
    schema = "cue long, toxic boolean, docs long, uses long"

    def smoothed_sum(name: str, toxic: bool) -> Column:
        return F.sum(F.when(F.col("toxic") == toxic, F.col(name)).otherwise(0)) + 0.5

    toxic_rate, clean_rate = (
        smoothed_sum("uses", t) / (class_counts.get(t, 0) + 1) for t in (True, False)
    )
    std_error = F.sqrt(1 / smoothed_sum("docs", True) + 1 / smoothed_sum("docs", False))
    weight = F.when(
        smoothed_sum("docs", True) > 2, F.log(toxic_rate / clean_rate) - 2 * std_error
    )
    top_features = (
        examples_df.mapInArrow(partial(_count_features, folding), schema)
        .groupBy("cue")
        .agg(weight.alias("weight"))
        .filter(F.col("weight") >= _MIN_LOG_RATIO)
        .orderBy(F.desc("weight"), "cue")
        .limit(max_cues)
        .toArrow()
    )
    cues = top_features["cue"].to_numpy()
    weights = top_features["weight"].to_numpy()
    return ToxicityModel(cues, weights, leak=0.0, folding=case_folding_table())


def _count_features(folding: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator:
    """Yield document frequency and capped term frequency by label and feature for each chunk."""
    for batch, toxic in (
        (batch, toxic) for batch in batches for toxic in (True, False)
    ):
        texts = batch["text"].filter(pc.equal(batch["toxic"], toxic))
        for chunk in chunk_texts(texts):
            words = Words(texts[chunk].to_pylist(), folding.value)
            hashes, offsets = words.features(NGRAM_ORDERS)
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()

            word_to_text = np.repeat(
                np.arange(len(words.firsts) - 1), np.diff(words.firsts)
            )
            text_ids, word_ids, counts = _sum_counts_by_pair(
                word_to_text, words.kinds, np.ones_like(word_to_text)
            )
            indices, sizes = expand_group_indices(offsets, word_ids)
            word_features = encoded.indices.to_numpy()[indices]
            _, feature_ids, counts = _sum_counts_by_pair(
                np.repeat(text_ids, sizes), word_features, np.repeat(counts, sizes)
            )
            bin_weights = {
                "docs": None,
                "uses": np.minimum(counts, _MAX_TERM_FREQUENCY),
            }
            totals = {
                name: np.bincount(feature_ids, bin_weights[name]).astype(int)
                for name in bin_weights
            }
            labels = np.full(len(encoded.dictionary), toxic)
            yield pa.record_batch(
                {"cue": encoded.dictionary, "toxic": labels, **totals}
            )


def _build_bags(model: Broadcast, texts: list[bytes]) -> Iterator[tuple]:
    """Yield the sentence indices and cue indices of each text's hits."""
    sentences = _Sentences(Words(texts, model.value.folding))
    sentence_ids, cue_ids = sentences.hits(model.value.cues)
    bounds = pairwise(np.searchsorted(sentence_ids, sentences.firsts))
    for first_sentence, (start, end) in zip(sentences.firsts, bounds):
        yield (sentence_ids[start:end] - first_sentence).astype(np.int32), cue_ids[
            start:end
        ].astype(np.int32)


def _flatten_bags(bags: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return flat arrays: label per document, document per sentence, sentence and cue per hit."""
    cue_ids = pc.list_flatten(bags["cues"]).to_numpy()
    hit_to_doc = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["cues"]).to_numpy()
    )
    sentence_keys = hit_to_doc << 32 | pc.list_flatten(bags["sentences"]).to_numpy()
    distinct_keys, sentence_ids = np.unique(sentence_keys, return_inverse=True)
    return (
        bags["toxic"].to_numpy(zero_copy_only=False),
        distinct_keys >> 32,
        sentence_ids,
        cue_ids,
    )


def _gradient(
    flattened: tuple[np.ndarray, ...], weights: np.ndarray, leak: float
) -> np.ndarray:
    """Compute the negative log-likelihood gradient with respect to the weights and log(leak)."""
    is_toxic, sentence_to_doc, sentence_ids, cue_ids = flattened
    weight_sums = np.bincount(sentence_ids, weights[cue_ids], len(sentence_to_doc))
    hazards = leak + np.bincount(sentence_to_doc, _hazard(weight_sums), len(is_toxic))
    grad_hazards = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
    grad_sums = grad_hazards[sentence_to_doc] / (1 + np.exp(LOGIT_OFFSET - weight_sums))
    return np.append(
        np.bincount(cue_ids, grad_sums[sentence_ids], len(weights)),
        leak * grad_hazards.sum(),
    )


def _fit_distributed(prior: ToxicityModel, bags_df: DataFrame) -> ToxicityModel:
    """Fit the model by summing partial gradients computed per document block on the executors."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [pickle.dumps(_flatten_bags(batch))]})

    with cached(bags_df.mapInArrow(serialize_blocks, "block binary")) as serialized_df:
        blocks_rdd = serialized_df.rdd.map(lambda row: pickle.loads(row.block))

        def compute_gradient(weights: np.ndarray, leak: float) -> np.ndarray:
            return blocks_rdd.map(
                partial(_gradient, weights=weights, leak=leak)
            ).treeReduce(np.add)

        return _fit(prior, compute_gradient)


def _fit(
    prior: ToxicityModel, gradient_fn: Callable[[np.ndarray, float], np.ndarray]
) -> ToxicityModel:
    """Maximise the noisy-OR likelihood with Adam, regularising the weights towards the prior.

    Cues in clean documents are down-weighted. In a toxic document, the highest-scoring sentences
    get the largest updates, and the gradient vanishes as the document's probability approaches 1.
    """
    # The last parameter is log(leak).
    parameters = np.append(prior.weights, -4.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(parameters[:-1], np.exp(parameters[-1]))
        grad[:-1] += _PRIOR_STRENGTH * (parameters[:-1] - prior.weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        parameters -= _STEP_SIZE * direction
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return replace(prior, weights=parameters[:-1], leak=float(np.exp(parameters[-1])))


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Convert sentence weight sums to hazards, -log(1 - p), which are additive under noisy-OR."""
    return np.logaddexp(0, weight_sums - LOGIT_OFFSET) - np.logaddexp(0, -LOGIT_OFFSET)


def _sum_counts_by_pair(
    major: np.ndarray, minor: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (major, minor) pairs in ascending order, with their summed counts."""
    packed_keys = major << 32 | minor
    order = np.argsort(packed_keys)
    group_starts = np.flatnonzero(np.diff(packed_keys[order], prepend=-1))
    return (
        major[order[group_starts]],
        minor[order[group_starts]],
        np.add.reduceat(counts[order], group_starts),
    )
