"""Language identification for mixed-language texts.

Candidate languages are restricted to those that use the scripts found in the text. Each word is
scored against each candidate with naive Bayes over its character n-grams. Viterbi decoding, with
a penalty for each language switch, then segments the text into spans.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.rows import text_or_empty, unique_column_name
from tickloom.llm.words import Words, case_folding_table, unicode_ranges
from tickloom.llm.workers import map_texts, chunk_texts, broadcast_model

UNDETERMINED = "und"
# Recognised Unicode scripts. Letters from all other scripts share a single "other" category.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han"
    " Hangul Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Mongolian Myanmar Oriya"
    " Sinhala Tamil Telugu Thaana Thai Tibetan"
).split()
NGRAM_ORDERS = (2, 3)
BUCKET_BITS = 17
MAX_LANGUAGES = 256

_NO_LETTER = 0
_OTHER_SCRIPT = 1
_SCRIPT_COUNT = len(SCRIPTS) + 2
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.02
# Maximum penalty one word can give a language, unless the word's script excludes that language.
_MAX_WORD_LOSS = 5.0
_BLOCK_WORDS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Feature log probabilities and scripts per language, most frequent language first."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray = field(repr=False)
    uses_script: np.ndarray = field(repr=False)
    folding: np.ndarray = field(repr=False)
    script_table: np.ndarray = field(repr=False)

    def identify(self, texts: list[bytes], switch_penalty: float) -> Iterator[tuple]:
        """Yield the primary language, score and (start, end, language) spans of each text."""
        words = Words(texts, self.folding)
        scripts = words.highest(self.script_table)
        allowed = self.uses_script[:, scripts]
        scores = self._word_scores(words, allowed, ruled_out=-3 * switch_penalty)
        lengths = words.ends - words.starts
        has_letter = scripts[words.kinds] != _NO_LETTER
        for offset, (first, last) in zip(
            words.origins.tolist(), pairwise(words.firsts.tolist())
        ):
            word_indices = first + np.flatnonzero(has_letter[first:last])
            if not len(word_indices) or not self.languages:
                yield UNDETERMINED, 0.0, []
                continue
            vocab_ids = words.kinds[word_indices]
            valid = allowed.take(vocab_ids, axis=1)
            candidates = (
                np.flatnonzero(valid.any(axis=1)) if valid.any() else np.zeros(1, int)
            )
            emissions = scores.take(vocab_ids, axis=1)[candidates]
            path = viterbi_path(emissions, switch_penalty)
            primary = np.bincount(path, lengths[word_indices]).argmax()
            is_primary = (path == primary) & valid[candidates[primary]]
            logits = emissions @ is_primary
            confidence = np.exp(logits[primary] - np.logaddexp.reduce(logits))
            coverage = (
                lengths[word_indices][is_primary].sum() / lengths[word_indices].sum()
            )
            spans = [
                (
                    words.starts[word_indices[start]] - offset,
                    words.ends[word_indices[end - 1]] - offset,
                    self.languages[candidates[path[start]]],
                )
                for start, end in pairwise(
                    [0, *(np.flatnonzero(np.diff(path)) + 1), len(path)]
                )
            ]
            yield self.languages[candidates[primary]], min(
                1.0, float(coverage * confidence)
            ), spans

    def _word_scores(
        self, words: Words, allowed: np.ndarray, ruled_out: float
    ) -> np.ndarray:
        """Score each distinct word for each language, relative to the best-scoring language."""
        buckets, bounds = _hash_feature_buckets(words)
        sums = np.empty(allowed.shape, np.float32)
        for language, weights in enumerate(self.log_probabilities):
            sums[language] = np.add.reduceat(weights.take(buckets), bounds[:-1])
        # The features of a word overlap, so an unscaled sum would overstate the evidence.
        sums /= len(NGRAM_ORDERS) + 1
        best = sums.max(axis=0, where=allowed, initial=-np.inf)
        excluded_scores = np.where(
            allowed.any(axis=0), np.float32(ruled_out), np.float32(0)
        )
        return np.where(
            allowed, np.maximum(sums - best, -_MAX_WORD_LOSS), excluded_scores
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 5_000,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model on up to approximately `max_examples` texts per language.

    Texts are sampled by hash and deduplicated. Rows with a null language or no text are ignored.
    The model has 2**BUCKET_BITS weights per language. Raises ValueError if the input has more
    than MAX_LANGUAGES languages.
    """
    spark = docs.sparkSession
    lang = F.col(lang_col).cast("string").alias("lang")
    labelled = docs.select(lang, text_or_empty(text_col).alias("text")).dropna()
    lang_counts = (
        labelled.filter("text <> ''")
        .groupBy("lang")
        .agg(F.approx_count_distinct("text").alias("size"))
        .orderBy(F.desc("size"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    languages = tuple(name for name, _ in lang_counts)
    sample_rates = F.lit([max_examples / count for _, count in lang_counts]).cast(
        "array<double>"
    )
    lang_id = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    examples = (
        labelled.filter(hash_fraction < F.get(sample_rates, lang_id.cast("int")))
        .select(lang_id.alias("language"), F.col("text").cast("binary"))
        .distinct()
    )
    tables = broadcast_model(spark, (case_folding_table(), _build_script_table()))
    totals = (
        examples.mapInArrow(
            partial(_count_features, tables), "language int, slot int, count long"
        )
        .groupBy("language", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _SCRIPT_COUNT + 2**BUCKET_BITS), np.float32)
    counts[totals["language"].to_numpy(), totals["slot"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    script_freqs, feature_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.split(counts, [_SCRIPT_COUNT], axis=1)
    )
    # Smooth towards the pooled distribution so unseen features don't favour low-resource languages.
    pooled = feature_freqs.sum(axis=0) / max(len(languages), 1) + 2.0**-BUCKET_BITS
    weights = np.log(feature_freqs + _SMOOTHING * pooled)
    uses_script = script_freqs >= _MIN_SCRIPT_SHARE
    return LanguageModel(
        languages, weights, uses_script, case_folding_table(), _build_script_table()
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 10.0,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add lang_pred, score and spans columns. Spans have start, end (in code points) and lang.

    lang_pred is the language whose spans cover the most letters, with ties going to the more
    frequent language. The score is its fraction of the letters times its model probability over
    those spans. A text whose scripts match no trained language gets the most frequent language
    and a score of 0.

    Null texts and texts without letters get `und` and a score of 0, as do all texts if the model
    is empty. Rows are processed independently, so ids may be null or duplicated. Texts are never
    truncated, other columns pass through, and empty input produces empty output.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return map_texts(
        docs,
        text_or_empty(text_col),
        "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>",
        lambda texts: model_bc.value.identify(texts, switch_penalty),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    switch_penalty: float = 10.0,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` with a score of at least `min_score`.

    Predictions match `identify_languages`, and rows are returned unchanged. `languages` defaults
    to all languages in the model.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    keep_col = unique_column_name(docs, "_is_wanted")
    accepted = set(model.languages if languages is None else languages)

    def evaluate_filter(texts: list[bytes]) -> list[tuple]:
        predictions = model_bc.value.identify(texts, switch_penalty)
        return [
            (lang in accepted and score >= min_score,) for lang, score, _ in predictions
        ]

    flagged = map_texts(
        docs, text_or_empty(text_col), f"{keep_col} boolean", evaluate_filter
    )
    return flagged.filter(keep_col).drop(keep_col)


def viterbi_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Return the Viterbi path: one row per column, maximising total score minus switch penalties.

    `gain[l, t]` is the score of the best path ending in row l at column t, minus the score of
    staying in row l throughout. It changes only at a switch, so the recurrence is a running
    maximum. This is vectorised over blocks of columns and iterated until no switch improves it.
    """
    if penalty <= 0:
        raise ValueError("the penalty for a switch must be positive")
    totals = np.cumsum(scores, axis=1, dtype=np.float64)
    gain = np.zeros_like(totals)
    n_steps = scores.shape[1]
    for start in range(1, n_steps, _BLOCK_WORDS):
        end = min(start + _BLOCK_WORDS, n_steps)
        block = gain[:, start:end]
        prev = slice(start - 1, end - 1)
        block[:] = gain[:, start - 1 : start]
        while True:
            switch_gain = (
                (gain[:, prev] + totals[:, prev]).max(axis=0)
                - penalty
                - totals[:, prev]
            )
            if (switch_gain <= block).all():
                break
            np.maximum.accumulate(np.maximum(switch_gain, block), axis=1, out=block)
    path, end = np.empty(n_steps, int), n_steps
    while end:
        row = (gain[:, end - 1] + totals[:, end - 1]).argmax()
        start = gain[row, :end].searchsorted(gain[row, end - 1])
        path[start:end], end = row, start
    return path


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with _NO_LETTER for non-letters."""
    table = np.full(len(case_folding_table()), _NO_LETTER, np.uint8)
    for code_range in unicode_ranges(r"\p{L}"):
        table[code_range] = _OTHER_SCRIPT
    for script_id, script in enumerate(SCRIPTS, _OTHER_SCRIPT + 1):
        for code_range in unicode_ranges(rf"\p{{Script={script}}}"):
            table[code_range] = np.where(
                table[code_range] == _NO_LETTER, _NO_LETTER, script_id
            )
    return table


def _hash_feature_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = words.features(NGRAM_ORDERS)
    return (hashes >> 64 - BUCKET_BITS).view(np.int64), bounds


def _count_features(tables: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator:
    """Yield word counts by script, then feature counts by bucket, for each language in a batch."""
    folding, script_table = tables.value
    for batch in batches:
        lang_ids = batch["language"].to_numpy()
        for language in np.unique(lang_ids):
            texts = batch["text"].filter(lang_ids == language)
            counts = np.zeros(_SCRIPT_COUNT + 2**BUCKET_BITS, np.int64)
            for chunk in chunk_texts(texts):
                words = Words(texts[chunk].to_pylist(), folding)
                scripts, (buckets, bounds) = words.highest(
                    script_table
                ), _hash_feature_buckets(words)
                word_counts = np.bincount(words.kinds) * (scripts != _NO_LETTER)
                np.add.at(counts, scripts, word_counts)
                np.add.at(
                    counts,
                    _SCRIPT_COUNT + buckets,
                    np.repeat(word_counts, np.diff(bounds)),
                )
            slots = np.flatnonzero(counts).astype(np.int32)
            labels = np.full(len(slots), language, np.int32)
            yield pa.record_batch(
                {"language": labels, "slot": slots, "count": counts[slots]}
            )
