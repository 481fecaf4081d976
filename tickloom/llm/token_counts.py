"""Exact token counting that skips BPE merges for pre-tokens known to be a single token."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.bpe import BpeVocabulary
from tickloom.llm.rows import text_or_empty
from tickloom.llm.workers import map_texts, broadcast_model


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, *, text_col: str = "text"
) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit, using a word- or byte-level BPE tokenizer file.

    Counts match the tokenizers library without BOS/EOS tokens, truncation or padding. Single-token
    pre-tokens are verified once on the driver and broadcast with the vocabulary.

    Null text is treated as empty and has no tokens. Rows are counted independently, so ids may be
    null or duplicated. Texts are never truncated, other columns pass through, and empty input
    produces empty output.
    """
    vocabulary_bc = broadcast_model(docs.sparkSession, BpeVocabulary(tokenizer_path))
    counts_df = map_texts(
        docs,
        text_or_empty(text_col),
        "n_bytes long, n_tokens long",
        lambda texts: zip(map(len, texts), vocabulary_bc.value.count(texts)),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
