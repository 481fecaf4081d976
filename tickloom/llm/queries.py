"""Queries that run each corpus operator on a full corpus table with production settings.

Large outputs are hashed so that two runs can be compared row by row.
"""

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import held_out, read_documents, read_embeddings, read_labels
from tickloom.llm.embedding_dedup import near_duplicate_vectors
from tickloom.llm.exact_dedup import mark_exact_duplicates
from tickloom.llm.language_id import identify_languages, train_language_model
from tickloom.llm.line_dedup import drop_duplicate_lines
from tickloom.llm.packing import pack_documents
from tickloom.llm.rows import lower_ascii, text_or_empty
from tickloom.llm.sentence_pieces import encode_pieces
from tickloom.llm.simhash import near_duplicate_groups
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.toxicity import score_toxicity, train_toxicity

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_reference_sql(name: str) -> str:
    """Return a query's reference DuckDB SQL, which expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and component within its label, at cosine similarity >= 0.93."""
    return near_duplicate_vectors(read_embeddings(spark, data_dir), threshold=0.93)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text.

    source_bytes is the end offset of the last token in the original text.
    """
    encoded = encode_pieces(
        read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL), decode=True
    )
    ids_csv = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.expr("bigint(nvl(try_element_at(ends, -1), 0)) AS source_bytes"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens and return one row per piece."""
    docs = read_documents(spark, data_dir)
    pieces = pack_documents(docs, tokenizer_path(WORD_TOKENIZER), window=4096, end_id=2)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (3-word shingles) and group at Hamming distance <= 3."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring ASCII case, and report which document each group keeps."""
    sha256 = F.sha2(lower_ascii(text_or_empty("text")), 256)
    marked = mark_exact_duplicates(
        read_documents(spark, data_dir).withColumn("text_sha256", sha256)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents. Return line counts and a hash of the remaining text."""
    deduped = drop_duplicate_lines(
        read_documents(spark, data_dir), min_docs=2, min_chars=10
    )
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2048 tokens."""
    docs = read_documents(spark, data_dir)
    counts = count_tokens(docs, tokenizer_path(WORD_TOKENIZER), limit=2048)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training folds, then return each document's score and offending sentence count."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity(docs, read_labels(spark, data_dir).filter(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("offending").cast("long").alias("n_offending"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training folds, then return each document's primary language and span count."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("long").alias("n_spans"),
    )
