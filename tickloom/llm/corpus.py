"""Readers for the tables in a corpus directory, and the held-out evaluation split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.placement import repartition_if_needed

FOLDS = 5


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read doc_id, text, lang, source and n_chars, partitioning even one file across all cores."""
    return repartition_if_needed(spark.read.parquet(f"{corpus_dir}/documents.parquet"))


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read doc_id, quality and toxic for the labelled documents."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read vec_id, embedding and label."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")


def read_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read conv_id, turn, role and text, with one row per turn."""
    return spark.read.parquet(f"{corpus_dir}/conversations.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a row is in the 20% evaluation split. Null ids are never held out."""
    return (F.crc32(F.col(id_col).cast("string")) % FOLDS).eqNullSafe(0)
