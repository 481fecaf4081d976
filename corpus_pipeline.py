"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents and those with no identifiable language, deduplicates lines across
documents, removes near-duplicate documents, and packs the rest. Each stage's output is written as
Parquet to shared storage and read back, so executor loss never recomputes an earlier stage.
Each intermediate output is deleted as soon as the next one is written.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import held_out, read_documents, read_labels
from tickloom.llm.language_id import filter_by_language, train_language_model
from tickloom.llm.line_dedup import drop_duplicate_lines
from tickloom.llm.packing import assemble_sequences, pack_documents
from tickloom.llm.queries import WORD_TOKENIZER, tokenizer_path
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.toxicity import drop_toxic, train_toxicity
from tickloom.session import build_session
from tickloom.sources import files
from tickloom.sources.scratch import save, create_scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MAX_SEQUENCE_LENGTH = 4096


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop documents that score 0.5 or higher.

    Null and empty texts count as non-toxic. If there are no toxic labels, all documents are kept.
    """
    model = train_toxicity(docs, read_labels(spark, sf_dir).filter(~held_out()))
    return drop_toxic(docs, model, threshold=0.5).select(DOCUMENT_COLUMNS)


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in a known language.

    The model is trained on the documents' `lang` column, which is left unchanged. If it learns
    no languages, only documents with null text or no letters are dropped.
    """
    model = train_language_model(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(DOCUMENT_COLUMNS)
    return filter_by_language(docs, model, min_score=0.5).select(DOCUMENT_COLUMNS)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in the first document containing it, and recompute n_chars.

    No rows are dropped. The text is empty if it was null or all of its lines were removed.
    """
    deduped_df = drop_duplicate_lines(docs, min_docs=2, min_chars=10)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, by smallest doc_id. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3).select(
        DOCUMENT_COLUMNS
    )


def pack_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most MAX_SEQUENCE_LENGTH tokens.

    Returns one row per document piece, with its token IDs and their CRC-32. Every input row is
    packed; a null or empty text is encoded as just the EOS token.
    """
    pieces_df = pack_documents(
        docs, tokenizer_path(WORD_TOKENIZER), MAX_SEQUENCE_LENGTH, end_id=2
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("language_id", filter_known_languages),
    ("line_dedup", remove_duplicate_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packed pieces.

    Stages ignore columns outside DOCUMENT_COLUMNS, never truncate text, and return an empty
    DataFrame for empty input.
    """
    df = read_documents(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark, "pipeline")
    previous_path = None
    for name, stage in STAGES:
        output_path = files.allocate_path(scratch_dir, name)
        df = save(stage(spark, df, sf_dir), output_path)
        if previous_path:
            files.delete_owned_path(spark, previous_path)
        previous_path = output_path
    return df


def main() -> None:
    """Run the pipeline and write its padded sequences."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session(), args.corpus), MAX_SEQUENCE_LENGTH
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
