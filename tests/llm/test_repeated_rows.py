"""Tests that operators avoid partition skew when one duplicated synthetic row dominates a corpus."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import physical_plan
from tickloom.llm import queries
from tickloom.llm.exact_dedup import mark_exact_duplicates
from tickloom.llm.line_dedup import drop_duplicate_lines
from tickloom.llm.packing import pack_documents
from tickloom.llm.simhash import drop_near_duplicates

OTHERS, REPEATS = 30, 6000


@pytest.fixture(params=[100, None], ids=["one id", "no id"])
def docs(request, spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    is_unique = F.col("id") < OTHERS
    id_hash = F.sha1(F.col("id").cast("string"))
    unique_text = F.concat(id_hash, F.lit("\nonce again"))
    return spark.range(OTHERS + REPEATS, numPartitions=6).select(
        F.when(is_unique, F.col("id")).otherwise(request.param).alias("doc_id"),
        F.when(is_unique, unique_text).otherwise("once again").alias("text"),
        id_hash.alias("source"),
    )


def test_exact_dedup_avoids_skew_and_keeps_one_duplicate(docs):
    actual = (
        mark_exact_duplicates(docs).withColumn("task", F.spark_partition_id()).collect()
    )
    duplicates = [row for row in actual if row.text == "once again"]
    assert len({row.source for row in actual}) == len(actual) == OTHERS + REPEATS
    assert Counter(row.kept for row in duplicates) == {True: 1, False: REPEATS - 1}
    assert {row.group_size for row in duplicates} == {REPEATS}
    assert max(Counter(row.task for row in actual).values()) < REPEATS / 2


def test_line_dedup_avoids_skew(docs):
    actual = (
        drop_duplicate_lines(docs).withColumn("task", F.spark_partition_id()).collect()
    )
    assert Counter(row.n_dropped for row in actual) == {0: 1, 1: OTHERS + REPEATS - 1}
    assert max(Counter(row.task for row in actual).values()) < REPEATS / 2


def test_near_dedup_drops_duplicates_before_shuffle(docs):
    deduped_df = drop_near_duplicates(docs)
    assert "row_number(), 1, Partial" in physical_plan(deduped_df)
    assert len(deduped_df.collect()) == OTHERS + 1


def test_packing_avoids_skew_and_packs_every_duplicate(docs):
    tokenizer_path = queries.tokenizer_path(queries.WORD_TOKENIZER)
    pieces = pack_documents(docs, tokenizer_path, window=63, shard_bytes=5000).collect()
    duplicates = [piece for piece in pieces if piece.doc_id not in range(OTHERS)]
    assert [(piece.start, piece.length) for piece in duplicates] == [(0, 3)] * REPEATS
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert len({piece.doc_id for piece in pieces}) == OTHERS + 1
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < REPEATS / 5
    )
