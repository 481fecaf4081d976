"""Exact deduplication using composable polynomial fingerprints.

The hash of bytes s is the sum of s[i] * HASH_BASE**i modulo a prime, so that
hash(a + b) = hash(a) + HASH_BASE**len(a) * hash(b). Chunks of a large document can therefore be
hashed in separate tasks, shifted by their byte offsets, and summed. Fingerprints only identify
candidate duplicates: documents that share one are then compared chunk by chunk.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import let
from tickloom.llm.rows import (
    ROW_KEY_COL,
    join_results,
    flag_one_per_key,
    lower_ascii,
    row_key,
    text_or_empty,
    unique_column_name,
)
from tickloom.llm.skew import with_key_totals
from tickloom.llm.workers import map_texts
from tickloom.sources.scratch import materialize

HASH_BASE = 1_000_000_007
# The two largest primes below 2**31.
HASH_MODULI = (2_147_483_647, 2_147_483_629)
# The sum over a longer chunk could overflow 64 bits.
MAX_CHUNK_BYTES = 2**24


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    chunk_bytes: int = 2**16,
    moduli: Sequence[int] = HASH_MODULI,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add keep_id, group_size and kept, marking the largest id per normalised text as kept.

    The result is exact regardless of `chunk_bytes` and `moduli`, which affect only performance.

    A null text is treated as empty, and null ids sort lowest. Duplicate rows all count towards
    group_size, and exactly one row per group is kept even if ids are tied. Texts are never
    truncated, other columns pass through, and empty input gives empty output.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES or max(moduli) > 2**31:
        raise ValueError(
            "chunk_bytes must be from 1 to 2**24, and no modulus above 2**31"
        )

    def normalise_and_chunk(df: DataFrame) -> DataFrame:
        return _split_into_chunks(df, normalise(F.col("text")), chunk_bytes)

    key = row_key(id_col, text_col)
    texts_df = docs.select(
        key.alias(ROW_KEY_COL), text_or_empty(text_col).alias("text")
    )
    is_long = F.octet_length("text") > chunk_bytes
    rebalanced_df = normalise_and_chunk(texts_df.filter(is_long)).hint(
        "rebalance", ROW_KEY_COL, "offset"
    )
    chunks_df = normalise_and_chunk(texts_df.filter(~is_long)).unionByName(
        rebalanced_df
    )
    fingerprints_df = materialize(
        _compute_fingerprints(chunks_df, chunk_bytes, moduli), "fingerprints"
    )
    groups_df = materialize(_with_group_stats(fingerprints_df, "fingerprint"), "groups")

    candidates_df = groups_df.filter("group_size > copies").select(
        ROW_KEY_COL, "fingerprint"
    )
    candidate_chunks_df = normalise_and_chunk(texts_df.join(candidates_df, ROW_KEY_COL))
    differing_chunks_df = materialize(
        _find_differing_chunks(candidate_chunks_df), "deviations"
    )
    if not differing_chunks_df.isEmpty():
        variants_df = (
            candidate_chunks_df.join(
                differing_chunks_df, ["fingerprint", "offset", "chunk"]
            )
            .groupBy(ROW_KEY_COL)
            .agg(
                F.sort_array(F.collect_set(F.struct("offset", "variant"))).alias(
                    "variants"
                )
            )
        )
        content_key = F.struct("fingerprint", "variants")
        disambiguated_df = fingerprints_df.join(
            variants_df, ROW_KEY_COL, "left"
        ).withColumn("content", content_key)
        groups_df = _with_group_stats(
            materialize(disambiguated_df, "contents"), "content"
        )

    is_kept = F.col(ROW_KEY_COL) == F.col("keeper")
    result_cols = [
        ROW_KEY_COL,
        F.col("keeper.id").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
    ]
    is_tied = is_kept & (F.col("copies") > 1)
    tied_col = unique_column_name(docs, "_tied")
    if fingerprints_df.filter("copies > 1").isEmpty():
        return join_results(docs, key, groups_df.select(*result_cols))
    marked_df = join_results(
        docs, key, groups_df.select(*result_cols, is_tied.alias(tied_col))
    )
    resolved_ties_df = flag_one_per_key(marked_df.filter(tied_col), key, "kept")
    return marked_df.filter(~F.col(tied_col)).union(resolved_ties_df).drop(tied_col)


def _split_into_chunks(
    texts: DataFrame, content: Column, chunk_bytes: int
) -> DataFrame:
    """Emit one (offset, chunk) row per `chunk_bytes` bytes. An empty text gives one empty chunk."""

    def split_bytes(data: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            chunk = F.substring(data, offset + 1, chunk_bytes)
            return F.struct(offset.alias("offset"), chunk.alias("chunk"))

        max_offset = F.greatest(F.length(data) - 1, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), max_offset, F.lit(chunk_bytes)), build_chunk
        )

    return texts.select("*", F.inline(let(content.cast("binary"), split_bytes))).drop(
        "text"
    )


def _compute_fingerprints(
    chunks: DataFrame, chunk_bytes: int, moduli: Sequence[int]
) -> DataFrame:
    """Return the number of copies and the fingerprint (length and hashes) for each row key."""
    primes = np.array(moduli, np.int64)
    powers = _modular_powers(primes, chunk_bytes)

    def hash_chunks(batch: list[bytes]) -> Iterator[tuple]:
        for chunk in batch:
            yield (powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8) % primes,)

    hashed_df = map_texts(chunks, F.col("chunk"), "hashes array<long>", hash_chunks)
    hash_cols = [F.col("hashes")[i].alias(f"hash_{i}") for i in range(len(moduli))]
    chunk_index = F.expr(f"offset div {chunk_bytes}")
    hash_sums = (
        F.sum(_shifted(F.col(f"hash_{i}"), chunk_index, chunk_bytes, prime)) % prime
        for i, prime in enumerate(moduli)
    )
    return (
        hashed_df.groupBy(
            ROW_KEY_COL, "offset", F.length("chunk").alias("length"), *hash_cols
        )
        .count()
        .groupBy(ROW_KEY_COL)
        .agg(
            F.max("count").alias("copies"),
            F.array(F.sum("length"), *hash_sums).alias("fingerprint"),
        )
    )


def _modular_powers(primes: np.ndarray, count: int) -> np.ndarray:
    """Compute HASH_BASE**i modulo each prime, covering every i below `count`."""
    powers = np.ones((len(primes), 1), np.int64)
    while powers.shape[1] < count:
        multiplier = powers[:, -1:] * HASH_BASE % primes[:, None]
        powers = np.hstack([powers, powers * multiplier % primes[:, None]])
    return powers


def _shifted(
    value: Column, chunk_index: Column, chunk_bytes: int, prime: int
) -> Column:
    """Multiply a hash by HASH_BASE**(chunk_index * chunk_bytes), using binary exponentiation."""
    for bit in range((2**31 // chunk_bytes).bit_length()):
        is_set = F.getbit(chunk_index, F.lit(bit)) == 1
        value = (
            value
            * F.when(is_set, pow(HASH_BASE, chunk_bytes << bit, prime)).otherwise(1)
            % prime
        )
    return value


def _with_group_stats(fingerprints: DataFrame, group_col: str) -> DataFrame:
    aggregations = {
        "group_size": (F.sum("copies"), F.sum),
        "keeper": (F.max(ROW_KEY_COL), F.max),
    }
    return with_key_totals(fingerprints, [group_col], ROW_KEY_COL, **aggregations)


def _find_differing_chunks(chunks: DataFrame) -> DataFrame:
    """Find chunks that differ between texts with the same fingerprint, ranked within each offset.

    Each task deduplicates byte-identical chunks first, so a hot key shuffles only one copy per
    task. The remaining chunks at an offset are streamed in order, each compared with the previous.
    """
    offset_window = Window.partitionBy("fingerprint", "offset").orderBy("chunk")
    return (
        chunks.select("fingerprint", "offset", "chunk")
        .distinct()
        .withColumn("variant", F.dense_rank().over(offset_window))
        .filter("variant > 1")
    )
