"""Near-duplicate detection using SimHash and an exact, tiled comparison of fingerprints.

Flipping one bit changes the popcount by one. Fingerprints are therefore grouped into tiles by
popcount, and only tiles whose popcounts differ by at most the radius are compared. A single
popcount would leave half of all pairs as candidates, so for larger corpora the fingerprint is split
into parts, each with its own popcount. The sum of their differences is also bounded by the radius,
which prunes more tile pairs without missing any match.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.components import EDGE_SCHEMA, to_star_edges, component_roots
from tickloom.llm.rows import ROW_KEY_COL, select_one_per_key, row_key, text_or_empty
from tickloom.llm.skew import salted_join, with_key_totals
from tickloom.llm.workers import map_texts
from tickloom.sources.scratch import materialize

SEED = 42

_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**16
_MAX_PARTS = 16
_MAX_NEIGHBOURS = 2048


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = 4096,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, fingerprint (a long) and component_id, its component's smallest id.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 of more than half the text's shingles. Fingerprints within Hamming distance
    `radius` are connected. A text with fewer than `shingle_words` words forms a single shingle.

    Text that is null or has no words gets fingerprint zero. Duplicate rows and ids are preserved.
    Rows with null ids are matched as usual, but component_id is null only if all its ids are. Texts
    are never truncated, other columns are ignored, and empty input produces empty output.
    """
    members_df = _assign_components(
        docs, shingle_words, radius, tile_size, id_col, text_col
    )
    return members_df.select(
        F.col(f"{ROW_KEY_COL}.id").alias(id_col),
        "fingerprint",
        F.col(f"first.{ROW_KEY_COL}.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = 4096,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each group from `near_duplicate_groups` to one row with the smallest id."""
    members_df = _assign_components(
        docs, shingle_words, radius, tile_size, id_col, text_col
    )
    return select_one_per_key(
        docs, row_key(id_col, text_col), members_df.select(f"first.{ROW_KEY_COL}")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while block := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def link_fingerprints(distinct_df: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Build edges that connect distinct fingerprints within Hamming distance `radius`.

    Not every matching pair gets a direct edge, but the connected components are exact.
    """
    masks, weights = _partition_bits(distinct_df.count(), radius, tile_size)
    popcounts = (
        F.bit_count(F.col("fingerprint").bitwiseAND(mask)).cast("long")
        for mask in masks
    )
    popcounts_df = distinct_df.withColumn(
        "counts", sum(n * w for n, w in zip(popcounts, weights))
    )
    sized_df = with_key_totals(
        popcounts_df, ["counts"], "fingerprint", size=(F.count("*"), F.sum)
    )
    tile_index = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / tile_size))
    tile_key = F.struct("counts", tile_index.alias("number")).alias("tile")
    grouped_df = sized_df.groupBy(tile_key).agg(
        F.collect_list("fingerprint").alias("own")
    )
    tiles_df = materialize(grouped_df, "tiles")

    offsets = F.from_json(
        F.lit(str(_neighbour_offsets(weights, radius))), "array<long>"
    )
    left_df = tiles_df.withColumn("step", F.explode(offsets))
    left_df = left_df.selectExpr("tile", "own", "tile.counts + step AS counts")
    right_df = tiles_df.selectExpr("tile.counts", "tile AS host", "own AS others")
    pairs_df = salted_join(left_df, right_df, ["counts"], "tile").filter("tile <= host")
    return pairs_df.select("own", "others").mapInArrow(
        partial(_compare_tiles, radius), EDGE_SCHEMA
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    tile_size: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's representative row in `first`."""
    if shingle_words < 1 or radius < 0 or tile_size < 1:
        raise ValueError(
            "shingle_words and tile_size must be positive, and radius not negative"
        )
    hashed_df = map_texts(
        docs.select(
            row_key(id_col, text_col).alias(ROW_KEY_COL),
            text_or_empty(text_col).alias("text"),
        ),
        F.col("text"),
        "fingerprint long",
        lambda texts: [(fingerprint(text, shingle_words),) for text in texts],
    )
    fingerprints_df = materialize(hashed_df.drop("text"), "simhashes")
    edges_df = link_fingerprints(
        fingerprints_df.select("fingerprint").distinct(), radius, tile_size
    )
    roots_df = component_roots(edges_df).withColumnRenamed("node", "fingerprint")
    members_df = salted_join(
        fingerprints_df, roots_df, ["fingerprint"], ROW_KEY_COL, "left"
    )
    members_df = members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    sort_key = F.struct(F.isnull(f"{ROW_KEY_COL}.id").alias("unnamed"), ROW_KEY_COL)
    return with_key_totals(
        members_df, ["root"], ROW_KEY_COL, first=(F.min(sort_key), F.min)
    )


def _partition_bits(
    num_fingerprints: int, radius: int, tile_size: int
) -> tuple[list[int], list[int]]:
    """Return a bit mask per fingerprint part and weights that pack the popcounts into one integer.

    Uses the fewest parts for which the largest popcount bucket is expected to fit in one tile.
    """
    for num_parts in range(1, _MAX_PARTS + 1):
        bounds = list(pairwise(64 * part // num_parts for part in range(num_parts + 1)))
        widths = [high - low for low, high in bounds]
        max_bucket_fraction = math.prod(
            math.comb(width, width // 2) / 2**width for width in widths
        )
        weights = [(max(widths) + radius + 1) ** part for part in range(num_parts)]
        if (
            num_fingerprints * max_bucket_fraction <= tile_size
            or 2 * len(_neighbour_offsets(weights, radius)) > _MAX_NEIGHBOURS
        ):
            break
    masks = np.array([2**high - 2**low for low, high in bounds], np.uint64)
    return masks.view(np.int64).tolist(), weights


def _neighbour_offsets(weights: list[int], radius: int) -> list[int]:
    """Return the non-negative changes in packed popcount from flipping at most `radius` bits."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * weight
            for offset in offsets
            for weight in weights
            for sign in (1, -1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each pair of tiles in blocks that fit in the CPU cache, yielding edges for matches."""
    for batch in batches:
        for tile_pair in zip(batch["own"], batch["others"]):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            block_rows = max(1, _PAIR_BATCH_SIZE // len(right))
            matches = []
            for start in range(0, len(left), block_rows):
                differences = (left[start : start + block_rows, None] ^ right).view(
                    np.uint64
                )
                block_matches = np.flatnonzero(np.bitwise_count(differences) <= radius)
                matches.append(block_matches + start * len(right))
            left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
            if len(left_indices):
                yield to_star_edges(left[left_indices], right[right_indices])
