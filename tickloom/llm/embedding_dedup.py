"""Embedding deduplication using p-stable LSH (Datar et al., 2004) and exact cosine similarity.

Unit vectors with cosine similarity c have Euclidean distance sqrt(2 - 2c). Each hash table buckets
them by a few quantised Gaussian projections, and only vectors that share a bucket are compared.
Identical vectors are deduplicated first, and oversized buckets are split into tiles that are
compared in separate tasks. Tasks emit counts and one edge per vector, never the full set of pairs.

Shuffling a vector costs as much as computing a thousand similarities in a matrix product. Buckets
are therefore as coarse as the tile size allows, which gives the same recall with far fewer tables.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.components import component_roots, local_roots
from tickloom.llm.rows import hash128
from tickloom.llm.skew import salted_join, with_key_totals
from tickloom.operators.lookup import join_lookup
from tickloom.sources.scratch import materialize

_BUCKET_WIDTH_IN_RADII = 4
_GRID = 2.0**18
_VECTOR_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 2**18
_STRIP_HEIGHT = 128
_SAMPLES_PER_TILE = 64


class LshTables:
    """LSH tables sized to find a pair at the similarity threshold with probability `recall`.

    Larger groups get more projections per table, so that a vector collides with at most
    `max_collisions` unrelated vectors in an average bucket, and more tables to maintain recall.
    More similar pairs are found with higher probability.
    """

    def __init__(
        self,
        threshold: float,
        recall: float,
        group_size: int,
        max_collisions: float,
        seed: int,
    ) -> None:
        radius = max(math.sqrt(2 - 2 * threshold), 0.01)
        self.width = _BUCKET_WIDTH_IN_RADII * radius
        self.seed = seed
        p_near = self._same_slot(radius)
        p_far = self._same_slot(math.sqrt(2))
        self.depth = max(1, math.ceil(math.log(max_collisions / group_size, p_far)))
        self.count = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**self.depth)))
        self._drawn: dict[int, tuple[np.ndarray, ...]] = {}

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each unit vector in each table.

        Both operands of the projection are rounded to integers, so sums are exact in any order.
        This makes bucket assignment deterministic across batches, machines and task retries.
        """
        directions, offsets, multipliers = self._draw(unit_vectors.shape[1])
        projected = np.rint(unit_vectors * _GRID) @ directions / _GRID**2
        slots = np.floor(projected / self.width + offsets).astype(np.int64)
        return slots.reshape(len(unit_vectors), self.count, self.depth) @ multipliers

    def _draw(self, dimensions: int) -> tuple[np.ndarray, ...]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng(self.seed)
            num_projections = self.count * self.depth
            directions = np.rint(
                rng.standard_normal((dimensions, num_projections)) * _GRID
            )
            multipliers = rng.integers(2**63, size=self.depth)
            self._drawn = {
                dimensions: (directions, rng.random(num_projections), multipliers)
            }
        return self._drawn[dimensions]

    def _same_slot(self, distance: float) -> float:
        """Return the single-projection collision probability for two vectors at this distance."""
        ratio = self.width / distance
        tail = math.sqrt(2 / math.pi) / ratio * math.expm1(-(ratio**2) / 2)
        return math.erf(ratio / math.sqrt(2)) + tail


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    tile_size: int = 2048,
    seed: int = 42,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = "label",
) -> DataFrame:
    """Return id, n_links, component_id (the smallest id in the component) and kept for each row.

    Vectors with the same group and dimension are linked if they share a bucket and their cosine
    similarity, in double precision, is at least `threshold`. Without `group_col`, all vectors
    form one group.

    A vector has no links if its group is null, or if it is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows each get an output row and link to each other, and
    all rows whose id equals component_id are kept. component_id is null only if every id in the
    component is null. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and tile_size > 0):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1) and tile_size positive"
        )
    group = F.col(group_col) if group_col else F.lit(0)
    vector = F.col(vector_col)
    keyed_df = vectors.select(
        F.col(id_col).alias("id"),
        F.struct(group.alias("group"), F.size(vector).alias("length")).alias("scope"),
        vector.alias("vector"),
        F.when(
            group.isNotNull() & _is_finite_nonzero(vector), hash128(group, vector)
        ).alias("content"),
    )
    valid_df = keyed_df.filter("content IS NOT NULL")
    distinct_df = valid_df.groupBy("content").agg(
        F.first("scope").alias("scope"),
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    max_group_size = nodes_df.groupBy("scope").count().agg(F.max("count")).first()[0]
    tables = LshTables(threshold, recall, max_group_size or 1, tile_size / 2, seed)
    matches_df = _tile_pairs(nodes_df, tables, tile_size).mapInArrow(
        partial(_compare_tiles, tables, threshold),
        "node long, neighbour long, links long",
    )
    edges_df = materialize(matches_df, "cosines")
    roots_df = (
        nodes_df.drop("scope", "vector")
        .join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(component_roots(edges_df.drop("links")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    components_df = with_key_totals(
        roots_df, ["root"], "node", component_id=(F.min("first_id"), F.min)
    )
    results_df = components_df.selectExpr(
        "content", "copies - 1 + nvl(links, 0) AS n_links", "component_id"
    )
    joined_df = salted_join(
        valid_df.select("id", "content"), results_df, ["content"], "id"
    )
    invalid_df = keyed_df.filter("content IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return (
        joined_df.drop("content")
        .unionByName(invalid_df)
        .selectExpr("id", "n_links", "component_id", "id <=> component_id AS kept")
        .withColumnRenamed("id", id_col)
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _tile_pairs(nodes: DataFrame, tables: LshTables, tile_size: int) -> DataFrame:
    """Return one row of members for each pair of tiles in a bucket, including self-pairs.

    Tile counts are estimated from a sample, which affects only load balancing.
    """

    @F.arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        codes = np.empty((len(vectors), tables.count), np.int64)
        for indices in _batch_by_dimension(dimensions, np.ones_like(dimensions)):
            codes[indices] = tables.buckets(_l2_normalise(vectors.take(indices)))
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * tables.count, codes.ravel()
        )

    def explode_buckets(df: DataFrame) -> DataFrame:
        exploded_df = df.select(
            "*", F.posexplode(compute_buckets("vector")).alias("table", "code")
        )
        return exploded_df.withColumn("code", F.xxhash64("scope", "code"))

    bucket_keys = ["table", "code"]
    sample_interval = max(1, tile_size // _SAMPLES_PER_TILE)
    oversized_buckets_df = (
        explode_buckets(
            nodes.filter(F.pmod("content.low", F.lit(sample_interval)) == 0)
        )
        .groupBy(*bucket_keys)
        .agg(F.ceil(F.count("*") * sample_interval / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    member = F.struct(
        "node", "copies", "vector", (F.col("tile") > F.col("other")).alias("second")
    )
    return (
        join_lookup(explode_buckets(nodes), oversized_buckets_df, bucket_keys, "left")
        .fillna({"tiles": 1})
        .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .groupBy(
            "code",
            "table",
            "scope",
            F.sort_array(F.array("tile", "other")).alias("pair"),
        )
        .agg(F.collect_list(member).alias("members"))
        .filter(F.size("members") > 1)
        .selectExpr("table", "pair[0] = pair[1] AS is_one_tile", "members")
    )


def _compare_tiles(
    tables: LshTables, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the vectors in each tile pair, batching small buckets of the same dimension."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        dimensions = (
            pc.list_element(batch["members"], 0)
            .field("vector")
            .value_lengths()
            .to_numpy()
        )
        for indices in _batch_by_dimension(dimensions, sizes):
            table, is_one_tile, members = batch.take(indices).columns
            nodes, copies, vectors, second_tile_flags = members.flatten().flatten()
            unit_vectors = _l2_normalise(vectors)
            in_second_tile = second_tile_flags.to_numpy(zero_copy_only=False)
            pair_blocks = _find_similar_pairs(
                unit_vectors,
                sizes[indices],
                in_second_tile,
                is_one_tile.to_pylist(),
                threshold,
            )
            for pairs in _rebatch_pairs(pair_blocks):
                has_match = np.bincount(pairs.ravel(), minlength=len(unit_vectors)) > 0
                reindexed_pairs = (np.cumsum(has_match) - 1)[pairs]
                table_indices = np.repeat(table.to_numpy(), sizes[indices])[has_match]
                pairs = _drop_seen_pairs(
                    reindexed_pairs,
                    tables.buckets(unit_vectors[has_match]),
                    table_indices,
                )
                yield _summarise_components(
                    nodes.to_numpy()[has_match], copies.to_numpy()[has_match], *pairs
                )


def _batch_by_dimension(
    dimensions: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield row indices grouped by dimension, in batches of about _VECTOR_BATCH_SIZE vectors."""
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        batch_ids = np.cumsum(sizes[indices]) // _VECTOR_BATCH_SIZE
        yield from np.split(indices, np.flatnonzero(np.diff(batch_ids)) + 1)


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    sizes: np.ndarray,
    in_second_tile: np.ndarray,
    one_tile_flags: list[bool],
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield the similar pairs in each group of `sizes` vectors, within one tile or across two.

    The similarity matrix is computed in row blocks so that a tile of near-duplicates fits in memory.
    """
    for members, is_one_tile in zip(
        np.split(np.arange(len(unit_vectors)), np.cumsum(sizes)), one_tile_flags
    ):
        rows = members[~in_second_tile[members]]
        columns = rows if is_one_tile else members[in_second_tile[members]]
        right_vectors = unit_vectors[columns]
        for row_start in range(0, len(rows), _STRIP_HEIGHT):
            col_start = row_start if is_one_tile else 0
            is_similar = (
                unit_vectors[rows[row_start : row_start + _STRIP_HEIGHT]]
                @ right_vectors[col_start:].T
                >= threshold
            )
            left, right = np.divmod(np.flatnonzero(is_similar), is_similar.shape[1])
            if is_one_tile:
                left, right = left[left < right], right[left < right]
            if len(left):
                yield np.array([rows[row_start + left], columns[col_start + right]])


def _rebatch_pairs(pair_blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup pairs into batches of about _PAIR_BATCH_SIZE."""
    buffer, num_pairs = [], 0
    for pairs in pair_blocks:
        buffer.append(pairs)
        num_pairs += pairs.shape[1]
        if num_pairs >= _PAIR_BATCH_SIZE:
            yield np.hstack(buffer)
            buffer, num_pairs = [], 0
    if buffer:
        yield np.hstack(buffer)


def _l2_normalise(vectors: pa.Array) -> np.ndarray:
    """L2-normalise vectors of equal dimension, scaling first to avoid overflow and underflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _drop_seen_pairs(
    pairs: np.ndarray, buckets: np.ndarray, table_indices: np.ndarray
) -> np.ndarray:
    """Drop pairs that share a bucket in an earlier table, so that each pair is counted once."""
    for table, codes in enumerate(buckets.T[: table_indices.max()]):
        left, right = pairs
        pairs = pairs.compress(
            (codes[left] != codes[right]) | (table_indices <= table)[left], axis=1
        )
    return pairs


def _summarise_components(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node's local component root and the number of rows it links to."""
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[local_roots(len(nodes), left, right)]
    return pa.record_batch(
        {"node": nodes, "neighbour": roots, "links": link_counts}
    ).filter(link_counts > 0)
