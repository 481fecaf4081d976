"""Tests LSH candidate generation and exact cosine matching against an all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import sort_rows, collect_sorted
from tests.llm.samples import brute_force_components, table, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.corpus import read_embeddings
from tickloom.llm.embedding_dedup import LshTables, near_duplicate_vectors


def make_embeddings_df(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*sorted(rows)))
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = ids[brute_force_components(len(rows), lambda a, b: adjacency[a, b])]
    return list(zip(ids, adjacency.sum(axis=1) - 1, roots, ids == roots))


@pytest.mark.parametrize("strangers", [0.1, 1024])
@pytest.mark.parametrize("group_size", [10, 10**4, 10**7])
def test_lsh_meets_recall_at_threshold_for_any_group_size(group_size, strangers):
    rng = np.random.default_rng(0)
    vectors = l2_normalise(rng.standard_normal((1500, 64)))
    tables = LshTables(0.93, 0.99, group_size, strangers, seed=1)
    buckets = tables.buckets(vectors)
    assert (buckets == tables.buckets(rotate_to_cosine(vectors, 0.93, rng))).any(
        axis=1
    ).mean() >= 0.97
    assert (buckets[1:] == buckets[:-1]).mean() <= 10 * strangers / group_size + 1e-5
    assert (tables.buckets(vectors[:1]) == buckets[:1]).all()


@pytest.mark.parametrize("tile_size", [512, 16])
def test_clusters_chains_and_duplicates_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalise(rng.standard_normal((40, 24)))
    cluster = rotate_to_cosine(np.tile(base_vectors[0], (60, 1)), 0.965, rng)
    chain = [base_vectors[1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.935, rng))
    below_threshold = rotate_to_cosine(base_vectors[2:20], 0.9299, rng)
    vectors = [
        *base_vectors,
        *cluster,
        *chain,
        *below_threshold,
        *cluster[:5],
        *(7 * base_vectors[20:24]),
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, rows), recall=0.99999, tile_size=tile_size
    )
    assert collect_sorted(result_df) == brute_force(rows)


def test_counts_each_pair_once_in_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    cluster = rotate_to_cosine(
        np.tile(l2_normalise(rng.standard_normal(24)), (3000, 1)), 0.9999, rng
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(cluster.tolist())]
    result_df = near_duplicate_vectors(make_embeddings_df(spark, rows), recall=0.99999)
    assert collect_sorted(result_df) == [
        (vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    rows += [
        (120, [1.0, 1.0], None),
        (121, [1.0, 1.0], None),
        (122, [1.0, 1.0, 0.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(2, [1e200, 1e200], 1), (1, [1e-200, 1e-200], 1), (None, [1.0, 1.1], 1)]
    rows += [(3, [1.0, 1.0], 2), (3, [1.0, 1.0], 2)]
    expected_duplicates = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 2, 1, False),
        *[(3, 1, 3, True)] * 2,
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(make_embeddings_df(spark, rows), "kept")
    )
    assert collect_sorted(result_df) == sort_rows(
        expected_singletons + expected_duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, recorded):
    expected = brute_force(collect_sorted(read_embeddings(spark, recorded)))
    assert collect_sorted(queries.embedding_dedup(spark, recorded)) == expected
