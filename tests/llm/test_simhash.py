"""Tests that SimHash fingerprints match the reference and tile pruning preserves connectivity."""

import random

import pyarrow as pa
import pytest
import xxhash

from tests.compare import sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.components import component_roots
from tickloom.llm.corpus import read_documents
from tickloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)

LONG_TEXT = generate_text(1, 400)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    (3, LONG_TEXT),
    (3, LONG_TEXT),
    (3, LONG_TEXT + " The end."),
    (1, "The start. " + LONG_TEXT.upper()),
    (None, LONG_TEXT),
    (2, generate_text(2, 50)),
    (2, generate_text(2, 50)),
    (None, generate_text(3, 50)),
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows):
    rows = sort_rows(rows)
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = brute_force_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return [
        (row[0], value, rows[label][0])
        for row, value, label in zip(rows, fingerprints, labels)
    ]


def test_long_text_is_hashed_without_truncation():
    text = generate_text(5, 5000) + " again and" * 20_000
    assert fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius, tile_size", [(3, 4096), (3, 2), (6, 12), (0, 5)])
def test_tiling_preserves_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
        )
        values.append(rng.choice(values) ^ flip_mask)
    signed = sorted({value - (value >> 63 << 64) for value in values})

    def is_within_radius(a, b):
        return ((signed[a] ^ signed[b]) % 2**64).bit_count() <= radius

    labels = brute_force_components(len(signed), is_within_radius)
    fingerprints_df = table(
        spark, [(value,) for value in signed], fingerprint=pa.int64()
    )
    roots_df = component_roots(link_fingerprints(fingerprints_df, radius, tile_size))
    assert collect_sorted(roots_df) == [
        (signed[i], signed[root]) for i, root in enumerate(labels) if i != root
    ]


def test_groups_match_brute_force_on_edge_cases(spark):
    groups = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, ROWS))
    ).collect()
    actual = [(doc_id, value % 2**64, component) for doc_id, value, component in groups]
    assert sort_rows(actual) == sort_rows(brute_force(ROWS))
    assert sum(component == 1 for _, _, component in actual) == 5


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, ROWS))
    ).collect()
    assert preserves_conflicting_columns(deduplicated)
    expected = {(component,) for _, _, component in brute_force(ROWS)}
    assert sort_rows((row.doc_id,) for row in deduplicated) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, recorded):
    expected = brute_force(
        collect_sorted(read_documents(spark, recorded), "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]
    assert collect_sorted(queries.simhash_dedup(spark, recorded)) == expected_hex
