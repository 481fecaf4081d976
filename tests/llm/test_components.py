"""Tests for connected components and for salted joins and aggregations on skewed keys."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from tests.llm.samples import brute_force_components, table
from tickloom.llm.components import component_roots, local_roots
from tickloom.llm.skew import salted_join, with_key_totals


@given(st.sets(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=20))
def test_local_roots_match_brute_force(edges):
    left, right = np.array(list(edges), int).reshape(-1, 2).T
    expected = brute_force_components(
        15, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert local_roots(15, left, right).tolist() == expected


def test_finds_components_across_partitions(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    configure("spark.sql.execution.arrow.maxBytesPerBatch", 1)
    rng = random.Random(3)
    chain = rng.sample(range(40), 40)
    edges = {*zip(chain, chain[1:]), *((99, leaf) for leaf in range(40, 70)), (75, 75)}
    edges |= {(rng.randrange(70, 99), rng.randrange(70, 99)) for _ in range(20)}
    labels = brute_force_components(
        100, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    roots_df = component_roots(
        table(spark, list(edges), node=pa.int64(), neighbour=pa.int64())
    )
    assert collect_sorted(roots_df) == [
        (node, root) for node, root in enumerate(labels) if node != root
    ]


def test_salting_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 24)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS key")
    totals_df = with_key_totals(df, ["key"], "id", size=(F.count("*"), F.sum))
    joined_df = salted_join(
        df, df.groupBy("key").agg(F.count("*").alias("size")), ["key"], "id"
    )
    for result_df in (totals_df, joined_df):
        actual = collect_sorted(result_df, "id", "size", "spark_partition_id()")
        assert [size for _, size, _ in actual] == [2000] * 2000 + [1] * 1000
        assert np.bincount([partition_id for _, _, partition_id in actual]).max() < 600
