"""Helpers for applying Python functions to texts on the executors with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.llm.rows import unique_column_name
from tickloom.operators.placement import with_column_once

CHUNK_BYTES = 2**21


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, so each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(model))


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Group texts into slices of about CHUNK_BYTES. An oversized text stays whole in its slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    chunk_starts = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)]))


def map_texts(
    df: DataFrame,
    text: Column,
    schema_ddl: str,
    func: Callable[[list[bytes]], Iterable[tuple]],
) -> DataFrame:
    """Add the columns in `schema_ddl` without a shuffle. Only the text is serialized to Python.

    `func` takes a chunk of UTF-8 texts and returns one tuple of column values per text.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield pa.array(list(func(texts[chunk].to_pylist())), arrow_type)

    result_col = unique_column_name(df, "_computed")
    return (
        with_column_once(df, result_col, process_batches(text.cast("binary")))
        .drop(*schema.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


class _PickledWithCode:
    """A cloudpickle wrapper that unpickles to the wrapped value.

    A plain broadcast would require the value's class to be installed on the executors.
    """

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
