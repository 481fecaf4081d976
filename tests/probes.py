"""Test helper for measuring how many times a job evaluates its input."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class ReadCounter:
    """Counts the rows Spark reads from instrumented DataFrames, including recomputation."""

    def __init__(self, spark: SparkSession) -> None:
        self._total = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._total.value

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self._total

        def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)
