"""Skew-resistant window operations that distribute each ordered series across tasks.

`Window.partitionBy(product)` limits parallelism to the number of products, and the largest one
dominates the run time. Fixed time buckets don't help when a single hour is very large. `Slices`
range-partitions on the full sort key (keys, then ordering columns) at sampled quantiles, so
slices have similar row counts regardless of skew, and runs one task per slice. Windows are
evaluated within slices, and the small amount of cross-boundary state is propagated exactly.

Slice boundaries are literals in the query plan, so slice assignment is deterministic across task
retries. A poor sample can unbalance the slices but never changes the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickloom.operators.running import RunningAggregate

SLICE_COL = "_slice"

MIN_ROWS_SETTING = "spark.tickloom.slices.minRows"
MAX_ROWS_SETTING = "spark.tickloom.slices.maxRows"
DEFAULT_MIN_ROWS = 4_096
DEFAULT_MAX_ROWS = 4_000_000
MAX_SLICES = 2**18

_SAMPLES_PER_SLICE = 256
_MAX_SAMPLE = 2**23
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Slices:
    """A range partitioning of rows sorted by `keys`, then `order` (ascending, nulls first).

    Each distinct value of `keys` identifies one series. `cuts` holds the JSON-encoded lower bound
    of every slice except the first.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        row_count: int | None = None,
        max_rows: float = math.inf,
    ) -> Self:
        """Compute slice boundaries from a sample of `df`, reading only the sort columns.

        The result applies to any DataFrame with those columns, so fit on a plain scan rather than
        on an aggregate of it. Pass an upper bound as `row_count` to avoid counting `df`. The
        unfiltered table's count is sufficient, and is available from Parquet metadata. For
        memory-intensive operations, `max_rows` lowers the session's row limit per slice.
        """
        row_count = df.count() if row_count is None else row_count
        num_slices = _slice_count(df.sparkSession, row_count, max_rows)
        if num_slices == 1:
            return cls(tuple(keys), tuple(order_cols), ())
        sample_size = min(num_slices * _SAMPLES_PER_SLICE, _MAX_SAMPLE, row_count)
        stride = math.ceil(sample_size / MAX_SLICES)
        quantiles = _as_json(
            df.select(*keys, *order_cols)
            .sample(sample_size / row_count, seed=0)
            .repartition(1)
            .sortWithinPartitions(*keys, *order_cols)
            .filter(f"monotonically_increasing_id() % {stride} = 0")
        )
        boundary_indices = sorted(
            {i * len(quantiles) // num_slices for i in range(num_slices)} - {0}
        )
        return cls(
            tuple(keys),
            tuple(order_cols),
            tuple(quantiles[i] for i in boundary_indices),
        )

    @classmethod
    def at(cls, boundaries: DataFrame) -> Self:
        """Slice a single series at explicit boundaries, which must be few enough to collect."""
        return cls(
            (),
            tuple(boundaries.columns),
            _as_json(boundaries.orderBy(*boundaries.columns)),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a column with each row's slice id.

        Uses a binary search unrolled into one projection per level, which stays within codegen
        and embeds each boundary in the plan only once.
        """
        slice_id = F.col(SLICE_COL)
        assigned = df.withColumns(
            {"_place": F.struct(*self.keys, *self.order), SLICE_COL: F.lit(0)}
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = self._literal(self.cuts[2**level - 1 :: 2 ** (level + 1)], df)
            branch_bit = F.when(
                F.get(pivots, slice_id) <= F.col("_place"), 1
            ).otherwise(0)
            assigned = assigned.withColumn(SLICE_COL, slice_id * 2 + branch_bit)
        return assigned.drop("_place")

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per slice. `df` must already have slice ids."""
        return df.repartitionById(len(self.cuts) + 1, SLICE_COL)

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate, equivalent to evaluating it over each full series.

        `df` is evaluated twice. The second pass only computes per-slice partial aggregates.
        """
        named_aggs = aggregates.items()
        segment_keys = [SLICE_COL, *self.keys]
        inputs = df.withColumns({name: agg.value for name, agg in named_aggs})
        local_cols = {
            name: agg.within_slice(name, segment_keys, self.order)
            for name, agg in named_aggs
        }
        merged_cols = {
            name: agg.merge(F.col(name), F.col("_carried")[name])
            for name, agg in named_aggs
        }
        return (
            self.shuffle(self.assign(inputs))
            .withColumns(local_cols)
            .join(
                self._carries(inputs, aggregates),
                F.struct(*segment_keys) == F.col("_piece"),
                "left",
            )
            .withColumns(merged_cols)
            .drop(SLICE_COL, "_piece", "_carried")
        )

    def nearby(
        self,
        df: DataFrame,
        max_offset: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add window columns that read at most `max_offset` preceding and following rows.

        Interior rows are computed within their slice. Rows near a boundary are computed in a
        second, small window over just the slice edges, which includes all their neighbours.
        """
        segment_window = Window.partitionBy(SLICE_COL, *self.keys).orderBy(*self.order)
        full_frame = segment_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_num = F.row_number().over(segment_window)
        edge_distance = F.least(row_num, F.count("*").over(full_frame) - row_num + 1)
        partitioned = self.shuffle(self.assign(df))
        interior_rows = partitioned.withColumns(
            {"_depth": edge_distance, **build_columns(segment_window)}
        ).filter(f"_depth > {max_offset}")
        edge_rows = (
            partitioned.withColumn("_depth", edge_distance)
            .filter(f"_depth <= {2 * max_offset}")
            .withColumns(
                dict(build_columns(Window.partitionBy(*self.keys).orderBy(*self.order)))
            )
            .filter(f"_depth <= {max_offset}")
        )
        return interior_rows.unionByName(edge_rows).drop(SLICE_COL, "_depth")

    def _carries(
        self, inputs: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the carry-over state for each segment of a split series from its other segments.

        Each boundary splits one series and has a segment on either side, so the result has at most
        two rows per boundary and is safe to broadcast.
        """
        named_aggs = aggregates.items()
        segment_keys = [SLICE_COL, *self.keys]
        boundary_segments = (
            inputs.sparkSession.range(1, numPartitions=1)
            .select(F.posexplode(self._literal(self.cuts, inputs)))
            .selectExpr(
                f"explode(array(pos, pos + 1)) AS {SLICE_COL}",
                "col.*",
                "true AS _is_cut",
            )
        )
        partials = (
            self.assign(inputs.filter(reduce(or_, map(F.isnotnull, aggregates))))
            .unionByName(boundary_segments, allowMissingColumns=True)
            .groupBy(*segment_keys)
            .agg(
                F.max("_is_cut").alias("_is_cut"),
                *(agg.summarise(name).alias(name) for name, agg in named_aggs),
            )
            .filter("_is_cut")
        )
        carry_cols = (
            agg.across_slices(name, self.keys, [SLICE_COL]).alias(name)
            for name, agg in named_aggs
        )
        return F.broadcast(
            partials.select(
                F.struct(*segment_keys).alias("_piece"),
                F.struct(*carry_cols).alias("_carried"),
            )
        )

    def _literal(self, boundaries: Sequence[str], df: DataFrame) -> Column:
        """Return `boundaries` as a constant array of structs with the sort key schema of `df`."""
        sort_key_schema = StructType(
            [df.schema[name] for name in (*self.keys, *self.order)]
        )
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(sort_key_schema),
            _JSON_OPTIONS,
        )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition bounded-size groups by `keys`, using the slice count as the partition count."""
    return df.repartition(_slice_count(df.sparkSession, row_count, math.inf), *keys)


def _as_json(boundaries: DataFrame) -> tuple[str, ...]:
    json_rows = boundaries.select(F.to_json(F.struct("*"), _JSON_OPTIONS))
    return tuple(text for (text,) in json_rows.collect())


def _slice_count(spark: SparkSession, row_count: int, max_rows: float) -> int:
    """Return the slice count: enough per core to respect `max_rows`, or fewer for small inputs."""
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    max_rows = min(
        max_rows, int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
    )
    cores = spark.sparkContext.defaultParallelism
    target_slices = cores * math.ceil(row_count / (cores * max_rows))
    return max(1, min(target_slices, row_count // min_rows, MAX_SLICES))
