"""A classifier for a few categorical features that trains in a single pass."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MODEL_SCHEMA = (
    "names array<string>, levels array<int>, rates array<double>, base_rate double"
)


@dataclass(frozen=True)
class RateModel:
    """The smoothed positive rate for every combination of feature values.

    `features` maps each column, most informative first, to its number of levels; feature values
    are zero-based. Training is one aggregation that returns at most one row per combination,
    and scoring is an array lookup, so neither shuffles the input rows. `base_rate` is the
    overall positive rate.
    """

    features: Mapping[str, int]
    rates: tuple[float, ...]
    base_rate: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, int],
        prior_weight: float = 10,
        max_product_weight: float = 200,
    ) -> Self:
        """Fit the model on the rows with a non-null `label`.

        Within a combination, each product's rows are down-weighted to a total below
        `max_product_weight`, so that one high-volume product can't dominate. Each rate is
        shrunk towards the rate of the same combination without its last feature, using
        `prior_weight` as a pseudocount. With no labelled rows, every rate is 0.5.
        """
        row_weight = max_product_weight / (max_product_weight + F.col("n"))
        cells = (
            df.filter("label IS NOT NULL")
            .groupBy(_cell_index(features).alias("cell"), "product_id")
            .agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
            .withColumns(
                {
                    "seen": row_weight * F.col("n"),
                    "positive": row_weight * F.col("ones"),
                }
            )
            .groupBy("cell")
            .agg(
                *(F.sum(name).alias(name) for name in ("n", "ones", "seen", "positive"))
            )
            .collect()
        )
        shape = tuple(features.values())
        totals = np.zeros(shape)
        positives = np.zeros(shape)
        for row in cells:
            totals.flat[row.cell], positives.flat[row.cell] = row.seen, row.positive
        rates = 0.5
        for depth in range(len(shape) + 1):
            trailing_axes = tuple(range(depth, len(shape)))
            smoothed_positives = (
                positives.sum(trailing_axes, keepdims=True) + prior_weight * rates
            )
            rates = smoothed_positives / (
                totals.sum(trailing_axes, keepdims=True) + prior_weight
            )
        base_rate = (
            sum(row.ones for row in cells) / sum(row.n for row in cells)
            if cells
            else 0.5
        )
        return cls(dict(features), tuple(rates.ravel().tolist()), base_rate)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = spark.read.schema(_MODEL_SCHEMA).json(path).first()
        return cls(
            dict(zip(saved.names, saved.levels)), tuple(saved.rates), saved.base_rate
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single JSON record."""
        spark.range(1, numPartitions=1).select(
            F.lit(list(self.features)).alias("names"),
            F.lit(list(self.features.values())).alias("levels"),
            self._rate_array().alias("rates"),
            F.lit(self.base_rate).alias("base_rate"),
        ).write.json(path)

    def probability(self) -> Column:
        """Return the probability of label 1 as an expression over the feature columns."""
        return F.get(self._rate_array(), _cell_index(self.features))

    def _rate_array(self) -> Column:
        return F.expr(f"array({', '.join(f'{rate!r}D' for rate in self.rates)})")


def _cell_index(features: Mapping[str, int]) -> Column:
    """Return the row-major flat index of a feature combination (last feature varies fastest)."""
    levels = list(features.values())
    strides = (math.prod(levels[index + 1 :]) for index in range(len(levels)))
    return sum(F.col(name) * stride for name, stride in zip(features, strides))
