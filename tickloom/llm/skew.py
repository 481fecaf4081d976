"""Salted aggregations and joins that tolerate arbitrary key skew.

The number of salts equals the number of shuffle partitions. A key's data is replicated only to the
salts that occur with that key, so rare keys avoid replication while hot keys are spread across many
tasks. Data shuffled by the unsalted key has at most one row per key and salt.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_COL = "_salt"

# A partial aggregate computed per salt, and the function that merges the partials for a key.
AggregateSpec = tuple[Column, Callable[[str], Column]]


def with_key_totals(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-key aggregates to each row. Keys must be non-null; `df` is evaluated twice."""
    salted_df = _add_salt(df, spread_by)
    key_window = Window.partitionBy(*keys)
    totals_df = (
        salted_df.groupBy(*keys, _SALT_COL)
        .agg(*(partial.alias(name) for name, (partial, _) in aggregates.items()))
        .withColumns(
            {
                name: merge(name).over(key_window)
                for name, (_, merge) in aggregates.items()
            }
        )
    )
    return salted_df.join(totals_df, [*keys, _SALT_COL]).drop(_SALT_COL)


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join. `skewed_df` has the hot keys and is evaluated twice."""
    salted_df = _add_salt(skewed_df, spread_by)
    replicated_df = other_df.join(
        salted_df.select(*keys, _SALT_COL).distinct(), list(keys)
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COL], how).drop(_SALT_COL)


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a salt column by hashing `spread_by`, so it is deterministic across task retries."""
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(_SALT_COL, F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
