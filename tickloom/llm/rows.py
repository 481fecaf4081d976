"""Helpers for reading input rows and joining results back to them.

Operators work on narrow intermediate DataFrames to avoid conflicts with the caller's other columns.
Those pass through unchanged, except that a result column replaces an input column of the same name.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.sources.scratch import materialize

ROW_KEY_COL = "row"


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster `lower` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def hash128(*cols: Column) -> Column:
    """Return a 128-bit hash. A 64-bit hash would have collisions among a large corpus's lines."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build an (id, version) struct that distinguishes documents with duplicate or null ids."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("version")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join `results_df` to `df`, matching its ROW_KEY_COL against `key`.

    The join key is wrapped in a struct so that no adjacent operator reuses the join's partitioning.
    This lets adaptive query execution split partitions skewed by heavily duplicated rows.
    """
    key_col = unique_column_name(df, "_row")
    keyed_results_df = results_df.withColumn(key_col, F.struct(ROW_KEY_COL)).drop(
        ROW_KEY_COL
    )
    return (
        df.withColumn(key_col, F.struct(key.alias(ROW_KEY_COL)))
        .drop(*results_df.drop(ROW_KEY_COL).columns)
        .join(keyed_results_df, key_col, "left")
        .drop(key_col)
    )


def select_one_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Select one row per ROW_KEY_COL value in `keys_df`, deduplicating before the shuffle."""
    key_col = unique_column_name(df, "_row")
    row_number_col = unique_column_name(df, "_place")
    return (
        # Match the key types so the join needs no cast and can reuse the window's partitioning.
        df.withColumn(key_col, key.cast(keys_df.schema[ROW_KEY_COL].dataType))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(keys_df.select(F.col(ROW_KEY_COL).alias(key_col)).distinct(), key_col)
        .drop(key_col, row_number_col)
    )


def flag_one_per_key(df: DataFrame, key: Column, flag_col: str) -> DataFrame:
    """Set `flag_col` to true for exactly one row per key, without shuffling full rows by key.

    Rows are assigned ids and materialized first, so the ids are stable across task retries.
    """
    row_id = F.monotonically_increasing_id().alias("number")
    numbered_df = materialize(
        df.select(key.alias(ROW_KEY_COL), row_id, F.struct("*").alias("all")), "ties"
    )
    min_ids_df = numbered_df.groupBy(ROW_KEY_COL).agg(F.min("number").alias("number"))
    return (
        numbered_df.drop(ROW_KEY_COL)
        .join(min_ids_df, "number", "left")
        .select(F.col("all").withField(flag_col, F.isnotnull(ROW_KEY_COL)).alias("all"))
        .select("all.*")
    )
