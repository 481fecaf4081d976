"""Helpers for collecting and comparing test results."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("ticks", "staged_ticks", "feed_frames", "feed_requests", "listed_products")


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given column expressions (all columns by default) as sorted tuples."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables of a dataset."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, comparing floats to nine significant digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual = _sort_table(actual)
        expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type or pa.types.is_list(
            actual_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors can't misalign rows."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
