"""Helpers for comparing DataFrames with expected rows, DuckDB queries and brute-force results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from termwatch.schemas import TABLE_SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the source tables in a folder."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in ascending order, nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or "*")).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def compute_pairwise_auc(targets: ArrayLike, scores: ArrayLike) -> float:
    """Compute ROC AUC by comparing every positive example with every negative one."""
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    score_diffs = scores[targets == 1, None] - scores[None, targets == 0]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a 1e-9 relative tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(_flatten_list_columns(actual)), _sort_table(
        _flatten_list_columns(expected)
    )
    assert actual.schema.types == expected.schema.types
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(expected_column.is_null()), name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_column.equals(expected_column), name


def _flatten_list_columns(table: pa.Table) -> pa.Table:
    """Replace each list column with one column per list index."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            max_length = pc.max(pc.list_value_length(column)).as_py() or 0
            columns.update(
                {f"{name}_{i}": pc.list_element(column, i) for i in range(max_length)}
            )
        else:
            columns[name] = column
    return pa.table(columns)


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(non_float_columns + rounded_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
