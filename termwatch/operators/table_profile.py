"""Generic table profiling: size, missing values, duplicate rows and row previews."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from termwatch.functions import literal, named, quoted, stacked


def profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile each table and union the results, with ``table_name`` as the first column."""
    return reduce(
        DataFrame.unionByName,
        (
            profile_fn(df).selectExpr(f"{literal(name)} AS table_name", "*")
            for name, df in tables.items()
        ),
    )


def null_counts(rows: DataFrame) -> DataFrame:
    """Count missing values and blank strings (empty or all spaces) per column, in one pass."""
    count_exprs = {"row_count": "count(*)"}
    for i, field in enumerate(rows.schema):
        is_string = isinstance(field.dataType, StringType)
        count_exprs[f"missing_{i}"] = f"count_if({_build_is_missing_expr(field)})"
        count_exprs[f"blank_{i}"] = (
            f"count_if(trim({quoted(field.name)}) = '')" if is_string else "0L"
        )
    unpivot_expr = stacked(
        ["column_name", "row_count", "missing_count", "blank_count"],
        (
            [literal(name), "row_count", f"missing_{i}", f"blank_{i}"]
            for i, name in enumerate(rows.columns)
        ),
    )
    return (
        rows.agg(*named(**count_exprs))
        .select(unpivot_expr)
        .selectExpr("*", "try_divide(missing_count, row_count) AS missing_share")
    )


def overview(rows: DataFrame) -> DataFrame:
    """Return a one-row summary of the table's size, missing cells and duplicate rows."""
    num_columns = len(rows.columns)
    missing_per_row = " + ".join(
        f"int({_build_is_missing_expr(field)})" for field in rows.schema
    )
    return (
        rows.groupBy(*map(quoted, rows.columns))
        .agg(*named(_copies="count(*)"))
        .selectExpr(
            "coalesce(sum(_copies), 0) AS row_count",
            f"{num_columns} AS column_count",
            f"coalesce(sum(_copies * ({missing_per_row})), 0) AS missing_cells",
            f"sum(_copies * ({missing_per_row})) / sum(_copies * {num_columns}) AS missing_share",
            "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
            "count_if(_copies > 1) AS duplicated_groups",
        )
    )


def missing_patterns(rows: DataFrame) -> DataFrame:
    """Count the rows for each combination of columns that are missing together."""
    fields = sorted(rows.schema, key=lambda field: field.name)
    missing_flags = {
        f"gap_{i}": _build_is_missing_expr(field) for i, field in enumerate(fields)
    }
    name_exprs = (
        f"if({flag}, {literal(field.name)}, NULL)"
        for flag, field in zip(missing_flags, fields)
    )
    patterns_df = rows.groupBy(*named(**missing_flags)).agg(
        *named(row_count="count(*)")
    )
    total_rows = patterns_df.selectExpr("sum(row_count)").scalar()
    return patterns_df.selectExpr(
        f"concat_ws(',', {', '.join(name_exprs)}) AS missing_columns",
        f"{' + '.join(f'int({flag})' for flag in missing_flags)} AS missing_count",
        "row_count",
    ).withColumn("row_share", F.try_divide("row_count", total_rows))


def preview_rows(
    rows: DataFrame, order_by: Sequence[str], num_rows: int = 5
) -> DataFrame:
    """Return the first rows, numbered by ``row_no``. Other columns break ties for determinism."""
    sort_columns = [
        quoted(c) for c in (*order_by, *(c for c in rows.columns if c not in order_by))
    ]
    return (
        rows.orderBy(*sort_columns)
        .limit(num_rows)
        .selectExpr(
            f"sort_array(collect_list(struct({', '.join(sort_columns)}))) AS first_rows"
        )
        .selectExpr("posexplode(first_rows) AS (position, cells)")
        .selectExpr(
            "position + 1 AS row_no", *(f"cells.{quoted(c)}" for c in rows.columns)
        )
    )


def _build_is_missing_expr(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"
