"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL for ``select`` and ``agg``, e.g. ``named(n="count(*)")``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def stacked(column_names: Sequence[str], rows: Iterable[Sequence[str]]) -> Column:
    """Build a ``stack`` call that expands each input row into the given rows of SQL expressions."""
    row_exprs = [", ".join(row) for row in rows]
    return F.expr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(column_names)})"
    )


def quoted(column_name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + column_name.replace("`", "``") + "`"


def literal(name: str) -> str:
    """Quote a table or column name as a SQL string literal."""
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def constants(values: Sequence, element_type: str) -> Column:
    """Build a constant array column from a single JSON literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return SQL for a safe division that yields 0 for a zero denominator or a null operand."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
