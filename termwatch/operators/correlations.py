"""Correlations between numeric columns, using pairwise-complete observations.

A pair's scope is the set of rows in which both columns are non-null. It depends only on which of
the two columns contain nulls, so most pairs share a scope and can reuse each column's standard
deviation and ranks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from termwatch.functions import literal, named, quoted, stacked
from termwatch.operators.joins import join_lookup_table
from termwatch.operators.ordering import add_running_totals
from termwatch.sources.scratch import materialize

# Indices of the columns that must be non-null for a row to be included.
Scope = tuple[int, ...]
PairScopes = Mapping[tuple[int, int], Scope]


def compute_correlations(
    df: DataFrame, columns: Sequence[str], spearman: bool = True
) -> DataFrame:
    """Compute ``pair_count``, ``pearson`` and, optionally, ``spearman`` for every column pair.

    A coefficient is null if either column is constant. After an initial scan for nulls, Pearson is
    a single aggregation over the raw values, and Spearman is the same aggregation over their ranks.
    """
    columns = sorted(columns)
    cast_exprs = {
        f"x{idx}": f"nanvl(double({quoted(name)}), NULL)"
        for idx, name in enumerate(columns)
    }
    numeric_df = df.select(*named(**cast_exprs))
    has_nulls = numeric_df.selectExpr(
        *(f"count({alias}) < count(*)" for alias in cast_exprs)
    ).first()
    pair_scopes = {
        pair: tuple(idx for idx in pair if has_nulls[idx])
        for pair in combinations(range(len(columns)), 2)
    }
    pearson_df = _compute_pearson(
        numeric_df,
        columns,
        pair_scopes,
        lambda at, scope: f"if({_not_null_predicate(scope)}, x{at}, NULL)",
    )
    if not spearman:
        return pearson_df
    spearman_df = _compute_pearson(
        _compute_ranks(numeric_df, pair_scopes), columns, pair_scopes, _rank_column_name
    )
    spearman_df = spearman_df.selectExpr("column_a", "column_b", "pearson AS spearman")
    return pearson_df.join(spearman_df, ["column_a", "column_b"])


def _compute_pearson(
    df: DataFrame,
    columns: Sequence[str],
    pair_scopes: PairScopes,
    value_expr: Callable[[int, Scope], str],
) -> DataFrame:
    """Compute the Pearson correlation of all pairs in a single aggregation.

    ``value_expr`` maps a column index and a scope to a SQL expression that is null outside the scope.
    """
    agg_aliases: dict[str, str] = {}

    def register_agg(agg_expr: str) -> str:
        return agg_aliases.setdefault(agg_expr, f"figure_{len(agg_aliases)}")

    def register_stddev(x: str) -> str:
        # Detect constant columns by their range, as rounding error can give them a tiny variance.
        return register_agg(f"if(min({x}) < max({x}), stddev_pop({x}), NULL)")

    pair_rows = []
    for (a, b), scope in pair_scopes.items():
        x, y = value_expr(a, scope), value_expr(b, scope)
        corr_expr = f"try_divide({register_agg(f'covar_pop({x}, {y})')}, {register_stddev(x)} * {register_stddev(y)})"
        pair_rows.append(
            [
                literal(columns[a]),
                literal(columns[b]),
                register_agg(f"count({x})"),
                corr_expr,
            ]
        )
    return (
        df.agg(*named(**{alias: agg_expr for agg_expr, alias in agg_aliases.items()}))
        .select(stacked(["column_a", "column_b", "pair_count", "ratio"], pair_rows))
        .selectExpr("*", "if(abs(ratio) > 1, sign(ratio), ratio) AS pearson")
        .drop("ratio")
    )


def _compute_ranks(numeric_df: DataFrame, pair_scopes: PairScopes) -> DataFrame:
    """Rank each row for every column and scope used by a pair, giving ties their average rank.

    Ranks are computed over distinct values, then attached to the rows with a single salted join.
    """
    scope_flags = {
        scope: f"in{_scope_suffix(scope)}"
        for scope in sorted(set(pair_scopes.values()))
    }
    unpivoted = materialize(
        numeric_df.select(
            "*", *named(row_id="monotonically_increasing_id()")
        ).selectExpr(
            "row_id",
            *(
                f"{_not_null_predicate(scope)} AS {flag}"
                for scope, flag in scope_flags.items()
            ),
            f"posexplode(array({', '.join(numeric_df.columns)})) AS (at, value)",
        ),
        "cells",
    )
    counts = (
        unpivoted.filter("value IS NOT NULL")
        .groupBy("at", "value")
        .agg(*named(**{flag: f"count_if({flag})" for flag in scope_flags.values()}))
    )
    ranks = add_running_totals(
        counts, ["at"], ["value"], **{flag: flag for flag in scope_flags.values()}
    )
    ranks = ranks.selectExpr(
        "at",
        "value",
        *(
            f"running_{flag} - {flag} / 2 AS rank_{flag}"
            for flag in scope_flags.values()
        ),
    )
    pivot_exprs = {
        _rank_column_name(
            idx, scope
        ): f"max(if(at = {idx} AND {flag}, rank_{flag}, NULL))"
        for pair, scope in pair_scopes.items()
        for idx in pair
        for flag in [scope_flags[scope]]
    }
    ranked = join_lookup_table(unpivoted, materialize(ranks, "ranks"), ["at", "value"])
    return ranked.groupBy("row_id").agg(*named(**pivot_exprs))


def _not_null_predicate(scope: Scope) -> str:
    return " AND ".join(f"x{idx} IS NOT NULL" for idx in scope) or "true"


def _rank_column_name(at: int, scope: Scope) -> str:
    return f"rank_of_{at}_in{_scope_suffix(scope)}"


def _scope_suffix(scope: Scope) -> str:
    return "".join(f"_{idx}" for idx in scope) or "_all"
