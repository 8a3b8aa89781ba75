"""Imputation and one-hot encoding of feature rows into numeric vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions import constants, literal, quoted
from termwatch.schemas import DEMOGRAPHIC_COLUMNS, NUMERIC_FEATURE_COLUMNS

Categories = Mapping[str, Sequence[str]]


class FeatureSlot(NamedTuple):
    """One position in a feature vector, with its name and source column."""

    name: str
    feature: str


def find_categories(
    df: DataFrame, columns: Sequence[str], max_categories: int | None = None
) -> Categories:
    """Return each column's sorted distinct values, dropping the first as the reference category.

    Set ``max_categories`` to fail fast on high-cardinality columns such as ids or free text.
    """
    if not columns:
        return {}
    distinct_df = (
        df.unpivot([], list(columns), "name", "value")
        .filter("value IS NOT NULL")
        .distinct()
    )
    if max_categories is not None and distinct_df.count() > max_categories:
        raise ValueError(
            f"{list(columns)} have more than {max_categories} different values"
        )
    sorted_rows = sorted(distinct_df.collect())
    return {
        column: [row.value for row in sorted_rows if row.name == column][1:]
        for column in columns
    }


def build_indicator_slots(categories: Categories) -> list[FeatureSlot]:
    return [
        FeatureSlot(f"{c}_{value}", c)
        for c, values in categories.items()
        for value in values
    ]


def build_indicator_array(categories: Categories) -> Column:
    """Build an array with a 0/1 indicator per category. Unlisted values encode as all zeros."""
    segments = [F.array().cast("array<int>")]
    for column, values in categories.items():
        raw_position = F.array_position(constants(values, "string"), F.col(column))
        position = F.coalesce(raw_position, F.lit(0)).cast("int")
        runs = [
            (0, position - 1),
            (1, F.least(position, F.lit(1))),
            (0, len(values) - position),
        ]
        segments += [F.array_repeat(F.lit(value), count) for value, count in runs]
    return F.concat(*segments)


def one_hot_encode(df: DataFrame, categories: Categories) -> DataFrame:
    """Replace the categorical columns with one ``<column>_<value>`` column per category.

    Spark column names are case-insensitive, so when names such as ``gender_M`` and ``gender_m``
    collide, the second gets a trailing underscore.
    """
    passthrough_columns = [column for column in df.columns if column not in categories]
    indicator_names = []
    used_names = {column.lower() for column in passthrough_columns}
    for name, _ in build_indicator_slots(categories):
        while name.lower() in used_names:
            name += "_"
        indicator_names.append(name)
        used_names.add(name.lower())
    return (
        df.withColumn("_indicators", build_indicator_array(categories))
        .selectExpr(
            *map(quoted, passthrough_columns),
            *(f"_indicators[{i}]" for i in range(len(indicator_names))),
        )
        .toDF(*passthrough_columns, *indicator_names)
    )


def one_hot_encode_long(df: DataFrame, categories: Categories) -> DataFrame:
    """Like :func:`one_hot_encode`, but in long format, so the schema is the same for any categories."""
    indicator_names = constants(
        [slot.name for slot in build_indicator_slots(categories)], "string"
    )
    return df.select(
        "*", F.posexplode(build_indicator_array(categories)).alias("_at", "_value")
    ).select(
        *df.columns,
        F.expr("_at + 1 AS indicator_no"),
        F.get(indicator_names, "_at").alias("indicator_name"),
        F.expr("_value AS indicator_value"),
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted preprocessing state that must be saved with the model.

    A vector holds the ``numeric`` columns, then a missing-value flag for each column in ``fills``,
    then the one-hot indicators for ``categories``. MLlib trees do not support missing values; the
    flag lets them distinguish imputed values from observed ones.
    """

    numeric: Sequence[str]
    fills: Mapping[str, float]
    categories: Categories

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str] = tuple(NUMERIC_FEATURE_COLUMNS),
        text: Sequence[str] = tuple(DEMOGRAPHIC_COLUMNS),
        may_be_missing: Sequence[str] = ("prior_cum_gpa",),
        categories_from: DataFrame | None = None,
        max_categories: int | None = None,
    ) -> FeatureEncoding:
        """Fit mean imputation values and categories, the latter from ``categories_from`` if given."""
        fills = {}
        if may_be_missing:
            mean_exprs = (
                f"coalesce(avg({_nan_to_null_sql(column)}), 0D)"
                for column in may_be_missing
            )
            fills = dict(zip(may_be_missing, train_df.selectExpr(*mean_exprs).first()))
        categories_df = train_df if categories_from is None else categories_from
        return cls(
            list(numeric), fills, find_categories(categories_df, text, max_categories)
        )

    def without(self, features: Sequence[str]) -> FeatureEncoding:
        """Return a copy that excludes every slot derived from the given columns."""
        return FeatureEncoding(
            [column for column in self.numeric if column not in features],
            {
                column: fill
                for column, fill in self.fills.items()
                if column not in features
            },
            {
                column: values
                for column, values in self.categories.items()
                if column not in features
            },
        )

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.categories]

    @property
    def slots(self) -> list[FeatureSlot]:
        return [
            *(FeatureSlot(column, column) for column in self.numeric),
            *(FeatureSlot(f"{column}_missing", column) for column in self.fills),
            *build_indicator_slots(self.categories),
        ]

    def values(self) -> Column:
        """Return the feature vector as an array of doubles."""
        numeric_exprs = [
            (
                f"coalesce({_nan_to_null_sql(c)}, {self.fills[c]!r}D)"
                if c in self.fills
                else _require_non_null_sql(c)
            )
            for c in self.numeric
        ]
        missing_flags = [
            f"double({_nan_to_null_sql(column)} IS NULL)" for column in self.fills
        ]
        return F.concat(
            F.expr(f"array({', '.join(numeric_exprs + missing_flags)})"),
            build_indicator_array(self.categories),
        )


def _nan_to_null_sql(column: str) -> str:
    return f"nanvl(double({quoted(column)}), NULL)"


def _require_non_null_sql(column: str) -> str:
    error_message = literal(
        f"{column} has a missing value, but is not among may_be_missing"
    )
    return f"coalesce({_nan_to_null_sql(column)}, double(raise_error({error_message})))"
