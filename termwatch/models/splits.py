"""Temporal splits by term, so that a model is always evaluated on terms after its training data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import named
from termwatch.schemas import TEXT, build_schema
from termwatch.settings import Settings
from termwatch.sources.scratch import create_small_dataframe


class Splits(NamedTuple):
    """A snapshot's train, validation and test sets. Training rows precede the validation term."""

    train: DataFrame
    validation: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, snapshot: DataFrame, settings: Settings) -> Splits:
        term = F.col("term_code")
        return cls(
            train=snapshot.filter(term < settings.validation_term),
            validation=snapshot.filter(term == settings.validation_term),
            test=snapshot.filter(term == settings.test_term),
        )


def temporal_split(snapshot: DataFrame, settings: Settings) -> DataFrame:
    """Return the rows of all :class:`Splits` in one DataFrame, labeled by ``split_name``."""
    term = F.col("term_code")
    split_name = (
        F.when(term < settings.validation_term, "train")
        .when(term == settings.validation_term, "validation")
        .when(term == settings.test_term, "test")
    )
    return snapshot.withColumn("split_name", split_name).filter(
        "split_name IS NOT NULL"
    )


def add_class_weights(split_df: DataFrame) -> DataFrame:
    """Add a ``class_weight`` column that balances the two classes in the training split."""
    negatives_per_positive = (
        split_df.filter("split_name = 'train'")
        .selectExpr("try_divide(count_if(target = 0), count_if(target = 1))")
        .scalar()
    )
    is_train_positive = F.expr("split_name = 'train' AND target = 1")
    return split_df.withColumn(
        "class_weight", F.when(is_train_positive, negatives_per_positive).otherwise(1.0)
    )


def majority_baseline(split_df: DataFrame) -> DataFrame:
    """Return each split's size, class balance and the accuracy of predicting no withdrawals."""
    split_stats = split_df.groupBy("split_name").agg(
        *named(
            row_count="count(*)",
            student_count="count(DISTINCT student_id)",
            positives="count_if(target = 1)",
            baseline_accuracy="count_if(target = 0) / count(*)",
            negatives_per_positive="try_divide(count_if(target = 0), count_if(target = 1))",
        )
    )
    split_names = create_small_dataframe(
        split_df.sparkSession, zip(Splits._fields), build_schema(split_name=TEXT)
    )
    return split_names.join(split_stats, "split_name", "left").fillna(
        0, ["row_count", "student_count", "positives"]
    )
