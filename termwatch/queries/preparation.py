"""Queries that prepare the snapshot for training: splitting, class weighting and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.models import splits
from termwatch.models.encoding import (
    FeatureEncoding,
    find_categories,
    one_hot_encode_long,
)
from termwatch.queries.inputs import plan_snapshot, stored_snapshot_of
from termwatch.schemas import DEMOGRAPHIC_COLUMNS, STUDENT_TERM_KEY
from termwatch.settings import FALL_2023, Settings
from termwatch.sources.scratch import materialize


def one_hot_demographics(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """One-hot encode each student's demographics, dropping the first category of each column."""
    students = (
        plan_snapshot(spark, folder, settings)
        .select("student_id", *DEMOGRAPHIC_COLUMNS)
        .distinct()
    )
    demographics = materialize(students, "demographics")
    return one_hot_encode_long(
        demographics, find_categories(demographics, DEMOGRAPHIC_COLUMNS)
    )


def feature_vectors(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Encode snapshot rows as null-free vectors, fitting the encoder on the training terms only."""
    snapshot = stored_snapshot_of(spark, folder, settings)
    encoding = FeatureEncoding.fit(splits.Splits.of(snapshot, settings).train)
    return snapshot.select(
        *STUDENT_TERM_KEY, "target", encoding.values().alias("features")
    )


def weighted_temporal_split(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Assign each snapshot row to a split and add weights that balance the training classes."""
    labels = plan_snapshot(spark, folder, settings).select(*STUDENT_TERM_KEY, "target")
    return splits.add_class_weights(
        materialize(splits.temporal_split(labels, settings), "splits")
    )


def majority_baseline(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute each split's size, class balance and accuracy of always predicting no withdrawal."""
    snapshot = plan_snapshot(spark, folder, settings)
    return splits.majority_baseline(splits.temporal_split(snapshot, settings))
