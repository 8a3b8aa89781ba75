"""Variants of the tuning jobs with smaller hyperparameter searches, for quick test runs.

By default, the full jobs run 50 trials of 1,000 trees each. Avoid reducing the tree counts here
much further: MLlib applies the learning rate only from the second tree onward, so it would have
almost no effect.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from termwatch.models.tuning import Search
from termwatch.queries import jobs, models

FULL_SEARCH = Search(tree_count=20)
QUICK_SEARCH = Search(trials=8, tree_count=30)


def hyperparameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run every trial of the full search with fewer trees."""
    return models.hyperparameter_search(spark, folder, search=FULL_SEARCH)


def train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Run the model job with fewer trials. The base and final models keep their full size."""
    return jobs.train_and_score(spark, folder, search=QUICK_SEARCH)


def weekly_risk_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly pipeline with fewer trials."""
    return jobs.weekly_risk_run(spark, folder, search=QUICK_SEARCH)


def model_release(spark: SparkSession, folder: str) -> DataFrame:
    """Run the retraining job with fewer trials, evaluated by ROC AUC."""
    return jobs.model_release(
        spark, folder, search=replace(QUICK_SEARCH, metric="roc_auc")
    )
