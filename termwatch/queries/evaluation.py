"""Baseline metrics for withdrawal prediction, which any trained model must outperform.

All queries except :func:`feature_auc` evaluate the heuristic in
``operators.evaluation.score_absence_baseline``. The model job reports the same metrics for fitted
models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.models.splits import Splits
from termwatch.operators import evaluation
from termwatch.queries.inputs import plan_snapshot
from termwatch.schemas import DEMOGRAPHIC_COLUMNS, NUMERIC_FEATURE_COLUMNS
from termwatch.settings import FALL_2023, Settings
from termwatch.sources.scratch import materialize


def confusion_matrix(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Count the rows in each term by actual and predicted class."""
    return evaluation.compute_confusion_matrix(
        _score_with_baseline(spark, folder, settings), ["term_code"]
    )


def classification_metrics(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute accuracy, precision, recall and balanced accuracy, per term and overall."""
    scored = evaluation.add_overall_group(
        _score_with_baseline(spark, folder, settings), "term_code"
    )
    return evaluation.compute_classification_metrics(scored, ["term_code"])


def roc_auc(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute the exact area under the ROC curve, per term and overall."""
    scored = evaluation.add_overall_group(
        _score_with_baseline(spark, folder, settings), "term_code"
    )
    return evaluation.roc_auc(scored, ["term_code"])


def roc_curve(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute the ROC curve over all alert thresholds, marking the best by balanced accuracy."""
    return evaluation.compute_roc_curve(_score_with_baseline(spark, folder, settings))


def metrics_by_group(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute the alert rate, recall and false positive rate for each demographic group."""
    scored = _score_with_baseline(spark, folder, settings).select(
        *DEMOGRAPHIC_COLUMNS, "target", "prediction"
    )
    return evaluation.compute_metrics_by_group(
        materialize(scored, "predictions"), DEMOGRAPHIC_COLUMNS
    )


def feature_auc(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute the univariate AUC of each numeric feature on the training terms."""
    train = Splits.of(plan_snapshot(spark, folder, settings), settings).train
    return evaluation.feature_auc(train, NUMERIC_FEATURE_COLUMNS)


def _score_with_baseline(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    return evaluation.score_absence_baseline(plan_snapshot(spark, folder, settings))
