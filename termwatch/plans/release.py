"""Retraining job: tune a candidate model and promote it only if it beats the production model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.models.boosting import RiskModel
from termwatch.models.splits import Splits
from termwatch.models.training_set import TrainingSet
from termwatch.models.tuning import Search, best_trial, trials_table
from termwatch.operators.evaluation import roc_auc
from termwatch.plans.reports import write_report
from termwatch.settings import Settings
from termwatch.sources.scratch import materialize
from termwatch.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


def run_release(
    spark: SparkSession,
    snapshot_folder: str,
    model_folder: str,
    output_folder: str,
    settings: Settings,
    search: Search = Search(),
    snapshot_format: str = "parquet",
) -> DataFrame:
    """Tune on the latest snapshot and promote the best trial's model if it improves the AUC.

    The candidate is not refit, so the deployed model is exactly the one that was validated. An
    interrupted job leaves the current model in production and resumes from the completed trials
    under ``search``.

    Writes ``trials`` and ``comparison``, and returns the latter: the validation rows scored by the
    previous model, the candidate and whichever model is in production afterwards.
    """
    snapshot = SnapshotStore(spark, snapshot_folder, snapshot_format).read_latest()
    if snapshot_format == "csv":
        # Every trial reads the validation term, which with CSV would mean parsing all terms again.
        snapshot = materialize(snapshot, "snapshot")
    validation = Splits.of(snapshot, settings).validation
    current_model = RiskModel.load(spark, model_folder)

    training_set = TrainingSet.before(settings.validation_term, snapshot)
    trials = search.run(
        training_set, validation, f"{output_folder}/search", keep_models=True
    )
    candidate_model = RiskModel(training_set.encoding, None)
    if trials:
        candidate_model = RiskModel.load(spark, best_trial(trials).model_folder)

    scored = current_model.with_probability(validation, "old_probability")
    scored = candidate_model.with_probability(scored, "candidate_probability")
    current_auc, candidate_auc = (
        roc_auc(scored, score=name).first().auc for name in scored.columns[-2:]
    )
    is_released = candidate_auc is not None and candidate_auc > current_auc
    log.info(
        "AUC of the model in use %s, of the candidate %s", current_auc, candidate_auc
    )
    if is_released:
        candidate_model.save(spark, model_folder)

    comparison = RiskModel.load(spark, model_folder).with_probability(
        scored, "live_probability"
    )
    comparison = comparison.select(
        "student_id",
        "absence_rate",
        "target",
        "old_probability",
        "candidate_probability",
        F.lit(current_auc).cast("double").alias("old_auc"),
        F.lit(candidate_auc).cast("double").alias("candidate_auc"),
        F.lit(int(is_released)).alias("is_released"),
        "live_probability",
    )
    table_builders = {
        "trials": lambda: trials_table(spark, trials),
        "comparison": lambda: comparison,
    }
    return write_report(spark, output_folder, table_builders)["comparison"]
