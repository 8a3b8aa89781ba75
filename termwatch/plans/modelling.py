"""Model jobs: train and save a model from a snapshot, and score the current term."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from termwatch.models.boosting import Boosting, RiskModel
from termwatch.models.encoding import one_hot_encode
from termwatch.models.splits import Splits, majority_baseline, temporal_split
from termwatch.models.training_set import TrainingSet
from termwatch.models.tuning import Search, Trial, best_trial, trials_table
from termwatch.operators.evaluation import (
    compute_classification_metrics,
    compute_confusion_matrix,
    roc_auc,
)
from termwatch.plans.reports import write_report
from termwatch.session import run_concurrently
from termwatch.settings import Settings
from termwatch.sources.csv_files import read_csv, write_csv
from termwatch.sources.scratch import materialize
from termwatch.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


def run_model(
    spark: SparkSession,
    snapshot_folder: str,
    output_folder: str,
    settings: Settings,
    search: Search = Search(),
    base: Boosting = Boosting(),
    refit_as_tuned: bool = False,
    snapshot_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Train, tune and evaluate on the latest snapshot, then score the test term.

    The final model uses the best trial's six tuned hyperparameters, with the tree count and class
    weighting of ``base``. Without class weights, its probabilities can be interpreted as withdrawal
    rates. With ``refit_as_tuned`` it also uses the trial's tree count and class weights, and
    therefore flags more students.

    Writes the final ``model`` and the following tables, and returns the tables read back from
    storage: ``splits``, ``base_confusion_matrix``, ``base_metrics``, ``trials``, ``test_metrics``
    and ``predictions``. The test term is still in progress, so its labels and ``test_metrics`` are
    provisional. Completed trials are checkpointed under ``search``, so a restarted job skips them.
    """
    snapshot = SnapshotStore(spark, snapshot_folder, snapshot_format).read_latest()
    splits = Splits.of(snapshot, settings)
    training_set = TrainingSet.before(settings.validation_term, snapshot)

    def tune_and_refit() -> tuple[list[Trial], RiskModel]:
        trials = search.run(training_set, splits.validation, f"{output_folder}/search")
        best, final_params = best_trial(trials), base
        if best is not None:
            log.info(
                "best of %d trials scores %.4f: %s",
                len(trials),
                best.score,
                best.boosting,
            )
            final_params = best.boosting
        if not refit_as_tuned:
            final_params = replace(
                final_params, tree_count=base.tree_count, balanced=base.balanced
            )
        return trials, final_params.fit(training_set)

    base_model, (trials, model) = run_concurrently(
        spark, [lambda: base.fit(training_set), tune_and_refit]
    )
    model.save(spark, f"{output_folder}/model")
    predictions = write_predictions(model, splits.test, f"{output_folder}/predictions")

    scored = base_model.score(splits.validation).select(
        "target", "probability", "prediction"
    )
    validation_scores = materialize(scored, "validated")
    report = write_report(
        spark,
        output_folder,
        {
            "splits": lambda: majority_baseline(temporal_split(snapshot, settings)),
            "base_confusion_matrix": lambda: compute_confusion_matrix(
                validation_scores
            ),
            "base_metrics": lambda: _compute_model_metrics(validation_scores),
            "trials": lambda: trials_table(spark, trials),
            "test_metrics": lambda: _compute_model_metrics(predictions),
        },
    )
    return report | {"predictions": predictions}


def run_training(
    snapshot: DataFrame, model_folder: str, settings: Settings, boosting: Boosting
) -> RiskModel:
    """Fit a model using only the training terms of a stored snapshot, and save it."""
    model = boosting.fit(TrainingSet.prepare(Splits.of(snapshot, settings).train))
    model.save(snapshot.sparkSession, model_folder)
    return model


def run_scoring(
    snapshot: DataFrame, model_folder: str, output_folder: str, settings: Settings
) -> DataFrame:
    """Score the test term with a saved model and write ``predictions``. Labels are not required."""
    model = RiskModel.load(snapshot.sparkSession, model_folder)
    test_split = Splits.of(snapshot, settings).test
    return write_predictions(model, test_split, f"{output_folder}/predictions")


def write_predictions(model: RiskModel, df: DataFrame, folder: str) -> DataFrame:
    """Score ``df``, write it as CSV with categorical columns one-hot encoded, and read it back."""
    predictions = one_hot_encode(model.score(df), model.encoding.categories)
    write_csv(predictions, folder)
    return read_csv(df.sparkSession, folder, predictions.schema)


def _compute_model_metrics(scored: DataFrame) -> DataFrame:
    return compute_classification_metrics(scored).withColumn(
        "auc", roc_auc(scored).select("auc").scalar()
    )
