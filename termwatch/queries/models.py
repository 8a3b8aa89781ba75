"""Queries for model scoring, explanation and evaluation.

Each query returns no rows unless the training terms contain both classes (withdrew and did not).
Adviser reports accept a ``model_folder`` so that they explain the published predictions. If it
is omitted, they fit their own compact model.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from termwatch.models import explanations, studies
from termwatch.models.boosting import COMPACT_BOOSTING, Boosting, RiskModel
from termwatch.models.decision_tree import RiskTree
from termwatch.models.encoding import FeatureEncoding
from termwatch.models.splits import Splits
from termwatch.models.training_set import TrainingSet
from termwatch.models.tuning import Search, trials_table
from termwatch.operators import evaluation, outreach
from termwatch.operators.snapshot import (
    EXTENDED_FEATURES,
    build_compact_extracts,
    build_all_student_features,
)
from termwatch.plans.early_warning import run_course_risk, run_upcoming_risk
from termwatch.plans.modelling import run_scoring, run_training
from termwatch.queries.inputs import (
    create_extraction,
    stored_snapshot_of,
    materialize_weekly_snapshots,
)
from termwatch.schemas import NUMERIC_FEATURE_COLUMNS, STUDENT_TERM_KEY
from termwatch.settings import FALL_2023, Settings
from termwatch.sources.csv_files import write_csv
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import materialize, create_scratch_folder

SCORED_COLUMNS = [
    *STUDENT_TERM_KEY,
    "absence_rate",
    "target",
    "probability",
    "prediction",
]


def base_boosted_trees(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Score the validation term with untuned gradient-boosted trees."""
    training_set, splits = _prepare_training_data(spark, folder, settings)
    return Boosting().fit(training_set).score(splits.validation).select(*SCORED_COLUMNS)


def decision_tree_model(
    spark: SparkSession,
    folder: str,
    settings: Settings = FALL_2023,
    output_folder: str | None = None,
) -> DataFrame:
    """Fit a decision tree, write its ``rules`` as CSV and score the train and validation splits."""
    training_set, splits = _prepare_training_data(spark, folder, settings)
    tree = RiskTree.fit(training_set)
    output_folder = output_folder or create_scratch_folder(spark, "tree")
    write_csv(tree.rules(spark).coalesce(1), f"{output_folder}/rules")
    return tree.score(splits.train.unionByName(splits.validation)).select(
        *STUDENT_TERM_KEY,
        "absence_rate",
        "target",
        "leaf_id",
        "probability",
        "prediction",
    )


def hyperparameter_search(
    spark: SparkSession,
    folder: str,
    settings: Settings = FALL_2023,
    search: Search = Search(),
) -> DataFrame:
    """Tune the boosting hyperparameters (for balanced accuracy by default) and list the trials."""
    training_set, splits = _prepare_training_data(spark, folder, settings)
    return trials_table(spark, search.run(training_set, splits.validation))


def saved_model_scoring(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Score the current term with a class-weighted model, before and after saving and reloading."""
    snapshot = stored_snapshot_of(spark, folder, settings)
    output_path = create_scratch_folder(spark, "model")
    model = run_training(
        snapshot,
        f"{output_path}/model",
        settings,
        replace(COMPACT_BOOSTING, balanced=True),
    )
    scored = model.with_probability(snapshot, "probability_before_saving")
    predictions = run_scoring(scored, f"{output_path}/model", output_path, settings)
    return predictions.select(*SCORED_COLUMNS, "probability_before_saving")


def feature_importance(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Rank features by their importance in the untuned gradient-boosted trees."""
    training_set, _ = _prepare_training_data(spark, folder, settings)
    return explanations.compute_feature_importance(spark, Boosting().fit(training_set))


def student_risk_reasons(
    spark: SparkSession,
    folder: str,
    settings: Settings = FALL_2023,
    model_folder: str | None = None,
) -> DataFrame:
    """Return the signed feature contributions to each current student's risk score."""
    snapshot = stored_snapshot_of(spark, folder, settings)
    model = _get_adviser_model(snapshot, settings, model_folder)
    return explanations.explain_risk_scores(model, Splits.of(snapshot, settings).test)


def withdrawal_odds_ratios(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Estimate each numeric feature's withdrawal odds ratio with logistic regression."""
    train = Splits.of(stored_snapshot_of(spark, folder, settings), settings).train
    return explanations.compute_odds_ratios(train, NUMERIC_FEATURE_COLUMNS)


def outreach_list(
    spark: SparkSession,
    folder: str,
    settings: Settings = FALL_2023,
    model_folder: str | None = None,
) -> DataFrame:
    """Rank current students by risk within each major and flag the top 10% for outreach."""
    snapshot = stored_snapshot_of(spark, folder, settings)
    model = _get_adviser_model(snapshot, settings, model_folder)
    scored = model.with_probability(Splits.of(snapshot, settings).test)
    return outreach.outreach_list(
        scored, create_extraction(spark, folder, settings).major_history
    )


def weekly_risk_changes(
    spark: SparkSession,
    folder: str,
    settings: Settings = FALL_2023,
    model_folder: str | None = None,
) -> DataFrame:
    """Compute each current student's week-over-week risk change, using one model for both weeks.

    If a week has no attendance records, the absence rate is forward-filled and risk is unchanged.
    """
    weeks = [settings.week - 1, settings.week]
    snapshots = materialize_weekly_snapshots(
        spark, folder, settings, weeks, carry_forward=True
    )
    model = _get_adviser_model(
        snapshots.filter(f"week_number = {settings.week:d}"), settings, model_folder
    )
    scored = model.with_probability(Splits.of(snapshots, settings).test)
    return outreach.compute_weekly_risk_changes(scored, settings.week)


def all_student_risk_scores(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Score every student enrolled in the current term, including those with missing features."""
    extracts = build_compact_extracts(
        StudentRecords.from_folder(spark, folder), settings
    )
    features = materialize(
        build_all_student_features(extracts, settings), "extended-features"
    )
    splits = Splits.of(features, settings)
    encoding = FeatureEncoding.fit(
        splits.train, EXTENDED_FEATURES, text=(), may_be_missing=EXTENDED_FEATURES
    )
    model = COMPACT_BOOSTING.fit(TrainingSet.prepare(splits.train, encoding))
    return model.score(splits.test).select(*SCORED_COLUMNS, "is_new_student")


def upcoming_withdrawal_risk(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Score students with no known withdrawal yet, using only point-in-time data."""
    records = StudentRecords.from_folder(spark, folder)
    scored = run_upcoming_risk(
        records, create_scratch_folder(spark, "upcoming"), settings
    )["scored"]
    return scored.select(
        *STUDENT_TERM_KEY, "known_rate", "target", "probability", "prediction"
    )


def course_risk_scores(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Score the withdrawal risk for each current student and course."""
    records = StudentRecords.from_folder(spark, folder)
    return run_course_risk(
        records, create_scratch_folder(spark, "course-risk"), settings
    )


def risk_decile_report(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compare predicted and actual withdrawals by risk decile in the validation term."""
    # Ranking scans the rows twice; materialize the scores to avoid repeating inference.
    scored = materialize(base_boosted_trees(spark, folder, settings), "scored")
    return evaluation.risk_deciles(scored)


def boosting_loss_curve(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute training and validation loss per boosting iteration to help choose the tree count."""
    training_set, splits = _prepare_training_data(spark, folder, settings)
    return studies.compute_loss_curve(
        Boosting().fit(training_set), training_set, splits.validation
    )


def rolling_term_backtest(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Backtest the last four terms, scoring each with a model trained only on earlier terms."""
    snapshot = stored_snapshot_of(spark, folder, settings)
    return studies.run_rolling_backtest(
        snapshot, settings.latest_terms(4), COMPACT_BOOSTING
    )


def model_quality_by_week(
    spark: SparkSession,
    folder: str,
    settings: Settings = FALL_2023,
    weeks: tuple[int, ...] = (1, 4, 10),
) -> DataFrame:
    """Evaluate AUC by snapshot week to show how early in a term withdrawals can be predicted."""
    snapshots = materialize_weekly_snapshots(spark, folder, settings, weeks)
    return studies.evaluate_auc_by_week(snapshots, weeks, settings, COMPACT_BOOSTING)


def demographic_blind_model(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compare each student's risk score with and without demographic features."""
    return studies.run_feature_ablation(
        stored_snapshot_of(spark, folder, settings), settings, COMPACT_BOOSTING
    )


def _get_adviser_model(
    snapshot: DataFrame, settings: Settings, model_folder: str | None
) -> RiskModel:
    if model_folder is not None:
        return RiskModel.load(snapshot.sparkSession, model_folder)
    return COMPACT_BOOSTING.fit(TrainingSet.before(settings.validation_term, snapshot))


def _prepare_training_data(
    spark: SparkSession, folder: str, settings: Settings
) -> tuple[TrainingSet, Splits]:
    snapshot = stored_snapshot_of(spark, folder, settings)
    return TrainingSet.before(settings.validation_term, snapshot), Splits.of(
        snapshot, settings
    )
