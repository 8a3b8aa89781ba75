"""Tests for fitted models: holdout accuracy, data leakage and brute-force checks of metrics."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from termwatch import FALL_2023
from termwatch.models import explanations, studies
from termwatch.models.boosting import COMPACT_BOOSTING, Boosting, RiskModel
from termwatch.models.decision_tree import RULE_SCHEMA, RiskTree
from termwatch.models.splits import Splits
from termwatch.models.training_set import FEATURES_COLUMN, TrainingSet
from termwatch.queries import models as queries
from termwatch.queries.definitions import load_sql_definition
from termwatch.queries.inputs import plan_snapshot
from termwatch.queries.short_runs import FULL_SEARCH
from termwatch.schemas import (
    DEMOGRAPHIC_COLUMNS,
    FEATURE_COLUMNS,
    NUMERIC_FEATURE_COLUMNS,
    SNAPSHOT_SCHEMA,
)
from termwatch.sources.csv_files import read_csv
from termwatch.sources.scratch import materialize
from tests.colleges import make_snapshot_df
from tests.comparing import compute_pairwise_auc, collect_sorted_rows, run_sql

SMALL_BOOSTING = replace(COMPACT_BOOSTING, tree_count=6)


@pytest.fixture(scope="module")
def splits(snapshot):
    return Splits.of(snapshot, FALL_2023)


@pytest.fixture(scope="module")
def training(snapshot):
    return TrainingSet.before("B23C", snapshot)


@pytest.fixture(scope="module")
def model(training):
    return SMALL_BOOSTING.fit(training)


def test_base_model_meets_auc_threshold_on_validation_term(
    spark, sample_folder, splits
):
    scored_pdf = queries.base_boosted_trees(spark, sample_folder).toPandas()
    assert len(scored_pdf) == splits.validation.count()
    assert scored_pdf.probability.between(0, 1).all()
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
    assert compute_pairwise_auc(scored_pdf.target, scored_pdf.probability) > 0.65


def test_fit_is_independent_of_holdout_labels_and_partitioning(snapshot, splits):
    estimator = replace(SMALL_BOOSTING, row_share=0.6, feature_share=0.6, balanced=True)
    flipped_target = F.expr("if(term_code >= 'B23C', 1 - target, target)")
    perturbed_df = materialize(
        snapshot.withColumn("target", flipped_target).repartition(5), "disturbed"
    )
    original_scores, perturbed_scores = (
        collect_sorted_rows(
            estimator.fit(TrainingSet.before("B23C", df)).score(splits.test)
        )
        for df in (snapshot, perturbed_df)
    )
    assert original_scores == perturbed_scores


@pytest.mark.parametrize("row_share", [1.0, 0.6])
def test_fit_is_independent_of_default_parallelism(spark, snapshot, splits, row_share):
    replicated_df = snapshot.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(9))))
    jittered_df = replicated_df.withColumn(
        "absence_rate", F.expr("absence_rate + abs(hash(*)) / 1e11")
    )
    large_df = materialize(jittered_df.drop("n").repartition(12), "large")
    conf = spark.sparkContext._jsc.sc().conf()
    results = []
    try:
        for parallelism in (2, 5):
            conf.set("spark.default.parallelism", str(parallelism))
            training = TrainingSet.before("B23C", large_df)
            assert (
                spark.sparkContext.defaultParallelism == parallelism
                and training.row_count > 20_000
            )
            model = replace(COMPACT_BOOSTING, tree_count=3, row_share=row_share).fit(
                training
            )
            results.append(
                np.array(
                    collect_sorted_rows(
                        model.score(splits.test), "student_id", "probability"
                    )
                )
            )
    finally:
        conf.remove("spark.default.parallelism")
    np.testing.assert_allclose(*results, rtol=1e-12)


def test_class_weights_flag_more_students(training, model, splits):
    balanced_model = replace(SMALL_BOOSTING, balanced=True).fit(training)
    unweighted_count = model.score(splits.test).where("prediction = 1").count()
    weighted_count = balanced_model.score(splits.test).where("prediction = 1").count()
    assert weighted_count > 1.5 * unweighted_count > 0


def test_saved_model_scores_unlabeled_rows_and_unseen_categories(
    spark, model, splits, tmp_path
):
    model.save(spark, str(tmp_path))
    unseen_df = make_snapshot_df(spark, {"gender": "never seen", "prior_cum_gpa": None})
    unlabeled_df = splits.test.unionByName(unseen_df).drop("target")
    assert collect_sorted_rows(
        RiskModel.load(spark, str(tmp_path)).score(unlabeled_df)
    ) == collect_sorted_rows(model.score(unlabeled_df))

    RiskModel(model.encoding, None).save(spark, str(tmp_path))
    assert RiskModel.load(spark, str(tmp_path)).trees is None
    (tmp_path / "version=2/model.json").unlink()
    assert RiskModel.load(spark, str(tmp_path)).trees is not None
    (tmp_path / "version=1/model.json").unlink()
    with pytest.raises(FileNotFoundError):
        RiskModel.load(spark, str(tmp_path))


def test_constant_features_produce_trees_without_splits(spark):
    df = make_snapshot_df(
        spark, *({"student_id": i, "target": i % 2} for i in range(20))
    )
    training = TrainingSet.prepare(df)
    model = Boosting(tree_count=2).fit(training)
    importances_df = explanations.compute_feature_importance(spark, model)
    assert collect_sorted_rows(importances_df) == [
        (name, 0.0, i) for i, name in enumerate(sorted(FEATURE_COLUMNS), 1)
    ]
    assert set(
        collect_sorted_rows(explanations.explain_risk_scores(model, df), "effect")
    ) == {("none",)}
    assert collect_sorted_rows(RiskTree.fit(training).rules(spark)) == [
        (0, "TRUE", 20, 0.5)
    ]


def test_exported_rules_match_leaf_assignments(
    spark, sample_folder, training, tmp_path
):
    scored_pdf = queries.decision_tree_model(
        spark, sample_folder, FALL_2023, str(tmp_path)
    ).toPandas()
    leaf_stats = (
        scored_pdf[scored_pdf.term_code < "B23C"]
        .groupby("leaf_id")
        .target.agg(["size", "mean"])
    )
    holdout_pdf = scored_pdf[scored_pdf.term_code == "B23C"]
    assert 10 < len(leaf_stats) <= 64
    assert scored_pdf.probability.to_numpy() == pytest.approx(
        leaf_stats["mean"][scored_pdf.leaf_id].to_numpy()
    )
    assert compute_pairwise_auc(holdout_pdf.target, holdout_pdf.probability) > 0.7

    feature_names = [slot.name for slot in training.encoding.slots]
    features_pdf = pd.DataFrame(
        (row[FEATURES_COLUMN].values for row in training.rows.collect()),
        columns=feature_names,
    )
    rules = read_csv(spark, f"{tmp_path}/rules", RULE_SCHEMA).collect()
    assert len(rules) == len(leaf_stats)
    for leaf_id, rule, train_rows, probability in rules:
        matching_pdf = features_pdf
        for name, operator, threshold in (
            condition.rsplit(" ", 2) for condition in rule.split(" AND ")
        ):
            matching_pdf = matching_pdf[
                (matching_pdf[name] > float(threshold)) == (operator == ">")
            ]
        assert len(matching_pdf) == train_rows
        assert (train_rows, probability) == pytest.approx(
            tuple(leaf_stats.loc[leaf_id])
        )


def test_learning_rate_affects_auc_in_short_search(training, splits):
    candidate = replace(FULL_SEARCH.candidates()[0], max_depth=3)
    low_lr_pdf, high_lr_pdf = (
        replace(candidate, learning_rate=rate)
        .fit(training)
        .score(splits.validation)
        .toPandas()
        for rate in FULL_SEARCH.learning_rate
    )
    auc_diff = compute_pairwise_auc(
        high_lr_pdf.target, high_lr_pdf.prediction
    ) - compute_pairwise_auc(low_lr_pdf.target, low_lr_pdf.prediction)
    assert abs(auc_diff) > 0.005


def test_absence_rate_has_highest_feature_importance(spark, model):
    ranked_pdf = explanations.compute_feature_importance(spark, model).toPandas()
    assert (
        sorted(ranked_pdf.feature) == sorted(FEATURE_COLUMNS)
        and ranked_pdf.feature[0] == "absence_rate"
    )
    assert (
        ranked_pdf.importance.is_monotonic_decreasing
        and ranked_pdf.importance.sum() == pytest.approx(1)
    )


def test_feature_contributions_sum_to_predicted_log_odds(model, splits):
    reasons_pdf = explanations.explain_risk_scores(model, splits.test).toPandas()
    probabilities = (
        model.score(splits.test).toPandas().groupby("student_id").probability.max()
    )
    by_student = reasons_pdf.sort_values("reason_rank").groupby("student_id")
    log_odds = by_student.baseline_log_odds.first() + by_student.contribution.sum()
    assert (1 / (1 + np.exp(-log_odds))).to_dict() == pytest.approx(
        probabilities.to_dict()
    )
    for _, student_pdf in by_student:
        assert list(student_pdf.reason_rank) == list(range(1, 16))
        assert student_pdf.contribution.abs().is_monotonic_decreasing

    absence_pdf = reasons_pdf[reasons_pdf.feature == "absence_rate"]
    absence_rates = absence_pdf.feature_value.astype(float)
    assert set(absence_pdf.effect[absence_rates == 0]) == {"lowers"}
    assert set(absence_pdf.effect[absence_rates > 0.3]) == {"raises"}


def test_loss_curve_matches_staged_predictions(training, model, splits):
    curve_pdf = studies.compute_loss_curve(
        model, training, splits.validation
    ).toPandas()
    holdout_df = TrainingSet.prepare(splits.validation, model.encoding).rows
    targets = np.array([row.target for row in holdout_df.collect()])
    weighted_predictions = [
        weight
        * tree.setFeaturesCol(FEATURES_COLUMN)
        .transform(holdout_df)
        .toPandas()
        .prediction
        for tree, weight in zip(model.trees.trees, model.trees.treeWeights)
    ]
    prior = np.full(len(targets), training.positives / training.row_count)
    probabilities = np.vstack(
        [prior, 1 / (1 + np.exp(-2 * np.cumsum(weighted_predictions, axis=0)))]
    )
    losses = -np.log(np.where(targets == 1, probabilities, 1 - probabilities)).mean(
        axis=1
    )
    assert curve_pdf.validation_loss.to_numpy() == pytest.approx(losses)
    assert list(curve_pdf.tree_count[curve_pdf.is_best == 1]) == [losses.argmin()]
    assert curve_pdf.train_loss.is_monotonic_decreasing


def test_log_loss_is_clipped_for_confident_misclassification(spark):
    def make_df(*pairs):
        return make_snapshot_df(
            spark, *({"age": age, "target": target} for age, target in pairs)
        )

    training = TrainingSet.prepare(make_df(*[(20, 0), (30, 1)] * 5))
    model = Boosting(tree_count=2, learning_rate=1.0).fit(training)
    # Override a tree weight because a short fit would never produce such extreme probabilities.
    model.trees._java_obj.treeWeights()[1] = 1000.0
    curve_pdf = studies.compute_loss_curve(
        model, training, make_df((20, 1), (30, 1))
    ).toPandas()
    assert curve_pdf.validation_loss[2] == pytest.approx(-np.log(1e-15) / 2)


def test_odds_ratios_match_newtons_method(splits):
    train_df = splits.train.withColumns(
        {"age": F.lit(20), "dev_courses": F.expr("bigint(NULL)")}
    )
    train_pdf = train_df.toPandas()
    features = train_pdf[NUMERIC_FEATURE_COLUMNS].astype(float)
    design_matrix = (
        ((features - features.mean()) / features.std(ddof=0))
        .fillna(0)
        .assign(intercept=1.0)
    )
    x = design_matrix.to_numpy()
    l2_penalty = np.diag([0.001] * 12 + [0])
    coefficients = np.zeros(13)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-x @ coefficients))
        gradient = (
            x.T @ (probabilities - train_pdf.target.to_numpy()) / len(x)
            + l2_penalty @ coefficients
        )
        coefficients -= np.linalg.solve(
            (x.T * probabilities * (1 - probabilities)) @ x / len(x) + l2_penalty,
            gradient,
        )
    odds_ratios = dict(
        collect_sorted_rows(
            explanations.compute_odds_ratios(train_df, NUMERIC_FEATURE_COLUMNS)
        )
    )
    assert odds_ratios == pytest.approx(
        dict(zip(design_matrix, np.exp(coefficients))), rel=1e-7
    )
    assert odds_ratios["age"] == odds_ratios["dev_courses"] == 1


def test_backtest_trains_only_on_earlier_terms(spark, sample_folder, snapshot):
    term_sizes = snapshot.toPandas().groupby("term_code").size()
    by_term = (
        queries.rolling_term_backtest(spark, sample_folder)
        .toPandas()
        .groupby("term_code")
    )
    assert list(by_term.groups) == ["B22C", "B22Q", "B23C", "B23Q"]
    for term_code, term_pdf in by_term:
        assert len(term_pdf) == term_sizes[term_code]
        assert set(term_pdf.train_rows) == {
            term_sizes[term_sizes.index < term_code].sum()
        }
        (auc,) = set(term_pdf.term_auc)
        assert (
            auc
            == pytest.approx(
                compute_pairwise_auc(term_pdf.target, term_pdf.probability)
            )
            and auc > 0.7
        )


def test_auc_gain_over_absence_baseline_is_largest_early_in_term(
    spark, sample_folder, splits
):
    metrics_pdf = (
        queries.model_quality_by_week(spark, sample_folder)
        .toPandas()
        .set_index("week_number")
    )
    holdout_pdf = splits.validation.toPandas()
    absence_auc = compute_pairwise_auc(holdout_pdf.target, holdout_pdf.absence_rate)
    expected = (
        splits.train.count(),
        len(holdout_pdf),
        holdout_pdf.target.sum(),
        absence_auc,
    )
    assert tuple(metrics_pdf.loc[4])[:4] == pytest.approx(expected)
    assert (
        sorted(metrics_pdf.index) == [1, 4, 10] and (metrics_pdf.model_auc > 0.65).all()
    )
    assert (metrics_pdf.model_auc - metrics_pdf.absence_auc).idxmax() == 1
    assert (metrics_pdf.model_auc > metrics_pdf.absence_auc).loc[[1, 4]].all()


def test_ablated_model_excludes_demographic_features(snapshot):
    # Leak the target through gender, so any model that uses that feature is nearly perfect.
    leaky_df = materialize(
        snapshot.withColumn("gender", F.expr("string(target)")), "telling"
    )
    ablation_pdf = studies.run_feature_ablation(
        leaky_df, FALL_2023, SMALL_BOOSTING, DEMOGRAPHIC_COLUMNS
    ).toPandas()
    assert list(ablation_pdf)[:18] == SNAPSHOT_SCHEMA.names
    assert compute_pairwise_auc(ablation_pdf.target, ablation_pdf.full_probability) == 1
    assert (
        0.7
        < compute_pairwise_auc(ablation_pdf.target, ablation_pdf.blind_probability)
        < 0.9
    )
    expected_changed = (ablation_pdf.full_probability > 0.5) != (
        ablation_pdf.blind_probability > 0.5
    )
    assert (ablation_pdf.decision_changed == expected_changed).all()


@pytest.mark.parametrize("data", ["sample_folder", "messy_folder"])
def test_model_and_prediction_round_trip_preserves_probabilities(spark, request, data):
    scored_pdf = queries.saved_model_scoring(
        spark, request.getfixturevalue(data)
    ).toPandas()
    assert (
        len(scored_pdf) > 0
        and (scored_pdf.probability == scored_pdf.probability_before_saving).all()
    )


def test_students_on_outreach_list_have_higher_withdrawal_rate(spark, sample_folder):
    outreach_pdf = queries.outreach_list(spark, sample_folder).toPandas()
    assert not outreach_pdf.duplicated(["major", "student_id"]).any()
    withdrawal_rates = outreach_pdf.groupby("is_listed").target.mean()
    assert withdrawal_rates[1] > 1.5 * withdrawal_rates[0]


def test_new_absences_increase_risk_score(spark, sample_folder, splits):
    changes_pdf = queries.weekly_risk_changes(spark, sample_folder).toPandas()
    week_three_settings = replace(FALL_2023, week=3)
    previous_df = Splits.of(
        plan_snapshot(spark, sample_folder, week_three_settings), week_three_settings
    ).test
    previous_ids, current_ids = (
        {row.student_id for row in df.collect()} for df in (previous_df, splits.test)
    )
    assert (
        changes_pdf.student_id.is_unique
        and set(changes_pdf.student_id) >= previous_ids | current_ids > current_ids
    )
    previous_only_pdf = changes_pdf[
        changes_pdf.student_id.isin(previous_ids - current_ids)
    ]
    assert (
        set(previous_only_pdf.risk_change)
        == set(previous_only_pdf.is_newly_flagged)
        == {0}
    )
    assert (
        changes_pdf[changes_pdf.student_id.isin(current_ids - previous_ids)]
        .previous_probability.notna()
        .any()
    )
    direction = np.sign(changes_pdf.absence_rate - changes_pdf.previous_absence_rate)
    mean_change = changes_pdf.groupby(direction).risk_change.mean()
    assert mean_change[-1] < mean_change[0] == 0 < mean_change[1]


@pytest.mark.parametrize(
    "name", ["student_risk_reasons", "outreach_list", "weekly_risk_changes"]
)
def test_adviser_reports_match_saved_model_scores(
    spark, sample_folder, model, splits, tmp_path, name
):
    model.save(spark, str(tmp_path))
    report_df = getattr(queries, name)(spark, sample_folder, model_folder=str(tmp_path))
    expected_df = (
        model.score(splits.test).groupBy("student_id").agg(F.max("probability"))
    )
    assert set(collect_sorted_rows(report_df, "student_id", "probability")) >= set(
        collect_sorted_rows(expected_df)
    )


def test_extended_model_scores_every_enrolled_student(spark, sample_folder):
    scored_pdf = queries.all_student_risk_scores(spark, sample_folder).toPandas()
    assert scored_pdf.student_id.is_unique
    labels_pdf = run_sql(
        load_sql_definition("withdrawal_labels"), sample_folder
    ).to_pandas()
    assert set(scored_pdf.student_id) == set(
        labels_pdf.student_id[labels_pdf.term_code == "B23Q"]
    )
    for _, group_pdf in scored_pdf.groupby("is_new_student"):
        assert compute_pairwise_auc(group_pdf.target, group_pdf.probability) > 0.65
