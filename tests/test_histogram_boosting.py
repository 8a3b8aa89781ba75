"""Tests that histogram-based boosting, used for large training sets, matches MLlib's trees."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from termwatch import FALL_2023
from termwatch.models import binned_rows, boosting, histogram_boosting, studies
from termwatch.models.boosting import Boosting, RiskModel
from termwatch.models.training_set import TrainingSet
from termwatch.operators import evaluation
from termwatch.queries import models as queries
from termwatch.sources.scratch import materialize
from tests.colleges import make_snapshot_df
from tests.comparing import collect_sorted_rows

BASE_BOOSTING = Boosting(tree_count=3, max_depth=3, min_leaf_weight=10)
SUBSAMPLED_BOOSTING = replace(
    BASE_BOOSTING, row_share=0.6, feature_share=0.6, min_split_gain=2.0, balanced=True
)


@pytest.fixture(scope="module")
def students(spark):
    """Return a synthetic snapshot, large enough for two tasks, where absence and age predict risk."""
    random_df = spark.range(0, 9_000, 1, 2).selectExpr(
        "id AS student_id",
        "elt(int(id % 6) + 1, 'B21C', 'B21Q', 'B22C', 'B22Q', 'B23C', 'B23Q') AS term_code",
        "int(18 + 30 * rand(10)) AS age",
        "rand(20) AS absence_rate",
        "if(rand(30) < 0.1, NULL, 4 * rand(40)) AS prior_cum_gpa",
        "elt(int(3 * rand(50)) + 1, 'F', 'M', 'X') AS gender",
    )
    random_df = random_df.selectExpr(
        "*", "int(rand(60) < absence_rate / 3 + age / 200) AS target"
    )
    defaults_df = make_snapshot_df(spark, {})
    snapshot_df = random_df.crossJoin(defaults_df.drop(*random_df.columns)).select(
        *defaults_df.columns
    )
    return materialize(snapshot_df, "students")


@pytest.fixture(scope="module")
def training(students):
    return TrainingSet.before("B23C", students)


@pytest.fixture
def all_sets_are_large(monkeypatch):
    monkeypatch.setattr(boosting, "MIN_HISTOGRAM_ROWS", 0)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("fitted row by row")
    )


def collect_probabilities(model, df):
    return np.array(
        sorted(collect_sorted_rows(model.score(df), "student_id", "probability"))
    )


@pytest.mark.parametrize(
    "settings, collected_bytes", [(BASE_BOOSTING, 0), (SUBSAMPLED_BOOSTING, 10**9)]
)
def test_histogram_boosting_matches_mllib(
    spark, students, training, monkeypatch, tmp_path, settings, collected_bytes
):
    expected = settings.fit(training)
    monkeypatch.setattr(boosting, "MIN_HISTOGRAM_ROWS", 0)
    monkeypatch.setattr(binned_rows, "_MIN_TASK_ROWS", 1_000)
    monkeypatch.setattr(binned_rows, "_MAX_COLLECTED_BYTES", collected_bytes)
    for module in (binned_rows, histogram_boosting):
        monkeypatch.setattr(module, "STRETCH_TREES", 2)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    settings.fit(training).save(spark, str(tmp_path))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids

    actual = RiskModel.load(spark, str(tmp_path))
    assert actual.trees.totalNumNodes == expected.trees.totalNumNodes > 20
    np.testing.assert_allclose(
        *(collect_probabilities(m, students) for m in (actual, expected)), rtol=1e-10
    )
    np.testing.assert_allclose(
        *(m.trees.featureImportances.toArray() for m in (actual, expected))
    )


def test_histogram_boosting_handles_empty_subsamples(spark, all_sets_are_large):
    df = make_snapshot_df(spark, {"target": 0}, {"target": 1, "absence_rate": 0.9})
    model = Boosting(tree_count=2, row_share=1e-9).fit(TrainingSet.prepare(df))
    assert collect_sorted_rows(model.score(df), "probability") == [(0.5,), (0.5,)]


def test_packed_bin_counts_match_unpacked_counts():
    widths = [2, 64, 1, 3, 64, 2, 5, 2]
    rng = np.random.default_rng(0)
    bins = [rng.integers(width, size=500) for width in widths]
    layout = binned_rows.BinLayout.of(widths)
    code_counts = np.stack(
        [np.bincount(codes, minlength=256) for codes in layout.codes(bins)]
    )
    expected_counts = [
        np.bincount(feature_bins, minlength=width)
        for feature_bins, width in zip(bins, widths)
    ]
    assert (
        len(code_counts) == 3
        and (layout.by_bin(code_counts) == np.concatenate(expected_counts)).all()
    )


def has_scoring_udf(df):
    return "UDF" in df._jdf.queryExecution().analyzed().toString()


def test_risk_deciles_use_materialized_scores(
    spark, students, all_sets_are_large, monkeypatch
):
    def checked_risk_deciles(scored_df, original_fn=evaluation.risk_deciles):
        assert not has_scoring_udf(scored_df)
        return original_fn(scored_df)

    monkeypatch.setattr(queries, "stored_snapshot_of", lambda *_: students)
    monkeypatch.setattr(queries, "Boosting", lambda: BASE_BOOSTING)
    monkeypatch.setattr(evaluation, "risk_deciles", checked_risk_deciles)
    deciles = sorted(queries.risk_decile_report(spark, "unread").collect())
    assert [decile.row_count for decile in deciles] == [150] * 10
    assert deciles[0].positives > 1.5 * deciles[-1].positives


def test_large_backtest_uses_separate_histograms_per_term(students, all_sets_are_large):
    scored_df = studies.run_rolling_backtest(
        students, ["B23C", "B23Q"], replace(BASE_BOOSTING, tree_count=1)
    )
    term_metrics = sorted(
        set(collect_sorted_rows(scored_df, "term_code", "train_rows", "term_auc"))
    )
    assert [row[:2] for row in term_metrics] == [("B23C", 6_000), ("B23Q", 7_500)]
    assert all(auc > 0.55 for *_, auc in term_metrics)


def test_large_weekly_evaluation_uses_separate_histograms_per_week(
    students, all_sets_are_large
):
    late_week_df = students.withColumn("absence_rate", students.target + 5.0)
    weekly_df = students.selectExpr("*", "1 AS week_number").union(
        late_week_df.selectExpr("*", "10")
    )
    metrics_df = studies.evaluate_auc_by_week(
        weekly_df, [1, 10], FALL_2023, replace(BASE_BOOSTING, tree_count=1)
    )
    auc_by_week = dict(collect_sorted_rows(metrics_df, "week_number", "model_auc"))
    assert 0.55 < auc_by_week[1] < auc_by_week[10] == 1


def test_large_ablated_model_does_not_share_bins_with_full_model(
    students, all_sets_are_large
):
    leaky_df = students.withColumn("gender", students.target.cast("string"))
    ablation_pdf = studies.run_feature_ablation(
        leaky_df, FALL_2023, replace(BASE_BOOSTING, tree_count=1)
    ).toPandas()
    assert ((ablation_pdf.full_probability > 0.5) == ablation_pdf.target).all()
    assert ((ablation_pdf.blind_probability > 0.5) == ablation_pdf.target).mean() < 0.8
