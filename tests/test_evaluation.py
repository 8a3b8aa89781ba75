"""Test model metrics against hand-computed values, brute-force results and MLlib."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from termwatch.operators import evaluation
from termwatch.operators.outreach import outreach_list, compute_weekly_risk_changes
from termwatch.schemas import EXTRACT_SCHEMAS
from tests.colleges import table
from tests.comparing import compute_pairwise_auc, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_scored_df(spark, *rows):
    raw_df = table(spark, "student_id long, target int, score double", *rows)
    return evaluation.add_prediction(
        raw_df.withColumn("term_code", F.lit("B23Q")), F.col("score")
    )


@pytest.fixture(scope="module")
def scored(spark):
    scores = [
        (1, 0.9),
        (1, 0.6),
        (1, 0.4),
        (0, 0.7),
        (0, 0.6),
        (0, 0.5),
        (0, 0.2),
        (0, 0.1),
    ]
    return make_scored_df(spark, *((i, *row) for i, row in enumerate(scores)))


def test_score_at_threshold_predicts_no_withdrawal(scored):
    assert collect_sorted_rows(evaluation.compute_confusion_matrix(scored)) == [
        (0, 0, 3, 3 / 5),
        (0, 1, 2, 2 / 5),
        (1, 0, 1, 1 / 3),
        (1, 1, 2, 2 / 3),
    ]
    metrics = evaluation.compute_classification_metrics(scored).first()
    assert metrics == pytest.approx((8, 5 / 8, 1 / 2, 2 / 3, 19 / 30))
    assert collect_sorted_rows(evaluation.roc_auc(scored)) == [(3, 5, 7 / 10)]


def test_metrics_requiring_both_classes_are_null_for_single_class(scored):
    true_negatives_df = scored.filter("target = 0 AND prediction = 0")
    assert collect_sorted_rows(
        evaluation.compute_classification_metrics(true_negatives_df)
    ) == [(3, 1.0, 0.0, 0.0, None)]
    assert collect_sorted_rows(evaluation.roc_auc(true_negatives_df)) == [(0, 3, None)]
    assert collect_sorted_rows(
        evaluation.compute_roc_curve(true_negatives_df), "point_no", "is_best"
    ) == [(1, 1), (2, 0), (3, 0)]


def test_best_threshold_tie_breaks_to_highest(spark):
    # In double precision, 1 - 2/3 is greater than both 1/3 - 0 and 2/3 - 1/3.
    scored_df = make_scored_df(spark, *((i, 1 - i % 2, 1 - i / 10) for i in range(6)))
    assert collect_sorted_rows(
        evaluation.compute_roc_curve(scored_df).filter("is_best = 1"), "threshold"
    ) == [(1.0,)]


def test_auc_is_exact_with_skewed_scores(spark):
    rng = np.random.default_rng(5)
    scores = np.where(rng.random(3000) < 0.4, 0.25, rng.random(3000))
    targets = (rng.random(3000) < scores).astype(int)
    scored_df = make_scored_df(
        spark, *zip(range(3000), targets.tolist(), scores.tolist())
    )
    auc = evaluation.roc_auc(scored_df).first().auc
    mllib_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="target", numBins=0
    )
    assert auc == pytest.approx(compute_pairwise_auc(targets, scores), abs=1e-12)
    assert auc == pytest.approx(mllib_evaluator.evaluate(scored_df), abs=1e-12)


@pytest.mark.parametrize("size", [4, 997])
def test_risk_deciles_match_in_memory_sort(spark, size):
    rng = np.random.default_rng(size)
    rows = [
        (i, int(i % 3 == 0), float(rng.choice([0.1, rng.random()])))
        for i in range(size)
    ]
    rows_by_decile = {}
    for position, row in enumerate(sorted(rows, key=lambda row: (-row[2], row[0]))):
        rows_by_decile.setdefault(1 + 10 * position // size, []).append(row)

    actual = collect_sorted_rows(evaluation.risk_deciles(make_scored_df(spark, *rows)))
    cumulative_recall = 0
    for actual_row, (decile, decile_rows) in zip(
        actual, rows_by_decile.items(), strict=True
    ):
        _, targets, scores = zip(*decile_rows)
        cumulative_recall += sum(targets) / sum(row[1] for row in rows)
        expected = (
            decile,
            len(decile_rows),
            sum(targets),
            np.mean(scores),
            np.mean(targets),
            cumulative_recall,
        )
        assert actual_row == pytest.approx(expected)
    assert [row[3] for row in actual] == sorted(
        (row[3] for row in actual), reverse=True
    )


def test_outreach_lists_top_decile_per_major(spark):
    risk_rows = [(i, 0, 0.5) for i in range(1, 12)] + [(9, 0, 0.8), (12, 1, 0.9)]
    major_rows = [(i, "B23Q", "Art", "Art") for i in range(1, 12)]
    major_rows += [
        (9, "B23Q", "Art", "Bio"),
        (5, "B23Q", "art", "Art"),
        (12, "B23C", "Art", "Art"),
    ]
    majors_df = table(spark, EXTRACT_SCHEMAS["major_history"], *major_rows)
    ranked_df = outreach_list(make_scored_df(spark, *risk_rows), majors_df)
    assert ranked_df.count() == 12
    assert collect_sorted_rows(ranked_df.filter("is_listed = 1")) == [
        ("Art", 1, 0, 11, 0.5, 2, 1),
        ("Art", 9, 0, 11, 0.8, 1, 1),
        ("art", 5, 0, 1, 0.5, 1, 1),
    ]


def test_only_students_crossing_threshold_are_newly_flagged(spark):
    risk_rows = [
        (1, 3, 0.5),
        (1, 4, 0.75),
        (1, 4, 0.25),
        (2, 3, 0.75),
        (2, 4, 1.0),
        (3, 4, 0.75),
    ]
    previous_week_only_row = (4, 3, 1.0)
    weekly_risk_df = table(
        spark,
        "student_id long, week_number int, probability double",
        *risk_rows,
        previous_week_only_row,
    )
    changes_df = compute_weekly_risk_changes(
        weekly_risk_df.selectExpr("*", "'B23Q' AS term_code", "0D AS absence_rate"), 4
    )
    actual = collect_sorted_rows(
        changes_df, "student_id", "risk_change", "is_newly_flagged"
    )
    assert actual == [(1, 0.25, 1), (2, 0.25, 0), (3, None, 1)]
