"""Model validation experiments: backtesting, AUC by week, feature ablation and loss curves.

Each reads its snapshot several times, so pass a materialized one. Independent fits run
concurrently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions import constants, named
from termwatch.models.boosting import Boosting, RiskModel
from termwatch.models.encoding import FeatureEncoding
from termwatch.models.splits import Splits
from termwatch.models.training_set import TrainingSet
from termwatch.models.tree_paths import extract_leaves
from termwatch.operators.evaluation import DECISION_THRESHOLD, roc_auc
from termwatch.schemas import (
    DEMOGRAPHIC_COLUMNS,
    DOUBLE,
    INT,
    LONG,
    STUDENT_TERM_KEY,
    build_schema,
)
from termwatch.session import run_concurrently
from termwatch.settings import Settings
from termwatch.sources.scratch import materialize, create_small_dataframe

LOSS_CURVE_SCHEMA = build_schema(
    tree_count=INT,
    train_rows=LONG,
    validation_rows=LONG,
    train_loss=DOUBLE,
    validation_loss=DOUBLE,
    is_best=INT,
)

# Clips the log loss so that one confidently wrong prediction cannot dominate the mean.
_MIN_PROBABILITY = 1e-15
_LOG_LOSS_SQL = "log1p(exp(if(target = 1, -log_odds, log_odds)))"
_CUMULATIVE_SUM_SQL = """
    aggregate(steps, array(0D), (sums, step) -> array_append(sums, element_at(sums, -1) + step))"""


def run_rolling_backtest(
    snapshot: DataFrame, terms: Sequence[str], boosting: Boosting
) -> DataFrame:
    """Score each term with a model trained only on the preceding terms."""

    def backtest_term(term: str) -> DataFrame:
        training = TrainingSet.before(term, snapshot)
        scored = boosting.fit(training).with_probability(
            snapshot.filter(F.col("term_code") == term)
        )
        return scored.select(
            *STUDENT_TERM_KEY,
            "target",
            *named(train_rows=f"{training.row_count}L"),
            "probability",
        )

    term_scores = run_concurrently(
        snapshot.sparkSession, [partial(backtest_term, term) for term in terms]
    )
    scored = materialize(reduce(DataFrame.unionByName, term_scores), "backtest")
    auc_by_term = roc_auc(scored, ["term_code"]).selectExpr(
        "term_code", "auc AS term_auc"
    )
    return scored.join(F.broadcast(auc_by_term), "term_code").select(
        *scored.columns, "term_auc"
    )


def evaluate_auc_by_week(
    snapshots: DataFrame, weeks: Sequence[int], settings: Settings, boosting: Boosting
) -> DataFrame:
    """Compare the validation AUC of each week's model with an absence-rate baseline."""
    spark = snapshots.sparkSession

    def score_week(week: int) -> DataFrame:
        snapshot = snapshots.filter(F.col("week_number") == week)
        model = boosting.fit(TrainingSet.before(settings.validation_term, snapshot))
        scored = model.with_probability(Splits.of(snapshot, settings).validation)
        return scored.selectExpr(
            "week_number", "true AS by_model", "target", "probability"
        )

    splits = Splits.of(snapshots, settings)
    baseline_scores = splits.validation.selectExpr(
        "week_number", "false AS by_model", "target", "absence_rate AS probability"
    )
    model_scores = run_concurrently(
        spark, [partial(score_week, week) for week in weeks]
    )
    auc_by_week = (
        roc_auc(
            reduce(DataFrame.unionByName, model_scores, baseline_scores),
            ["week_number", "by_model"],
        )
        .groupBy("week_number")
        .agg(
            *named(
                validation_rows="max(positives + negatives)",
                validation_positives="max(positives)",
                absence_auc="max(if(by_model, NULL, auc))",
                model_auc="max(if(by_model, auc, NULL))",
            )
        )
    )
    train_counts = splits.train.groupBy("week_number").agg(
        *named(train_rows="count(*)")
    )
    return (
        create_small_dataframe(spark, zip(weeks), build_schema(week_number=INT))
        .join(train_counts, "week_number", "left")
        .join(auc_by_week, "week_number", "left")
        .fillna(0, ["train_rows", "validation_rows", "validation_positives"])
    )


def run_feature_ablation(
    snapshot: DataFrame,
    settings: Settings,
    boosting: Boosting,
    excluded_features: Sequence[str] = tuple(DEMOGRAPHIC_COLUMNS),
) -> DataFrame:
    """Score the validation set with models trained with and without ``excluded_features``."""
    splits = Splits.of(snapshot, settings)
    encoding = FeatureEncoding.fit(splits.train, categories_from=snapshot)

    def fit(feature_encoding: FeatureEncoding) -> RiskModel:
        return boosting.fit(TrainingSet.prepare(splits.train, feature_encoding))

    full_model, ablated_model = run_concurrently(
        snapshot.sparkSession,
        [partial(fit, encoding), partial(fit, encoding.without(excluded_features))],
    )
    scored = full_model.with_probability(splits.validation, "full_probability")
    scored = ablated_model.with_probability(scored, "blind_probability")
    predictions = [
        F.col(f"{name}_probability") > DECISION_THRESHOLD for name in ("full", "blind")
    ]
    return scored.withColumn(
        "decision_changed", (predictions[0] != predictions[1]).cast("int")
    )


def compute_loss_curve(
    model: RiskModel, training: TrainingSet, validation: DataFrame
) -> DataFrame:
    """Compute the mean log loss of the model's first n trees, for every n from zero to all.

    With no trees, every student's probability is the training withdrawal rate. Trees beyond the
    row marked ``is_best`` overfit.
    """
    spark = validation.sparkSession
    validation_set = TrainingSet.prepare(validation, model.encoding)
    if model.trees is None or validation_set.row_count == 0:
        return create_small_dataframe(spark, [], LOSS_CURVE_SCHEMA)
    base_rate = training.positives / training.row_count
    contributions = _tree_contributions(model, spark)

    def compute_staged_losses(dataset: TrainingSet) -> list[float]:
        log_likelihood = dataset.positives * math.log(
            base_rate
        ) + dataset.negatives * math.log1p(-base_rate)
        staged_losses = (
            model.trees.transform(dataset.rows, {model.trees.leafCol: "_leaves"})
            .select("target", contributions.alias("steps"))
            .selectExpr(
                "target", f"posexplode({_CUMULATIVE_SUM_SQL}) AS (trees, log_odds)"
            )
            .filter("trees > 0")
            .groupBy("trees")
            .agg(
                *named(
                    loss=f"avg(least({_LOG_LOSS_SQL}, {-math.log(_MIN_PROBABILITY)!r}D))"
                )
            )
        )
        return [
            -log_likelihood / dataset.row_count,
            *(loss for _, loss in sorted(staged_losses.collect())),
        ]

    train_losses = compute_staged_losses(training)
    validation_losses = compute_staged_losses(validation_set)
    best_tree_count = validation_losses.index(min(validation_losses))
    rows = (
        (
            tree_count,
            training.row_count,
            validation_set.row_count,
            *losses,
            int(tree_count == best_tree_count),
        )
        for tree_count, losses in enumerate(zip(train_losses, validation_losses))
    )
    return create_small_dataframe(spark, rows, LOSS_CURVE_SCHEMA)


def _tree_contributions(model: RiskModel, spark: SparkSession) -> Column:
    """Return each tree's contribution to a row's log-odds, looked up by its ``_leaves`` indices."""
    weights = model.trees.treeWeights
    contributions = [[] for _ in weights]
    for leaf in extract_leaves(spark, model.trees):
        # MLlib's boosted trees sum to half the log-odds.
        contributions[leaf.tree].append(2 * weights[leaf.tree] * leaf.value)
    leaf_indices = vector_to_array(F.col("_leaves")).cast("array<int>")
    return F.zip_with(
        constants(contributions, "array<double>"),
        leaf_indices,
        lambda values, i: values[i],
    )
