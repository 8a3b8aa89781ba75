"""Model explanations: feature importance, odds ratios and per-student feature contributions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions import literal, named, quoted, stacked
from termwatch.models.boosting import RiskModel
from termwatch.models.training_set import FEATURES_COLUMN, build_feature_vector
from termwatch.models.tree_paths import extract_leaves
from termwatch.schemas import DOUBLE, INT, LONG, STUDENT_TERM_KEY, TEXT, build_schema
from termwatch.sources.scratch import create_small_dataframe

IMPORTANCE_SCHEMA = build_schema(feature=TEXT, importance=DOUBLE, importance_rank=INT)
ODDS_RATIO_SCHEMA = build_schema(feature=TEXT, odds_ratio=DOUBLE)
REASON_SCHEMA = build_schema(
    student_id=LONG,
    term_code=TEXT,
    probability=DOUBLE,
    baseline_log_odds=DOUBLE,
    feature=TEXT,
    feature_value=TEXT,
    contribution=DOUBLE,
    effect=TEXT,
    reason_rank=INT,
)


def compute_feature_importance(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return each feature's share of total split gain, summing over its one-hot indicators."""
    if model.trees is None:
        return create_small_dataframe(spark, [], IMPORTANCE_SCHEMA)
    importances = dict.fromkeys(model.encoding.features, 0.0)
    for slot, importance in zip(
        model.encoding.slots, model.trees.featureImportances.toArray()
    ):
        importances[slot.feature] += float(importance)
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    rows = (
        (feature, importances[feature], rank)
        for rank, feature in enumerate(ranked, start=1)
    )
    return create_small_dataframe(spark, rows, IMPORTANCE_SCHEMA)


def explain_risk_scores(model: RiskModel, snapshot: DataFrame) -> DataFrame:
    """Return each feature's contribution to each student's risk, ranked by absolute value.

    The change in node value at each split on the decision path is attributed to the split feature,
    so ``baseline_log_odds`` and a student's contributions sum exactly to the log-odds of their
    ``probability``. If a student has several rows in a term, the highest-risk row is explained.
    """
    spark = snapshot.sparkSession
    if model.trees is None:
        return create_small_dataframe(spark, [], REASON_SCHEMA)
    features = model.encoding.features
    baseline, leaf_contributions_df = _compute_leaf_contributions(spark, model)

    partition_clause = "PARTITION BY student_id, term_code"
    risk_order = ", ".join(["probability DESC", *map(quoted, features)])
    highest_risk_df = (
        model.with_probability(snapshot)
        .select(
            "*",
            *named(
                _rank=f"row_number() OVER ({partition_clause} ORDER BY {risk_order})"
            ),
        )
        .filter("_rank = 1")
        .select(
            *STUDENT_TERM_KEY,
            "probability",
            *features,
            build_feature_vector(model.encoding),
        )
    )
    # Rows are already partitioned by student, so summing over leaves needs no further shuffle.
    totals_df = (
        model.trees.transform(highest_risk_df, {model.trees.leafCol: "_leaves"})
        .select(
            "*", F.posexplode(vector_to_array(F.col("_leaves"))).alias("_tree", "_leaf")
        )
        .join(F.broadcast(leaf_contributions_df), ["_tree", "_leaf"])
        .groupBy(*STUDENT_TERM_KEY, "probability", *features)
        .agg(
            *named(
                **{f"_credit_{i}": f"sum(_credit_{i})" for i in range(len(features))}
            )
        )
    )
    reasons = stacked(
        ["feature", "feature_value", "contribution"],
        (
            [literal(f), f"string({quoted(f)})", f"_credit_{i}"]
            for i, f in enumerate(features)
        ),
    )
    return totals_df.select(
        *STUDENT_TERM_KEY,
        "probability",
        F.lit(baseline).alias("baseline_log_odds"),
        reasons,
    ).select(
        "*",
        *named(
            effect="decode(sign(contribution), 1, 'raises', -1, 'lowers', 'none')",
            reason_rank=f"row_number() OVER ({partition_clause} ORDER BY abs(contribution) DESC, feature)",
        ),
    )


def _compute_leaf_contributions(
    spark: SparkSession, model: RiskModel
) -> tuple[float, DataFrame]:
    """Return the baseline log-odds and the per-feature contributions along each leaf's path."""
    features = model.encoding.features
    slots = model.encoding.slots
    # Double the weights, because the outputs of MLlib's boosted trees sum to half the log-odds.
    scales = [2 * weight for weight in model.trees.treeWeights]
    root_values, rows = {}, []
    for leaf in extract_leaves(spark, model.trees):
        contributions = dict.fromkeys(features, 0.0)
        for step in leaf.steps:
            contributions[slots[step.slot].feature] += scales[leaf.tree] * step.change
        root_values[leaf.tree] = scales[leaf.tree] * leaf.value - sum(
            contributions.values()
        )
        rows.append((leaf.tree, float(leaf.number), *contributions.values()))
    columns = {f"_credit_{i}": DOUBLE for i in range(len(features))}
    schema = build_schema(_tree=INT, _leaf=DOUBLE, **columns)
    return sum(root_values.values()), create_small_dataframe(spark, rows, schema)


def compute_odds_ratios(
    train_df: DataFrame, features: Sequence[str], penalty: float = 0.0005
) -> DataFrame:
    """Return the withdrawal odds ratio for a one standard deviation increase in each feature.

    Fits an L2-regularised logistic regression that minimises the mean log loss plus ``penalty``
    times the sum of squared coefficients. Missing values are mean-imputed. The "intercept" row
    holds the odds for an average student. The result is empty if the data is missing a class.
    """
    spark = train_df.sparkSession
    stat_exprs = (
        f"struct(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), NULL))"
        for c in map(quoted, features)
    )
    has_both_classes, *feature_stats = train_df.selectExpr(
        "min(target) < max(target)", *stat_exprs
    ).first()
    if not has_both_classes:
        return create_small_dataframe(spark, [], ODDS_RATIO_SCHEMA)

    standardised_sql = ", ".join(
        (
            f"coalesce(({quoted(feature)} - ({mean!r}D)) / {stddev!r}D, 0D)"
            if stddev
            else "0D"
        )
        for feature, (mean, stddev) in zip(features, feature_stats)
    )
    model = LogisticRegression(
        featuresCol=FEATURES_COLUMN,
        labelCol="target",
        regParam=2 * penalty,
        standardization=False,
        maxIter=500,
        tol=1e-14,
    ).fit(
        train_df.withColumn(
            FEATURES_COLUMN, array_to_vector(F.expr(f"array({standardised_sql})"))
        )
    )
    coefficients = zip(
        [*features, "intercept"], [*model.coefficients.toArray(), model.intercept]
    )
    return create_small_dataframe(
        spark,
        ((name, math.exp(coef)) for name, coef in coefficients),
        ODDS_RATIO_SCHEMA,
    )
