"""Binary classification metrics for withdrawal risk scores.

A scored table has ``target`` (1 or 0), ``probability`` and ``prediction`` (1 or 0). Rank-based
metrics are exact: rows are counted per distinct score, without binning or sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions import named, ratio_or_zero, stacked
from termwatch.operators.distributions import value_counts
from termwatch.operators.ordering import add_running_totals

DECISION_THRESHOLD = 0.5

_CLASS_COUNTS = {
    "positives": "count_if(target = 1)",
    "negatives": "count_if(target = 0)",
}
_PRECISION = ratio_or_zero("true_positives", "true_positives + false_positives")
_RECALL = ratio_or_zero("true_positives", "positives")
_FALSE_POSITIVE_RATE = ratio_or_zero("false_positives", "negatives")


def add_prediction(
    rows: DataFrame, probability: Column, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``probability``, and a ``prediction`` of 1 where it exceeds the threshold."""
    return rows.withColumn("probability", probability).withColumn(
        "prediction", F.expr(f"int(probability > {float(threshold)}D)")
    )


def score_absence_baseline(snapshot: DataFrame) -> DataFrame:
    """Score with a heuristic baseline for models: three times the absence rate, capped at 1."""
    return add_prediction(snapshot, F.expr("round(least(3 * absence_rate, 1D), 9)"))


def add_overall_group(rows: DataFrame, column: str, label: str = "all") -> DataFrame:
    """Duplicate each row under ``label``, so that grouping by ``column`` also yields a total."""
    return rows.withColumn(column, F.explode(F.array(column, F.lit(label))))


def count_prediction_outcomes(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows of each class, plus true positives, false positives and true negatives."""
    return scored.groupBy(*by).agg(
        *named(
            row_count="count(*)",
            **_CLASS_COUNTS,
            true_positives="count_if(target = 1 AND prediction = 1)",
            false_positives="count_if(target = 0 AND prediction = 1)",
            true_negatives="count_if(target = 0 AND prediction = 0)",
        )
    )


def compute_confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all four confusion matrix cells, each with its share of its target class."""
    cells = stacked(
        ["target", "prediction", "row_count", "class_rows"],
        [
            ["0", "0", "true_negatives", "negatives"],
            ["0", "1", "false_positives", "negatives"],
            ["1", "0", "positives - true_positives", "positives"],
            ["1", "1", "true_positives", "positives"],
        ],
    )
    return (
        count_prediction_outcomes(scored, by)
        .select(*by, cells)
        .select("*", *named(class_share=ratio_or_zero("row_count", "class_rows")))
        .drop("class_rows")
    )


def compute_classification_metrics(
    scored: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, precision, recall and, if both classes are present, balanced accuracy."""
    return count_prediction_outcomes(scored, by).select(
        *by,
        "row_count",
        *named(
            accuracy="try_divide(true_positives + true_negatives, row_count)",
            positive_precision=_PRECISION,
            positive_recall=_RECALL,
            balanced_accuracy="""
                (try_divide(true_positives, positives) + try_divide(true_negatives, negatives)) / 2
            """,
        ),
    )


def compute_metrics_by_group(scored: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute the flagged share, recall, false positive rate and precision per attribute value.

    A ``flagged_ratio`` far from 1 means a group is flagged more or less often than students overall.
    """
    group_cols = ["attribute_name", "group_value"]
    unpivoted = scored.unpivot(["target", "prediction"], list(attributes), *group_cols)
    group_counts = count_prediction_outcomes(unpivoted, group_cols)
    overall_share = scored.selectExpr("avg(prediction)").scalar()
    flagged_share = "(true_positives + false_positives) / row_count"
    return group_counts.withColumn("overall_share", overall_share).select(
        *group_cols,
        "row_count",
        "positives",
        *named(
            flagged_share=flagged_share,
            positive_recall=_RECALL,
            false_positive_rate=_FALSE_POSITIVE_RATE,
            positive_precision=_PRECISION,
            flagged_ratio=ratio_or_zero(flagged_share, "overall_share"),
        ),
    )


def roc_auc(
    scored: DataFrame, by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute ROC AUC: the probability that a positive outranks a negative, with ties as 0.5."""
    counts = scored.groupBy(*by, F.col(score).alias("score")).agg(
        *named(**_CLASS_COUNTS)
    )
    return _compute_auc_from_counts(counts, by)


def feature_auc(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute :func:`roc_auc` using each numeric feature as the score.

    Features that are negatively associated with withdrawal have an AUC below 0.5.
    """
    counts = value_counts(rows, features, **_CLASS_COUNTS).groupBy(
        *named(feature="column_name", score="number")
    )
    non_null_aggs = {
        name: f"sum(if(number IS NULL, 0, {name}))" for name in _CLASS_COUNTS
    }
    return _compute_auc_from_counts(counts.agg(*named(**non_null_aggs)), ["feature"])


def _compute_auc_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    # Mann-Whitney U: each positive counts all lower-scored negatives and half of the tied ones.
    u_statistic = "sum(positives * (running_negatives - negatives / 2))"
    return (
        add_running_totals(counts, by, ["score"], negatives="negatives")
        .groupBy(*by)
        .agg(
            *named(
                positives="coalesce(sum(positives), 0)",
                negatives="coalesce(sum(negatives), 0)",
                auc=f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))",
            )
        )
    )


def compute_roc_curve(scored: DataFrame) -> DataFrame:
    """Compute one ROC curve point per distinct threshold, numbered from the highest threshold down.

    ``is_best`` marks the highest threshold that maximizes Youden's J (true positive rate minus false
    positive rate). J is scaled to an integer for comparison, so rounding error cannot break a tie.
    """
    counts = scored.groupBy(*named(threshold="probability")).agg(
        *named(**_CLASS_COUNTS)
    )
    points = add_running_totals(
        counts,
        [],
        [F.desc("threshold")],
        points="1",
        hits="positives",
        misses="negatives",
    ).selectExpr(
        "running_points AS point_no",
        "threshold",
        "running_hits AS true_positives",
        "running_misses AS false_positives",
        "total_hits AS positives",
        "total_misses AS negatives",
    )
    scaled_youden_j = """CAST(true_positives AS DECIMAL(18, 0)) * greatest(negatives, 1)
        - CAST(false_positives AS DECIMAL(18, 0)) * greatest(positives, 1)"""
    best_point_no = (
        points.orderBy(F.expr(scaled_youden_j).desc(), "point_no")
        .limit(1)
        .select("point_no")
        .scalar()
    )
    return points.select(
        "*",
        *named(
            true_positive_rate=_RECALL,
            false_positive_rate=_FALSE_POSITIVE_RATE,
            positive_precision=_PRECISION,
        ),
        (F.col("point_no") == best_point_no).cast("int").alias("is_best"),
    ).drop("positives", "negatives")


def risk_deciles(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual withdrawal rates per risk decile, decile 1 being the riskiest.

    ``captured_share`` is the cumulative gain: the share of all withdrawals that advisers reach by
    covering every decile up to and including this one.
    """
    ranked = add_running_totals(
        scored.select("student_id", "target", "probability"),
        [],
        [F.desc("probability"), "student_id"],
        rows="1",
        positives="target",
    )
    return ranked.groupBy(
        *named(decile="int(1 + 10 * (running_rows - 1) DIV total_rows)")
    ).agg(
        *named(
            row_count="count(*)",
            positives="sum(target)",
            # Clamp the mean, as rounding error can push it outside the range of its inputs.
            mean_probability="""least(
                greatest(avg(probability), min(probability)), max(probability))""",
            withdrawal_rate="avg(target)",
            captured_share=ratio_or_zero(
                "max(running_positives)", "max(total_positives)"
            ),
        )
    )
