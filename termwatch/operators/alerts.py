"""Data quality alerts for columns that would make poor or misleading features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import literal, named, stacked


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds above which a column triggers an alert."""

    distinct_texts: int = 50
    missing_share: float = 0.01
    zero_share: float = 0.1
    skew: float = 2.0
    correlation: float = 0.5


def detect_column_alerts(
    statistics: DataFrame,
    correlations: DataFrame,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return one row per column and triggered ``alert``, with the ``observed`` metric value.

    Takes the results of ``distributions.compute_column_statistics`` and
    ``correlations.compute_correlations``.
    """
    max_correlations = (
        correlations.selectExpr(
            "explode(array(column_a, column_b)) AS column_name", "pearson"
        )
        .groupBy("column_name")
        .agg(*named(correlation="max(abs(pearson))"))
    )
    # Each alert's metric and trigger condition. A null mean identifies a string column.
    rules = {
        "constant": ("distinct_count", "= 1"),
        "unique": ("distinct_count", "= row_count"),
        "high_cardinality": (
            "distinct_count",
            f"> {thresholds.distinct_texts} AND mean_value IS NULL",
        ),
        "missing": (
            "try_divide(missing_count, row_count)",
            f"> {thresholds.missing_share}",
        ),
        "zeros": ("try_divide(zero_count, row_count)", f"> {thresholds.zero_share}"),
        "skewed": ("abs(skew)", f"> {thresholds.skew}"),
        "correlated": ("correlation", f"> {thresholds.correlation}"),
    }
    rule_results = stacked(
        ["alert", "observed", "applies"],
        (
            [literal(alert), f"double({metric})", f"{metric} {condition}"]
            for alert, (metric, condition) in rules.items()
        ),
    )
    return (
        statistics.filter("row_count > 0")
        .join(F.broadcast(max_correlations), "column_name", "left")
        .select("column_name", rule_results)
        .filter("applies")
        .drop("applies")
    )
