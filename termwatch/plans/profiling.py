"""Profiling job: write a data profile of the latest snapshot as report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.functions import named
from termwatch.operators import distributions, table_profile
from termwatch.operators.alerts import detect_column_alerts
from termwatch.operators.correlations import compute_correlations
from termwatch.plans.reports import write_report
from termwatch.schemas import NUMERIC_FEATURE_COLUMNS, STUDENT_TERM_KEY
from termwatch.sources.scratch import materialize
from termwatch.sources.snapshots import SnapshotStore


def run_profile(
    spark: SparkSession,
    snapshot_folder: str,
    report_folder: str,
    snapshot_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Profile all rows of the latest stored week and return the written report tables.

    ``profile`` has one row per column. The detail tables are ``overview``, ``null_counts``,
    ``preview``, ``numeric``, ``frequencies``, ``histograms``, ``correlations``,
    ``missing_patterns`` and ``alerts``.
    """
    store = SnapshotStore(spark, snapshot_folder, snapshot_format)
    week = store.latest_week()
    snapshot = store.read(week)

    counts = materialize(distributions.value_counts(snapshot), "value-counts")
    feature_counts = counts.filter(counts["column_name"].isin(NUMERIC_FEATURE_COLUMNS))
    statistics = distributions.compute_column_statistics(counts)
    report = write_report(
        spark,
        report_folder,
        {
            "correlations": lambda: compute_correlations(
                snapshot, [*NUMERIC_FEATURE_COLUMNS, "target"]
            ),
            "numeric": lambda: distributions.compute_numeric_summary(feature_counts),
            "profile": lambda: _build_column_profile(statistics, counts, week),
            "histograms": lambda: distributions.histograms(feature_counts),
            "frequencies": lambda: distributions.get_most_frequent_values(counts),
            "overview": lambda: table_profile.overview(snapshot),
            "null_counts": lambda: table_profile.null_counts(snapshot),
            "missing_patterns": lambda: table_profile.missing_patterns(snapshot),
            "preview": lambda: table_profile.preview_rows(snapshot, STUDENT_TERM_KEY),
        },
    )
    alerts = detect_column_alerts(
        statistics.filter("column_name <> 'student_id'"), report["correlations"]
    )
    return report | write_report(spark, report_folder, {"alerts": lambda: alerts})


def _build_column_profile(
    statistics: DataFrame, counts: DataFrame, week: int
) -> DataFrame:
    top_values = distributions.get_most_frequent_values(counts, top=1).selectExpr(
        "column_name", "value_text AS top_value", "value_count AS top_count"
    )
    return statistics.select(
        "column_name",
        *named(week_number=f"{week:d}"),
        "row_count",
        "missing_count",
        "distinct_count",
        "min_value",
        "max_value",
        "mean_value",
        "std_dev",
    ).join(top_values, "column_name", "left")
