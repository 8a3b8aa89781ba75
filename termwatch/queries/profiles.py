"""Data profiling queries for the source tables and the snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from termwatch.functions import literal
from termwatch.models.splits import temporal_split
from termwatch.operators import distributions, table_profile
from termwatch.operators.alerts import detect_column_alerts
from termwatch.operators.correlations import compute_correlations
from termwatch.operators.table_profile import profile_tables
from termwatch.queries.inputs import plan_snapshot, stored_snapshot_of
from termwatch.schemas import (
    FEATURE_COLUMNS,
    NUMERIC_FEATURE_COLUMNS,
    TEXT,
    build_schema,
)
from termwatch.settings import FALL_2023, Settings
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import materialize, create_small_dataframe

# Manually entered source columns that features are derived from.
FREE_TEXT_COLUMNS = {
    "attendance": ["comment"],
    "enrollments": ["grade"],
    "demographics": ["gender"],
    "offerings": ["department", "course_id", "section"],
}

# Measure name -> (source table, SQL expression). entry_delay is in seconds since the start of
# the class date.
RAW_MEASURES = {
    "cum_gpa": ("gpa", "cum_gpa"),
    "credits": ("offerings", "credits"),
    "entry_delay": (
        "attendance",
        "CAST(recorded_at - CAST(attendance_date AS timestamp_ntz) AS decimal(18, 6))",
    ),
}


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and blank values in every column of the source tables."""
    return profile_tables(
        StudentRecords.from_folder(spark, folder), table_profile.null_counts
    )


def profile_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size, missing values and duplicate rows of each source table."""
    return profile_tables(
        StudentRecords.from_folder(spark, folder), table_profile.overview
    )


def profile_missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each combination of missing columns occurs in each source table."""
    return profile_tables(
        StudentRecords.from_folder(spark, folder), table_profile.missing_patterns
    )


def profile_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent values of each free-text column that features depend on."""
    records = StudentRecords.from_folder(spark, folder)
    tables = {
        table: records[table].select(*columns)
        for table, columns in FREE_TEXT_COLUMNS.items()
    }
    counts = materialize(
        profile_tables(tables, distributions.value_counts), "value-counts"
    )
    return distributions.get_most_frequent_values(
        counts, by=["table_name", "column_name"]
    )


def profile_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of high-volume raw measures, such as attendance entry delay."""
    records = StudentRecords.from_folder(spark, folder)
    measures = (
        records[table].selectExpr(
            f"{literal(name)} AS measure_name", f"double({expr}) AS value"
        )
        for name, (table, expr) in RAW_MEASURES.items()
    )
    # Add a null placeholder per measure so it appears in the report even if its table is empty.
    measure_names = create_small_dataframe(
        spark, zip(RAW_MEASURES), build_schema(measure_name=TEXT)
    )
    placeholders = measure_names.selectExpr("measure_name", "double(NULL) AS value")
    return distributions.compute_approximate_summary(
        reduce(DataFrame.unionByName, measures, placeholders)
    )


def profile_numeric(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute exact counts, moments and quantiles for each numeric feature."""
    return distributions.compute_numeric_summary(
        _count_feature_values(spark, folder, settings)
    )


def profile_histograms(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric feature."""
    return distributions.histograms(_count_feature_values(spark, folder, settings))


def profile_correlations(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among numeric features and the label."""
    return compute_correlations(
        stored_snapshot_of(spark, folder, settings),
        [*NUMERIC_FEATURE_COLUMNS, "target"],
    )


def profile_alerts(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Flag snapshot columns that are constant, unique, sparse, skewed or highly correlated."""
    snapshot = stored_snapshot_of(spark, folder, settings).drop("student_id")
    counts = materialize(distributions.value_counts(snapshot), "value-counts")
    correlations = compute_correlations(
        snapshot, [*NUMERIC_FEATURE_COLUMNS, "target"], spearman=False
    )
    return detect_column_alerts(
        distributions.compute_column_statistics(counts), correlations
    )


def feature_drift(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute each feature's population stability index between the training and current terms."""
    split_snapshot = temporal_split(plan_snapshot(spark, folder, settings), settings)
    train_and_test = split_snapshot.filter("split_name <> 'validation'")
    return distributions.compute_population_stability_index(
        train_and_test, FEATURE_COLUMNS, is_current="split_name = 'test'"
    )


def _count_feature_values(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    counts = distributions.value_counts(
        plan_snapshot(spark, folder, settings), NUMERIC_FEATURE_COLUMNS
    )
    return materialize(counts, "value-counts")
