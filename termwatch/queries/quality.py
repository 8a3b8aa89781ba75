"""Data quality checks and snapshot coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.operators import quality
from termwatch.operators.snapshot import build_compact_extracts
from termwatch.plans.features import run_validation
from termwatch.queries.inputs import create_extraction, stored_snapshot_of
from termwatch.schemas import SNAPSHOT_SCHEMA, STUDENT_TERM_KEY
from termwatch.settings import FALL_2023, Settings
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import create_scratch_folder


def source_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the source tables for null and orphaned foreign keys, whose rows the extracts drop."""
    return quality.source_key_audit(StudentRecords.from_folder(spark, folder))


def snapshot_validation(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Validate the snapshot's ages, GPAs, completeness and keys, and quarantine failing rows."""
    snapshot = stored_snapshot_of(spark, folder, settings)
    validated = run_validation(
        snapshot, create_scratch_folder(spark, "validation"), settings
    )
    flag_columns = [
        column for column in validated.columns if column not in SNAPSHOT_SCHEMA.names
    ]
    return validated.select(*STUDENT_TERM_KEY, "age", "prior_cum_gpa", *flag_columns)


def snapshot_coverage(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Count enrolled students who get no risk score, by term and exclusion reason."""
    records = StudentRecords.from_folder(spark, folder)
    return quality.snapshot_coverage(
        build_compact_extracts(records, settings), settings
    )


def hindsight_absence_gap(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compare the absence rate used in training with the point-in-time rate for the same week."""
    return quality.hindsight_absence_gap(create_extraction(spark, folder, settings))
