"""Shared helpers for building query inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termwatch.operators.extracts import Extraction
from termwatch.operators.snapshot import (
    build_compact_extracts,
    feature_table,
    build_weekly_snapshots,
)
from termwatch.settings import Settings
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import materialize


def create_extraction(
    spark: SparkSession, folder: str, settings: Settings
) -> Extraction:
    return Extraction(StudentRecords.from_folder(spark, folder), settings)


def plan_snapshot(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    """Build the snapshot as a lazy plan over the source tables, for queries that read it once."""
    records = StudentRecords.from_folder(spark, folder)
    return feature_table(build_compact_extracts(records, settings), settings)


def stored_snapshot_of(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    """Build and materialize the snapshot, for queries that read it more than once."""
    return materialize(plan_snapshot(spark, folder, settings), "snapshot")


def materialize_weekly_snapshots(
    spark: SparkSession,
    folder: str,
    settings: Settings,
    weeks: Sequence[int],
    carry_forward: bool = False,
) -> DataFrame:
    """Materialize the given weeks' snapshots as one DataFrame with a ``week_number`` column."""
    extracts = build_compact_extracts(
        StudentRecords.from_folder(spark, folder), settings, weeks
    )
    return materialize(
        build_weekly_snapshots(extracts, settings, weeks, carry_forward), "snapshots"
    )
