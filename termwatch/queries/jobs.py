"""Queries that run scheduled jobs end to end in a scratch folder and return their output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termwatch.models.boosting import COMPACT_BOOSTING
from termwatch.models.training_set import TrainingSet
from termwatch.models.tuning import Search
from termwatch.operators.joins import join_lookup_table
from termwatch.operators.snapshot import build_compact_extracts
from termwatch.operators.table_profile import preview_rows
from termwatch.plans.extraction import extract_sizes, read_extracts, run_extraction
from termwatch.plans.features import (
    TERM_WEEKS,
    run_backfill,
    run_features,
    summarize_snapshot_store,
)
from termwatch.plans.modelling import run_model
from termwatch.plans.profiling import run_profile
from termwatch.plans.release import run_release
from termwatch.plans.weekly_run import WeeklyRun
from termwatch.queries.inputs import plan_snapshot, materialize_weekly_snapshots
from termwatch.queries.models import SCORED_COLUMNS
from termwatch.schemas import SNAPSHOT_SCHEMA, STUDENT_TERM_KEY
from termwatch.settings import FALL_2023, Settings
from termwatch.sources.csv_files import read_csv, write_csv
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import materialize, create_scratch_folder
from termwatch.sources.snapshots import SnapshotStore


def extract_all(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Write the six CSV extracts and return the row, student and term counts for each."""
    extracts_path = create_scratch_folder(spark, "extracts")
    run_extraction(StudentRecords.from_folder(spark, folder), extracts_path, settings)
    return extract_sizes(read_extracts(spark, extracts_path))


def build_features(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Build one week's snapshot from the CSV extracts, write it and read it back."""
    output_path = create_scratch_folder(spark, "features")
    run_extraction(
        StudentRecords.from_folder(spark, folder), f"{output_path}/extracts", settings
    )
    run_features(spark, f"{output_path}/extracts", f"{output_path}/snapshots", settings)
    return SnapshotStore(spark, f"{output_path}/snapshots").read(settings.week)


def snapshot_backfill(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Backfill all sixteen weekly snapshots in one run and summarize them by week and term."""
    extracts = build_compact_extracts(
        StudentRecords.from_folder(spark, folder), settings, TERM_WEEKS
    )
    store = SnapshotStore(spark, create_scratch_folder(spark, "snapshots"))
    run_backfill(extracts, store, settings)
    return summarize_snapshot_store(store)


def latest_snapshot_preview(
    spark: SparkSession,
    folder: str,
    settings: Settings = FALL_2023,
    weeks: Sequence[int] = (2, 10, 9),
) -> DataFrame:
    """Write snapshots for the given weeks and preview the one with the highest week number."""
    store = SnapshotStore(
        spark, _write_weekly_snapshots(spark, folder, settings, weeks)
    )
    latest_week = store.latest_week()
    preview = preview_rows(store.read(latest_week), STUDENT_TERM_KEY)
    return preview.selectExpr(
        "row_no", f"{latest_week} AS week_number", *SNAPSHOT_SCHEMA.names
    )


def profile_latest_snapshot(
    spark: SparkSession,
    folder: str,
    settings: Settings = FALL_2023,
    weeks: Sequence[int] = (4, 3),
) -> DataFrame:
    """Write the given weeks' snapshots, profile the latest week and return its column profile."""
    snapshots_path = _write_weekly_snapshots(spark, folder, settings, weeks)
    return run_profile(spark, snapshots_path, create_scratch_folder(spark, "profile"))[
        "profile"
    ]


def train_and_score(
    spark: SparkSession,
    folder: str,
    settings: Settings = FALL_2023,
    search: Search = Search(),
) -> DataFrame:
    """Train, tune and evaluate boosted trees, then return the saved current-term predictions."""
    snapshots_path = create_scratch_folder(spark, "snapshots")
    SnapshotStore(spark, snapshots_path).write(
        plan_snapshot(spark, folder, settings), settings.week
    )
    report = run_model(
        spark, snapshots_path, create_scratch_folder(spark, "model"), settings, search
    )
    return report["predictions"].select(*SCORED_COLUMNS)


def weekly_risk_run(
    spark: SparkSession,
    folder: str,
    settings: Settings = FALL_2023,
    search: Search = Search(),
) -> DataFrame:
    """Run the weekly pipeline through the snapshot step, then resume it and return its summary."""
    records = StudentRecords.from_folder(spark, folder)
    output_path = create_scratch_folder(spark, "weekly-run")
    WeeklyRun(spark, records, output_path, settings, search).launch(
        stop_after="build_features"
    )
    resumed_run = WeeklyRun(spark, records, output_path, settings, search)
    resumed_run.launch()
    return resumed_run.summary()


def model_release(
    spark: SparkSession,
    folder: str,
    settings: Settings = FALL_2023,
    search: Search = Search(metric="roc_auc"),
) -> DataFrame:
    """Tune a challenger on a CSV snapshot and promote it if it outperforms last term's model."""
    output_path = create_scratch_folder(spark, "release")
    extracts_path, snapshots_path, model_path = (
        f"{output_path}/{name}" for name in ("extracts", "snapshots", "model")
    )
    run_extraction(StudentRecords.from_folder(spark, folder), extracts_path, settings)
    run_features(spark, extracts_path, snapshots_path, settings, "csv")

    # Preparing the training set scans the snapshot four times; materialize to parse the CSV once.
    snapshot = materialize(
        SnapshotStore(spark, snapshots_path, "csv").read_latest(), "snapshot"
    )
    previous_validation_term = settings.term_before(settings.validation_term)
    COMPACT_BOOSTING.fit(TrainingSet.before(previous_validation_term, snapshot)).save(
        spark, model_path
    )
    return run_release(
        spark,
        snapshots_path,
        model_path,
        f"{output_path}/release",
        settings,
        search,
        "csv",
    )


def csv_extract_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export all attendance records with their course details to CSV and read them back."""
    records = StudentRecords.from_folder(spark, folder)
    entries = join_lookup_table(
        records["attendance"], records["offerings"], ["offer_id"], "left"
    )
    export = entries.select(
        "student_uid",
        "offer_id",
        "department",
        "course_id",
        "credits",
        "attendance_date",
        "comment",
    )
    export_path = create_scratch_folder(spark, "attendance-export")
    write_csv(export, export_path)
    return read_csv(spark, export_path, export.schema)


def _write_weekly_snapshots(
    spark: SparkSession, folder: str, settings: Settings, weeks: Sequence[int]
) -> str:
    """Write the weekly snapshots sequentially to a new store and return its path."""
    snapshots = materialize_weekly_snapshots(spark, folder, settings, weeks)
    store_path = create_scratch_folder(spark, "snapshots")
    for week in weeks:
        SnapshotStore(spark, store_path).write_weeks(snapshots, [week])
    return store_path
