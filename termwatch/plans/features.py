"""Feature jobs: build snapshots from the extracts and validate them before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termwatch.functions import named
from termwatch.operators.extracts import Extracts
from termwatch.operators.quality import validate_snapshot
from termwatch.operators.snapshot import feature_table, build_weekly_snapshots
from termwatch.plans.extraction import read_extracts
from termwatch.settings import Settings
from termwatch.sources.files import HadoopPath
from termwatch.sources.snapshots import SnapshotStore

TERM_WEEKS = range(1, 17)


def run_features(
    spark: SparkSession,
    extract_folder: str,
    snapshot_folder: str,
    settings: Settings,
    snapshot_format: str = "parquet",
) -> None:
    """Write the snapshot for ``settings.week``, overwriting only that week's partition."""
    snapshot = feature_table(read_extracts(spark, extract_folder), settings)
    SnapshotStore(spark, snapshot_folder, snapshot_format).write(
        snapshot, settings.week
    )


def run_backfill(
    extracts: Extracts,
    store: SnapshotStore,
    settings: Settings,
    weeks: Sequence[int] = TERM_WEEKS,
) -> None:
    """Backfill the snapshots for multiple weeks at little more than the cost of a single week."""
    store.write_weeks(build_weekly_snapshots(extracts, settings, weeks), weeks)


def summarize_snapshot_store(store: SnapshotStore) -> DataFrame:
    """Return summary statistics for the stored snapshots by week and term."""
    return (
        store.read_all()
        .groupBy("week_number", "term_code")
        .agg(
            *named(
                row_count="count(*)",
                student_count="count(DISTINCT student_id)",
                positives="sum(target)",
                mean_absence_rate="avg(absence_rate)",
            )
        )
    )


def run_validation(snapshot: DataFrame, folder: str, settings: Settings) -> DataFrame:
    """Validate a stored snapshot and split it into ``<folder>/valid`` and ``<folder>/quarantine``.

    Both outputs keep the validation flags. Returns the rows of both, read back from storage.
    """
    validated = validate_snapshot(snapshot, settings)
    filters_by_path = {
        f"{folder}/valid": "is_valid = 1",
        f"{folder}/quarantine": "is_valid = 0",
    }
    for path, condition in filters_by_path.items():
        HadoopPath(snapshot.sparkSession, path).replace_table(
            validated.filter(condition)
        )
    return snapshot.sparkSession.read.schema(validated.schema).parquet(*filters_by_path)
