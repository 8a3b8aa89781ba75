"""Incremental upserts of attendance batches into a table of weekly attendance counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.functions import named
from termwatch.operators.attendance import count_by_calendar_week
from termwatch.schemas import TIMESTAMP_NTZ, DATE, LONG, build_schema
from termwatch.sources.incremental import UpsertTable

WEEKLY_ATTENDANCE_SCHEMA = build_schema(
    student_uid=LONG,
    term_id=LONG,
    week_start=DATE,
    records=LONG,
    absences=LONG,
    last_recorded_at=TIMESTAMP_NTZ,
)
_UPSERT_KEY = ["student_uid", "term_id", "week_start"]


def get_weekly_attendance_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark,
        folder,
        WEEKLY_ATTENDANCE_SCHEMA,
        cluster_by="week_start",
        keys=_UPSERT_KEY,
    )


def merge_attendance_batch(attendance: DataFrame, batch_id: str, folder: str) -> bool:
    """Merge a batch of attendance records into the weekly counts, including late-arriving records.

    Idempotent per ``batch_id``: replaying a merged batch is a no-op and returns False.
    """
    table = get_weekly_attendance_table(attendance.sparkSession, folder)
    return table.merge(
        batch_id, count_by_calendar_week(attendance), _sum_attendance_counts
    )


def _sum_attendance_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_UPSERT_KEY).agg(
        *named(
            records="sum(records)",
            absences="sum(absences)",
            last_recorded_at="max(last_recorded_at)",
        )
    )
