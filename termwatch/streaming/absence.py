"""Streaming jobs that update cumulative absence rates and alerts as attendance records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termwatch.functions import named
from termwatch.operators.absence_patterns import STUDENT_OFFERING, absence_alerts
from termwatch.operators.attendance import STUDENT_WEEK, running_absence
from termwatch.operators.extracts import Extraction
from termwatch.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STUDENT_TERM_KEY,
    TEXT,
    build_schema,
)
from termwatch.settings import Settings
from termwatch.sources.incremental import UpsertTable
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import materialize
from termwatch.streaming.feed import start_foreach_batch, start_upsert_stream

RATE_SCHEMA = build_schema(
    student_id=LONG,
    term_code=TEXT,
    week_number=INT,
    records=LONG,
    absences=LONG,
    records_so_far=LONG,
    absences_so_far=LONG,
    absence_rate=DOUBLE,
)
ALERT_SCHEMA = build_schema(
    student_uid=LONG,
    offer_id=LONG,
    alert_date=DATE,
    absent_days=LONG,
    last_absent_date=DATE,
)


def get_rate_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{folder}/table",
        RATE_SCHEMA,
        cluster_by="term_code",
        keys=STUDENT_TERM_KEY,
    )


def get_alert_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/table", ALERT_SCHEMA, keys=STUDENT_OFFERING)


def start_absence_rate_stream(
    entries: DataFrame,
    records: StudentRecords,
    folder: str,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream of attendance records into the cohort's cumulative absence rates.

    The cohort is computed once, when the job starts.
    """
    table = get_rate_table(entries.sparkSession, folder)
    cohort_df = materialize(Extraction(records, settings).students, "cohort")

    def write_batch(batch_id: str, batch_df: DataFrame) -> None:
        extraction = Extraction(
            records.replacing(attendance=batch_df), settings, cohort_df
        )
        merge_weekly_counts(table, batch_id, extraction.weekly_attendance)

    return start_foreach_batch(entries, write_batch, [table], folder, every)


def merge_weekly_counts(
    rate_table: UpsertTable, batch_id: str, counts_df: DataFrame
) -> None:
    """Recompute each affected student's whole term, since a late record changes later weeks."""

    def recompute_rates(weekly_df: DataFrame) -> DataFrame:
        agg_exprs = named(records="sum(records)", absences="sum(absences)")
        return running_absence(
            weekly_df.repartition(*STUDENT_TERM_KEY)
            .groupBy(*STUDENT_WEEK)
            .agg(*agg_exprs)
        )

    rate_table.merge(batch_id, counts_df, recompute_rates)


def start_absence_alerts(
    entries: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert per student and offering with three missed classes in three weeks.

    The streaming state holds each pair's absence dates, so a late record can trigger an alert or
    move one to an earlier date.
    """
    table = get_alert_table(entries.sparkSession, folder)
    return start_upsert_stream(absence_alerts(entries), table, folder, every)
