"""Streaming attendance ingestion: deduplicate entries, quarantine invalid ones and store the rest.

A duplicate can arrive any time after its original. Keeping every entry in streaming state would
store the largest table twice, so each batch is checked against the stored entries instead. A
duplicate has the same ``recorded_at`` as its original, so only the batch's recorded dates are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from termwatch.functions import named, stacked
from termwatch.operators.joins import join_lookup_table, is_within_broadcast_limit
from termwatch.schemas import DATE, LONG, SOURCE_SCHEMAS, TEXT, build_schema
from termwatch.sources.incremental import DeliveryLog
from termwatch.sources.records import StudentRecords
from termwatch.streaming.feed import start_foreach_batch

_ATTENDANCE_COLUMNS = SOURCE_SCHEMAS["attendance"].names
_METADATA_SCHEMA = build_schema(recorded_on=DATE, copies=LONG, outcome=TEXT)
INTAKE_SCHEMA = StructType([*SOURCE_SCHEMAS["attendance"], *_METADATA_SCHEMA])


def get_intake_table(spark: SparkSession, folder: str) -> DeliveryLog:
    """Return the intake table, partitioned by ``outcome``. Only duplicates have ``copies`` above 1."""
    return DeliveryLog(
        spark, f"{folder}/table", INTAKE_SCHEMA, "recorded_on", partition_by=["outcome"]
    )


def start_intake_stream(
    attendance_stream: DataFrame,
    records: StudentRecords,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that validates and stores attendance rows, using static students and offerings."""
    intake_table = get_intake_table(attendance_stream.sparkSession, folder)

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        recorded_on = F.expr("date(recorded_at) AS recorded_on")
        existing_df = intake_table.read(
            clusters_of=batch_df.select(recorded_on)
        ).filter("outcome <> 'duplicate'")
        classified_df = classify_entries(
            batch_df, existing_df, records["students"], records["offerings"]
        )
        intake_table.apply(batch_id, classified_df.select("*", recorded_on))

    return start_foreach_batch(
        attendance_stream, process_batch, [intake_table], folder, trigger_interval
    )


def classify_entries(
    batch_df: DataFrame,
    existing_df: DataFrame,
    students: DataFrame,
    offerings: DataFrame,
) -> DataFrame:
    """Assign an ``outcome`` to the first occurrence of each entry and count the rest as duplicates."""
    outcome_sql = """CASE
        WHEN has_student IS NULL THEN 'unknown_student'
        WHEN has_offering IS NULL THEN 'unknown_offering'
        WHEN attendance_date BETWEEN start_date AND end_date THEN 'accepted'
        ELSE 'bad_date' END"""
    student_lookup = students.selectExpr("student_uid", "true AS has_student")
    offering_lookup = offerings.selectExpr(
        "offer_id", "start_date", "end_date", "true AS has_offering"
    )
    outcomes = stacked(
        ["outcome", "copies"], [[outcome_sql, "first"], ["'duplicate'", "n - first"]]
    )

    if is_within_broadcast_limit(batch_df):
        # Semi-join against a small batch first to avoid shuffling unrelated stored entries.
        join_condition = [
            existing_df[column].eqNullSafe(batch_df[column])
            for column in _ATTENDANCE_COLUMNS
        ]
        existing_df = existing_df.join(batch_df, join_condition, "left_semi")
    entries = (
        batch_df.selectExpr(*_ATTENDANCE_COLUMNS, "true AS is_new")
        .unionByName(existing_df.selectExpr(*_ATTENDANCE_COLUMNS, "false AS is_new"))
        .groupBy(*_ATTENDANCE_COLUMNS)
        .agg(*named(n="count_if(is_new)", first="bigint(every(is_new))"))
        .filter("n > 0")
    )
    entries = join_lookup_table(
        entries, student_lookup, ["student_uid"], "left", origin=batch_df, unique=True
    )
    entries = join_lookup_table(
        entries, offering_lookup, ["offer_id"], "left", origin=batch_df, unique=True
    )
    return entries.select(*_ATTENDANCE_COLUMNS, outcomes).filter("copies > 0")


def read_accepted_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated valid entries."""
    return (
        get_intake_table(spark, folder)
        .read()
        .filter("outcome = 'accepted'")
        .select(*_ATTENDANCE_COLUMNS)
    )


def read_quarantined_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated invalid entries with their rejection ``reason``."""
    rejected_df = (
        get_intake_table(spark, folder)
        .read()
        .filter("outcome NOT IN ('accepted', 'duplicate')")
    )
    return rejected_df.selectExpr(*_ATTENDANCE_COLUMNS, "outcome AS reason")


def summarize_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and distinct students ingested so far, by term and outcome."""
    return (
        get_intake_table(spark, folder)
        .read()
        .groupBy("term_id", "outcome")
        .agg(
            *named(row_count="sum(copies)", student_count="count(DISTINCT student_uid)")
        )
    )
