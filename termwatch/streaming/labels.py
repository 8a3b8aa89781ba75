"""Incrementally update withdrawal labels as enrollments and grades are posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termwatch.functions import named
from termwatch.operators.extracts import Extraction
from termwatch.schemas import INT, LONG, STUDENT_TERM_KEY, TEXT, build_schema
from termwatch.settings import Settings
from termwatch.sources.incremental import UpsertTable
from termwatch.sources.records import StudentRecords
from termwatch.streaming.feed import start_foreach_batch

LABEL_SCHEMA = build_schema(
    student_id=LONG,
    term_code=TEXT,
    enrollment_rows=LONG,
    withdrawal_rows=LONG,
    target=INT,
)


def get_label_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{folder}/table",
        LABEL_SCHEMA,
        cluster_by="term_code",
        keys=STUDENT_TERM_KEY,
    )


def start_label_stream(
    enrollment_stream: DataFrame,
    records: StudentRecords,
    folder: str,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that aggregates enrollment rows into labels. A label of 1 never reverts to 0.

    The stored counts are the job's only state: each batch is aggregated and added to them.
    """
    label_table = get_label_table(enrollment_stream.sparkSession, folder)

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        extraction = Extraction(records.replacing(enrollments=batch_df), settings)
        label_table.merge(batch_id, extraction.withdrawal_counts, _sum_label_counts)

    return start_foreach_batch(
        enrollment_stream, process_batch, [label_table], folder, trigger_interval
    )


def _sum_label_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*STUDENT_TERM_KEY).agg(
        *named(
            enrollment_rows="sum(enrollment_rows)",
            withdrawal_rows="sum(withdrawal_rows)",
            target="int(sum(withdrawal_rows) > 0)",
        )
    )
