"""Rescore the current term's students whenever new attendance changes their absence rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from termwatch.models.boosting import RiskModel
from termwatch.operators.attendance import get_absence_at_week
from termwatch.operators.extracts import Extraction
from termwatch.operators.snapshot import build_compact_extracts, build_static_features
from termwatch.schemas import (
    DOUBLE,
    INT,
    SNAPSHOT_SCHEMA,
    SOURCE_SCHEMAS,
    STUDENT_TERM_KEY,
    build_schema,
)
from termwatch.settings import Settings
from termwatch.sources.incremental import UpsertTable
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import materialize, create_small_dataframe
from termwatch.streaming.absence import merge_weekly_counts, get_rate_table
from termwatch.streaming.feed import start_foreach_batch

SCORE_SCHEMA = StructType(
    [*SNAPSHOT_SCHEMA, *build_schema(probability=DOUBLE, prediction=INT)]
)


def get_score_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/table", SCORE_SCHEMA, keys=STUDENT_TERM_KEY)


class RiskScorer:
    """Scores students using a saved model and the test term's static (non-attendance) features.

    Both are loaded once, and each batch rescores only the affected students. Attendance is read
    only from the stream, so ``records`` does not need an attendance table.
    """

    def __init__(
        self,
        spark: SparkSession,
        records: StudentRecords,
        model_folder: str,
        settings: Settings,
    ) -> None:
        in_test_term = F.col("term_code") == settings.test_term
        static_records = records.replacing(
            attendance=create_small_dataframe(spark, [], SOURCE_SCHEMAS["attendance"])
        )
        static_features = build_static_features(
            build_compact_extracts(static_records, settings), settings
        )
        self._model = RiskModel.load(spark, model_folder)
        self._standing = materialize(
            static_features.filter(in_test_term), "standing-features"
        )
        calendar = records["term_calendar"].filter(in_test_term)
        self._records = records.replacing(term_calendar=calendar)
        self._settings = settings

    def start(
        self,
        attendance_stream: DataFrame,
        folder: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Keep :func:`get_score_table` in sync with the scored snapshot of all attendance so far."""
        rate_table = get_rate_table(attendance_stream.sparkSession, f"{folder}/rates")
        score_table = get_score_table(attendance_stream.sparkSession, folder)
        week = self._settings.week

        def process_batch(batch_id: str, batch_df: DataFrame) -> None:
            records = self._records.replacing(attendance=batch_df)
            weekly_counts = Extraction(
                records, self._settings, records["students"]
            ).weekly_attendance
            merge_weekly_counts(
                rate_table, batch_id, weekly_counts.filter(f"week_number <= {week:d}")
            )
            # Read the changes from the table so a replayed batch finds them even if it skips the merge.
            changed_rates = get_absence_at_week(rate_table.changes(batch_id), week)
            features_df = self._standing.join(changed_rates, STUDENT_TERM_KEY).select(
                *SNAPSHOT_SCHEMA.names
            )
            score_table.apply(batch_id, self._model.score(features_df))

        return start_foreach_batch(
            attendance_stream,
            process_batch,
            [rate_table, score_table],
            folder,
            trigger_interval,
        )
