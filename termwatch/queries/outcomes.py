"""Reports on withdrawals, persistence, major changes and attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.operators import (
    absence_patterns,
    background,
    majors,
    outcomes,
    withdrawal_timing,
)
from termwatch.operators.joins import broadcast_if_small
from termwatch.operators.terms import get_regular_terms
from termwatch.queries.inputs import create_extraction, plan_snapshot
from termwatch.settings import FALL_2023, Settings
from termwatch.sources.records import StudentRecords

SEGMENT_COLUMNS = ["term_code", "ethnicity", "gender", "is_full_time"]


def course_withdrawal_rates(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return the courses with the highest withdrawal rates, compared with their department's."""
    records = StudentRecords.from_folder(spark, folder)
    terms = get_regular_terms(broadcast_if_small(records["term_calendar"]), settings)
    return outcomes.compute_course_withdrawal_rates(
        records["enrollments"], records["offerings"], terms
    )


def withdrawal_rates_by_segment(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute withdrawal rates and subtotals by term, ethnicity, gender and full-time status."""
    return outcomes.compute_withdrawal_rates_by_segment(
        plan_snapshot(spark, folder, settings), SEGMENT_COLUMNS
    )


def next_term_persistence(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute next-term persistence for students with and without a course withdrawal."""
    labels = create_extraction(spark, folder, settings).withdrawal_labels
    return outcomes.compute_next_term_persistence(labels, settings.test_term)


def first_withdrawal_survival(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Estimate each entry cohort's survival curve for the number of terms to first withdrawal."""
    labels = create_extraction(spark, folder, settings).withdrawal_labels
    return outcomes.estimate_first_withdrawal_survival(labels)


def major_transitions(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Summarize transitions between majors, with the withdrawal rate in the term of the change."""
    extraction = create_extraction(spark, folder, settings)
    return majors.compute_major_transitions(
        extraction.major_history, extraction.withdrawal_labels
    )


def known_withdrawals(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Find each student's first withdrawal per term and whether it was known by snapshot week."""
    return withdrawal_timing.known_withdrawals(
        create_extraction(spark, folder, settings)
    )


def withdrawal_forecast(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Forecast, as of each week, the number of students who will withdraw by the end of term."""
    return withdrawal_timing.forecast_withdrawals(
        create_extraction(spark, folder, settings)
    )


def alert_lead_time(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Summarize absence alerts per term: withdrawals detected, lead time and false positives."""
    return withdrawal_timing.compute_alert_lead_time(
        create_extraction(spark, folder, settings)
    )


def degree_completion(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute degree completion within two, three and four years for each entry cohort."""
    return background.compute_degree_completion(
        create_extraction(spark, folder, settings)
    )


def absence_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more consecutive absences, after applying instructor corrections."""
    return absence_patterns.find_absence_streaks(
        StudentRecords.from_folder(spark, folder)["attendance"]
    )


def absence_against_classmates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each student's absence rate with that of their classmates in the same offering."""
    attendance = StudentRecords.from_folder(spark, folder)["attendance"]
    return absence_patterns.absence_against_classmates(attendance)


def approx_weekly_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of attending students by department and week, with totals."""
    records = StudentRecords.from_folder(spark, folder)
    return absence_patterns.approx_weekly_headcount(
        records["attendance"], records["offerings"]
    )
