"""Queries for the extracts and the term lists and attendance events they are derived from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.operators import terms
from termwatch.queries.inputs import create_extraction
from termwatch.settings import FALL_2023, Settings
from termwatch.sources.records import StudentRecords


def regular_terms(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return the regular terms in scope for the cohort and labels, indexed chronologically."""
    calendar = StudentRecords.from_folder(spark, folder)["term_calendar"]
    return terms.term_index(terms.get_regular_terms(calendar, settings))


def active_course_weeks(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return the current course week for each session type in the current term."""
    records = StudentRecords.from_folder(spark, folder)
    return terms.get_active_course_weeks(
        records["offerings"],
        records["term_calendar"],
        settings.term_name,
        settings.as_of,
    )


def withdrawal_labels(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return whether each student withdrew from at least one course in each regular term."""
    return create_extraction(spark, folder, settings).withdrawal_labels


def student_cohort(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return the students enrolled in any regular term, with their demographics."""
    return create_extraction(spark, folder, settings).student_cohort


def course_history(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return the cohort's started spring and fall courses, with grade, age and full-time status."""
    return create_extraction(spark, folder, settings).course_history


def major_history(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return the cohort's majors over the last ten years, each with the previous major."""
    return create_extraction(spark, folder, settings).major_history


def attendance_events(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return the cohort's valid attendance records, each with its course week and absence flag."""
    return create_extraction(spark, folder, settings).attendance_events.drop(
        "recorded_at"
    )


def cumulative_absence(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return each cohort student's cumulative absence rate by term and course week."""
    return create_extraction(spark, folder, settings).cumulative_absence


def prior_gpa(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return each cohort student's cumulative GPA at the start of each term."""
    return create_extraction(spark, folder, settings).prior_gpa
