"""Queries for individual student features and complete feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.operators import (
    attendance,
    background,
    courses,
    majors,
    outcomes,
    snapshot,
    terms,
)
from termwatch.queries.inputs import create_extraction, plan_snapshot
from termwatch.schemas import STUDENT_TERM_KEY
from termwatch.settings import FALL_2023, Settings
from termwatch.sources.records import StudentRecords


def feature_table(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Build one week's snapshot directly from the source tables, without intermediate files."""
    return plan_snapshot(spark, folder, settings)


def extended_features(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Build the extended feature table, including new students and those with missing inputs."""
    records = StudentRecords.from_folder(spark, folder)
    return snapshot.extended_features(
        snapshot.build_compact_extracts(records, settings), settings
    )


def feature_terms(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return the term codes for which features are built."""
    return terms.get_feature_terms(
        _load_course_history(spark, folder, settings), settings
    )


def course_flags(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return the course history with flags for developmental, online and withdrawn courses."""
    return courses.add_course_flags(
        create_extraction(spark, folder, settings).course_history
    )


def course_features(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute course load, repeat rate and prior withdrawal rate per returning student and term."""
    return courses.build_course_features(
        _load_course_history(spark, folder, settings), settings
    )


def term_load(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute the course load per student and term, including each student's first term."""
    return courses.compute_term_load(_load_course_history(spark, folder, settings))


def retaken_course_count(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute the number of retaken courses and their share of the load per student and term."""
    return courses.compute_term_progress(
        _load_course_history(spark, folder, settings)
    ).select(
        *STUDENT_TERM_KEY, "distinct_courses", "retaken_courses", "plain_repeat_rate"
    )


def new_student_flag(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Flag each student's first term and count the terms attended before each later one."""
    return courses.flag_new_students(_load_course_history(spark, folder, settings))


def dev_courses_by_subject(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Count developmental courses in math, English and other subjects per student and term."""
    return courses.count_dev_courses_by_subject(
        _load_course_history(spark, folder, settings)
    )


def major_features(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Compute a major-change flag and running counts of major records and distinct majors."""
    extraction = create_extraction(spark, folder, settings)
    term_codes = terms.get_feature_terms(extraction.counted_course_history, settings)
    return majors.build_major_features(extraction.major_history, term_codes)


def absence_carried_forward(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return absence rates as of the snapshot week, forward-filled if it has no attendance data."""
    extraction = create_extraction(spark, folder, settings)
    entries = extraction.valid_entries
    students = extraction.students
    return attendance.compute_absence_through_weeks(
        entries, students, [settings.week]
    ).selectExpr(
        *STUDENT_TERM_KEY,
        "week_number AS source_week",
        "absence_rate",
        f"int(week_number < {settings.week:d}) AS is_carried",
    )


def recent_withdrawals(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Return withdrawal labels with lags for each student's three previous enrolled terms."""
    return outcomes.add_lagged_withdrawals(
        create_extraction(spark, folder, settings).withdrawal_labels
    )


def background_features(
    spark: SparkSession, folder: str, settings: Settings = FALL_2023
) -> DataFrame:
    """Build family background, high school GPA and prior degree features as of each term start."""
    return background.build_background_features(
        create_extraction(spark, folder, settings)
    ).drop("target")


def _load_course_history(
    spark: SparkSession, folder: str, settings: Settings
) -> DataFrame:
    return create_extraction(spark, folder, settings).counted_course_history
