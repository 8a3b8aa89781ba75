"""Term calendar filters and course week calculation for the current term."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import course_week, is_feature_term, is_regular_term, named
from termwatch.operators.joins import broadcast_if_small
from termwatch.settings import Settings


def get_regular_terms(term_calendar: DataFrame, settings: Settings) -> DataFrame:
    """Return the regular terms from the first year through the current year.

    These terms define the scope of the cohort and the labels. Terms that start later in the
    current year are included.
    """
    return term_calendar.filter(is_regular_term(settings)).drop("term_start_date")


def term_index(terms: DataFrame) -> DataFrame:
    """Add a 1-based ``term_index`` ordered by term code, which sorts chronologically.

    The unpartitioned window is safe because the calendar has only a few rows per year, regardless
    of the number of students.
    """
    return terms.select(
        "*", *named(term_index="row_number() OVER (ORDER BY term_code, term_id)")
    )


def get_term_start_dates(term_calendar: DataFrame) -> DataFrame:
    """Return the earliest non-null start date for each term code as ``term_start``."""
    return (
        broadcast_if_small(term_calendar)
        .filter("term_code IS NOT NULL AND term_start_date IS NOT NULL")
        .groupBy("term_code")
        .agg(*named(term_start="min(term_start_date)"))
    )


def get_feature_terms(course_history: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct term codes in the course history that features are built for."""
    return (
        course_history.select("term_code").filter(is_feature_term(settings)).distinct()
    )


def get_active_course_weeks(
    offerings: DataFrame, term_calendar: DataFrame, term_name: str, as_of: date
) -> DataFrame:
    """Return the current course week per session type, used to choose the snapshot week.

    ``week_type`` is the first character of the section, which distinguishes full-term, half-term
    and late-start sessions. Sessions that have ended are excluded; those that have not started
    have a week number of 0 or less.
    """
    terms = term_calendar.filter(
        F.lower(F.rtrim("term_name")) == term_name.rstrip(" ").lower()
    )
    return (
        offerings.filter(F.col("end_date") >= as_of)
        .join(broadcast_if_small(terms), "term_id", "left_semi")
        .select(
            F.substring("section", 1, 1).alias("week_type"),
            course_week("start_date", F.lit(as_of)).alias("week_number"),
        )
        .distinct()
    )
