"""Student background features and degree completion rates.

Applications and degrees are aggregated to one row per student and day before they are joined, so
the number of rows per student is bounded by the number of dates, regardless of duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import named
from termwatch.operators.extracts import Extraction
from termwatch.operators.joins import broadcast_if_small
from termwatch.operators.terms import get_term_start_dates
from termwatch.schemas import STUDENT_TERM_KEY
from termwatch.sources.records import StudentRecords


def build_background_features(extraction: Extraction) -> DataFrame:
    """Join each label to the student's background features as of the start of the term.

    Each value comes from the latest application up to that date in which it is not null. Undated
    applications sort first, and ties resolve to the greater value. High school GPA is only set in a
    student's first term, since college GPA is more informative after that.
    """
    records = extraction.records
    dated_enrollments = records["enrollments"].join(
        broadcast_if_small(records["term_calendar"]), "term_id"
    )
    entry_dates = _aggregate_per_student(
        records, dated_enrollments, [], "min", "term_start_date"
    )
    first_degrees = _aggregate_per_student(
        records, records["degrees"], [], "min", "awarded_on"
    )
    application_cols = ["is_first_generation", "high_school_gpa"]
    applications = (
        _aggregate_per_student(
            records, records["admissions"], ["applied_on"], "max", *application_cols
        )
        .groupBy("student_id")
        .agg(
            F.collect_list(F.struct("applied_on", *application_cols)).alias(
                "applications"
            )
        )
    )

    def build_latest_value_expr(column: str) -> str:
        is_eligible = f"form.{column} IS NOT NULL AND coalesce(form.applied_on <= term_start, true)"
        return f"array_max(filter(applications, form -> {is_eligible})).{column}"

    is_returning = "term_start_date < term_start"
    return (
        extraction.withdrawal_labels.join(
            get_term_start_dates(records["term_calendar"]), "term_code"
        )
        .join(entry_dates, "student_id")
        .join(applications, "student_id", "left")
        .join(first_degrees, "student_id", "left")
        .select(
            *STUDENT_TERM_KEY,
            "term_start",
            *named(
                is_first_term=f"if({is_returning}, 0, 1)",
                is_first_generation=f"int({build_latest_value_expr('is_first_generation')})",
                high_school_gpa=f"if({is_returning}, NULL, {build_latest_value_expr('high_school_gpa')})",
                has_graduated="if(awarded_on < term_start, 1, 0)",
            ),
            "target",
        )
    )


def compute_degree_completion(
    extraction: Extraction, horizons: Sequence[int] = (2, 3, 4)
) -> DataFrame:
    """Compute each entry cohort's degree completion rate at each horizon, in 365-day years.

    Cohorts are split by first-generation status and by first-term withdrawal. A horizon is reported
    only once it has elapsed, and degrees awarded before entry are excluded.
    """
    group_cols = ["entry_term", "is_first_generation", "withdrew_first"]
    entrants = (
        build_background_features(extraction)
        .filter("is_first_term = 1")
        .select("*", *named(entry_term="min(term_code) OVER (PARTITION BY student_id)"))
        .filter("term_code = entry_term")
        .withColumnRenamed("target", "withdrew_first")
    )
    award_dates = (
        extraction.records["degrees"]
        .select("student_uid", "awarded_on")
        .distinct()
        .join(extraction.records["students"], "student_uid")
        .groupBy("student_id")
        .agg(*named(awards="collect_set(awarded_on)"))
    )
    graduate_count_expr = (
        "count_if(exists(awards, day -> day >= term_start AND day < horizon_end))"
    )
    return (
        entrants.join(award_dates, "student_id", "left")
        .withColumn("horizon_years", F.explode(F.lit(list(horizons))))
        .select("*", *named(horizon_end="date_add(term_start, 365 * horizon_years)"))
        .filter(F.col("horizon_end") <= extraction.settings.as_of)
        .groupBy(*group_cols, "horizon_years")
        .agg(*named(entrants="count(*)", graduates=graduate_count_expr))
        .select("*", *named(completion_rate="graduates / entrants"))
    )


def _aggregate_per_student(
    records: StudentRecords,
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    *columns: str,
) -> DataFrame:
    """Aggregate ``columns`` with "min" or "max" by student and ``keys``, across all their records."""
    agg_exprs = named(**{column: f"{agg_func}({column})" for column in columns})
    return (
        df.groupBy("student_uid", *keys)
        .agg(*agg_exprs)
        .join(records["students"], "student_uid")
        .groupBy("student_id", *keys)
        .agg(*agg_exprs)
    )
