"""Build the snapshot: features and the withdrawal label per student-term, as of one course week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import is_feature_term, named, quoted
from termwatch.operators import courses
from termwatch.operators.attendance import (
    get_absence_at_week,
    compute_absence_through_weeks,
)
from termwatch.operators.extracts import Extraction, Extracts
from termwatch.operators.joins import hint_shuffle_hash_if_large
from termwatch.operators.majors import compute_major_progress
from termwatch.operators.outcomes import add_lagged_withdrawals
from termwatch.schemas import DEMOGRAPHIC_COLUMNS, SNAPSHOT_SCHEMA, STUDENT_TERM_KEY
from termwatch.settings import Settings
from termwatch.sources.records import StudentRecords

EXTENDED_FEATURES = [
    "credits_attempted",
    "is_full_time",
    "age",
    "online_courses",
    "repeat_rate",
    "prior_drop_rate",
    "is_new_student",
    "retaken_courses",
    "dev_math",
    "dev_english",
    "withdrew_1",
    "withdrew_2",
    "withdrew_3",
    "major_changed",
    "distinct_majors",
    "prior_cum_gpa",
    "absence_rate",
]


def build_compact_extracts(
    records: StudentRecords, settings: Settings, weeks: Sequence[int] | None = None
) -> Extracts:
    """Build cheaper extracts that yield the same features as the stored ones for the given weeks.

    Duplicate rows stay collapsed into counts, and absence rates are computed only through the
    requested weeks. The histories are not filtered to the cohort: every feature table joins the
    cohort later, which takes one join instead of four.
    """
    weeks = weeks or [settings.week]
    extraction = Extraction.of_everything(records, settings, records["students"])
    entries_df = extraction.entries_through(max(weeks))
    absence_df = compute_absence_through_weeks(entries_df, extraction.students, weeks)
    return Extracts(
        withdrawal_labels=extraction.withdrawal_labels,
        student_cohort=extraction.student_cohort,
        cumulative_absence=absence_df,
        major_history=extraction.major_history,
        course_history=extraction.counted_course_history,
        prior_gpa=extraction.counted_prior_gpa,
    )


def fill_unknown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to string, replacing null and empty values with "unknown"."""
    return df.withColumns(
        {
            c: F.expr(f"coalesce(nullif(string({quoted(c)}), ''), 'unknown')")
            for c in columns
        }
    )


def feature_table(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the snapshot for ``settings.week``.

    A student-term is included only if it has a row in every extract and a prior term. Double majors
    and conflicting source rows can produce several rows for it, but never exact duplicates.
    """
    absence_df = get_absence_at_week(extracts.cumulative_absence, settings.week)
    return _join_features(extracts, settings, absence_df).select(*SNAPSHOT_SCHEMA.names)


def build_weekly_snapshots(
    extracts: Extracts,
    settings: Settings,
    weeks: Sequence[int],
    carry_forward: bool = False,
) -> DataFrame:
    """Build the snapshots for several weeks, identified by ``week_number``.

    Only the absence rate depends on the week, so everything else is computed once. With
    ``carry_forward``, a student's last rate is forward-filled into weeks with no attendance records.
    """
    absence_df = extracts.cumulative_absence
    if carry_forward:
        absence_df = (
            absence_df.withColumn("wanted", F.explode(F.lit(list(weeks))))
            .filter("week_number <= wanted")
            .groupBy(*STUDENT_TERM_KEY, "wanted")
            .agg(*named(absence_rate="max_by(absence_rate, week_number)"))
            .withColumnRenamed("wanted", "week_number")
        )
    absence_df = absence_df.filter(F.col("week_number").isin(*weeks))
    return _join_features(extracts, settings, absence_df).select(
        *SNAPSHOT_SCHEMA.names, "week_number"
    )


def build_static_features(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build the week-independent part of the snapshot: everything except the absence rate."""
    return _join_features(extracts, settings)


def _join_features(
    extracts: Extracts, settings: Settings, *extra_dfs: DataFrame
) -> DataFrame:
    # Deduplicate each input before joining, so duplicates cannot cause fan-out and the wide result
    # needs no extra shuffle to remove them.
    majors_df = compute_major_progress(extracts.major_history, distinct=True)
    gpa_df = extracts.prior_gpa.select(*STUDENT_TERM_KEY, "prior_cum_gpa").distinct()
    demographics_df = fill_unknown(extracts.student_cohort, DEMOGRAPHIC_COLUMNS)

    # Join the window outputs (partitioned by student) first, then the aggregates (partitioned by
    # student and term). The wide rows are shuffled only once, between the two steps.
    features_df = _join_partitioned_by_student(
        courses.build_course_features(extracts.course_history, settings), majors_df
    )
    distinct_demographics_df = demographics_df.repartition("student_id").distinct()
    features_df = features_df.join(
        hint_shuffle_hash_if_large(distinct_demographics_df), "student_id"
    )
    for right_df in (*extra_dfs, extracts.withdrawal_labels):
        features_df = features_df.join(right_df, STUDENT_TERM_KEY)
    # Only GPAs can have an unbounded number of rows per student-term. Join them last, where Spark
    # is free to split a skewed partition.
    return features_df.join(gpa_df, STUDENT_TERM_KEY)


def _join_partitioned_by_student(
    left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on student and term while preserving partitioning by student.

    An equality condition would make the term a shuffle key. Avoiding it means that inputs already
    partitioned by student need no shuffle, and the result keeps that partitioning. Use only for
    tables whose rows per student are bounded by the term calendar.
    """
    right_df = right_df.withColumnsRenamed(
        {"student_id": "_student", "term_code": "_term"}
    )
    join_condition = F.expr(
        "student_id = _student AND array_contains(array(term_code), _term)"
    )
    return left_df.join(right_df, join_condition, how).drop("_student", "_term")


def extended_features(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build a wider feature table with exactly one row per cohort student and feature term with courses.

    Unlike the snapshot, it keeps new students, forward-fills the absence rate, and leaves a feature
    null when its source has no row. Conflicting values are resolved by taking the maximum.
    """
    features_df = build_all_student_features(extracts, settings).filter(
        "credits_attempted IS NOT NULL"
    )
    return features_df.join(extracts.student_cohort, "student_id", "left_semi")


def build_all_student_features(extracts: Extracts, settings: Settings) -> DataFrame:
    """Build extended features for all enrolled students, even those without demographics or courses.

    Any feature except ``is_new_student`` may be null. The histories must not be filtered to the
    cohort; those from :func:`build_compact_extracts` meet this requirement.
    """
    majors_df = (
        compute_major_progress(extracts.major_history)
        .groupBy(*STUDENT_TERM_KEY)
        .agg(
            *named(
                major_changed="max(major_changed)",
                distinct_majors="max(distinct_majors)",
            )
        )
    )
    gpa_df = extracts.prior_gpa.groupBy(*STUDENT_TERM_KEY).agg(
        *named(prior_cum_gpa="max(prior_cum_gpa)")
    )
    absence_df = get_absence_at_week(
        extracts.cumulative_absence, settings.week, carry_forward=True
    )
    course_loads_df = courses.compute_term_progress(
        extracts.course_history, by_subject=True
    )

    features_df = add_lagged_withdrawals(extracts.withdrawal_labels).filter(
        is_feature_term(settings)
    )
    for right_df in (course_loads_df, majors_df):
        features_df = _join_partitioned_by_student(features_df, right_df, "left")
    for right_df in (gpa_df, absence_df):
        features_df = features_df.join(right_df, STUDENT_TERM_KEY, "left")
    has_no_history = "if(course_count IS NULL, withdrew_1, prior_drop_rate) IS NULL"
    features_df = features_df.select(
        "*", *named(is_new_student=f"int({has_no_history})")
    )
    return features_df.select(*STUDENT_TERM_KEY, *EXTENDED_FEATURES, "target")
