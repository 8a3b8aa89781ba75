"""Data quality checks for silently dropped rows and invalid values in the extracts and snapshot."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import is_feature_term, named, quoted
from termwatch.operators.attendance import get_absence_at_week
from termwatch.operators.courses import flag_new_students
from termwatch.operators.extracts import Extraction, Extracts
from termwatch.operators.joins import join_lookup_table
from termwatch.operators.terms import get_term_start_dates
from termwatch.schemas import INT, SOURCE_SCHEMAS, STUDENT_TERM_KEY, TEXT, build_schema
from termwatch.settings import Settings
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import create_small_dataframe

MAX_AGE = 100
MAX_GPA = 4


class ForeignKey(NamedTuple):
    """A column that references the first column of the ``target`` table."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = [
    ForeignKey("demographics", "student_uid", "students"),
    ForeignKey("demographics", "ethnicity_id", "lookup"),
    ForeignKey("student_status", "student_uid", "students"),
    ForeignKey("student_status", "term_id", "term_calendar"),
    ForeignKey("student_status", "load_id", "lookup"),
    ForeignKey("student_programs", "status_id", "student_status"),
    ForeignKey("student_programs", "major_id", "majors"),
    ForeignKey("offerings", "term_id", "term_calendar"),
    ForeignKey("enrollments", "student_uid", "students"),
    ForeignKey("enrollments", "term_id", "term_calendar"),
    ForeignKey("enrollments", "offer_id", "offerings"),
    ForeignKey("gpa", "student_uid", "students"),
    ForeignKey("gpa", "term_id", "term_calendar"),
    ForeignKey("attendance", "student_uid", "students"),
    ForeignKey("attendance", "term_id", "term_calendar"),
    ForeignKey("attendance", "offer_id", "offerings"),
]


def source_key_audit(records: StudentRecords) -> DataFrame:
    """Count the null and orphaned rows for each foreign key. Inner joins drop these rows.

    All keys are aggregated by value in one step before the join, so each distinct value is looked
    up only once per key.
    """
    target_tables = sorted({fk.target for fk in FOREIGN_KEYS})
    references_df = reduce(
        DataFrame.unionByName,
        (
            records[fk.table].selectExpr(
                f"{fk_index} AS key_no",
                f"{target_tables.index(fk.target)} AS target",
                f"{fk.column} AS id",
            )
            for fk_index, fk in enumerate(FOREIGN_KEYS)
        ),
    )
    primary_keys_df = reduce(
        DataFrame.unionByName,
        (
            records[table].selectExpr(
                f"{target_index} AS target",
                f"{SOURCE_SCHEMAS[table].names[0]} AS id",
                "true AS is_known",
            )
            for target_index, table in enumerate(target_tables)
        ),
    )
    is_orphan = "id IS NOT NULL AND is_known IS NULL"
    audit_df = (
        references_df.groupBy("key_no", "target", "id")
        .agg(*named(uses="count(*)"))
        .join(primary_keys_df, ["target", "id"], "left")
        .groupBy("key_no")
        .agg(
            *named(
                row_count="sum(uses)",
                null_rows="sum(if(id IS NULL, uses, 0))",
                orphan_rows=f"sum(if({is_orphan}, uses, 0))",
                orphan_values=f"count_if({is_orphan})",
            )
        )
    )
    foreign_keys_df = create_small_dataframe(
        audit_df.sparkSession,
        ((fk_index, fk.table, fk.column) for fk_index, fk in enumerate(FOREIGN_KEYS)),
        build_schema(key_no=INT, table_name=TEXT, column_name=TEXT),
    )
    return foreign_keys_df.join(audit_df, "key_no", "left").drop("key_no").fillna(0)


def validate_snapshot(snapshot: DataFrame, settings: Settings) -> DataFrame:
    """Add a failure flag per validation check, and ``is_valid`` for rows that pass every check."""
    duplicate_keys_df = (
        snapshot.groupBy(*STUDENT_TERM_KEY)
        .agg(*named(key_rows="count(*)"))
        .filter("key_rows > 1")
    )
    any_missing = " OR ".join(
        f"{quoted(column)} IS NULL" for column in snapshot.columns
    )
    checks = {
        "has_missing": any_missing,
        "bad_age": f"age NOT BETWEEN {settings.min_age:d} AND {MAX_AGE}",
        "bad_gpa": f"prior_cum_gpa NOT BETWEEN 0 AND {MAX_GPA}",
        "repeated_key": "key_rows IS NOT NULL",
    }
    failure_flags = {
        name: f"if({condition}, 1, 0)" for name, condition in checks.items()
    }
    return (
        join_lookup_table(snapshot, duplicate_keys_df, STUDENT_TERM_KEY, "left")
        .select(*snapshot.columns, *named(**failure_flags))
        .select("*", *named(is_valid=f"int({' + '.join(checks)} = 0)"))
    )


def snapshot_coverage(extracts: Extracts, settings: Settings) -> DataFrame:
    """Count the labelled students per term who are included in the snapshot or excluded, by reason.

    Excluded students get no risk score, so this measures the gap in the model's coverage.
    """

    def flag_presence(df: DataFrame, flag_name: str) -> DataFrame:
        return df.select(*STUDENT_TERM_KEY, *named(**{flag_name: "true"}))

    course_flags_df = flag_new_students(extracts.course_history).select(
        *STUDENT_TERM_KEY,
        (is_feature_term(settings) & F.expr("prior_terms > 0")).alias("is_returning"),
    )
    flag_dfs = [
        extracts.withdrawal_labels,
        course_flags_df,
        flag_presence(extracts.major_history, "has_major"),
        flag_presence(extracts.prior_gpa, "has_gpa"),
        flag_presence(
            get_absence_at_week(extracts.cumulative_absence, settings.week),
            "has_attendance",
        ),
    ]
    flag_columns = ["target", "is_returning", "has_major", "has_gpa", "has_attendance"]
    cohort_df = extracts.student_cohort.select(
        "student_id", *named(in_cohort="true")
    ).distinct()
    outcome_expr = """CASE
        WHEN in_cohort IS NULL THEN 'not_in_cohort'
        WHEN is_returning IS NULL THEN 'no_courses'
        WHEN NOT is_returning THEN 'no_course_features'
        WHEN has_major IS NULL THEN 'no_major'
        WHEN has_gpa IS NULL THEN 'no_gpa'
        WHEN has_attendance IS NULL THEN 'no_attendance'
        ELSE 'included' END"""
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flag_dfs)
        .groupBy(*STUDENT_TERM_KEY)
        .agg(*named(**{column: f"max({column})" for column in flag_columns}))
        .filter("target IS NOT NULL")
        .join(cohort_df, "student_id", "left")
        .groupBy("term_code", *named(outcome=outcome_expr))
        .agg(*named(student_count="count(*)", withdrawn="sum(target)"))
    )


def hindsight_absence_gap(extraction: Extraction) -> DataFrame:
    """Compare a week's absence rate in the training data with its point-in-time value.

    Past terms include late-arriving entries and the early weeks of courses that started late. A
    live term has neither, so a large gap means that backtests overestimate model performance.
    """
    week = extraction.settings.week
    cutoff = f"date_add(term_start, {7 * week:d})"
    known_at_cutoff = f"attendance_date < {cutoff} AND date(recorded_at) < {cutoff}"
    return (
        extraction.valid_entries.filter(f"week_number <= {week:d}")
        .join(get_term_start_dates(extraction.records["term_calendar"]), "term_code")
        .groupBy("student_uid", "term_code")
        .agg(
            *named(
                last_week="max(week_number)",
                records="count(*)",
                absences="sum(is_absent)",
                known=f"count_if({known_at_cutoff})",
                known_absences=f"count_if({known_at_cutoff} AND is_absent = 1)",
            )
        )
        .join(extraction.students, "student_uid")
        .groupBy(*STUDENT_TERM_KEY)
        .agg(
            *named(
                last_week="max(last_week)",
                hindsight_records="sum(records)",
                hindsight_rate="sum(absences) / sum(records)",
                known_records="sum(known)",
                known_rate="try_divide(sum(known_absences), sum(known))",
            )
        )
        .filter(f"last_week = {week:d}")
        .drop("last_week")
    )
