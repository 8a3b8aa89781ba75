"""Tests for feature engineering: hand-computed cases, plus leakage and consistency checks."""

from __future__ import annotations

from dataclasses import replace

import pytest

from termwatch import FALL_2023
from termwatch.operators import courses, majors
from termwatch.operators.quality import snapshot_coverage, validate_snapshot
from termwatch.operators.snapshot import (
    build_compact_extracts,
    extended_features,
    feature_table,
    fill_unknown,
    build_weekly_snapshots,
)
from termwatch.schemas import EXTRACT_SCHEMAS, STUDENT_TERM_KEY
from termwatch.sources.records import StudentRecords
from tests.colleges import make_snapshot_df, table
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def history(spark):
    enrollments = [
        (1, "B16Q", "MATH", "0120", "A01NT", "W"),
        (1, "B17C", "MATH", "0120", "a01nt", "W"),
        (1, "B17C", "ENGL", "1301", "A01", "A"),
        (1, "B17Q", "MATH", "0120", "A01", "B"),
        (1, "B17Q", "HIST", "1301", "A01", None),
        (2, "B17Q", " read", "0301", "A01", "w"),
        (3, "B17C", None, "0100", "A01", "A"),
        (3, "B17Q", "ARTS", "", None, "A"),
    ]
    rows = (
        ("", term, student_id, *course, None, grade, 20, 1)
        for student_id, term, *course, grade in enrollments
    )
    return table(spark, EXTRACT_SCHEMAS["course_history"], *rows)


@pytest.fixture(scope="module")
def messy_records(spark, messy_folder):
    return StudentRecords.from_folder(spark, messy_folder)


def test_course_flags_are_case_sensitive(history):
    flagged_df = courses.add_course_flags(history).filter(
        "student_id > 1 OR grade = 'W'"
    )
    assert collect_sorted_rows(
        flagged_df, "course", "is_dev", "is_online", "is_withdrawn"
    ) == [
        (None, 0, 0, 0),
        (None, 1, 0, 0),
        (" read0301", 1, 0, 0),
        ("MATH0120", 1, 0, 1),
        ("MATH0120", 1, 1, 1),
    ]


def test_course_features_use_history_before_first_feature_term(history):
    columns = [*STUDENT_TERM_KEY, "prior_drop_rate", "repeat_rate"]
    returning_rows = [
        (1, "B17C", 1.0, 1 / 2),
        (1, "B17Q", 2 / 3, 2 / 3),
        (3, "B17Q", 0.0, 1.0),
    ]
    new_student_rows = [(2, "B17Q", None, 0.0), (3, "B17C", None, 0.0)]
    assert (
        collect_sorted_rows(courses.build_course_features(history, FALL_2023), *columns)
        == returning_rows
    )
    all_students_df = courses.build_course_features(
        history, FALL_2023, keep_new_students=True
    )
    assert collect_sorted_rows(all_students_df, *columns) == sorted(
        returning_rows + new_student_rows
    )


def test_plain_repeat_rate_ignores_attempt_count(history):
    third_attempt_df = courses.compute_term_progress(history).filter(
        "student_id = 1 AND term_code = 'B17Q'"
    )
    metric_columns = [
        "distinct_courses",
        "retaken_courses",
        "plain_repeat_rate",
        "credits_attempted",
    ]
    assert collect_sorted_rows(third_attempt_df, *metric_columns) == [
        (2, 1, 1 / 2, 0.0)
    ]


def test_dev_course_subjects_are_configurable(history):
    counts_df = courses.count_dev_courses_by_subject(
        history, {"reading": ["Read"]}
    ).filter("student_id > 1")
    assert counts_df.columns == [*STUDENT_TERM_KEY, "dev_reading", "dev_other"]
    assert collect_sorted_rows(counts_df) == [
        (2, "B17Q", 1, 0),
        (3, "B17C", 0, 1),
        (3, "B17Q", 0, 0),
    ]


def test_double_major_produces_two_rows_with_equal_counts(spark):
    declarations = [
        ("B16Q", "Art", "Art"),
        ("B17C", "Art", "Art"),
        ("B17K", "Bio", "Art"),
    ]
    declarations += [("B17Q", "Bio", "Bio"), ("B17Q", "Chem", "Bio")]
    history_df = table(
        spark, EXTRACT_SCHEMAS["major_history"], *((1, *row) for row in declarations)
    )
    terms_df = table(spark, "term_code string", ("B17C",), ("B17Q",))
    assert collect_sorted_rows(majors.build_major_features(history_df, terms_df)) == [
        (1, "B17C", 0, 2, 1),
        (1, "B17Q", 0, 5, 3),
        (1, "B17Q", 1, 5, 3),
    ]
    empty_labels_df = table(spark, EXTRACT_SCHEMAS["withdrawal_labels"])
    transitions_df = majors.compute_major_transitions(history_df, empty_labels_df)
    assert collect_sorted_rows(transitions_df) == [("Art", "Bio", 1, 1, 1.0, None)]


def test_only_null_and_empty_demographics_become_unknown(spark):
    cohort_df = table(
        spark, "gender string, flag boolean", (None, None), ("", True), ("N/A", False)
    )
    assert collect_sorted_rows(fill_unknown(cohort_df, cohort_df.columns)) == [
        ("N/A", "false"),
        ("unknown", "true"),
        ("unknown", "unknown"),
    ]


def test_later_terms_do_not_leak_into_earlier_features(messy_records):
    calendar_df = messy_records["term_calendar"]
    past_records = messy_records.replacing(
        term_calendar=calendar_df.filter("term_code <= 'B22C'")
    )
    past_df = feature_table(build_compact_extracts(past_records, FALL_2023), FALL_2023)
    current_df = feature_table(
        build_compact_extracts(messy_records, FALL_2023), FALL_2023
    )
    assert (
        set(collect_sorted_rows(past_df))
        == set(collect_sorted_rows(current_df.filter("term_code <= 'B22C'")))
        != set()
    )


def test_multi_week_build_matches_single_week_builds(messy_records):
    weeks = [1, 5]
    extracts = build_compact_extracts(messy_records, FALL_2023, weeks)
    multi_week_df = build_weekly_snapshots(extracts, FALL_2023, weeks)
    for week in weeks:
        settings = replace(FALL_2023, week=week)
        single_week_df = feature_table(
            build_compact_extracts(messy_records, settings), settings
        )
        assert_same_rows(
            multi_week_df.filter(f"week_number = {week}").drop("week_number"),
            single_week_df,
        )


def test_coverage_and_extended_features_are_consistent_with_snapshot(messy_records):
    extracts = build_compact_extracts(messy_records, FALL_2023)
    shared_columns = [*STUDENT_TERM_KEY, "absence_rate", "target"]
    snapshot_rows = set(
        collect_sorted_rows(feature_table(extracts, FALL_2023), *shared_columns)
    )
    assert snapshot_rows < set(
        collect_sorted_rows(extended_features(extracts, FALL_2023), *shared_columns)
    )
    included_df = snapshot_coverage(extracts, FALL_2023).filter("outcome = 'included'")
    assert sum(row.student_count for row in included_df.collect()) == len(snapshot_rows)


def test_validation_flags(spark):
    overrides = [
        {"age": 14, "prior_cum_gpa": 4.0},
        {"age": 101},
        {"prior_cum_gpa": None},
    ]
    overrides += [{"prior_cum_gpa": 9.99}, {"gender": "unknown"}, {"student_id": 4}]
    df = make_snapshot_df(
        spark, *({"student_id": i} | override for i, override in enumerate(overrides))
    )
    flag_columns = ["has_missing", "bad_age", "bad_gpa", "repeated_key", "is_valid"]
    assert collect_sorted_rows(
        validate_snapshot(df, FALL_2023), "student_id", *flag_columns
    ) == [
        (0, 0, 0, 0, 0, 1),
        (1, 0, 1, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
        (3, 0, 0, 1, 0, 0),
        (4, 0, 0, 0, 1, 0),
        (4, 0, 0, 0, 1, 0),
    ]
