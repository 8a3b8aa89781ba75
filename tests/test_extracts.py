"""Tests for the extraction rules, using hand-computed expected values."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest

from termwatch import FALL_2023, Settings
from termwatch.functions import course_week, week_start
from termwatch.operators.attendance import (
    get_absence_at_week,
    compute_absence_through_weeks,
)
from termwatch.operators.terms import (
    get_active_course_weeks,
    get_regular_terms,
    term_index,
)
from tests.colleges import table
from tests.comparing import collect_sorted_rows


def test_settings_are_derived_from_date():
    spring = Settings.on(date(2025, 2, 3), week=2)
    assert spring.term_name == "Spring 2025"
    assert (spring.validation_term, spring.test_term) == ("B24Q", "B25C")
    assert FALL_2023.latest_terms(4) == ["B22C", "B22Q", "B23C", "B23Q"]


@pytest.mark.parametrize(
    "mistake", [{"week": 0}, {"validation_term": "B23Q"}, {"seasons": "C'"}]
)
def test_invalid_settings_raise_value_error(mistake):
    with pytest.raises(ValueError):
        replace(FALL_2023, **mistake)


def test_course_weeks_start_on_sunday(spark):
    start_dates = [date(1969, 12, 25) + timedelta(days) for days in range(14)]
    date_pairs = [
        (start, start + timedelta(days))
        for start in start_dates
        for days in range(-16, 17)
    ]

    def count_sundays(after, until):
        return sum(
            (until - timedelta(n)).isoweekday() == 7
            for n in range((until - after).days)
        )

    result_df = table(spark, "start date, day date", *date_pairs).select(
        "*", course_week("start", "day"), week_start("day")
    )
    for start, day, week, sunday in result_df.collect():
        assert week == 1 + count_sundays(start, day) - count_sundays(day, start)
        assert sunday.isoweekday() == 7 and 0 <= (day - sunday).days < 7


def test_regular_terms(spark, college):
    for name in ("Fall Flx 2020", "Qtr 1 2020", "Fall 8WK 2020", None):
        college.term("B20Q", name=name)
    for code in ("B16Q", "B20K", "B23Q", "B24C", "B17C"):
        college.term(code)
    college.term("B19C", start=None)
    college.add("term_calendar", 0, "B19Q", "Fall 2019", date(2019, 8, 23))
    calendar_df = college.records(spark)["term_calendar"]

    february_settings = Settings.on(date(2023, 2, 1))
    indexed_df = term_index(get_regular_terms(calendar_df, february_settings))
    assert collect_sorted_rows(indexed_df, "term_index", "term_code") == [
        (1, "B17C"),
        (2, "B23Q"),
    ]
    with_summer_df = get_regular_terms(
        calendar_df, replace(february_settings, include_summer=True)
    )
    assert collect_sorted_rows(with_summer_df, "term_code") == [
        ("B17C",),
        ("B20K",),
        ("B23Q",),
    ]


def test_active_course_weeks(spark, college):
    fall = college.term("B23Q", name="FALL 2023 ")
    college.offering(
        fall, section="A01", start=date(2023, 8, 21), end=date(2023, 10, 30)
    )
    college.offering(
        fall, section="B01", start=date(2023, 8, 21), end=date(2023, 10, 29)
    )
    college.offering(fall, section="", start=date(2023, 11, 5))
    college.offering(fall, section=None, start=None)
    records = college.records(spark)
    weeks_df = get_active_course_weeks(
        records["offerings"], records["term_calendar"], "Fall 2023", FALL_2023.as_of
    )
    assert collect_sorted_rows(weeks_df) == [(None, None), ("", 0), ("A", 11)]


def test_labels_aggregate_student_records_and_normalize_grades(spark, college):
    term = college.term("B20C")
    for uid, grades in enumerate(
        [["A", "W"], ["A", None], [None], ["w "], ["WF", " W"]], start=1
    ):
        college.add("students", uid, uid, None)
        for grade in grades:
            college.add("enrollments", uid, term, None, grade)
    college.add("students", 9, 3, None)
    college.add("enrollments", 9, term, None, "W")
    labels_df = college.extraction(spark).withdrawal_labels
    assert collect_sorted_rows(labels_df, "student_id", "target") == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 0),
    ]


def test_cohort_membership_applies_to_all_records_with_same_student_id(spark, college):
    college.student(1, student_id=70)
    college.add("students", 2, 70, date(2000, 1, 1))
    college.add("students", 3, 80, date(2000, 1, 1))
    for uid in (2, 3):
        college.enrol(uid, college.term("B20C"))
    extraction = college.extraction(spark)
    assert collect_sorted_rows(extraction.student_cohort) == [(70, "Alder", "F", False)]
    assert collect_sorted_rows(
        extraction.course_history, "student_id", "term_code"
    ) == [(70, "B20C")]


def test_course_history_filters_to_started_courses_and_valid_ages(spark, college):
    term = college.term("B20Q")
    for uid, birth_date in enumerate(
        [date(2007, 1, 1), date(2006, 12, 31), None], start=1
    ):
        college.student(uid, born=birth_date)
        college.enrol(uid, term, start=FALL_2023.as_of)
    college.enrol(2, term, start=FALL_2023.as_of + timedelta(1))
    college.enrol(2, term, section=None)
    college.enrol(2, college.term("B20K"))
    college.enrol(2, college.term("B21C", name="Spring"))
    college.status(2, term, load=None)
    history_df = college.extraction(spark).course_history
    assert collect_sorted_rows(history_df, "student_id", "age", "is_full_time") == [
        (2, 14, 0),
        (2, 14, 1),
    ]


def test_major_history(spark, college):
    college.student(1)
    declarations = [("B12Q", "Old"), ("B13C", "Art"), ("B14C", "  "), ("B17K", "Bio")]
    for code, major in declarations + [
        ("B17Q", "Chem"),
        ("B17Q", "Chem"),
        ("B17Q", "Bio"),
    ]:
        college.declare(1, college.term(code), major)
    assert collect_sorted_rows(
        college.extraction(spark).major_history, "term_code", "major", "last_major"
    ) == [
        ("B13C", "Art", "Art"),
        ("B17K", "Bio", "Art"),
        ("B17Q", "Bio", "Bio"),
        ("B17Q", "Chem", "Bio"),
        ("B17Q", "Chem", "Chem"),
    ]


def test_prior_gpa_lags_by_one_row(spark, college):
    college.student(1)
    gpas_by_term = {
        "B18C": [3.0],
        "B18K": [None],
        "B18Q": [2.5, None, 2.5, 1.0],
        "B22C": [2.5],
    }
    for code, gpas in gpas_by_term.items():
        for gpa in gpas:
            college.add("gpa", 1, college.term(code), gpa)
    assert collect_sorted_rows(
        college.extraction(spark).prior_gpa, "term_code", "prior_cum_gpa"
    ) == [
        ("B18C", 0.0),
        ("B18K", 3.0),
        ("B18Q", None),
        ("B18Q", None),
        ("B18Q", 1.0),
        ("B18Q", 2.5),
        ("B22C", 2.5),
    ]


def test_absence_rates_for_course_starting_midweek(spark, college):
    college.student(1)
    term = college.term("B17Q")
    offering = college.offering(term, start=date(2017, 8, 23))
    comments_by_offset = {
        -1: "Absent",
        0: None,
        3: "Absent",
        4: "Present",
        19: "excused ABS",
    }
    for day_offset, comment in comments_by_offset.items():
        day = date(2017, 8, 23) + timedelta(day_offset)
        college.add("attendance", 1, term, offering, day, comment, None)
    extraction = college.extraction(spark)
    cumulative_df = extraction.cumulative_absence

    assert collect_sorted_rows(cumulative_df, "week_number", "absence_rate") == [
        (1, 1 / 2),
        (2, 1 / 3),
        (4, 2 / 4),
    ]
    assert collect_sorted_rows(get_absence_at_week(cumulative_df, 3)) == []
    assert collect_sorted_rows(
        get_absence_at_week(cumulative_df, 3, carry_forward=True)
    ) == [(1, "B17Q", 1 / 3)]
    through_weeks_df = compute_absence_through_weeks(
        extraction.valid_entries, extraction.students, [9, 3, 4]
    )
    assert collect_sorted_rows(through_weeks_df) == [
        (1, "B17Q", 2, 1 / 3),
        (1, "B17Q", 4, 2 / 4),
    ]
