"""Join and clean the student records into extracts keyed by student ID and term code.

Source tables identify a student by ``student_uid``, an internal key. Extracts use the public
``student_id``, which consolidates the multiple records that one person can have.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import is_full_length_term, is_withdrawal, named
from termwatch.operators import attendance
from termwatch.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    hint_shuffle_hash_if_large,
    join_lookup_table,
)
from termwatch.operators.ordering import explode_copies
from termwatch.operators.terms import get_regular_terms
from termwatch.schemas import EXTRACT_SCHEMAS, STUDENT_TERM_KEY
from termwatch.settings import Settings
from termwatch.sources.records import StudentRecords

# Joins between raw tables that the extracts perform, as (left table, right table, join keys).
_RAW_JOINS = [
    ("attendance", "offerings", ("offer_id",)),
    ("enrollments", "offerings", ("offer_id",)),
    ("enrollments", "student_status", ("student_uid", "term_id")),
    ("student_status", "students", ("student_uid",)),
    ("student_programs", "student_status", ("status_id",)),
    ("demographics", "students", ("student_uid",)),
    ("gpa", "students", ("student_uid",)),
]


class Extracts(NamedTuple):
    """The six tables that features are built from."""

    withdrawal_labels: DataFrame
    student_cohort: DataFrame
    cumulative_absence: DataFrame
    major_history: DataFrame
    course_history: DataFrame
    prior_gpa: DataFrame


class Extraction:
    """Lazily builds the extracts for one set of records, planning each on first access.

    The four history extracts cover the cohort, unless ``students`` supplies other student records.
    """

    def __init__(
        self,
        records: StudentRecords,
        settings: Settings,
        students: DataFrame | None = None,
    ) -> None:
        self.records = records
        self.settings = settings
        self._students = students

    @classmethod
    def of_everything(
        cls, records: StudentRecords, settings: Settings, students: DataFrame
    ) -> Extraction:
        """Create an instance for jobs that need every extract, detecting hot keys in one batch."""
        joins = [
            (records[left], records[right], join_keys)
            for left, right, join_keys in _RAW_JOINS
        ]
        find_hot_keys(joins, stored=True)
        return cls(records, settings, students)

    @cached_property
    def students(self) -> DataFrame:
        """The student records covered by the history extracts."""
        if self._students is not None:
            return self._students
        return self.records["students"].join(
            self.student_cohort, "student_id", "left_semi"
        )

    @cached_property
    def regular_enrollments(self) -> DataFrame:
        """Enrollment rows in regular terms, with their ``term_code``."""
        terms = get_regular_terms(self._codes("term_calendar"), self.settings)
        return self.records["enrollments"].join(terms, "term_id")

    @cached_property
    def withdrawal_counts(self) -> DataFrame:
        """Enrollment and withdrawal row counts per student and regular term, for all students."""
        return (
            self.regular_enrollments.groupBy("student_uid", "term_code")
            .agg(
                *named(enrolled="count(*)"),
                F.count_if(is_withdrawal()).alias("withdrew"),
            )
            .join(hint_shuffle_hash_if_large(self.records["students"]), "student_uid")
            .groupBy(*STUDENT_TERM_KEY)
            .agg(
                *named(enrollment_rows="sum(enrolled)", withdrawal_rows="sum(withdrew)")
            )
        )

    @cached_property
    def withdrawal_labels(self) -> DataFrame:
        """The ``target`` label per student and regular term: 1 if they withdrew from any course."""
        target = named(target="int(withdrawal_rows > 0)")
        return self.withdrawal_counts.select(*STUDENT_TERM_KEY, *target)

    @cached_property
    def student_cohort(self) -> DataFrame:
        """Students enrolled in any regular term, with one row per version of their demographics.

        Students with no demographics, or whose ethnicity is not in the lookup table, are excluded.
        """
        enrolled_uids = self.regular_enrollments.select("student_uid").distinct()
        students = self.records["students"].join(
            enrolled_uids, "student_uid", "left_semi"
        )
        ethnicity_lookup = self._codes("lookup").selectExpr(
            "lookup_id AS ethnicity_id", "display_text AS ethnicity"
        )
        return (
            join_lookup_table(
                self.records["demographics"], students, ["student_uid"], unique=True
            )
            .join(ethnicity_lookup, "ethnicity_id")
            .select(*EXTRACT_SCHEMAS["student_cohort"].names)
            .distinct()
        )

    @cached_property
    def valid_entries(self) -> DataFrame:
        """Valid attendance entries for all students, with their course week and absence flag."""
        return self.entries_through(None)

    def entries_through(self, last_week: int | None) -> DataFrame:
        """Return :attr:`valid_entries` up to a course week; cheaper than filtering afterwards."""
        tables = (
            self.records[name] for name in ("attendance", "offerings", "term_calendar")
        )
        return attendance.valid_entries(*tables, last_week)

    @cached_property
    def attendance_events(self) -> DataFrame:
        """The :attr:`valid_entries` for :attr:`students`, keyed by ``student_id``."""
        events = self._with_students(self.valid_entries, origin="attendance")
        return events.select(*STUDENT_TERM_KEY, *attendance.EVENT_COLUMNS)

    @cached_property
    def weekly_attendance(self) -> DataFrame:
        """Counts of :attr:`attendance_events` and absences per student, term and week."""
        return attendance.count_weekly_attendance(self.valid_entries, self.students)

    @cached_property
    def cumulative_absence(self) -> DataFrame:
        """The running absence rate of each student by term and course week."""
        return attendance.cumulative_absence(self.weekly_attendance)

    @cached_property
    def course_history(self) -> DataFrame:
        """All started spring and fall courses of any year, with grade, age and full-time status.

        An enrollment appears once for each status row that the student has in that term.
        """
        return self._courses_with(self._study_loads).select(
            *EXTRACT_SCHEMAS["course_history"].names
        )

    @cached_property
    def counted_course_history(self) -> DataFrame:
        """:attr:`course_history` with duplicates from the status join collapsed into ``copies``."""
        grouped_loads = self._study_loads.groupBy(*self._study_loads.columns)
        return self._courses_with(
            grouped_loads.agg(*named(copies="count(*)")), counted=True
        ).select(*EXTRACT_SCHEMAS["course_history"].names, "copies")

    @cached_property
    def _study_loads(self) -> DataFrame:
        """Status rows enriched with the attributes that depend only on student and term.

        Joining these attributes before the courses processes far fewer rows.
        """
        load_lookup = self._codes("lookup").selectExpr(
            "lookup_id AS load_id",
            "if(display_text RLIKE '(?i)full', 1, 0) AS is_full_time",
        )
        terms = self._codes("term_calendar").filter(f"""length(term_code) = 4
            AND right(term_code, 1) RLIKE '(?i)[{self.settings.seasons}]'
            AND right(term_name, 4) RLIKE '[0-9]{{4}}'""")
        terms = terms.select(
            "*", *named(term_year="try_cast(right(term_name, 4) AS int)")
        )
        statuses = (
            self.records["student_status"]
            .join(load_lookup, "load_id")
            .join(terms, "term_id")
        )
        return (
            self._with_students(statuses, origin="student_status")
            .select("*", *named(age="term_year - year(birth_date)"))
            .filter(f"age >= {self.settings.min_age:d}")
            .select(
                "student_uid",
                "term_id",
                *STUDENT_TERM_KEY,
                "term_name",
                "age",
                "is_full_time",
            )
        )

    def _courses_with(self, study_loads: DataFrame, counted: bool = False) -> DataFrame:
        """Join enrollments in started offerings to ``study_loads``.

        With ``counted``, the loads are already deduplicated, so a student has at most two per term:
        full-time and part-time.
        """
        started_offerings = self.records["offerings"].filter(
            f"section IS NOT NULL AND start_date <= DATE '{self.settings.as_of:%Y-%m-%d}'"
        )
        enrollments = self.records["enrollments"]
        courses = join_lookup_table(
            enrollments, started_offerings.drop("term_id"), ["offer_id"], unique=True
        )
        join_keys = ["student_uid", "term_id"]
        return join_lookup_table(
            courses, study_loads, join_keys, origin=enrollments, unique=counted
        )

    @cached_property
    def major_history(self) -> DataFrame:
        """Each student's majors in the lookback period, with the previous one as ``last_major``.

        Declarations are ordered by term and then by name, so the second major of a double major has
        the first as its ``last_major``. A student's first declaration, and any duplicate declaration,
        has its own major as ``last_major``.
        """
        year = self.settings.as_of.year
        lookback = self.settings.major_lookback_years
        year_codes = [
            f"{past_year % 100:02d}" for past_year in range(year - lookback, year + 1)
        ]
        terms = self._codes("term_calendar").filter(
            is_full_length_term()
            & F.substring("term_code", 2, 2).rlike("|".join(year_codes))
        )
        majors = self._codes("majors").filter("trim(major_name) <> ''")
        statuses = self._with_students(
            self.records["student_status"].join(terms, "term_id"),
            origin="student_status",
        )
        declarations = (
            join_lookup_table(
                self.records["student_programs"], statuses, ["status_id"], unique=True
            )
            .join(majors.withColumnRenamed("major_name", "major"), "major_id")
            .groupBy(*STUDENT_TERM_KEY, "major")
            .agg(*named(copies="count(*)"))
        )
        prev_major_expr = "lag(major, 1, major) OVER (PARTITION BY student_id ORDER BY term_code, major)"
        last_majors_expr = (
            "array_distinct(array(preceding, if(copies > 1, major, preceding)))"
        )
        return declarations.select("*", *named(preceding=prev_major_expr)).select(
            *STUDENT_TERM_KEY,
            "major",
            *named(last_major=f"explode({last_majors_expr})"),
        )

    @cached_property
    def prior_gpa(self) -> DataFrame:
        """For each GPA row, the cumulative GPA from the student's previous row, or 0 for the first.

        Rows are ordered by term and then by value. Null GPAs are propagated.
        """
        return explode_copies(self.counted_prior_gpa)

    @cached_property
    def counted_prior_gpa(self) -> DataFrame:
        """:attr:`prior_gpa` with duplicate rows collapsed into a ``copies`` count.

        Lagging the ordered rows by one keeps every value in its own term, except for each term's
        maximum, which moves to the next term. The window therefore only needs to sort one row per
        term, however many GPA rows a student has.
        """
        terms = self._codes("term_calendar").filter(is_full_length_term())
        gpas = self._with_students(
            self.records["gpa"].join(terms, "term_id"), origin="gpa"
        )
        reported_gpas = gpas.selectExpr(
            *STUDENT_TERM_KEY, "cum_gpa AS prior_cum_gpa", "1L AS copies"
        )
        prev_term_max_expr = (
            "lag(highest, 1, 0D) OVER (PARTITION BY student_id ORDER BY term_code)"
        )
        count_adjustments = (
            reported_gpas.groupBy(*STUDENT_TERM_KEY)
            .agg(*named(highest="max(prior_cum_gpa)"))
            .select("*", *named(received=prev_term_max_expr))
            .selectExpr(
                *STUDENT_TERM_KEY,
                "stack(2, received, 1L, highest, -1L) AS (prior_cum_gpa, copies)",
            )
        )
        return (
            reported_gpas.unionByName(count_adjustments)
            .groupBy(*STUDENT_TERM_KEY, "prior_cum_gpa")
            .agg(*named(copies="sum(copies)"))
            .filter("copies > 0")
        )

    def _with_students(self, df: DataFrame, origin: str) -> DataFrame:
        """Join ``df``, which derives from the source table ``origin``, to the student records."""
        source_df = self.records[origin]
        return join_lookup_table(
            df, self.students, ["student_uid"], origin=source_df, unique=True
        )

    def _codes(self, table: str) -> DataFrame:
        return broadcast_if_small(self.records[table])
