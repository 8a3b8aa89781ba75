"""Seat-level features, where a seat is one student in one offering of a regular term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import flag, is_withdrawal, named
from termwatch.operators.courses import OFFERING_FLAGS
from termwatch.operators.extracts import Extraction
from termwatch.operators.joins import join_lookup_table
from termwatch.schemas import STUDENT_TERM_KEY
from termwatch.sources.scratch import materialize

SEAT_RATES = ["course_rate", "student_rate", "absence_rate"]
OFFERING_FEATURES = ["credits", *OFFERING_FLAGS]

_CLASS_KEY = ["term_code", "offer_id"]
_SEAT_KEY = ["student_id", *_CLASS_KEY]


def build_seat_features(extraction: Extraction) -> DataFrame:
    """Build one row per seat with its ``target``, its offering's features and three rates.

    ``course_rate`` and ``student_rate`` are the prior-term withdrawal rates of the same course and
    the same student. ``absence_rate`` is the seat's absence rate through the configured week. A
    rate is null when there are no rows to compute it from.
    """
    records = extraction.records
    enrollments = records["enrollments"]
    offerings = records["offerings"]
    enrolled_df = extraction.regular_enrollments.groupBy(
        "student_uid", *_CLASS_KEY
    ).agg(F.max(flag(is_withdrawal())).alias("target"))
    enrolled_df = join_lookup_table(
        enrolled_df, offerings.select("offer_id"), ["offer_id"], origin=enrollments
    )
    enrolled_df = join_lookup_table(
        enrolled_df, records["students"], ["student_uid"], origin=enrollments
    )
    seats_df = materialize(
        enrolled_df.groupBy(*_SEAT_KEY).agg(*named(target="max(target)")), "seats"
    )

    count_aggs = named(seats="count(*)", withdrawals="sum(target)")
    offering_features_df = offerings.select(
        "offer_id",
        "credits",
        *named(course="struct(department, course_id)", **OFFERING_FLAGS),
    )
    classes_df = (
        seats_df.groupBy(*_CLASS_KEY)
        .agg(*count_aggs)
        .join(offering_features_df, "offer_id")
    )
    classes_df = materialize(classes_df, "classes")
    course_rates_df = _compute_prior_withdrawal_rate(
        classes_df, "course", "course_rate"
    )
    classes_df = join_lookup_table(classes_df, course_rates_df, ["course", "term_code"])
    student_rates_df = _compute_prior_withdrawal_rate(
        seats_df.groupBy(*STUDENT_TERM_KEY).agg(*count_aggs),
        "student_id",
        "student_rate",
    )
    return (
        join_lookup_table(
            join_lookup_table(seats_df, classes_df, _CLASS_KEY),
            student_rates_df,
            STUDENT_TERM_KEY,
            origin=seats_df,
        )
        .join(_compute_absence_rates(extraction), _SEAT_KEY, "left")
        .select(*_SEAT_KEY, *SEAT_RATES, *OFFERING_FEATURES, "target")
    )


def _compute_prior_withdrawal_rate(
    counts_df: DataFrame, key_column: str, output_column: str
) -> DataFrame:
    """Compute total withdrawals divided by total seats over all prior terms, per key and term."""
    prior_terms_window = f"""OVER (
        PARTITION BY {key_column} ORDER BY term_code ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        counts_df.filter("term_code IS NOT NULL")
        .groupBy(key_column, "term_code")
        .agg(*named(seats="sum(seats)", withdrawals="sum(withdrawals)"))
        .withColumn(
            output_column,
            F.expr(
                f"sum(withdrawals) {prior_terms_window} / sum(seats) {prior_terms_window}"
            ),
        )
        .select(key_column, "term_code", output_column)
    )


def _compute_absence_rates(extraction: Extraction) -> DataFrame:
    absence_counts_df = (
        extraction.valid_entries.filter(f"week_number <= {extraction.settings.week:d}")
        .groupBy("student_uid", *_CLASS_KEY)
        .agg(*named(records="count(*)", absences="sum(is_absent)"))
    )
    attendance = extraction.records["attendance"]
    return (
        join_lookup_table(
            absence_counts_df, extraction.students, ["student_uid"], origin=attendance
        )
        .groupBy(*_SEAT_KEY)
        .agg(*named(absence_rate="sum(absences) / sum(records)"))
    )
