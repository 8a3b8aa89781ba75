"""Aggregation of attendance records into absence rates by course week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions import (
    course_week,
    flag,
    is_absence,
    is_full_length_term,
    named,
    stacked,
    week_start,
)
from termwatch.operators.joins import (
    broadcast_if_small,
    hint_shuffle_hash_if_large,
    join_lookup_table,
    is_within_broadcast_limit,
)
from termwatch.schemas import STUDENT_TERM_KEY
from termwatch.session import exceeds_task_size

STUDENT_WEEK = [*STUDENT_TERM_KEY, "week_number"]
EVENT_COLUMNS = [
    "offer_id",
    "attendance_date",
    "week_number",
    "is_absent",
    "recorded_at",
]

# A semester fits into one pivoted row of weekly counts. Longer courses use additional rows.
_WEEKS_PER_ROW = 18

# Size of the bitmap of the offerings' first weeks: 8 MB, regardless of the number of offerings.
_BITMAP_WORDS = 2**20
_WORD_BITS = 64


def flag_absences(attendance: DataFrame) -> DataFrame:
    """Add an ``is_absent`` flag (1 or 0) to attendance records."""
    return attendance.withColumn("is_absent", flag(is_absence()))


def valid_entries(
    attendance: DataFrame,
    offerings: DataFrame,
    term_calendar: DataFrame,
    last_week: int | None = None,
) -> DataFrame:
    """Return records of full-length terms dated within their course, keyed by ``student_uid``.

    ``week_number`` is relative to each offering's start date. The comment, by far the widest
    column, is reduced to ``is_absent`` before any join can shuffle it. Records after ``last_week``
    are filtered out, most of them before the shuffle.
    """
    terms = broadcast_if_small(term_calendar).filter(is_full_length_term())
    dated_df = attendance.filter("attendance_date IS NOT NULL")
    needs_shuffle = exceeds_task_size(attendance) and not is_within_broadcast_limit(
        offerings
    )
    if needs_shuffle and last_week in range(1, _WORD_BITS):
        dated_df = _prefilter_through_week(last_week, dated_df, offerings)
    entries = flag_absences(dated_df).join(terms, "term_id")
    offering_dates = offerings.select("offer_id", "start_date", "end_date")
    valid_df = (
        join_lookup_table(
            entries, offering_dates, ["offer_id"], origin=attendance, unique=True
        )
        .filter("attendance_date BETWEEN start_date AND end_date")
        .withColumn("week_number", course_week("start_date", "attendance_date"))
        .select("student_uid", "term_code", *EVENT_COLUMNS)
    )
    return (
        valid_df
        if last_week is None
        else valid_df.filter(f"week_number <= {last_week:d}")
    )


def _prefilter_through_week(
    last_week: int, entries: DataFrame, offerings: DataFrame
) -> DataFrame:
    """Prefilter records to course weeks 1 to ``last_week`` without shuffling them.

    Most courses share a start week, and every record in their first weeks is kept. The other
    offerings set bits for their first weeks in a bitmap, at a position given by the hash of their
    id. As with a Bloom filter, the result may contain false positives but has no false negatives.
    """

    def epoch_week(date_column: str) -> Column:
        return course_week(F.lit(date(1970, 1, 1)), date_column)

    def bit_index(date_column: str) -> Column:
        return F.pmod(
            epoch_week(date_column).cast("long") + F.hash("offer_id"), _WORD_BITS
        ).cast("int")

    dated_offerings = offerings.filter("start_date IS NOT NULL")
    start_week_counts = dict(
        dated_offerings.groupBy(epoch_week("start_date")).count().collect()
    )
    max_count = max(start_week_counts.values(), default=0)
    common_start_weeks = sorted(
        week for week, count in start_week_counts.items() if 3 * count >= max_count
    )
    allowed_weeks = sorted(
        {week + offset for week in common_start_weeks for offset in range(last_week)}
    )

    word_index = F.pmod(F.xxhash64("offer_id"), _BITMAP_WORDS)
    mask = f"{2**last_week - 1}L"
    rotated_mask = (
        f"shiftleft({mask}, _bit) | shiftrightunsigned({mask}, {_WORD_BITS} - _bit)"
    )
    bitmap = (
        dated_offerings.filter(~epoch_week("start_date").isin(common_start_weeks))
        .withColumn("_bit", bit_index("start_date"))
        .groupBy(word_index.alias("_word"))
        .agg(*named(_marks=f"bit_or({rotated_mask})"))
    )
    is_bit_set = F.getbit("_marks", bit_index("attendance_date")) == 1
    return (
        entries.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
        .filter(epoch_week("attendance_date").isin(allowed_weeks) | is_bit_set)
        .drop("_word", "_marks")
    )


def count_weekly_attendance(entries: DataFrame, students: DataFrame) -> DataFrame:
    """Count ``records`` and ``absences`` per student, term and course week.

    The :func:`valid_entries` are aggregated before the join with students, so only the join with
    offerings shuffles individual records. A term's weeks are pivoted into one row of counts for the
    later shuffles, and unpivoted once partitioned by student and term, as running totals require.
    """
    count_exprs, unpivot_rows = {}, []
    for week in range(_WEEKS_PER_ROW):
        records_col = f"records_{week}"
        absences_col = f"absences_{week}"
        count_exprs[records_col] = f"count(*) FILTER (WHERE place = {week})"
        count_exprs[absences_col] = (
            f"count(*) FILTER (WHERE place = {week} AND is_absent = 1)"
        )
        unpivot_rows.append([f"first_week + {week}", records_col, absences_col])
    return (
        entries.select("*", *named(place=f"pmod(week_number - 1, {_WEEKS_PER_ROW})"))
        .groupBy("student_uid", "term_code", *named(first_week="week_number - place"))
        .agg(*named(**count_exprs))
        .join(hint_shuffle_hash_if_large(students), "student_uid")
        .repartition(*STUDENT_TERM_KEY)
        .groupBy(*STUDENT_TERM_KEY, "first_week")
        .agg(*named(**{column: f"sum({column})" for column in count_exprs}))
        .select(
            *STUDENT_TERM_KEY,
            stacked(["week_number", "records", "absences"], unpivot_rows),
        )
        .filter("records > 0")
    )


def running_absence(weekly_counts: DataFrame) -> DataFrame:
    """Add running totals per student and term, and their ``absence_rate``, to weekly counts."""
    window_sql = "OVER (PARTITION BY student_id, term_code ORDER BY week_number)"
    return weekly_counts.select(
        "*",
        *named(
            records_so_far=f"sum(records) {window_sql}",
            absences_so_far=f"sum(absences) {window_sql}",
        ),
    ).select("*", *named(absence_rate="absences_so_far / records_so_far"))


def cumulative_absence(weekly_counts: DataFrame) -> DataFrame:
    """Return each student's cumulative absence rate across courses, for each week with records."""
    return running_absence(weekly_counts).select(*STUDENT_WEEK, "absence_rate")


def compute_absence_through_weeks(
    entries: DataFrame, students: DataFrame, weeks: Sequence[int]
) -> DataFrame:
    """Return each student's latest :func:`cumulative_absence` row as of each of the given weeks.

    Skipping the full weekly series lets :func:`valid_entries` be aggregated to one row per student
    record and term before the join with students, and avoids a window function.
    """
    weeks = sorted(set(weeks))
    partial_aggs = {}
    final_aggs = {}
    unpivot_rows = []
    for previous_week, week in pairwise([0, *weeks]):
        week_filter = f"FILTER (WHERE week_number <= {week:d})"
        last_col, records_col, absences_col = (
            f"{name}_{week}" for name in ("last", "records", "absences")
        )
        partial_aggs[last_col], final_aggs[last_col] = (
            f"max(week_number) {week_filter}",
            f"max({last_col})",
        )
        partial_aggs[records_col], final_aggs[records_col] = (
            f"count(*) {week_filter}",
            f"sum({records_col})",
        )
        partial_aggs[absences_col], final_aggs[absences_col] = (
            f"sum(is_absent) {week_filter}",
            f"sum({absences_col})",
        )
        # Avoid duplicates: skip a row that was already the latest as of the previous week.
        week_number_sql = f"if({last_col} > {previous_week}, {last_col}, NULL)"
        unpivot_rows.append(
            [week_number_sql, f"try_divide({absences_col}, {records_col})"]
        )
    return (
        entries.filter(f"week_number <= {weeks[-1]:d}")
        .groupBy("student_uid", "term_code")
        .agg(*named(**partial_aggs))
        .join(hint_shuffle_hash_if_large(students), "student_uid")
        .groupBy(*STUDENT_TERM_KEY)
        .agg(*named(**final_aggs))
        .select(
            *STUDENT_TERM_KEY, stacked(["week_number", "absence_rate"], unpivot_rows)
        )
        .filter("week_number IS NOT NULL")
    )


def get_absence_at_week(
    absence_rates: DataFrame, week: int, carry_forward: bool = False
) -> DataFrame:
    """Return each student's cumulative absence rate at the given week of each term.

    Students without attendance records in that week are omitted, unless ``carry_forward`` is set,
    in which case the rate from their latest earlier week is used.
    """
    if not carry_forward:
        return absence_rates.filter(f"week_number = {week:d}").drop("week_number")
    return (
        absence_rates.filter(f"week_number <= {week:d}")
        .groupBy(*STUDENT_TERM_KEY)
        .agg(*named(absence_rate="max_by(absence_rate, week_number)"))
    )


def count_by_calendar_week(attendance: DataFrame) -> DataFrame:
    """Count dated records and absences per ``student_uid``, term and calendar week."""
    return (
        flag_absences(attendance.filter("attendance_date IS NOT NULL"))
        .groupBy(
            "student_uid", "term_id", week_start("attendance_date").alias("week_start")
        )
        .agg(
            *named(
                records="count(*)",
                absences="sum(is_absent)",
                last_recorded_at="max(recorded_at)",
            )
        )
    )
