"""Analysis of raw attendance records: streaks, early warnings, peer comparisons and headcounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import is_absence, named, week_start
from termwatch.operators.attendance import flag_absences
from termwatch.operators.joins import join_lookup_table
from termwatch.sources.scratch import materialize

STUDENT_OFFERING = ["student_uid", "offer_id"]

# HyperLogLog sketches of 2^14 buckets, whose estimates have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def resolve_daily_attendance(attendance: DataFrame) -> DataFrame:
    """Deduplicate to one ``missed`` flag per student, offering and day, applying corrections.

    The latest records by ``recorded_at`` take precedence. Null timestamps count as the earliest.
    """
    return (
        flag_absences(attendance.filter("attendance_date IS NOT NULL"))
        .groupBy(*STUDENT_OFFERING, "attendance_date")
        .agg(
            *named(
                missed="""max(is_absent) = 1
                    AND max(if(is_absent = 1, recorded_at, NULL)) <=> max(recorded_at)"""
            )
        )
    )


def find_absence_streaks(attendance: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` missed class days. ``is_open`` marks ongoing ones."""
    # Gaps and islands: all days in a streak have the same number of attended days before them.
    window_sql = "OVER (PARTITION BY student_uid, offer_id ORDER BY attendance_date)"
    daily_df = resolve_daily_attendance(attendance).select(
        "*",
        *named(
            run=f"count_if(NOT missed) {window_sql}",
            is_last=f"lead(attendance_date) {window_sql} IS NULL",
        ),
    )
    return (
        daily_df.filter("missed")
        .groupBy(*STUDENT_OFFERING, "run")
        .agg(
            *named(
                first_date="min(attendance_date)",
                last_date="max(attendance_date)",
                missed_days="count(*)",
                is_open="int(max(is_last))",
            )
        )
        .filter(f"missed_days >= {min_days:d}")
        .drop("run")
    )


def absence_alerts(
    attendance: DataFrame, min_absences: int = 3, within_days: int = 21
) -> DataFrame:
    """Find the first date each student reached ``min_absences`` in ``within_days``, per offering.

    Supports both batch and streaming input. A student's absence dates in an offering are collected
    into a set, whose size is bounded by the calendar regardless of duplicate records.
    """
    alert_dates_sql = f"""filter(
        dates, (day, i) -> datediff(day, get(dates, i - {min_absences - 1:d})) < {within_days:d})"""
    return (
        attendance.filter(is_absence() & F.isnotnull("attendance_date"))
        .groupBy(*STUDENT_OFFERING)
        .agg(*named(dates="sort_array(collect_set(attendance_date))"))
        .select(
            *STUDENT_OFFERING,
            *named(
                alert_date=f"get({alert_dates_sql}, 0)",
                absent_days="bigint(size(dates))",
                last_absent_date="array_max(dates)",
            ),
        )
        .filter("alert_date IS NOT NULL")
    )


def absence_against_classmates(attendance: DataFrame) -> DataFrame:
    """Compare each student's absence rate in an offering with that of their classmates.

    Some teachers only record absences, so rates are only comparable within a class.
    Students are aggregated by rate before ranking to keep window partitions small: an offering that
    everybody takes has many students, but few distinct rates.
    """
    student_rates = materialize(
        flag_absences(attendance)
        .groupBy(*STUDENT_OFFERING)
        .agg(*named(records="count(*)", absences="sum(is_absent)"))
        .select("*", *named(absence_rate="absences / records")),
        "seats",
    )
    partition_sql = "PARTITION BY offer_id"
    rate_distribution = (
        student_rates.groupBy("offer_id", "absence_rate")
        .agg(*named(tied="count(*)", records="sum(records)", absences="sum(absences)"))
        .select(
            "offer_id",
            "absence_rate",
            *named(
                classmates=f"sum(tied) OVER ({partition_sql}) - 1",
                class_records=f"sum(records) OVER ({partition_sql})",
                class_absences=f"sum(absences) OVER ({partition_sql})",
                below=f"sum(tied) OVER ({partition_sql} ORDER BY absence_rate) - tied",
            ),
        )
    )
    return join_lookup_table(
        student_rates, rate_distribution, ["offer_id", "absence_rate"]
    ).select(
        "offer_id",
        "student_uid",
        "records",
        "absence_rate",
        "classmates",
        *named(
            classmates_rate="try_divide(class_absences - absences, class_records - records)",
            share_below="try_divide(below, classmates)",
        ),
    )


def approx_weekly_headcount(attendance: DataFrame, offerings: DataFrame) -> DataFrame:
    """Estimate the number of distinct students present by department and week, with subtotals.

    The records are scanned once into a HyperLogLog sketch per department and week. Subtotals,
    marked by nulls, merge those sketches instead of rescanning the records.
    """
    departments = offerings.filter("department IS NOT NULL").select(
        "offer_id", "department"
    )
    present_df = flag_absences(attendance).filter(
        "is_absent = 0 AND attendance_date IS NOT NULL"
    )
    return (
        join_lookup_table(present_df, departments, ["offer_id"], origin=attendance)
        .groupBy("department", week_start("attendance_date").alias("week_start"))
        .agg(
            *named(
                records="count(*)",
                students=f"hll_sketch_agg(student_uid, {_SKETCH_BITS})",
            )
        )
        .cube("department", "week_start")
        .agg(
            *named(
                records="sum(records)",
                student_estimate="hll_sketch_estimate(hll_union_agg(students))",
            )
        )
    )
