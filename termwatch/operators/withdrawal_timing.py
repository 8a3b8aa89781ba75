"""Withdrawal timing: point-in-time status, forecasts and alert lead times.

Enrollments are the source of truth for withdrawals; the grade postings log only supplies their
dates. A W grade that was posted and later reversed is therefore never counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import flag, is_withdrawal, named, stacked
from termwatch.operators.absence_patterns import STUDENT_OFFERING, absence_alerts
from termwatch.operators.extracts import Extraction
from termwatch.operators.joins import join_lookup_table
from termwatch.operators.terms import get_term_start_dates
from termwatch.schemas import STUDENT_TERM_KEY

_OUTCOME_AGGREGATES = {"target": "max(target)", "withdrawn_on": "min(withdrawn_on)"}


def known_withdrawals(extraction: Extraction) -> DataFrame:
    """Return each label with its first withdrawal date and its ``status`` as of the snapshot week.

    The status is "none", "undated", "known" (before ``cutoff``) or "to_come" (on or after it).
    """
    status_expr = """CASE
        WHEN target = 0 THEN 'none'
        WHEN withdrawn_on < cutoff THEN 'known'
        WHEN withdrawn_on >= cutoff THEN 'to_come'
        ELSE 'undated' END"""
    cutoff_expr = f"date_add(term_start, {7 * extraction.settings.week:d})"
    return (
        _get_labels_with_withdrawal_date(extraction)
        .select(*STUDENT_TERM_KEY, *_OUTCOME_AGGREGATES, *named(cutoff=cutoff_expr))
        .select("*", *named(status=status_expr))
    )


def forecast_withdrawals(extraction: Extraction, weeks: int = 16) -> DataFrame:
    """Forecast end-of-term withdrawals as of each elapsed week of every spring and fall term.

    The withdrawals ``known`` by that week are divided by ``past_share``, the fraction known by the
    same week across all previous terms. The window runs over per-term aggregates only.
    """
    settings = extraction.settings
    week_numbers = range(1, weeks + 1)
    known_by_week = {
        f"by_{n}": f"count_if(datediff(withdrawn_on, term_start) < {7 * n})"
        for n in week_numbers
    }
    prior_terms_window = """OVER (PARTITION BY week_number ORDER BY term_code
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    forecast_expr = "if(past_share > 0, least(known / past_share, student_count), NULL)"
    return (
        _get_labels_with_withdrawal_date(extraction)
        .filter(
            f"length(term_code) = 4 AND term_code RLIKE 'B[0-9][0-9][{settings.seasons}]'"
        )
        .groupBy("term_code", "term_start")
        .agg(*named(student_count="count(*)", withdrawn="sum(target)", **known_by_week))
        .select(
            "*",
            stacked(
                ["week_number", "known"], ([str(n), f"by_{n}"] for n in week_numbers)
            ),
        )
        .filter(
            f"date_add(term_start, 7 * week_number) <= DATE '{settings.as_of:%Y-%m-%d}'"
        )
        .select("term_code", "week_number", "student_count", "withdrawn", "known")
        .selectExpr(
            "*",
            f"try_divide(sum(known) {prior_terms_window}, sum(withdrawn) {prior_terms_window}) AS past_share",
        )
        .select("*", *named(forecast=forecast_expr))
    )


def compute_alert_lead_time(extraction: Extraction) -> DataFrame:
    """Measure, per term, how well absence alerts predict withdrawals from the same course.

    A withdrawal counts as ``warned`` if its alert fired on an earlier day, and as ``too_late`` if
    it fired on the same day or later; undated withdrawals count as neither. The median aggregate
    stores one count per distinct lead time, so its memory use does not grow with the row count.
    """
    records = extraction.records
    seats = (
        _get_enrollments_with_withdrawal_date(extraction)
        .filter("offer_id IS NOT NULL")
        .groupBy(*STUDENT_OFFERING, "term_code")
        .agg(*named(**_OUTCOME_AGGREGATES))
        .join(absence_alerts(records["attendance"]), STUDENT_OFFERING, "left")
        .select("*", *named(lead_days="datediff(withdrawn_on, alert_date)"))
    )
    return (
        join_lookup_table(
            seats, records["students"], ["student_uid"], origin=records["enrollments"]
        )
        .groupBy("term_code")
        .agg(
            *named(
                seats="count(*)",
                withdrawals="sum(target)",
                alerts="count(alert_date)",
                false_alerts="count_if(alert_date IS NOT NULL AND target = 0)",
                warned="count_if(lead_days > 0)",
                too_late="count_if(lead_days <= 0)",
                median_lead_days="median(if(lead_days > 0, lead_days, NULL))",
            )
        )
    )


def _get_labels_with_withdrawal_date(extraction: Extraction) -> DataFrame:
    return (
        _get_enrollments_with_withdrawal_date(extraction)
        .groupBy("student_uid", "term_code")
        .agg(*named(**_OUTCOME_AGGREGATES))
        .join(extraction.records["students"], "student_uid")
        .groupBy(*STUDENT_TERM_KEY)
        .agg(*named(**_OUTCOME_AGGREGATES))
        .join(
            get_term_start_dates(extraction.records["term_calendar"]),
            "term_code",
            "left",
        )
    )


def _get_enrollments_with_withdrawal_date(extraction: Extraction) -> DataFrame:
    """Return the distinct regular-term enrollments with their ``target`` and ``withdrawn_on``.

    Both sides are aggregated to one row per enrollment before the join, so duplicates cannot
    cause key skew.
    """
    # A struct join key is null-safe: an enrollment with a null offer_id matches a posting with one.
    join_key = named(enrolment="struct(student_uid, term_id, offer_id)")
    postings = (
        extraction.records["grade_postings"]
        .filter(is_withdrawal())
        .groupBy(*join_key)
        .agg(*named(posted_on="min(posted_on)"))
    )
    return (
        extraction.regular_enrollments.groupBy(*join_key, "term_code")
        .agg(F.max(flag(is_withdrawal())).alias("target"))
        .join(postings, "enrolment", "left")
        .select("*", *named(withdrawn_on="if(target = 1, posted_on, NULL)"))
        .select("enrolment.*", "term_code", *_OUTCOME_AGGREGATES)
    )
