"""Features and major-to-major transitions derived from the major history.

A student's history has at most two rows per term and offered major, which bounds the size of every
window partition and collected set in this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import named
from termwatch.schemas import STUDENT_TERM_KEY


def compute_major_progress(
    major_history: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return a major-change flag and the student's cumulative counts for each history row.

    ``major_records`` counts history rows, so it increases every term, and ``distinct_majors``
    counts distinct major names. Both include all rows of the current term.

    With ``distinct``, the output is deduplicated. This reuses the sort order that the counts
    already require, which saves each task two hash tables and an extra sort.
    """
    dedup_window = "OVER (PARTITION BY student_id ORDER BY term_code, major_changed)"
    cumulative_window = "OVER (PARTITION BY student_id ORDER BY term_code)"
    keep_condition = (
        f"row_number() {dedup_window} = rank() {dedup_window}" if distinct else "true"
    )
    count_columns = named(
        major_records=f"count(*) {cumulative_window}",
        distinct_majors=f"bigint(size(collect_set(major) {cumulative_window}))",
    )
    return (
        major_history.select("*", *named(major_changed="if(major = last_major, 0, 1)"))
        .select("*", *named(_is_kept=keep_condition))
        .select(*STUDENT_TERM_KEY, "major_changed", *count_columns, "_is_kept")
        .filter("_is_kept")
        .drop("_is_kept")
    )


def build_major_features(
    major_history: DataFrame, feature_terms: DataFrame
) -> DataFrame:
    """Filter :func:`compute_major_progress` to the given terms. Other terms still count as history."""
    progress_df = compute_major_progress(major_history)
    # Safe to broadcast: feature term codes vary only in two digits and a season letter.
    terms_df = F.broadcast(feature_terms)
    return progress_df.join(terms_df, "term_code", "left_semi").select(
        *progress_df.columns
    )


def compute_major_transitions(
    major_history: DataFrame, withdrawal_labels: DataFrame
) -> DataFrame:
    """Count transitions between majors, with the withdrawal rate in the term of the change.

    A transition pairs a major that a student dropped with one they added, between two consecutive
    terms of their history. Only adding a second major, or dropping one of two, does not count.
    """
    transitions_df = (
        major_history.groupBy(*STUDENT_TERM_KEY)
        .agg(*named(held="collect_set(major)"))
        .select(
            "*",
            *named(
                before="lag(held) OVER (PARTITION BY student_id ORDER BY term_code)"
            ),
        )
        .select(
            *STUDENT_TERM_KEY,
            *named(
                dropped="array_except(before, held)", added="array_except(held, before)"
            ),
        )
        .filter("size(dropped) > 0 AND size(added) > 0")
        .join(withdrawal_labels, STUDENT_TERM_KEY, "left")
        .select("*", *named(from_major="explode(dropped)"))
        .select("*", *named(to_major="explode(added)"))
    )
    transition_stats_df = transitions_df.groupBy("from_major", "to_major").agg(
        *named(
            moves="count(*)",
            student_count="count(DISTINCT student_id)",
            withdrawal_rate="avg(target)",
        )
    )
    return transition_stats_df.select(
        "from_major",
        "to_major",
        "moves",
        "student_count",
        *named(outflow_share="moves / sum(moves) OVER (PARTITION BY from_major)"),
        "withdrawal_rate",
    )
