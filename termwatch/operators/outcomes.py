"""Withdrawal rates by course and segment, and student persistence and survival metrics.

Labels have one row per student and term, so per-student windows are bounded by the number of terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwatch.functions import flag, is_withdrawal, named
from termwatch.operators.joins import join_lookup_table
from termwatch.sources.scratch import materialize

_STUDENT_TERM_WINDOW = "PARTITION BY student_id ORDER BY term_code"


def add_lagged_withdrawals(
    withdrawal_labels: DataFrame, num_lags: int = 3
) -> DataFrame:
    """Add the labels of the student's previous enrolled terms; ``withdrew_1`` is the most recent."""
    lag_exprs = {
        f"withdrew_{offset}": f"lag(target, {offset}) OVER ({_STUDENT_TERM_WINDOW})"
        for offset in range(1, num_lags + 1)
    }
    return withdrawal_labels.filter("term_code IS NOT NULL").select(
        "*", *named(**lag_exprs)
    )


def compute_course_withdrawal_rates(
    enrollments: DataFrame, offerings: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute withdrawal rates per course and delivery mode (online or in person) in the given terms.

    Each row also has the department's overall rate and the course's rank within the department.
    A seat is one student record in one offering, regardless of how many enrollment rows it has.
    """
    course_counts_df = materialize(
        enrollments.join(terms, "term_id", "left_semi")
        .groupBy("offer_id", "student_uid")
        .agg(F.max(flag(is_withdrawal())).alias("withdrew"))
        .groupBy("offer_id")
        .agg(*named(seats="count(*)", withdrawals="sum(withdrew)"))
        .join(offerings, "offer_id")
        .groupBy(
            "department",
            "course_id",
            *named(is_online="if(contains(section, 'NT'), 1, 0)"),
        )
        .agg(*named(seats="sum(seats)", withdrawals="sum(withdrawals)"))
        .select("*", *named(level="struct(department, withdrawals)")),
        "courses",
    )
    # A department can have any number of courses but few distinct withdrawal counts. Ranking the
    # distinct counts keeps the window partitions small.
    department_window = "PARTITION BY level.department"
    ranks_df = (
        course_counts_df.groupBy("level")
        .agg(*named(tied="count(*)", seats="sum(seats)", lost="sum(withdrawals)"))
        .select(
            "level",
            *named(
                department_rate=f"sum(lost) OVER ({department_window}) / sum(seats) OVER ({department_window})",
                withdrawal_rank=f"""int(
                    sum(tied) OVER ({department_window} ORDER BY level.withdrawals DESC) - tied + 1)""",
            ),
        )
    )
    return join_lookup_table(course_counts_df, ranks_df, ["level"]).select(
        "department",
        "course_id",
        "is_online",
        "seats",
        "withdrawals",
        *named(withdrawal_rate="withdrawals / seats"),
        "department_rate",
        "withdrawal_rank",
    )


def compute_withdrawal_rates_by_segment(
    snapshot: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the withdrawal rate for every combination of dimensions; null marks a subtotal.

    A student-term with several snapshot rows counts once in each segment it belongs to. A cube
    with a distinct count would shuffle every row once per subtotal. Instead, students in a term
    with the same set of values are pre-aggregated, and only one weighted representative is
    expanded into the grouping sets.
    """
    num_grouping_sets = 2 ** len(dimensions)
    grouping_exprs = {
        name: f"if(bit_get(subset, {bit}) = 1, {name}, NULL)"
        for bit, name in enumerate(dimensions)
    }
    variants_expr = (
        f"sort_array(collect_set(struct({', '.join([*dimensions, 'target'])})))"
    )
    return (
        snapshot.groupBy(*named(_student="student_id", _term="term_code"))
        .agg(*named(variants=variants_expr))
        .groupBy("_term", "variants")
        .agg(*named(_student="min(_student)", alike="count(*)"))
        .selectExpr("_student", "_term", "alike", "inline(variants)")
        .select("*", *named(subset=f"explode(sequence(0, {num_grouping_sets - 1}))"))
        .groupBy("_student", "_term", "alike", *named(**grouping_exprs))
        .agg(*named(target="max(target)"))
        .groupBy(*dimensions)
        .agg(
            *named(
                student_terms="coalesce(sum(alike), 0)", withdrawn="sum(alike * target)"
            )
        )
        .select("*", *named(withdrawal_rate="withdrawn / student_terms"))
    )


def compute_next_term_persistence(
    withdrawal_labels: DataFrame, current_term: str
) -> DataFrame:
    """Count the students of each past spring and fall who returned next term, later or never.

    Counts are split by label to show whether a course withdrawal predicts leaving college.
    """
    # Number spring and fall terms consecutively, so a gap of 1 means the next term.
    term_index = "2 * try_cast(substring(term_code, 2, 2) AS int) + int(endswith(term_code, 'Q'))"
    return (
        withdrawal_labels.filter(
            "length(term_code) = 4 AND term_code RLIKE 'B[0-9][0-9][CQ]'"
        )
        .select(
            "*",
            *named(
                gap=f"lead({term_index}) OVER ({_STUDENT_TERM_WINDOW}) - ({term_index})"
            ),
        )
        .filter(F.col("term_code") < current_term)
        .groupBy("term_code", "target")
        .agg(
            *named(
                student_count="count(*)",
                returned_next="count_if(gap = 1)",
                returned_later="count_if(gap > 1)",
                not_returned="count_if(gap IS NULL)",
            )
        )
        .select("*", *named(persistence_rate="returned_next / student_count"))
    )


def estimate_first_withdrawal_survival(withdrawal_labels: DataFrame) -> DataFrame:
    """Estimate the share of each entry cohort with no withdrawal yet after each enrolled term.

    Uses the Kaplan-Meier estimator: students whose records end without a withdrawal are
    ``censored``, and count as at risk only while they are observed.
    """
    at_risk_df = (
        withdrawal_labels.filter("term_code IS NOT NULL")
        .select(
            "target",
            *named(
                entry_term=f"min(term_code) OVER ({_STUDENT_TERM_WINDOW})",
                term_no=f"row_number() OVER ({_STUDENT_TERM_WINDOW})",
                earlier_withdrawals=f"sum(target) OVER ({_STUDENT_TERM_WINDOW}) - target",
                is_last=f"lead(term_code) OVER ({_STUDENT_TERM_WINDOW}) IS NULL",
            ),
        )
        .filter("earlier_withdrawals = 0")
    )
    life_table_df = at_risk_df.groupBy("entry_term", "term_no").agg(
        *named(
            at_risk="count(*)",
            first_withdrawals="sum(target)",
            censored="count_if(target = 0 AND is_last)",
        )
    )
    cumulative_window = Window.partitionBy("entry_term").orderBy("term_no")
    conditional_survival = F.expr("1 - first_withdrawals / at_risk")
    return life_table_df.withColumn(
        "survival", F.product(conditional_survival).over(cumulative_window)
    )
