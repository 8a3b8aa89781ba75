"""Adviser outreach lists and weekly risk changes derived from risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import named
from termwatch.operators.evaluation import DECISION_THRESHOLD
from termwatch.operators.ordering import add_running_totals
from termwatch.schemas import STUDENT_TERM_KEY


def outreach_list(
    scored_df: DataFrame, major_history: DataFrame, students_per_contact: int = 10
) -> DataFrame:
    """Rank one term's scored students within each of their majors, and flag those at highest risk.

    Students with several scored rows are ranked by their highest score. The top
    ``1 / students_per_contact`` of each major is flagged, rounded up. The ranking is distributed
    across tasks because the data is skewed: a few majors contain most students.
    """
    risk_scores_df = scored_df.groupBy(*STUDENT_TERM_KEY).agg(
        *named(target="max(target)", probability="max(probability)")
    )
    declared_majors_df = major_history.select(*STUDENT_TERM_KEY, "major").distinct()
    return add_running_totals(
        risk_scores_df.join(declared_majors_df, STUDENT_TERM_KEY),
        ["major"],
        [F.desc("probability"), "student_id"],
        students="1",
    ).selectExpr(
        "major",
        "student_id",
        "target",
        "total_students AS major_size",
        "probability",
        "running_students AS risk_rank",
        f"int((running_students - 1) * {students_per_contact:d} < total_students) AS is_listed",
    )


def compute_weekly_risk_changes(weekly_scores_df: DataFrame, week: int) -> DataFrame:
    """Compare each student's absence rate and highest risk score in a week with the previous week.

    ``is_newly_flagged`` marks students above the decision threshold who were not above it, or had
    no score, the previous week. These students are new to advisers.
    """

    def build_weekly_max_expr(column: str, week_number: int) -> str:
        return f"max(if(week_number = {week_number:d}, {column}, NULL))"

    was_flagged = f"coalesce(previous_probability > {DECISION_THRESHOLD}, false)"
    return (
        weekly_scores_df.groupBy(*STUDENT_TERM_KEY)
        .agg(
            *named(
                previous_absence_rate=build_weekly_max_expr("absence_rate", week - 1),
                absence_rate=build_weekly_max_expr("absence_rate", week),
                previous_probability=build_weekly_max_expr("probability", week - 1),
                probability=build_weekly_max_expr("probability", week),
            )
        )
        .filter("probability IS NOT NULL")
        .selectExpr(
            "*",
            "probability - previous_probability AS risk_change",
            f"int(probability > {DECISION_THRESHOLD} AND NOT {was_flagged}) AS is_newly_flagged",
        )
    )
