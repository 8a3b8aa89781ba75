"""Course history features. A term's features use only that term and earlier ones.

The input may have a ``copies`` column giving the number of identical rows each row represents.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions import is_feature_term, named
from termwatch.schemas import STUDENT_TERM_KEY
from termwatch.settings import Settings

# The departments that teach each developmental subject.
SUBJECT_DEPARTMENTS = {"math": ("MATH",), "english": ("ENGL", "READ")}

OFFERING_FLAGS = {
    "is_dev": "if(startswith(course_id, '0'), 1, 0)",
    "is_online": "if(contains(section, 'NT'), 1, 0)",
}

COURSE_FEATURES = [
    "credits_attempted",
    "is_full_time",
    "age",
    "dev_courses",
    "online_courses",
    "repeat_rate",
    "prior_drop_rate",
]

# Maps each course load metric to its aggregate function and per-row input expression.
_COURSE_LOAD_METRICS = {
    "course_count": ("sum", "copies"),
    "credits_attempted": ("sum", "coalesce(credits, 0) * copies"),
    "is_full_time": ("max", "is_full_time"),
    "age": ("max", "age"),
    "dev_courses": ("sum", "is_dev * copies"),
    "online_courses": ("sum", "is_online * copies"),
    "withdrawn_courses": ("sum", "is_withdrawn * copies"),
}
_COURSE_LOAD_AGGS = {
    name: f"{agg_func}({expr})"
    for name, (agg_func, expr) in _COURSE_LOAD_METRICS.items()
}
_COURSE_LOAD_MERGE_AGGS = {
    name: f"{agg_func}({name})" for name, (agg_func, _) in _COURSE_LOAD_METRICS.items()
}

_PRIOR_TERMS_WINDOW = (
    "ORDER BY term_code ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def add_course_flags(course_history: DataFrame) -> DataFrame:
    """Add a ``course`` key and flags for developmental, online and withdrawn courses.

    ``course`` is null if the department or course id is missing; such rows count as one course.
    """
    return course_history.select(
        "*",
        *named(
            course="concat(nullif(department, ''), nullif(course_id, ''))",
            **OFFERING_FLAGS,
            is_withdrawn="if(grade = 'W', 1, 0)",
        ),
    )


def compute_term_load(course_history: DataFrame) -> DataFrame:
    """Aggregate courses and credits per student and term, including withdrawn courses."""
    return (
        _add_course_flags_with_copies(course_history)
        .groupBy(*STUDENT_TERM_KEY)
        .agg(*named(**_COURSE_LOAD_AGGS))
    )


def compute_term_progress(
    course_history: DataFrame, by_subject: bool = False
) -> DataFrame:
    """Extend :func:`compute_term_load` with metrics based on the student's prior terms.

    * ``repeat_rate`` is the share of repeats among the term's courses, with each repeat weighted by
      its number of prior attempts: a third attempt alongside one new course gives 2/3.
    * ``plain_repeat_rate`` is the unweighted rate, which gives 1/2 in the same example.
    * ``retaken_courses`` is how many of the term's ``distinct_courses`` were taken before.
    * ``prior_drop_rate`` is the withdrawal rate over all prior courses; null in a first term.
    * ``by_subject`` adds the counts from :func:`count_dev_courses_by_subject`.

    Attempts are counted per course and term and then summed over prior terms, which avoids a
    self-join and leaves one row per term in each window. The counts are repartitioned by student
    once, and both windows and the aggregation between them reuse that partitioning.
    """
    course_window = f"PARTITION BY student_id, course {_PRIOR_TERMS_WINDOW}"
    dev_counts = _build_dev_course_counts(SUBJECT_DEPARTMENTS) if by_subject else {}
    attempts = (
        _add_course_flags_with_copies(course_history)
        .withColumns(dev_counts)
        .groupBy(*STUDENT_TERM_KEY, "course")
        .agg(*named(**_COURSE_LOAD_AGGS, **_sums(dev_counts)))
        .repartition("student_id")
        .select(
            "*",
            *named(earlier=f"coalesce(sum(course_count) OVER ({course_window}), 0)"),
        )
    )
    term_metrics = attempts.groupBy(*STUDENT_TERM_KEY).agg(
        *named(
            **_COURSE_LOAD_MERGE_AGGS,
            **_sums(dev_counts),
            distinct_courses="count(*)",
            retaken_courses="count_if(earlier > 0)",
            repeat_rate="""sum(double(course_count) * earlier)
                / sum(double(course_count) * greatest(earlier, 1))""",
            plain_repeat_rate="sum(if(earlier > 0, course_count, 0)) / sum(course_count)",
        )
    )
    over_prior_terms = f"OVER (PARTITION BY student_id {_PRIOR_TERMS_WINDOW})"
    return term_metrics.select(
        "*",
        *named(
            prior_drop_rate=f"sum(withdrawn_courses) {over_prior_terms} / sum(course_count) {over_prior_terms}"
        ),
    )


def build_course_features(
    course_history: DataFrame, settings: Settings, keep_new_students: bool = False
) -> DataFrame:
    """Build course load, repeat rate and prior withdrawal rate per student and feature term.

    Terms before the first year count as history but produce no rows. A student's first term has no
    history and is excluded, unless ``keep_new_students`` is set, which keeps it with a null drop rate.
    """
    progress = compute_term_progress(course_history).filter(is_feature_term(settings))
    if not keep_new_students:
        progress = progress.filter("prior_drop_rate IS NOT NULL")
    return progress.select(*STUDENT_TERM_KEY, *COURSE_FEATURES)


def flag_new_students(course_history: DataFrame) -> DataFrame:
    """Return the first term, prior term count and new-student flag per student and term."""
    over_student_terms = "OVER (PARTITION BY student_id ORDER BY term_code)"
    return (
        course_history.select(*STUDENT_TERM_KEY)
        .distinct()
        .select(
            "*",
            *named(
                first_term_code=f"min(term_code) {over_student_terms}",
                prior_terms=f"count(*) {over_student_terms} - 1",
            ),
        )
        .select("*", *named(is_new_student="int(prior_terms = 0)"))
    )


def count_dev_courses_by_subject(
    course_history: DataFrame,
    subjects: Mapping[str, Sequence[str]] = SUBJECT_DEPARTMENTS,
) -> DataFrame:
    """Count developmental courses per student and term, as ``dev_<subject>`` and ``dev_other``.

    Department matching ignores case and surrounding spaces.
    """
    dev_counts = _build_dev_course_counts(subjects)
    flagged = _add_course_flags_with_copies(course_history).withColumns(dev_counts)
    return flagged.groupBy(*STUDENT_TERM_KEY).agg(*named(**_sums(dev_counts)))


def _build_dev_course_counts(
    subjects: Mapping[str, Sequence[str]],
) -> dict[str, Column]:
    """Build one column per subject with the number of developmental courses a row represents."""
    department = F.lower(F.trim("department"))
    dev_count = F.expr("is_dev * copies")
    counts, matches_any_subject = {}, F.lit(False)
    for subject, departments in subjects.items():
        matches_subject = department.isin(*(name.lower() for name in departments))
        counts[f"dev_{subject}"] = F.when(matches_subject, dev_count).otherwise(0)
        matches_any_subject |= matches_subject
    return counts | {"dev_other": F.when(matches_any_subject, 0).otherwise(dev_count)}


def _sums(columns: Iterable[str]) -> dict[str, str]:
    return {column: f"sum({column})" for column in columns}


def _add_course_flags_with_copies(course_history: DataFrame) -> DataFrame:
    flagged = add_course_flags(course_history)
    return (
        flagged
        if "copies" in flagged.columns
        else flagged.select("*", *named(copies="1L"))
    )
