"""Business rules for interpreting manually entered text in the student records.

Each predicate reads the source columns described in its docstring and propagates their nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwatch.settings import Settings

# Substrings of a term name that identify flexible-start, quarter and short (few-week) terms.
IRREGULAR_TERM_MARKERS = ("flx", "qtr", "wk")


def is_absence() -> Column:
    """Whether an attendance ``comment`` marks an absence: it contains "abs", ignoring case."""
    return F.expr("contains(lower(comment), 'abs')")


def is_withdrawal() -> Column:
    """Whether a ``grade`` is W, ignoring case and trailing spaces. WF and WP do not match."""
    return F.expr("rtrim(grade) IN ('W', 'w')")


def is_regular_term(settings: Settings) -> Column:
    """Whether a calendar row is a regular term between ``first_year`` and the ``as_of`` year."""
    excluded_patterns = [
        *IRREGULAR_TERM_MARKERS,
        *([] if settings.include_summer else ["^summer"]),
    ]
    return F.expr(f"""term_id <> 0
        AND year(term_start_date) BETWEEN {settings.first_year:d} AND {settings.as_of.year}
        AND term_name NOT RLIKE '(?i){"|".join(excluded_patterns)}'""")


def is_full_length_term() -> Column:
    """Whether a calendar row has a standard ``term_code`` and no "wk" in its ``term_name``.

    Unlike :func:`is_regular_term`, this always includes summer terms and has no year filter.
    """
    return F.expr("length(rtrim(term_code)) = 4 AND term_name NOT RLIKE '(?i)wk'")


def is_feature_term(settings: Settings) -> Column:
    """Whether features are built for a ``term_code``: a spring or fall since ``first_year``."""
    return F.expr(f"""length(term_code) = 4
        AND term_code RLIKE 'B[0-9][0-9][{settings.seasons}]'
        AND term_code >= 'B{settings.first_year % 100:02d}'""")
