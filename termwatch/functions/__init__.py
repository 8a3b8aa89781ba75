"""Column expressions for business rules shared across operators. All run natively in the JVM."""

from termwatch.functions.expressions import (
    constants,
    flag,
    literal,
    named,
    quoted,
    ratio_or_zero,
    stacked,
)
from termwatch.functions.rules import (
    is_absence,
    is_feature_term,
    is_full_length_term,
    is_regular_term,
    is_withdrawal,
)
from termwatch.functions.weeks import course_week, week_start

__all__ = [
    "constants",
    "course_week",
    "flag",
    "is_absence",
    "is_feature_term",
    "is_full_length_term",
    "is_regular_term",
    "is_withdrawal",
    "literal",
    "named",
    "quoted",
    "ratio_or_zero",
    "stacked",
    "week_start",
]
