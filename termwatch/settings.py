"""Run configuration: the as-of date, course week, and training, validation and test terms."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Any

_FIRST_MONTH_OF_FALL = 8


@dataclass(frozen=True)
class Settings:
    """Parameters for one run. Jobs never read the system clock, so past runs are reproducible.

    A term code is B, the last two digits of the year and a season letter, C for spring and Q for
    fall. Term codes sort lexicographically in chronological order.

    Attributes:
        as_of: The reference date, used in place of the current date.
        term_name: The name of the current term, as it appears in the term calendar.
        test_term: The code of the current term, whose students get a risk score.
        validation_term: The term used to evaluate models, which are trained on earlier terms.
        week: The course week whose absence rate goes into the snapshot.
        first_year: The first year with labels and features. Earlier terms are history only.
        include_summer: Whether summer terms count as regular terms.
        seasons: The letters of the seasons to compute features for.
        min_age: The minimum valid age. A lower age is treated as a mistyped birth date.
        major_lookback_years: The lookback window for declared majors, in years.
    """

    as_of: date
    term_name: str
    test_term: str
    validation_term: str
    week: int = 4
    first_year: int = 2017
    include_summer: bool = False
    seasons: str = "CQ"
    min_age: int = 14
    major_lookback_years: int = 10

    @classmethod
    def on(cls, as_of: date, **overrides: Any) -> Settings:
        """Build settings that score the date's spring or fall term and validate on the previous."""
        year = as_of.year
        if as_of.month >= _FIRST_MONTH_OF_FALL:
            term_name = f"Fall {year}"
            test_term = _format_term_code(year, "Q")
            validation_term = _format_term_code(year, "C")
        else:
            term_name = f"Spring {year}"
            test_term = _format_term_code(year, "C")
            validation_term = _format_term_code(year - 1, "Q")
        defaults = {
            "term_name": term_name,
            "test_term": test_term,
            "validation_term": validation_term,
        }
        return cls(as_of, **(defaults | overrides))

    def __post_init__(self) -> None:
        if self.week < 1:
            raise ValueError(f"course weeks are counted from 1, not {self.week}")
        if self.validation_term >= self.test_term:
            raise ValueError(
                f"the validation term {self.validation_term} must come before "
                f"the test term {self.test_term}"
            )
        if not (
            self.seasons.isascii() and self.seasons.isalpha() and self.seasons.isupper()
        ):
            raise ValueError(f"seasons must be capital letters, not {self.seasons!r}")

    def term_before(self, term_code: str) -> str:
        """Return the code of the previous term among the configured seasons."""
        years = (int(term_code[1:3]) - 1, int(term_code[1:3]))
        codes = (
            _format_term_code(year, season) for year in years for season in self.seasons
        )
        return max(code for code in codes if code < term_code)

    def latest_terms(self, count: int) -> list[str]:
        """Return the last ``count`` feature term codes through the test term, oldest first."""
        years = range(self.first_year, self.as_of.year + 1)
        codes = [
            _format_term_code(year, season)
            for year in years
            for season in sorted(self.seasons)
        ]
        return [code for code in codes if code <= self.test_term][-count:]


def _format_term_code(year: int, season: str) -> str:
    return f"B{year % 100:02d}{season}"


FALL_2023 = Settings.on(date(2023, 10, 30))
