"""Default dates, limits and weights. Each can be overridden through job arguments."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from typing import NamedTuple

HISTORY_START = date(2015, 1, 1)
LAST_SURVEY_YEAR = 2023
REPORT_YEARS = (2015, 2024)
FRESHNESS_CHECK_TIME = datetime(2025, 2, 15, tzinfo=timezone.utc)

# A household is cost-burdened when rent exceeds this share of its income.
BURDEN_LIMIT = 0.30


class IndexWeights(NamedTuple):
    """Component weights for the affordability index."""

    burden: float = 0.50
    cpi: float = 0.25
    income: float = 0.15
    supply: float = 0.10


STANDARD_WEIGHTS = IndexWeights()


def shift_month(day: date, months: int = 0) -> date:
    """Add ``months`` to ``day`` and truncate to the first of the month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Calendar:
    """The range of months covered by the marts.

    ``max_months`` caps the row count per market in any mart. Per-market windows and the
    broadcast of national series rely on that cap. None includes every month up to ``as_of``.
    """

    as_of: date
    start: date = HISTORY_START
    max_months: int | None = 300

    @property
    def first_month(self) -> date:
        """The first day of the calendar."""
        return shift_month(self.start)

    @property
    def months(self) -> int:
        """The number of months, or zero if the as-of month precedes the start."""
        span = (
            (self.as_of.year - self.start.year) * 12
            + self.as_of.month
            - self.start.month
            + 1
        )
        return max(0, span if self.max_months is None else min(span, self.max_months))

    @property
    def years(self) -> tuple[int, int]:
        """The start year and the as-of year."""
        return self.start.year, self.as_of.year

    @property
    def uncut(self) -> Calendar:
        """A copy of this calendar without the ``max_months`` limit."""
        return replace(self, max_months=None)

    @property
    def end(self) -> date:
        """The exclusive end date of the calendar."""
        return shift_month(self.start, self.months)


# Calendars as of the last month of stored history and the month of the latest landed payloads.
STORED_CALENDAR = Calendar(as_of=date(2024, 12, 1))
REFRESH_CALENDAR = Calendar(as_of=date(2025, 5, 1))
