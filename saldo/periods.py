"""Calendar date ranges, which most jobs take as an argument."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """The date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return (
            str(self.first)
            if self.first == self.last
            else f"{self.first} to {self.last}"
        )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a day such as ``2018-01-15``, a month such as ``2018-01``, or two of these separated by ``..``."""
        first, separator, last = text.partition("..")
        if separator:
            return cls(cls.parse(first).first, cls.parse(last).last)
        if text.count("-") == 1:
            return cls.month_of(date.fromisoformat(f"{text}-01"))
        return cls.day(date.fromisoformat(text))

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def month_before(cls, day: date) -> Period:
        """Return the previous calendar month, which is the reporting period of a report dated ``day``."""
        return cls.month_of(day.replace(day=1) - ONE_DAY)

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    @property
    def days(self) -> list[date]:
        return [
            self.first + ONE_DAY * offset
            for offset in range((self.last - self.first).days + 1)
        ]

    @property
    def months(self) -> list[date]:
        """The first day of every month that overlaps the period."""
        return distinct_months(self.days)

    @property
    def month_ends(self) -> list[date]:
        """The last day of every month that overlaps the period."""
        return [Period.month_of(month).last for month in self.months]

    @property
    def whole_months(self) -> list[Period]:
        """The months that lie entirely within the period."""
        months = map(Period.month_of, self.months)
        return [
            month
            for month in months
            if self.first <= month.first and month.last <= self.last
        ]

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def covers(self, column: str) -> Column:
        """Return a predicate that checks whether a date column falls within the period."""
        return F.expr(
            f"{column} >= DATE'{self.first}' AND {column} <= DATE'{self.last}'"
        )


def distinct_months(days: Iterable[date]) -> list[date]:
    """Return the first day of each distinct month in ``days``, sorted."""
    return sorted({day.replace(day=1) for day in days})


def contiguous_periods(days: Iterable[date]) -> list[Period]:
    """Group ``days`` into the fewest contiguous periods, sorted by date."""
    days = set(days)
    starts, ends = (
        sorted(day for day in days if day + step not in days)
        for step in (-ONE_DAY, ONE_DAY)
    )
    return list(map(Period, starts, ends))
