"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def _date_literals(days: Collection[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in days)


def explode_dates(days: Collection[date]) -> Column:
    """Explode to one row per date in ``days``."""
    return F.expr(f"explode(CAST(array({_date_literals(days)}) AS array<date>))")


def explode_date_range(start: str, end: str) -> Column:
    """Explode to one row per day between two SQL expressions, inclusive. Fails if ``end`` is before ``start``."""
    return F.expr(f"explode(sequence({start}, {end}, INTERVAL 1 DAY))")


def is_in_dates(column: str, days: Collection[date]) -> Column:
    return F.expr(f"{column} IN ({_date_literals(days)})") if days else F.lit(False)


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def day_count(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start) + 1


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
