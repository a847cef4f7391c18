"""Exact decimal arithmetic.

Spark silently reduces the scale when a result's precision would exceed 38 digits. Amounts therefore
use decimal(23, 8) and rates decimal(14, 8), so that their product still fits and is rounded only once.
Values may be passed as a ``Column`` or as a SQL expression string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldo.tables import AMOUNT, TOTAL

KOPECKS = DecimalType(23, 2)


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def to_amount(value: Column | str) -> Column:
    """Round half away from zero to 8 decimal places. Overflow raises an error in Spark's default ANSI mode."""
    return _to_column(value).cast(AMOUNT.simpleString())


def to_kopecks(value: Column) -> Column:
    """Round half away from zero to 2 decimal places."""
    return value.cast(KOPECKS.simpleString())


def to_total(value: Column | str) -> Column:
    """Widen to the control total type. Apply this last, because adding two such values loses a decimal place."""
    return _to_column(value).cast(TOTAL.simpleString())


def zero_if_null(value: Column | str) -> Column:
    return F.zeroifnull(_to_column(value))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values in rows matching ``where``, returning 0 if there are none."""
    return zero_if_null(
        F.sum(value if where is None else F.when(where, _to_column(value)))
    )


def scale_amount(amount: Column | str, factor: Column | str) -> Column:
    """Multiply an amount by a rate or factor exactly, then round once to 8 decimal places."""
    return to_amount(to_amount(amount) * _to_column(factor))


def mean_in_kopecks(total: Column, days: Column) -> Column:
    """Return ``total / days`` to 2 decimal places. The quotient has scale 16, enough to avoid double-rounding errors."""
    return to_kopecks(total.cast(DecimalType(30, 8)) / days.cast(DecimalType(7, 0)))


def format_decimal_comma(amount: Column | str) -> Column:
    """Format an amount exactly with a decimal comma, trimming trailing zeros down to one decimal, e.g. ``1500,0``."""
    # Unlike cast, try_cast never produces scientific notation, regardless of the session's ANSI setting.
    amount_str = _to_column(amount).try_cast("string")
    return F.translate(F.regexp_replace(amount_str, r"0{1,7}\z", ""), ".", ",")
