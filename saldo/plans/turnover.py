"""Daily debit and credit turnover per account."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import is_in_dates
from saldo.functions.money import scale_amount, to_amount
from saldo.operators.validity import Timeline
from saldo.periods import distinct_months
from saldo.plans.rates import DEFAULT_RATE, with_rate
from saldo.tables import ACCOUNTS, AMOUNT

_ZERO_AMOUNT_SQL = f"CAST(0 AS {AMOUNT.simpleString()})"


def explode_posting_legs(postings: DataFrame) -> DataFrame:
    """Split each posting into a credit leg and a debit leg, with the opposite side's amount set to 0."""
    return postings.selectExpr(
        "oper_date AS on_date",
        f"""stack(2, credit_account_rk, credit_amount, {_ZERO_AMOUNT_SQL},
                     debet_account_rk, {_ZERO_AMOUNT_SQL}, debet_amount) AS (account_rk, credit_amount, debet_amount)""",
    )


def sum_by_account_day(amounts: DataFrame) -> DataFrame:
    """Sum credit and debit amounts per day and account. A sum is null only if all its inputs are null.

    The output has the same columns as the input, so earlier totals can be re-aggregated with new legs.
    """
    return amounts.groupBy("on_date", "account_rk").agg(
        F.sum("credit_amount").alias("credit_amount"),
        F.sum("debet_amount").alias("debet_amount"),
    )


def compute_leg_totals(postings: DataFrame) -> DataFrame:
    """Compute each account's daily credit and debit totals in its own currency, scanning the postings once."""
    return sum_by_account_day(explode_posting_legs(postings))


def convert_leg_totals(
    leg_totals: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    months: Collection[date],
    default_rate: Decimal | None = DEFAULT_RATE,
) -> DataFrame:
    """Convert the output of ``compute_leg_totals`` for ``months`` into turnover mart rows.

    Totals with no valid account version are dropped. The rest are converted at the daily rate for the
    account's currency and rounded once. The totals are pre-aggregated, so even a skewed account
    contributes only one row per day to these joins.
    """
    valid_totals = Timeline(accounts, ACCOUNTS.validity, months).join(
        leg_totals, "on_date", ["currency_rk"]
    )
    return with_rate(valid_totals, rates, months, default=default_rate).select(
        "on_date",
        "account_rk",
        to_amount("credit_amount").alias("credit_amount"),
        scale_amount("credit_amount", "rate").alias("credit_amount_rub"),
        to_amount("debet_amount").alias("debet_amount"),
        scale_amount("debet_amount", "rate").alias("debet_amount_rub"),
    )


def compute_account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    days: Collection[date],
    default_rate: Decimal | None = DEFAULT_RATE,
) -> DataFrame:
    """Compute the turnover mart rows for ``days``: one per day and valid account with at least one posting."""
    leg_totals = compute_leg_totals(postings.where(is_in_dates("oper_date", days)))
    return convert_leg_totals(
        leg_totals, accounts, rates, distinct_months(days), default_rate
    )
