"""End-of-day balances.

Each balance is the previous calendar day's balance plus the day's signed turnover, so it resets to 0
after a day with no valid account version. Rouble balances accumulate rouble turnover and are never
revalued. Balances are computed as spans (date ranges with a constant value) before being exploded into
daily rows, so the shuffle and sort scale with the number of turnover rows rather than accounts times days.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.accounts import ACTIVE
from saldo.functions.dates import explode_date_range
from saldo.functions.money import scale_amount, to_amount
from saldo.functions.parsing import literal
from saldo.operators.schema import union_all
from saldo.operators.validity import Timeline, explode_valid_days
from saldo.periods import Period, distinct_months
from saldo.plans.rates import DEFAULT_RATE, with_rate
from saldo.tables import ACCOUNTS, BALANCES, ValidityColumns

SPAN_VALIDITY = ValidityColumns("account_rk", "first_day", "last_day")
VERSION_COLUMNS = ("account_number", "char_type", "currency_rk", "currency_code")
TURNOVER_COLUMNS = (
    "debet_amount",
    "credit_amount",
    "debet_amount_rub",
    "credit_amount_rub",
)

# Account event types, in the order they are applied within a day.
_NEW_VERSION, _OPENING, _TURNOVER = range(3)


def opening_balances(
    snapshots: DataFrame,
    rates: DataFrame,
    day: date,
    default_rate: Decimal | None = DEFAULT_RATE,
) -> DataFrame:
    """Return the snapshot for ``day`` as balance mart rows, converted to roubles from the snapshot's currency."""
    snapshot = snapshots.where(F.col("on_date") == day)
    return with_rate(
        snapshot, rates, distinct_months([day]), default=default_rate
    ).select(
        "on_date",
        "account_rk",
        "balance_out",
        scale_amount("balance_out", "rate").alias("balance_out_rub"),
    )


def balance_spans(
    opening: DataFrame, turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Compute balances as spans from ``first_day`` to ``last_day`` with a constant balance and account version.

    ``opening`` holds the balances for the day before the period. An account's spans cover exactly its valid
    days in the period and never cross a month boundary. Each span includes the ``VERSION_COLUMNS`` and the
    ``TURNOVER_COLUMNS`` of its first day. An account has at most three events per day, so window size does
    not grow with the number of postings.
    """
    account_window = "PARTITION BY account_rk ORDER BY first_day, event"
    running_window = f"{account_window} ROWS UNBOUNDED PRECEDING"
    events = _balance_events(opening, turnover, accounts, period).selectExpr(
        "account_rk",
        "first_day",
        "event",
        "opening",
        "net_debit",
        "turnover",
        *(
            f"last({name}) IGNORE NULLS OVER ({running_window}) AS {name}"
            for name in ("valid_to", *VERSION_COLUMNS)
        ),
        f"max(valid_to) OVER ({account_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to",
        f"lead(first_day) OVER ({account_window}) AS next_day",
    )
    valid_events = events.where("first_day <= valid_to").selectExpr(
        "*",
        f"max(if(datediff(first_day, covered_to) <= 1, NULL, first_day)) OVER ({running_window}) AS unbroken_since",
        "least(valid_to, date_sub(next_day, 1)) AS last_day",
    )

    contiguous_window = "PARTITION BY account_rk, unbroken_since ORDER BY first_day, event ROWS UNBOUNDED PRECEDING"

    def running_balance(suffix: str) -> Column:
        net_debit = (
            "coalesce(net_debit.own + net_debit.rub_excess, 0)"
            if suffix
            else "coalesce(net_debit.own, 0)"
        )
        delta = f"coalesce(opening.balance_out{suffix}, if(char_type = '{ACTIVE}', {net_debit}, -({net_debit})))"
        return to_amount(f"sum({delta}) OVER ({contiguous_window})")

    balance_cols = {
        f"balance_out{suffix}": running_balance(suffix) for suffix in ("", "_rub")
    }
    # When several events share a date, only the last one produces a non-empty span.
    spans = valid_events.withColumns(balance_cols).where("first_day <= last_day")
    return spans.selectExpr(
        "account_rk",
        "first_day",
        "last_day",
        *balance_cols,
        *VERSION_COLUMNS,
        "turnover.*",
    )


def _balance_events(
    opening: DataFrame, turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Union all events that can change an account's balance mart row, with ``first_day`` as the event date.

    Amounts are packed into structs, which sorts and windows copy without decoding the decimals. Balances need
    only ``net_debit``, so the wider ``turnover`` struct is pruned before the shuffle unless the caller selects it.
    ``net_debit`` stores its rouble amount as a delta from the account-currency amount, which takes no space
    for rouble accounts.
    """
    period_start = literal(period.first)
    period_end = literal(period.last)
    timeline = Timeline(accounts, ACCOUNTS.validity, period.months)
    version_events = timeline.spans.where(
        f"valid_from <= {period_end} AND valid_to >= {period_start}"
    ).selectExpr(
        "account_rk",
        f"greatest(valid_from, {period_start}) AS first_day",
        f"{_NEW_VERSION} AS event",
        f"least(valid_to, {period_end}) AS valid_to",
        *VERSION_COLUMNS,
    )
    opening_events = opening.where(f"on_date = {literal(period.eve)}").selectExpr(
        "account_rk",
        f"{period_start} AS first_day",
        f"{_OPENING} AS event",
        "struct(balance_out, balance_out_rub) AS opening",
    )
    net, net_rub = (
        f"(coalesce(debet_amount{suffix}, 0) - coalesce(credit_amount{suffix}, 0))"
        for suffix in ("", "_rub")
    )
    turnover_events = turnover.where(period.covers("on_date")).selectExpr(
        "account_rk",
        "on_date AS first_day",
        f"{_TURNOVER} AS event",
        f"struct({net} AS own, {net_rub} - {net} AS rub_excess) AS net_debit",
        f"struct({', '.join(TURNOVER_COLUMNS)}) AS turnover",
    )
    return union_all([version_events, opening_events, turnover_events])


def stored_balances_to_spans(
    balances: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Convert stored balance mart rows to single-day spans and add their ``VERSION_COLUMNS``."""
    timeline = Timeline(accounts, ACCOUNTS.validity, period.months)
    return timeline.join(
        balances.where(period.covers("on_date")), "on_date", VERSION_COLUMNS
    ).selectExpr(
        "account_rk",
        "on_date AS first_day",
        "on_date AS last_day",
        "balance_out",
        "balance_out_rub",
        *VERSION_COLUMNS,
    )


def daily_balances(spans: DataFrame) -> DataFrame:
    """Explode spans into balance mart rows, one per day."""
    return spans.withColumn(
        "on_date", explode_date_range("first_day", "last_day")
    ).select(BALANCES.columns)


def balances_on(spans: DataFrame, days: Collection[date]) -> DataFrame:
    """Return balance mart rows for a small set of ``days`` without exploding the full spans."""
    return explode_valid_days(spans, SPAN_VALIDITY, days, "on_date").select(
        BALANCES.columns
    )
