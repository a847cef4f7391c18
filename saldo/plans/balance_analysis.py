"""Analytical queries over the data marts.

Balances are passed in the ``balance_spans`` format, so a balance that is unchanged for weeks takes one row
instead of one per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldo.functions.accounts import is_active, is_rouble, ledger_number, ledger_prefix
from saldo.functions.dates import day_count, explode_date_range
from saldo.functions.money import (
    mean_in_kopecks,
    zero_if_null,
    scale_amount,
    sum_or_zero,
    to_amount,
    to_total,
)
from saldo.operators.validity import snapshot_as_of
from saldo.periods import Period, distinct_months
from saldo.plans.rates import with_rate
from saldo.plans.trial_balance import get_valid_ledger_accounts
from saldo.tables import ACCOUNTS

# One digit below the maximum decimal precision, so that two sums can be added without losing scale.
_SUM_TYPE = DecimalType(37, 8)


def _account_window() -> WindowSpec:
    return Window.partitionBy("account_rk").orderBy("first_day")


def average_balances(spans: DataFrame) -> DataFrame:
    """Compute each account's average, minimum and maximum daily balance over the days it is valid."""
    span_days = day_count("first_day", "last_day")

    def weighted_mean(balance_col: str) -> Column:
        return mean_in_kopecks(F.sum(F.col(balance_col) * span_days), F.sum(span_days))

    return spans.groupBy("account_rk").agg(
        F.sum(span_days).cast("int").alias("days"),
        weighted_mean("balance_out").alias("average_balance"),
        weighted_mean("balance_out_rub").alias("average_balance_rub"),
        F.min("balance_out").alias("min_balance"),
        F.max("balance_out").alias("max_balance"),
    )


def negative_balance_periods(spans: DataFrame) -> DataFrame:
    """Find each account's periods of consecutive days with a negative balance, and the minimum balance in each."""
    is_contiguous = (
        F.datediff("first_day", F.lag("last_day").over(_account_window())) == 1
    )
    min_balance_row = F.min(F.struct("balance_out", "first_day"))
    return (
        spans.where(F.col("balance_out") < 0)
        .withColumn("opens", F.when(is_contiguous, None).otherwise(F.col("first_day")))
        .withColumn("start_date", F.max("opens").over(_account_window()))
        .groupBy("account_rk", "start_date")
        .agg(
            F.max("last_day").alias("end_date"),
            day_count("start_date", F.max("last_day")).alias("days"),
            min_balance_row.balance_out.alias("lowest_balance"),
            min_balance_row.first_day.alias("lowest_date"),
        )
    )


def dropped_balances(opening: DataFrame, spans: DataFrame, period: Period) -> DataFrame:
    """Find non-zero balances that are not carried forward because the account is not valid on the next day."""
    opening_spans = opening.selectExpr(
        "* EXCEPT (on_date)", "on_date AS first_day", "on_date AS last_day"
    )
    with_next_start = opening_spans.unionByName(
        spans.select(opening_spans.columns)
    ).select(
        "account_rk",
        F.col("last_day").alias("last_date"),
        "balance_out",
        "balance_out_rub",
        F.lead("first_day").over(_account_window()).alias("resumed_on"),
    )
    is_carried_forward = F.datediff("resumed_on", "last_date").eqNullSafe(1)
    is_nonzero = (F.col("balance_out") != 0) | (F.col("balance_out_rub") != 0)
    return with_next_start.where(
        (F.col("last_date") < period.last) & ~is_carried_forward & is_nonzero
    )


def snapshot_differences(
    snapshots: DataFrame, spans: DataFrame, period: Period
) -> DataFrame:
    """Find snapshot rows in ``period`` that differ from the computed balance or have no computed balance."""
    period_snapshots = snapshots.where(period.covers("on_date")).select(
        "on_date", "account_rk", "balance_out"
    )
    join_condition = (
        "r.account_rk = s.account_rk AND r.on_date BETWEEN s.first_day AND s.last_day"
    )
    difference = zero_if_null("s.balance_out") - zero_if_null("r.balance_out")
    return (
        period_snapshots.alias("r")
        .join(spans.alias("s"), F.expr(join_condition), "left")
        .where(F.col("s.balance_out").isNull() | (difference != 0))
        .select(
            "on_date",
            "r.account_rk",
            F.col("r.balance_out").alias("snapshot_balance"),
            F.col("s.balance_out").alias("mart_balance"),
            to_total(difference).alias("difference"),
        )
    )


def revalue_balances(spans: DataFrame, rates: DataFrame, day: date) -> DataFrame:
    """Compare each foreign-currency account's booked rouble balance with its value at the exchange rate on ``day``.

    Without a usable rate the value is unknown, so it is null rather than converted at the default rate.
    """
    foreign_spans = spans.where(
        (F.col("first_day") <= day) & (F.col("last_day") >= day) & ~is_rouble()
    )
    with_rates = with_rate(
        foreign_spans.withColumn("on_date", F.lit(day)),
        rates,
        distinct_months([day]),
        default=None,
    )
    revalued_rub = scale_amount("balance_out", "rate")
    return with_rates.select(
        "account_rk",
        "currency_rk",
        "balance_out",
        F.col("balance_out_rub").alias("booked_rub"),
        "rate",
        revalued_rub.alias("revalued_rub"),
        to_amount(revalued_rub - F.col("balance_out_rub")).alias("difference"),
    )


def _sum_per_day(
    spans: DataFrame, group_cols: Sequence[str], **amounts: Column
) -> DataFrame:
    """Count ``accounts`` and sum ``amounts`` per day and group.

    Spans with the same date range are pre-aggregated before being exploded into daily rows.
    """
    per_range = spans.groupBy(*group_cols, "first_day", "last_day").agg(
        F.count("*").alias("accounts"),
        *(F.sum(value).alias(name) for name, value in amounts.items()),
    )
    sums = (sum_or_zero(name).cast(_SUM_TYPE).alias(name) for name in amounts)
    daily = per_range.withColumn("on_date", explode_date_range("first_day", "last_day"))
    return daily.groupBy("on_date", *group_cols).agg(
        F.sum("accounts").alias("accounts"), *sums
    )


def ledger_balances(spans: DataFrame, chart: DataFrame, period: Period) -> DataFrame:
    """Sum rouble balances per day and ledger account, using the account versions and chart valid on each day."""
    rouble = F.col("rouble")
    foreign = F.col("foreign")
    daily = _sum_per_day(
        spans.withColumn("ledger_account", ledger_prefix()),
        ["ledger_account"],
        rouble=F.when(is_rouble(), F.col("balance_out_rub")),
        foreign=F.when(~is_rouble(), F.col("balance_out_rub")),
    )
    return (
        daily.withColumn("ledger_number", ledger_number("ledger_account"))
        .join(
            get_valid_ledger_accounts(chart, period.days, "on_date"),
            ["on_date", "ledger_number"],
        )
        .select(
            "on_date",
            "ledger_account",
            "accounts",
            to_total(rouble).alias("balance_rub"),
            to_total(foreign).alias("balance_val"),
            to_total(rouble + foreign).alias("balance_total"),
        )
    )


def currency_positions(spans: DataFrame) -> DataFrame:
    """Compute assets, liabilities and the net position per day and currency, denominated in that currency."""
    assets = F.col("assets")
    liabilities = F.col("liabilities")
    daily = _sum_per_day(
        spans,
        ["currency_rk"],
        assets=F.when(is_active(), F.col("balance_out")),
        liabilities=F.when(~is_active(), F.col("balance_out")),
    )
    totals = {
        "assets": assets,
        "liabilities": liabilities,
        "net_position": assets - liabilities,
    }
    return daily.withColumns({name: to_total(value) for name, value in totals.items()})


def top_accounts(
    turnover: DataFrame, accounts: DataFrame, day: date, top_n: int = 5
) -> DataFrame:
    """Return the top accounts by rouble turnover per ledger account as of ``day``, with their share of its total.

    Totals use an aggregation rather than a window, so that Spark can apply the top-N limit per ledger account
    in each task before the shuffle.
    """
    per_account = turnover.groupBy("account_rk").agg(
        F.sum(
            zero_if_null("debet_amount_rub") + zero_if_null("credit_amount_rub")
        ).alias("turnover_rub")
    )
    versions = snapshot_as_of(accounts, ACCOUNTS.validity, day)
    with_ledger = per_account.join(
        versions.select("account_rk", ledger_prefix().alias("ledger_account")),
        "account_rk",
    )
    totals = with_ledger.groupBy("ledger_account").agg(
        F.sum("turnover_rub").cast("double").alias("ledger_total")
    )
    rank_window = Window.partitionBy("ledger_account").orderBy(
        F.desc("turnover_rub"), "account_rk"
    )
    top_ranked = with_ledger.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= top_n)
    return top_ranked.join(totals, "ledger_account").select(
        "ledger_account",
        "place",
        "account_rk",
        to_total("turnover_rub").alias("turnover_rub"),
        F.try_divide(F.col("turnover_rub").cast("double"), "ledger_total").alias(
            "share"
        ),
    )
