"""Data quality checks for issues the turnover mart does not report: legs with no valid account and missing rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.accounts import is_rouble
from saldo.functions.money import sum_or_zero, to_total
from saldo.plans.journal import Journal
from saldo.plans.postings import CREDIT, DEBIT, aggregate_daily_legs
from saldo.tables import ACCOUNTS


def find_dropped_legs(journal: Journal) -> DataFrame:
    """Summarize legs with no valid account version, across all dates, by account, side and reason."""
    daily_legs = journal.timeline.join(
        aggregate_daily_legs(journal.postings), "oper_date", ["valid_to"], how="left"
    )
    dropped_legs = daily_legs.where("valid_to IS NULL")
    account_date_ranges = (
        journal.source.read(ACCOUNTS)
        .groupBy("account_rk")
        .agg(
            F.min("data_actual_date").alias("opened"),
            F.max("data_actual_end_date").alias("closed"),
        )
    )
    oper_date = F.col("oper_date")
    reason = (
        F.when(F.col("opened").isNull(), "unknown_account")
        .when(oper_date < F.col("opened"), "not_yet_open")
        .when(oper_date > F.col("closed"), "closed")
        .otherwise("gap")
    )
    return (
        dropped_legs.join(account_date_ranges, "account_rk", "left")
        .groupBy("account_rk", "side", reason.alias("reason"))
        .agg(
            F.sum("legs").alias("legs"),
            to_total(F.sum("amount")).alias("amount"),
            F.min(oper_date).alias("first_date"),
            F.max(oper_date).alias("last_date"),
        )
    )


def find_missing_rates(journal: Journal) -> DataFrame:
    """Summarize foreign-currency turnover that falls back to the default rate, per day and currency."""
    daily_legs = journal.timeline.join(
        aggregate_daily_legs(journal.postings),
        "oper_date",
        ["currency_rk", "currency_code"],
    )
    reason = F.when(F.col("matches") == 0, "no_rate").otherwise("null_rate")

    def sum_side_amount(side: str) -> Column:
        return to_total(sum_or_zero("amount", F.col("side") == side))

    return (
        journal.with_rate(daily_legs.where(~is_rouble()))
        .where("is_default")
        .groupBy("oper_date", "currency_rk", reason.alias("reason"))
        .agg(
            F.sum("legs").alias("legs"),
            F.count_distinct("account_rk").alias("accounts"),
            sum_side_amount(DEBIT).alias("debet_amount"),
            sum_side_amount(CREDIT).alias("credit_amount"),
        )
    )
