"""Checks and aggregations of postings in their original currencies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldo.functions.money import sum_or_zero, to_total
from saldo.operators.validity import snapshot_as_of
from saldo.tables import ACCOUNTS, POSTINGS

DEBIT = "debit"
CREDIT = "credit"


def is_between_different_accounts() -> Column:
    return F.col("credit_account_rk") != F.col("debet_account_rk")


def legs(postings: DataFrame) -> DataFrame:
    """Unpivot each posting into two legs, each with ``side``, ``account_rk``, ``other_account_rk`` and ``amount``."""
    stacked_legs = F.expr(
        f"""stack(2, '{DEBIT}', debet_account_rk, credit_account_rk, debet_amount,
                     '{CREDIT}', credit_account_rk, debet_account_rk, credit_amount)"""
    )
    return postings.select(
        "oper_date",
        stacked_legs.alias("side", "account_rk", "other_account_rk", "amount"),
    )


def aggregate_daily_legs(postings: DataFrame) -> DataFrame:
    """Count ``legs`` and sum their ``amount`` per day, account and side. The sum is 0 if all amounts are null."""
    per_side = legs(postings).groupBy("oper_date", "account_rk", "side")
    return per_side.agg(
        F.count("*").alias("legs"), sum_or_zero("amount").alias("amount")
    )


def compute_daily_totals(postings: DataFrame, /, **counts: Column) -> DataFrame:
    """Compute daily control totals: the given ``counts``, then credit and debit sums without currency conversion."""
    sums = (
        to_total(sum_or_zero(name)).alias(name)
        for name in ("credit_amount", "debet_amount")
    )
    return postings.groupBy("oper_date").agg(
        *(value.alias(name) for name, value in counts.items()), *sums
    )


def find_duplicates(postings: DataFrame) -> DataFrame:
    """Find duplicate postings and the excess turnover caused by their extra copies."""
    # 14 is the highest precision at which the product keeps its full scale.
    extra_copies = (F.col("copies") - 1).cast(DecimalType(14, 0))
    duplicates = (
        postings.groupBy(POSTINGS.columns)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return duplicates.withColumns(
        {
            "excess_credit": F.col("credit_amount") * extra_copies,
            "excess_debet": F.col("debet_amount") * extra_copies,
        }
    )


def find_reversals(postings: DataFrame) -> DataFrame:
    """Find same-day reversals by counting the postings in each direction per account pair and amounts."""
    debit = F.col("debet_amount")
    credit = F.col("credit_amount")
    is_low_account_debited = F.col("debet_account_rk") < F.col("credit_account_rk")
    return (
        postings.where(
            is_between_different_accounts() & debit.isNotNull() & credit.isNotNull()
        )
        .groupBy(
            "oper_date",
            F.least("debet_account_rk", "credit_account_rk").alias("low_account_rk"),
            F.greatest("debet_account_rk", "credit_account_rk").alias(
                "high_account_rk"
            ),
            F.when(is_low_account_debited, debit).otherwise(credit).alias("low_amount"),
            F.when(is_low_account_debited, credit)
            .otherwise(debit)
            .alias("high_amount"),
        )
        .agg(
            F.count_if(is_low_account_debited).alias("low_debits"),
            F.count_if(~is_low_account_debited).alias("low_credits"),
        )
        .withColumn("matched_pairs", F.least("low_debits", "low_credits"))
        .where(F.col("matched_pairs") > 0)
    )


def find_dormant_accounts(
    accounts: DataFrame, postings: DataFrame, day: date, min_idle_days: int = 30
) -> DataFrame:
    """Find accounts valid on ``day`` that, as of that date, have no postings or none for at least ``min_idle_days``."""
    legs_to_date = legs(postings.where(F.col("oper_date") <= day))
    last_postings = legs_to_date.groupBy("account_rk").agg(
        F.max("oper_date").alias("last_posting_date")
    )
    idle_days = F.datediff(F.lit(day), "last_posting_date")
    return (
        snapshot_as_of(accounts, ACCOUNTS.validity, day)
        .join(last_postings, "account_rk", "left")
        .where(idle_days.isNull() | (idle_days >= min_idle_days))
        .select(
            "account_rk",
            "account_number",
            "last_posting_date",
            idle_days.alias("idle_days"),
        )
    )


def find_debit_spikes(
    postings: DataFrame, lookback_days: int = 28, min_days: int = 5, factor: int = 10
) -> DataFrame:
    """Find days on which an account's debits exceed ``factor`` times their trailing average over days with debits."""
    daily = (
        postings.where(F.col("debet_amount").isNotNull())
        .groupBy(
            F.col("debet_account_rk").alias("account_rk"),
            F.col("oper_date").alias("on_date"),
        )
        .agg(F.sum("debet_amount").alias("debet_amount"))
    )
    lookback_window = (
        Window.partitionBy("account_rk")
        .orderBy(F.unix_date("on_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_history = daily.withColumns(
        {
            "history_days": F.count("*").over(lookback_window).cast("int"),
            "history_amount": F.sum("debet_amount").over(lookback_window),
        }
    )

    def multiply_exact(amount_col: str, multiplier: Column) -> Column:
        return F.col(amount_col).cast(DecimalType(33, 8)) * multiplier.cast(
            DecimalType(4, 0)
        )

    return with_history.where(
        (F.col("history_days") >= min_days)
        & (F.col("history_amount") > 0)
        & (
            multiply_exact("debet_amount", F.col("history_days"))
            > multiply_exact("history_amount", F.lit(factor))
        )
    ).withColumn("debet_amount", to_total("debet_amount"))
