"""Read-only analysis queries over a month's turnover, balances and trial balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.periods import Period
from saldo.plans import balance_analysis, report_checks
from saldo.plans.trial_balance import SHEET_AMOUNT_COLUMNS, get_report_accounts
from saldo.queries.common import DEFAULT_MONTH, DEFAULT_QUARTER, open_ledger
from saldo.tables import CLOSING_SNAPSHOTS, SNAPSHOTS


def distinct_accounts(
    spark: SparkSession, data_dir: str, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return the accounts in the month's trial balance, with the report row and column each maps to."""
    ledger = open_ledger(spark, data_dir, month)
    return get_report_accounts(ledger.accounts, ledger.chart, month)


def opening_balances(
    spark: SparkSession, data_dir: str, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return the opening section of the trial balance, which does not depend on the month's postings."""
    return open_ledger(spark, data_dir, month).sections("balance_in")


def period_turnovers(
    spark: SparkSession, data_dir: str, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return the debit and credit sections of the trial balance. No balance snapshot is required."""
    return open_ledger(spark, data_dir, month).sections("turn_deb", "turn_cre")


def closing_balances(
    spark: SparkSession, data_dir: str, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Preview the closing section of the trial balance without writing it."""
    return open_ledger(spark, data_dir, month).sections("balance_out")


def account_turnover_sheet(
    spark: SparkSession, data_dir: str, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return the opening balance, turnover and closing balance of each account in the trial balance."""
    sheet_df = open_ledger(spark, data_dir, month).sheet
    return sheet_df.select(
        "account_rk", "ledger_account", "currency_class", *SHEET_AMOUNT_COLUMNS
    )


def roll_forward_check(
    spark: SparkSession, data_dir: str, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Check that each reported closing balance equals the opening balance plus net turnover."""
    return report_checks.check_roll_forward(open_ledger(spark, data_dir, month).report)


def trial_balance_rollup(
    spark: SparkSession, data_dir: str, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Compute trial balance subtotals at each level of the chart of accounts."""
    ledger = open_ledger(spark, data_dir, month)
    return report_checks.compute_subtotals(ledger.report, ledger.chart, month.last)


def balances_lost_at_closure(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Find non-zero balances dropped from the balance mart when an account closes or has a validity gap."""
    ledger = open_ledger(spark, data_dir, period)
    return balance_analysis.dropped_balances(ledger.opening, ledger.spans, period)


def snapshot_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Find source balance snapshots in the period that do not match the rolled-forward balances."""
    ledger = open_ledger(spark, data_dir, period)
    return balance_analysis.snapshot_differences(
        ledger.source.read(SNAPSHOTS, period.days), ledger.spans, period
    )


def closing_snapshot_check(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Find branch-reported month-end balances that do not match the warehouse balances."""
    ledger = open_ledger(spark, data_dir, period)
    return balance_analysis.snapshot_differences(
        ledger.source.read(CLOSING_SNAPSHOTS), ledger.spans, period
    )


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return each range of consecutive days on which an account's balance is negative."""
    return balance_analysis.negative_balance_periods(
        open_ledger(spark, data_dir, period).spans
    )


def average_daily_balances(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return each account's average, minimum and maximum daily balance, used to calculate interest and fees."""
    return balance_analysis.average_balances(open_ledger(spark, data_dir, period).spans)


def daily_ledger_balances(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return the daily balance sheet: rouble balances by day and ledger account."""
    ledger = open_ledger(spark, data_dir, period)
    return balance_analysis.ledger_balances(ledger.spans, ledger.chart, period)


def daily_currency_position(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return the bank's net position by day and currency."""
    return balance_analysis.currency_positions(
        open_ledger(spark, data_dir, period).spans
    )


def revaluation_differences(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Compare each foreign-currency account's booked rouble balance with its value at the closing rate."""
    ledger = open_ledger(spark, data_dir, period)
    return balance_analysis.revalue_balances(ledger.spans, ledger.rates, period.last)


def top_accounts_per_ledger(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH, places: int = 5
) -> DataFrame:
    """Return the top ``places`` accounts by turnover in each ledger account, with their share of its total."""
    ledger = open_ledger(spark, data_dir, period)
    return balance_analysis.top_accounts(
        ledger.turnover, ledger.accounts, period.last, places
    )
