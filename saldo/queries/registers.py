"""Queries over accounts, currencies, exchange rates, the chart of accounts and balance snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.operators import history
from saldo.operators.numbering import first_rows
from saldo.periods import Period
from saldo.plans import registers
from saldo.plans.balances import VERSION_COLUMNS
from saldo.plans.rates import build_rate_calendar
from saldo.queries.common import DEFAULT_MONTH, DEFAULT_QUARTER, open_tables
from saldo.tables import ACCOUNTS, CHART, CURRENCIES, RATES, SNAPSHOTS, VERSIONED_TABLES

_RATED_DAYS = Period(DEFAULT_QUARTER.eve, DEFAULT_QUARTER.last)


def preview_accounts(spark: SparkSession, data_dir: str, rows: int = 30) -> DataFrame:
    """Return the first ``rows`` account versions in key order, for inspection after a load."""
    return first_rows(
        open_tables(spark, data_dir).read(ACCOUNTS), ACCOUNTS.key, rows, "row_no"
    )


def accounts_on_date(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_MONTH.last
) -> DataFrame:
    """Return the accounts valid on ``day``, with their alphabetic ISO currency code and currency class."""
    source = open_tables(spark, data_dir)
    return registers.build_account_register(
        source.read(ACCOUNTS), source.read(CURRENCIES), day
    )


def account_reference_check(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_MONTH.last
) -> DataFrame:
    """Find accounts that a report would omit or misclassify due to chart of accounts or currency mismatches."""
    source = open_tables(spark, data_dir)
    return registers.find_account_issues(
        source.read(ACCOUNTS), source.read(CHART), source.read(CURRENCIES), day
    )


def account_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to an account's number, type or currency."""
    return history.find_attribute_changes(
        open_tables(spark, data_dir).read(ACCOUNTS), ACCOUNTS.validity, VERSION_COLUMNS
    )


def compact_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the account history into the minimal equivalent set of non-overlapping versions."""
    return history.compact(
        open_tables(spark, data_dir).read(ACCOUNTS), ACCOUNTS.validity
    )


def validity_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions and rates with overlapping validity intervals, where the later one takes precedence."""
    source = open_tables(spark, data_dir)
    return registers.find_validity_overlaps(
        {table: source.read(table) for table in VERSIONED_TABLES}
    )


def validity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find validity gaps in versions and rates, which drop posting legs, reset balances or trigger the default rate."""
    source = open_tables(spark, data_dir)
    return registers.find_validity_gaps(
        {table: source.read(table) for table in VERSIONED_TABLES}
    )


def daily_rate_calendar(
    spark: SparkSession, data_dir: str, period: Period = _RATED_DAYS
) -> DataFrame:
    """Return the exchange rate that the marts apply per currency and day, flagging default rates."""
    source = open_tables(spark, data_dir)
    return build_rate_calendar(
        source.read(RATES), source.read(CURRENCIES), source.read(ACCOUNTS), period
    )


def snapshot_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each balance snapshot with the previous day's snapshot."""
    return registers.compute_snapshot_changes(
        open_tables(spark, data_dir).read(SNAPSHOTS)
    )


def snapshot_mismatches(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_MONTH.eve
) -> DataFrame:
    """Find accounts whose opening snapshot is missing, invalid or in the wrong currency."""
    source = open_tables(spark, data_dir)
    return registers.find_snapshot_issues(
        source.read(SNAPSHOTS), source.read(ACCOUNTS), day
    )
