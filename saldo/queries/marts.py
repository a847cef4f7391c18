"""Queries that run the mart jobs and return their output.

Balances are rolled forward from ``snapshot_day`` if given, otherwise from the last stored day or month-end snapshot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs import marts
from saldo.periods import Period
from saldo.queries.common import (
    DEFAULT_MONTH,
    DEFAULT_QUARTER,
    DEFAULT_REPORT_DATE,
    create_temp_warehouse,
    open_tables,
    create_warehouse_with_marts,
)
from saldo.tables import BALANCES, REPORT, TURNOVER


def seed_balances(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_MONTH.eve
) -> DataFrame:
    """Seed the balance mart with the snapshot for ``day`` and its rouble equivalents."""
    warehouse = create_temp_warehouse(spark)
    marts.seed_balances(open_tables(spark, data_dir), warehouse, day)
    return warehouse.read(BALANCES)


def turnover_backfill(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Backfill debit and credit turnover by day and valid account, in the account currency and in roubles."""
    warehouse = create_temp_warehouse(spark)
    marts.fill_turnover(open_tables(spark, data_dir), warehouse, period)
    return warehouse.read(TURNOVER)


def daily_turnover(
    spark: SparkSession, data_dir: str, day: date = date(2018, 1, 15)
) -> DataFrame:
    """Compute turnover for a single day."""
    return turnover_backfill(spark, data_dir, Period.day(day))


def balance_backfill(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_MONTH,
    snapshot_day: date | None = None,
) -> DataFrame:
    """Backfill end-of-day balances for every valid account, including days without postings."""
    return create_warehouse_with_marts(
        open_tables(spark, data_dir), period, snapshot_day
    ).read(BALANCES, period.days)


def daily_balance(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_MONTH.first,
    snapshot_day: date | None = None,
) -> DataFrame:
    """Compute balances for a single day by rolling forward the previous day's balances."""
    return balance_backfill(spark, data_dir, Period.day(day), snapshot_day)


def build_marts(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_MONTH,
    snapshot_day: date | None = None,
) -> DataFrame:
    """Build both marts and return their daily row counts and rouble totals, starting the day before ``period``."""
    warehouse = create_warehouse_with_marts(
        open_tables(spark, data_dir), period, snapshot_day
    )
    return marts.control_totals(warehouse, Period(period.eve, period.last))


def trial_balance(
    spark: SparkSession,
    data_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    snapshot_day: date | None = None,
) -> DataFrame:
    """Return opening balance, turnover and closing balance by ledger account for the month before ``report_date``."""
    return quarter_trial_balances(
        spark, data_dir, Period.month_before(report_date), snapshot_day
    )


def quarter_trial_balances(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_QUARTER,
    snapshot_day: date | None = None,
) -> DataFrame:
    """Build trial balances for consecutive months from a single opening snapshot."""
    source = open_tables(spark, data_dir)
    warehouse = create_warehouse_with_marts(source, period, snapshot_day)
    marts.fill_reports(source, warehouse, period)
    return warehouse.read(REPORT)
