"""Queries that run a streaming job over all available input and return its target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.periods import Period
from saldo.queries.common import (
    DEFAULT_MONTH,
    create_temp_warehouse,
    open_folder,
    create_warehouse_with_tables,
)
from saldo.sources.folder import TableFolder
from saldo.sources.warehouse import Warehouse
from saldo.streaming import accounts, late_postings, postings
from saldo.tables import (
    ACCOUNT_FEED,
    ACCOUNTS,
    BALANCES,
    LATE_POSTINGS,
    POSTINGS,
    REPORT,
    TRACKED_ACCOUNTS,
    TURNOVER,
)


def stream_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the turnover mart for all dates from the postings stream."""
    source, warehouse = _open_folder_and_create_warehouse(spark, data_dir)
    postings.stream_turnover(
        source.stream(POSTINGS), source, warehouse
    ).awaitTermination()
    return warehouse.read(TURNOVER)


def stream_month_end_balances(
    spark: SparkSession, data_dir: str, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Compute each account's month-end balance from the postings stream."""
    source, warehouse = _open_folder_and_create_warehouse(spark, data_dir)
    postings.stream_closing_balances(
        source.stream(POSTINGS), source, warehouse, month
    ).awaitTermination()
    return warehouse.read(BALANCES, [month.last]).drop("on_date")


def stream_trial_balance(
    spark: SparkSession, data_dir: str, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return a closed month's trial balance after applying the late postings stream."""
    source, warehouse = _open_folder_and_create_warehouse(spark, data_dir)
    late_postings.stream_report(
        source.stream(LATE_POSTINGS), source, warehouse, month
    ).awaitTermination()
    return warehouse.read(REPORT)


def stream_dedupe_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the late postings stream and return each entry with its booking delay in days."""
    warehouse = create_temp_warehouse(spark)
    late_postings.stream_entries(
        TableFolder(spark, data_dir).stream(LATE_POSTINGS), warehouse
    ).awaitTermination()
    return warehouse.read(late_postings.LATE_ENTRIES).select(
        *LATE_POSTINGS.columns, "days_late"
    )


def stream_backdating_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late posting counts and the earliest operation date for each hourly booking window."""
    warehouse = create_temp_warehouse(spark)
    late_postings.stream_backdating(
        TableFolder(spark, data_dir).stream(LATE_POSTINGS), warehouse
    ).awaitTermination()
    return warehouse.read(late_postings.BACKDATING)


def stream_upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account feed stream and return the account table with each changed row's source line."""
    source = TableFolder(spark, data_dir)
    warehouse = create_warehouse_with_tables(source, ACCOUNTS)
    accounts.stream_accounts(source.stream(ACCOUNT_FEED), warehouse).awaitTermination()
    return warehouse.read(TRACKED_ACCOUNTS)


def _open_folder_and_create_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[TableFolder, Warehouse]:
    source = open_folder(spark, data_dir)
    return source, create_temp_warehouse(source.spark)
