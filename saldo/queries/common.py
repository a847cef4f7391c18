"""Default arguments and temporary warehouse helpers for the built-in queries."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from saldo.jobs.marts import build_marts
from saldo.periods import Period
from saldo.plans.ledger import Ledger, StoredLedger, find_latest_opening_day
from saldo.session import run_concurrently, get_tuned_session
from saldo.sources import files
from saldo.sources.folder import TableFolder, TableSource
from saldo.sources.scratch import create_scratch_folder
from saldo.sources.warehouse import Warehouse
from saldo.tables import (
    ACCOUNTS,
    BALANCES,
    POSTINGS,
    REPORT,
    REPORT_ARCHIVE,
    TABLES_WITH_LINEAGE,
    Table,
)

DEFAULT_REPORT_DATE = date(2018, 2, 1)
DEFAULT_MONTH = Period.month_before(DEFAULT_REPORT_DATE)
DEFAULT_QUARTER = Period(DEFAULT_MONTH.first, date(2018, 3, 31))


def open_folder(spark: SparkSession, data_dir: str) -> TableFolder:
    """Open a table folder with a session tuned to the size of its postings, so that tasks stay small."""
    postings_path = TableFolder(spark, data_dir).path(POSTINGS)
    return TableFolder(
        get_tuned_session(spark, files.get_total_bytes(spark, postings_path)), data_dir
    )


def open_tables(spark: SparkSession, data_dir: str) -> TableSource:
    """Open ``data_dir`` as a warehouse if it has a detail layer, otherwise as a table folder."""
    warehouse = Warehouse(spark, data_dir)
    if not files.exists(spark, warehouse.layer_path(ACCOUNTS.layer)):
        return open_folder(spark, data_dir)
    return Warehouse(
        get_tuned_session(
            spark, files.get_total_bytes(spark, warehouse.path(POSTINGS))
        ),
        data_dir,
    )


def opening_day(source: TableSource, period: Period) -> date:
    """Return the date to roll balances forward from. For the default month, this is always the day before it starts."""
    return (
        period.eve
        if period.first == DEFAULT_MONTH.first
        else find_latest_opening_day(source, period)
    )


def open_ledger(spark: SparkSession, data_dir: str, period: Period) -> Ledger:
    """Return the period's ledger, using stored marts if they cover every day and computing them otherwise."""
    source = open_tables(spark, data_dir)
    has_stored_marts = isinstance(source, Warehouse) and source.stored_days(
        BALANCES
    ) >= {period.eve, *period.days}
    return (
        StoredLedger(source, period)
        if has_stored_marts
        else Ledger(source, period, opening_day(source, period))
    )


def read_filed_reports(source: TableSource) -> DataFrame:
    """Read the report table from a warehouse, or the report archive from a table folder."""
    return source.read(REPORT if isinstance(source, Warehouse) else REPORT_ARCHIVE)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that exists until the application ends."""
    return Warehouse(
        get_tuned_session(spark), create_scratch_folder(spark, "warehouse").path
    )


def create_warehouse_with_tables(source: TableSource, *tables: Table) -> Warehouse:
    """Create a temporary warehouse and copy ``tables`` into it from ``source``."""
    warehouse = create_temp_warehouse(source.spark)
    tables_with_lineage = (TABLES_WITH_LINEAGE.get(table, table) for table in tables)
    copy_tasks = (
        partial(warehouse.replace, table, source.read(table), gather_days=False)
        for table in tables_with_lineage
    )
    run_concurrently(source.spark, *copy_tasks)
    return warehouse


def create_warehouse_with_marts(
    source: TableSource, period: Period, snapshot_day: date | None = None
) -> Warehouse:
    """Create a temporary warehouse and build both marts for ``period``, starting from ``snapshot_day`` if given."""
    warehouse = create_temp_warehouse(source.spark)
    build_marts(source, warehouse, period, snapshot_day or opening_day(source, period))
    return warehouse
