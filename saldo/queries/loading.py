"""Queries that inspect, validate and load source CSV files."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo import tables
from saldo.jobs import layers, loading
from saldo.jobs.month_end import close_month
from saldo.jobs.reports import REPORT_FILE
from saldo.plans import extracts
from saldo.queries.common import (
    DEFAULT_REPORT_DATE,
    read_filed_reports,
    create_temp_warehouse,
    open_tables,
    create_warehouse_with_tables,
)
from saldo.sources.deliveries import (
    FILE_KEY,
    FileSet,
    describe_files,
    named,
    read_lines,
)

_EXTRACTS = extracts.index_tables_by_file_name(tables.DETAIL_TABLES)


def _read_extract_files(spark: SparkSession, data_dir: str) -> FileSet:
    return FileSet.of(named(read_lines(spark, data_dir), *_EXTRACTS))


def _load_table(spark: SparkSession, data_dir: str, table: tables.Table) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    loading.load_table(data_dir, warehouse, table)
    return warehouse.read(table)


def csv_detect_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding, delimiter, column count and record count of each source file."""
    metadata_df = describe_files(read_lines(spark, data_dir))
    return metadata_df.select(
        *FILE_KEY,
        "encoding",
        "delimiter",
        F.size("columns").alias("column_count"),
        "record_count",
    )


def csv_read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all source files into one raw layer of string cells labelled with their column names."""
    return FileSet.of(read_lines(spark, data_dir)).cells()


def csv_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred format of each extract's date columns and how many values fall back to the default."""
    lines_df = read_lines(spark, data_dir).where(F.col("file_name") != REPORT_FILE)
    return extracts.profile_date_formats(FileSet.of(lines_df).cells())


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each source file: size, missing values and a sample value."""
    return extracts.profile_columns(csv_read_cells(spark, data_dir))


def csv_validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extract against its table schema and count invalid records by error type."""
    validation_df = extracts.validate_files(
        _read_extract_files(spark, data_dir), _EXTRACTS
    )
    return validation_df.select(
        *FILE_KEY, "bad_header", *extracts.ERROR_TYPES, "accepted"
    )


def csv_faulty_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line, column and raw value of each invalid cell in the extracts, so the branch can correct it."""
    return extracts.find_invalid_cells(_read_extract_files(spark, data_dir), _EXTRACTS)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account versions from all accepted extracts."""
    return _load_table(spark, data_dir, tables.ACCOUNTS)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load currency versions from all accepted extracts."""
    return _load_table(spark, data_dir, tables.CURRENCIES)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exchange rate intervals from all accepted extracts."""
    return _load_table(spark, data_dir, tables.RATES)


def load_ledger_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chart of accounts from all accepted extracts."""
    return _load_table(spark, data_dir, tables.CHART)


def load_balance_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load balance snapshots from all accepted extracts."""
    return _load_table(spark, data_dir, tables.SNAPSHOTS)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings from all accepted extracts, keeping duplicates."""
    return _load_table(spark, data_dir, tables.POSTINGS)


def load_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six detail tables and return the load result for each delivery and table."""
    return loading.load_detail_layer(data_dir, create_temp_warehouse(spark))


def upsert_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracts into the five keyed detail tables and return the inserted and updated row counts."""
    warehouse = create_warehouse_with_tables(
        open_tables(spark, data_dir), *tables.KEYED_DETAIL_TABLES
    )
    return loading.upsert_detail_layer(data_dir, warehouse)


def files_to_trial_balance(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Run the full month-end close using only the source files and return the trial balance."""
    warehouse = create_temp_warehouse(spark)
    close_month(data_dir, warehouse, report_date)
    return warehouse.read(tables.REPORT)


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new warehouse with the detail tables, filed reports and audit log, and return its table sizes."""
    source = open_tables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    dfs_by_table = {
        table: source.read(table) for table in (*tables.DETAIL_TABLES, tables.RUNS)
    }
    dfs_by_table[tables.REPORT] = read_filed_reports(source)
    # The warehouse only exists until the application ends, so don't register it in a persistent catalog.
    is_in_memory_catalog = (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    layers.create_layers(
        warehouse,
        dfs_by_table,
        catalog_prefix=f"saldo_{uuid.uuid4().hex}_" if is_in_memory_catalog else None,
    )
    return layers.get_table_sizes(warehouse)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each detail table as a quick sanity check after a load."""
    return layers.get_table_sizes(open_tables(spark, data_dir), tables.DETAIL_TABLES)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each not-null, length and key constraint of the detail tables."""
    return layers.check_constraints(open_tables(spark, data_dir), tables.DETAIL_TABLES)
