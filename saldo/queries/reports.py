"""Queries that export, import, adjust and validate filed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs import reports
from saldo.plans import report_checks, report_edits
from saldo.queries.common import read_filed_reports, create_temp_warehouse, open_tables
from saldo.sources.report_csv import read_records
from saldo.tables import (
    ADJUSTMENTS,
    CONSOLIDATED_REPORT,
    REPORT_COPY,
    TRACKED_REPORT_COPY,
)


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the filed reports to CSV and return the written records with their line numbers."""
    filed_df = read_filed_reports(open_tables(spark, data_dir))
    warehouse = create_temp_warehouse(spark)
    return read_records(
        spark, reports.export_report(filed_df, warehouse, warehouse.export_folder).path
    )


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the manually edited report files and return the report copy with each row's source line."""
    warehouse = create_temp_warehouse(spark)
    reports.import_report(data_dir, warehouse)
    return warehouse.read(TRACKED_REPORT_COPY).select(
        "delivery_id", "line_no", *REPORT_COPY.columns
    )


def consolidate_branch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the branch report files into a bank-wide trial balance."""
    warehouse = create_temp_warehouse(spark)
    reports.consolidate_reports(data_dir, warehouse, warehouse.export_folder)
    return warehouse.read(CONSOLIDATED_REPORT)


def report_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the filed reports, edit four values, import the result and return the report copy."""
    filed_df = read_filed_reports(open_tables(spark, data_dir))
    warehouse = create_temp_warehouse(spark)
    reports.round_trip_report(filed_df, warehouse, warehouse.export_folder)
    return warehouse.read(REPORT_COPY)


def apply_report_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the requested cells of the filed reports and return the report copy."""
    source = open_tables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    reports.adjust_report(
        read_filed_reports(source), source.read(ADJUSTMENTS), warehouse
    )
    return warehouse.read(REPORT_COPY)


def adjustment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each requested adjustment as applied or with the reason it is skipped."""
    source = open_tables(spark, data_dir)
    return report_edits.classify_adjustments(
        read_filed_reports(source), source.read(ADJUSTMENTS)
    )


def report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing rouble balances changed by the requested adjustments."""
    source = open_tables(spark, data_dir)
    filed_df = read_filed_reports(source)
    return report_edits.diff_closing_balances(
        filed_df, report_edits.apply_adjustments(filed_df, source.read(ADJUSTMENTS))
    )


def imported_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every amount that differs between a manually edited report file and the filed report."""
    return report_edits.find_edited_cells(
        read_filed_reports(open_tables(spark, data_dir)), import_report(spark, data_dir)
    )


def imported_report_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals in the imported reports that are stale after manual edits."""
    return report_checks.find_stale_totals(import_report(spark, data_dir))


def report_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filed months that skip a period or whose opening balance differs from the previous closing balance."""
    return report_checks.find_continuity_breaks(
        read_filed_reports(open_tables(spark, data_dir))
    )
