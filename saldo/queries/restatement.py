"""Queries that close a month, then restate it with late postings or new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.dates import is_in_dates
from saldo.jobs import corrections, marts, restatement
from saldo.jobs.restatement import LatePostingsSource
from saldo.periods import Period
from saldo.plans.postings import compute_daily_totals
from saldo.queries.common import (
    DEFAULT_MONTH,
    DEFAULT_QUARTER,
    create_temp_warehouse,
    open_tables,
    create_warehouse_with_tables,
    create_warehouse_with_marts,
)
from saldo.tables import (
    DETAIL_TABLES,
    LATE_POSTINGS,
    POSTINGS,
    TRACKED_POSTINGS,
    TURNOVER,
)


def append_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deduplicated late postings and return the posting table's daily row counts and sums."""
    source = open_tables(spark, data_dir)
    warehouse = create_warehouse_with_tables(source, POSTINGS)
    restatement.append_late_postings(source.read(LATE_POSTINGS), warehouse)
    return compute_daily_totals(
        warehouse.read(TRACKED_POSTINGS),
        rows_before=F.count_if(F.col("entry_id").isNull()),
        rows_added=F.count("entry_id"),
        rows_after=F.count("*"),
    )


def restate_turnover(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Recompute only the days affected by late postings and return the turnover mart with those days flagged."""
    source = open_tables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    late_postings_df = source.read(LATE_POSTINGS)
    marts.fill_turnover(source, warehouse, period)
    restated_days = restatement.restate_turnover(
        LatePostingsSource(source, late_postings_df),
        warehouse,
        late_postings_df,
        period,
    )
    return warehouse.read(TURNOVER).withColumn(
        "recomputed", is_in_dates("on_date", restated_days)
    )


def restate_balances(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return the daily balances changed by late postings, with their new and old values."""
    source = open_tables(spark, data_dir)
    late_postings_df = source.read(LATE_POSTINGS)
    warehouse = create_warehouse_with_marts(source, period)
    return restatement.restate_balances(
        LatePostingsSource(source, late_postings_df),
        warehouse,
        late_postings_df,
        period,
    )


def restate_trial_balance(
    spark: SparkSession, data_dir: str, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return the effect of late postings on each ledger account in a closed month."""
    source = open_tables(spark, data_dir)
    late_postings_df = source.read(LATE_POSTINGS)
    warehouse = create_warehouse_with_marts(source, month)
    marts.fill_reports(source, warehouse, month)
    return restatement.restate_reports(
        LatePostingsSource(source, late_postings_df), warehouse, late_postings_df, month
    ).drop("from_date")


def merge_and_restate(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Merge the delivered files, restate the marts and return the changes to the closed reports."""
    warehouse = create_warehouse_with_tables(
        open_tables(spark, data_dir), *DETAIL_TABLES
    )
    marts.build_marts(warehouse, warehouse, period)
    marts.fill_reports(warehouse, warehouse, period)
    return corrections.merge_and_restate(data_dir, warehouse, period=period)
