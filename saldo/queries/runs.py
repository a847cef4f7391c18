"""Queries over the audit table."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.jobs import marts, recovery
from saldo.periods import Period
from saldo.plans import runs
from saldo.queries.common import (
    DEFAULT_QUARTER,
    DEFAULT_REPORT_DATE,
    open_tables,
    create_warehouse_with_tables,
)
from saldo.tables import RUNS

CLOCK = datetime(2018, 5, 1, tzinfo=UTC)


def run_audit(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Run the four jobs for a month and return their audit rows, numbered in execution order."""
    source = open_tables(spark, data_dir)
    warehouse = create_warehouse_with_tables(source, RUNS)
    marts.build_marts(source, warehouse, Period.month_before(report_date))
    marts.fill_report(source, warehouse, report_date)
    new_log_ids = warehouse.audit.issued_ids
    new_runs_df = warehouse.read(RUNS).where(F.col("log_id").isin(new_log_ids))
    run_order = F.array_position(F.lit(new_log_ids), F.col("log_id")).cast("int")
    return new_runs_df.select(
        run_order.alias("run_order"),
        "log_id",
        "process_name",
        "status",
        "rows_processed",
    )


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest audit row, which shows whether the last job succeeded."""
    return runs.latest_run(open_tables(spark, data_dir).read(RUNS))


def latest_open_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run still in STARTED status for each process."""
    return runs.get_latest_open_runs(open_tables(spark, data_dir).read(RUNS))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs of the turnover and balance jobs, numbered from newest to oldest."""
    return runs.get_run_history(
        open_tables(spark, data_dir).read(RUNS),
        [marts.TURNOVER_PROCESS, marts.BALANCE_PROCESS],
    )


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily run counts, outcomes, row counts and durations for each process."""
    return runs.compute_daily_statistics(open_tables(spark, data_dir).read(RUNS))


def close_abandoned_runs(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Mark runs open for more than a day as of ``clock`` as FAILED and return the audit table."""
    return recovery.close_abandoned_runs(
        create_warehouse_with_tables(open_tables(spark, data_dir), RUNS), clock
    )


def resume_turnover_days(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Resume the turnover backfill and return each previously unfinished day with the number of rows written."""
    source = open_tables(spark, data_dir)
    return recovery.resume_turnover(
        source, create_warehouse_with_tables(source, RUNS), period
    )
