"""Queries over the audit table. Process names and statuses are matched exactly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import explode_dates, utc_date
from saldo.functions.money import sum_or_zero
from saldo.functions.parsing import parse_iso_date
from saldo.operators.keyed import keep_latest_by_key
from saldo.operators.numbering import number_rows
from saldo.operators.schema import union_all
from saldo.periods import Period
from saldo.sources.audit import FAILED, STARTED, SUCCESS
from saldo.tables import RUNS

# How long a run may stay open before it is considered abandoned.
RUN_TIMEOUT = timedelta(hours=24)


def latest_run(runs: DataFrame) -> DataFrame:
    return runs.orderBy(F.desc("log_id")).limit(1)


def get_latest_open_runs(runs: DataFrame) -> DataFrame:
    """Return the latest open run and the number of open runs for each process."""
    open_runs = runs.where(F.col("status") == STARTED).select(
        "process_name", "log_id", "start_time", "message"
    )
    return keep_latest_by_key(
        open_runs, ["process_name"], ["log_id"], open_runs=F.count("*")
    )


def get_run_history(runs: DataFrame, processes: Sequence[str]) -> DataFrame:
    """Return all runs of the given processes, numbered newest first. Null start times sort first."""
    process_runs = runs.where(F.col("process_name").isin(*processes))
    return number_rows(
        process_runs, [F.desc_nulls_first("start_time"), F.desc("log_id")], "row_no"
    )


def compute_daily_statistics(runs: DataFrame) -> DataFrame:
    """Compute run counts by status, and rows processed and duration of successful runs, per process and UTC day."""
    status = F.col("status")
    duration_micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    duration_seconds = F.when(
        (status == SUCCESS) & (duration_micros >= 0), duration_micros / 1e6
    )
    return runs.groupBy("process_name", utc_date("start_time").alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(status == SUCCESS).alias("succeeded"),
        F.count_if(status == FAILED).alias("failed"),
        F.count_if(status == STARTED).alias("still_open"),
        sum_or_zero("rows_processed", status == SUCCESS).alias("rows_processed"),
        F.avg(duration_seconds).alias("mean_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )


def is_abandoned(now: datetime, timeout: timedelta = RUN_TIMEOUT) -> Column:
    """Return whether a run is open and either has no start time or started more than ``timeout`` before ``now``."""
    is_timed_out = F.coalesce(F.col("start_time") < now - timeout, F.lit(True))
    return F.col("status").eqNullSafe(STARTED) & is_timed_out


def fail_abandoned_runs(
    runs: DataFrame, now: datetime, timeout: timedelta = RUN_TIMEOUT
) -> DataFrame:
    """Return all runs, with abandoned ones set to FAILED, ended at ``now`` and flagged with ``closed_now``."""
    closed_now = F.col("closed_now")
    updated_columns = {
        "status": F.when(closed_now, FAILED).otherwise(F.col("status")),
        "end_time": F.when(closed_now, now).otherwise(F.col("end_time")),
    }
    return runs.select(
        *RUNS.columns, is_abandoned(now, timeout).alias("closed_now")
    ).withColumns(updated_columns)


def find_unfinished_days(runs: DataFrame, process: str, period: Period) -> DataFrame:
    """Return the days in ``period`` for which ``process`` has no run or its latest run did not succeed.

    A run's business date is the first ISO date in its message.
    """
    business_date = F.expr(
        parse_iso_date("regexp_substr(message, '[0-9]{4}-[0-9]{2}-[0-9]{2}')")
    )
    dated_runs = runs.where(F.col("process_name") == process).select(
        business_date.alias("on_date"), "log_id", "status"
    )
    calendar = runs.sparkSession.range(1, numPartitions=1).select(
        explode_dates(period.days).alias("on_date")
    )
    return (
        union_all([dated_runs.where(period.covers("on_date")), calendar])
        .groupBy("on_date")
        .agg(
            F.max("log_id").alias("last_log_id"),
            F.max_by("status", "log_id").alias("last_status"),
        )
        .where(~F.col("last_status").eqNullSafe(SUCCESS))
    )
