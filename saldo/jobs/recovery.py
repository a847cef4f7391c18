"""Jobs that clean up and resume after an interrupted run."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.jobs.marts import TURNOVER_PROCESS, fill_turnover_days
from saldo.operators.schema import create_local_df
from saldo.periods import Period
from saldo.plans.runs import RUN_TIMEOUT, fail_abandoned_runs, find_unfinished_days
from saldo.rules import STANDARD_RULES, Rules
from saldo.sources.folder import TableSource
from saldo.sources.scratch import Staged
from saldo.sources.warehouse import Warehouse
from saldo.tables import BIGINT, RUNS


def close_abandoned_runs(
    warehouse: Warehouse, now: datetime, timeout: timedelta = RUN_TIMEOUT
) -> DataFrame:
    """Mark runs still open after ``timeout`` as FAILED. Returns the audit table with a ``closed_now`` column.

    Rewriting the table also compacts the small per-run files into a few large ones.
    """
    warehouse.create(RUNS)
    staged = Staged(
        fail_abandoned_runs(warehouse.read(RUNS), now, timeout),
        "runs",
        closed=F.count_if("closed_now"),
    )
    if staged.metrics["closed"]:
        warehouse.replace(RUNS, staged.rows.drop("closed_now"))
    return staged.rows


def resume_turnover(
    source: TableSource,
    warehouse: Warehouse,
    period: Period,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute turnover for the days of ``period`` that the audit table does not show as completed.

    The days are computed in one pass but audited separately, so that the next restart skips them.
    Returns each day with its most recent previous run and the number of rows written.
    """
    warehouse.create(RUNS)
    pending_df = find_unfinished_days(warehouse.read(RUNS), TURNOVER_PROCESS, period)
    last_runs = {row.on_date: row.asDict() for row in pending_df.collect()}
    row_counts = fill_turnover_days(source, warehouse, sorted(last_runs), rules)
    results = [
        {**last_runs[day], "rows_written": count} for day, count in row_counts.items()
    ]
    return create_local_df(
        warehouse.spark,
        results,
        pending_df.withColumn("rows_written", F.lit(0).cast(BIGINT)).schema,
    )
