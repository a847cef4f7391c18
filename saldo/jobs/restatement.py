"""Jobs that propagate back-dated postings to the posting table, the marts and the report.

``queue`` holds late postings as delivered and may contain duplicate entries. The ``source`` of a
restatement must already include them: it is either the warehouse after ``append_late_postings``,
or a ``LatePostingsSource`` view. The queue then only determines what needs to be recomputed.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import is_in_dates
from saldo.jobs import marts
from saldo.operators.calendar import collect_distinct_dates
from saldo.operators.keyed import deduplicate_new_rows
from saldo.periods import Period, contiguous_periods
from saldo.plans.report_edits import compute_restatement_effect
from saldo.plans.turnover import explode_posting_legs
from saldo.rules import STANDARD_RULES, Rules
from saldo.sources.folder import TableSource
from saldo.sources.scratch import materialize
from saldo.sources.warehouse import Warehouse
from saldo.tables import BALANCES, POSTINGS, REPORT, TRACKED_POSTINGS, TURNOVER, Table


@dataclass(frozen=True)
class LatePostingsSource:
    """A source that unions its postings with the new, deduplicated queue entries without persisting them."""

    source: TableSource
    queue: DataFrame

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        if table != POSTINGS:
            return self.source.read(table, days)
        postings_df = self.source.read(TRACKED_POSTINGS, days)
        late_df = (
            self.queue
            if days is None
            else self.queue.where(is_in_dates("oper_date", days))
        )
        new_df = deduplicate_new_rows(
            late_df.select(postings_df.columns),
            postings_df.select("entry_id").dropna(),
            "entry_id",
        )
        return postings_df.unionByName(new_df).select(POSTINGS.columns)


def append_new_entries(
    entries_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    days: Collection[date] | None = None,
) -> int:
    """Append the entries that are not yet in the table, deduplicating by ``entry_id``.

    The append is idempotent: entries are checked against the table itself, so a retry after a failure at any
    point adds exactly what is missing. Duplicates are identical and fall into the same partition, so only the
    ids in the affected ``days`` are read. If omitted, ``days`` is derived from ``entries_df``.
    """
    warehouse.create(table)
    existing_ids_df = (
        warehouse.read(
            table, days or collect_distinct_dates(entries_df, table.partition)
        )
        .select("entry_id")
        .dropna()
    )
    return warehouse.append(
        table,
        deduplicate_new_rows(
            entries_df.select(table.columns), existing_ids_df, "entry_id"
        ),
    )


def append_late_postings(queue: DataFrame, warehouse: Warehouse) -> int:
    """Append each queue entry to the posting table exactly once."""
    with warehouse.audit.run(
        "append_late_postings", "late postings from the queue"
    ) as run:
        run.rows_processed = append_new_entries(queue, warehouse, TRACKED_POSTINGS)
    return run.rows_processed


def restate_turnover(
    source: TableSource,
    warehouse: Warehouse,
    queue: DataFrame,
    period: Period,
    rules: Rules = STANDARD_RULES,
) -> list[date]:
    """Recompute turnover for days with late postings, in ``period`` or already in the marts, and return those days."""
    with warehouse.audit.run(
        "restate_turnover", f"late postings in {period} and on other stored days"
    ) as run:
        closed_days = warehouse.stored_days(TURNOVER).union(
            *(built.days for built in marts.get_built_periods(warehouse, period))
        )
        days = [
            day
            for day in collect_distinct_dates(queue, "oper_date")
            if day in closed_days
        ]
        run.message += f"; {len(days)} days affected"
        run.rows_processed = (
            marts.write_turnover(source, warehouse, days, rules) if days else 0
        )
    return days


def restate_marts(
    source: TableSource,
    warehouse: Warehouse,
    queue: DataFrame,
    period: Period,
    rules: Rules = STANDARD_RULES,
) -> list[Period]:
    """Restate the turnover, then the balances from the earliest affected day to the last day that depends on it.

    That is the end of ``period`` or of the contiguous stored days after it. Returns the restated balance periods.
    """
    days = restate_turnover(source, warehouse, queue, period, rules)
    restated_periods = []
    for built_period in marts.get_built_periods(warehouse, period):
        if affected_days := [day for day in days if day in built_period]:
            restated_periods.append(Period(affected_days[0], built_period.last))
            marts.fill_balances(source, warehouse, restated_periods[-1])
    return restated_periods


def restate_balances(
    source: TableSource,
    warehouse: Warehouse,
    queue: DataFrame,
    period: Period,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Restate the marts and their stored reports. Returns old and new values of the changed balances in ``period``."""
    affected_accounts_df = (
        explode_posting_legs(queue.where(F.col("oper_date") <= period.last))
        .select("account_rk")
        .distinct()
    )
    balances_df = warehouse.read(BALANCES, period.days).join(
        affected_accounts_df, "account_rk", "left_semi"
    )
    column_renames = {
        "balance_out": "old_balance",
        "balance_out_rub": "old_balance_rub",
    }
    old_balances_df = materialize(
        balances_df.withColumnsRenamed(column_renames), "balances"
    )
    for months in contiguous_periods(
        _get_report_days_to_restate(
            warehouse, restate_marts(source, warehouse, queue, period, rules)
        )
    ):
        marts.fill_reports(source, warehouse, months, rules)
    joined_df = warehouse.read(BALANCES, period.days).join(
        old_balances_df, list(BALANCES.key)
    )
    return joined_df.where(
        F.struct(*column_renames) != F.struct(*column_renames.values())
    )


def restate_reports(
    source: TableSource,
    warehouse: Warehouse,
    queue: DataFrame,
    period: Period,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Restate both marts, the reports for the full months of ``period``, and any other affected stored report.

    Returns the effect on each month and ledger account.
    """
    days = {
        *period.days,
        *_get_report_days_to_restate(
            warehouse, restate_marts(source, warehouse, queue, period, rules)
        ),
    }
    old_report_df = materialize(warehouse.read(REPORT, days), "report")
    for months in contiguous_periods(days):
        marts.fill_reports(source, warehouse, months, rules)
    return compute_restatement_effect(old_report_df, warehouse.read(REPORT, days))


def _get_report_days_to_restate(
    warehouse: Warehouse, restated_periods: Collection[Period]
) -> set[date]:
    """Return the days of each month that has a stored report and complete marts, and ends on a restated day."""
    report_days = warehouse.stored_days(REPORT)
    months = (
        month
        for built in marts.get_built_periods(warehouse)
        for month in built.whole_months
    )
    stale_months = (
        month
        for month in months
        if month.first in report_days
        and any(month.last in period for period in restated_periods)
    )
    return {day for month in stale_months for day in month.days}
