"""Jobs that populate the turnover mart, the balance mart and the report table.

Each job reads the detail tables from ``source`` (usually the warehouse itself), overwrites only the
requested days or months, records its run in the audit table, and returns the number of rows written.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import explode_dates
from saldo.functions.money import sum_or_zero, to_total
from saldo.operators.schema import union_all
from saldo.periods import ONE_DAY, Period, contiguous_periods
from saldo.plans.balances import balance_spans, daily_balances, opening_balances
from saldo.plans.ledger import list_stored_balance_days
from saldo.plans.trial_balance import list_balance_days, build_trial_balance
from saldo.plans.turnover import compute_account_turnover
from saldo.rules import STANDARD_RULES, Rules
from saldo.sources.folder import TableSource
from saldo.sources.warehouse import Warehouse
from saldo.tables import (
    ACCOUNTS,
    BALANCES,
    CHART,
    POSTINGS,
    RATES,
    REPORT,
    SNAPSHOTS,
    TURNOVER,
)

# Process names of these jobs in the audit table.
SEED_PROCESS = "seed_balances"
TURNOVER_PROCESS = "fill_account_turnover_f"
BALANCE_PROCESS = "fill_account_balance_f"
REPORT_PROCESS = "fill_f101_round_f"


def seed_balances(
    source: TableSource, warehouse: Warehouse, day: date, rules: Rules = STANDARD_RULES
) -> int:
    """Seed the balance mart from the snapshot for ``day``."""
    with warehouse.audit.run(SEED_PROCESS, f"opening balances of {day}") as run:
        opening_df = opening_balances(
            source.read(SNAPSHOTS, [day]), source.read(RATES), day, rules.default_rate
        )
        run.rows_processed = warehouse.replace_days(BALANCES, opening_df, [day])
    return run.rows_processed


def copy_balances(source: Warehouse, warehouse: Warehouse, day: date) -> int:
    """Seed the balance mart from another warehouse's balances for ``day``."""
    with warehouse.audit.run(
        SEED_PROCESS, f"balances of {day} from {source.root}"
    ) as run:
        run.rows_processed = warehouse.replace_days(
            BALANCES, source.read(BALANCES, [day]), [day]
        )
    return run.rows_processed


def write_turnover(
    source: TableSource,
    warehouse: Warehouse,
    days: Collection[date],
    rules: Rules = STANDARD_RULES,
) -> int:
    """Overwrite an arbitrary set of days in the turnover mart. The caller is responsible for auditing the run."""
    postings_df = source.read(POSTINGS, days)
    turnover_df = compute_account_turnover(
        postings_df, source.read(ACCOUNTS), source.read(RATES), days, rules.default_rate
    )
    return warehouse.replace_days(TURNOVER, turnover_df, days, gather_days=False)


def fill_turnover(
    source: TableSource,
    warehouse: Warehouse,
    period: Period,
    rules: Rules = STANDARD_RULES,
) -> int:
    """Overwrite the days of ``period`` in the turnover mart."""
    with warehouse.audit.run(TURNOVER_PROCESS, f"turnover of {period}") as run:
        run.rows_processed = write_turnover(source, warehouse, period.days, rules)
    return run.rows_processed


def fill_turnover_days(
    source: TableSource,
    warehouse: Warehouse,
    days: Sequence[date],
    rules: Rules = STANDARD_RULES,
) -> dict[date, int]:
    """Overwrite ``days`` in one pass, auditing each separately so a restart skips them. Returns row counts by day."""
    if not days:
        return {}
    with warehouse.audit.runs(
        TURNOVER_PROCESS, [f"turnover of {day}" for day in days]
    ) as runs:
        write_turnover(source, warehouse, days, rules)
        row_counts = dict.fromkeys(days, 0) | dict(
            warehouse.read(TURNOVER, days).groupBy("on_date").count().collect()
        )
        for day, run in zip(days, runs):
            run.rows_processed = row_counts[day]
    return row_counts


def fill_balances(source: TableSource, warehouse: Warehouse, period: Period) -> int:
    """Overwrite ``period`` in the balance mart, using stored turnover and the balances of the preceding day."""
    with warehouse.audit.run(BALANCE_PROCESS, f"balances of {period}") as run:
        warehouse.create(BALANCES)
        if period.eve not in warehouse.stored_days(BALANCES):
            run.message += "; starting from 0, because the day before has no balances"
        opening_df = warehouse.read(BALANCES, [period.eve])
        turnover_df = warehouse.read(TURNOVER, period.days)
        spans_df = balance_spans(opening_df, turnover_df, source.read(ACCOUNTS), period)
        run.rows_processed = warehouse.replace_days(
            BALANCES, daily_balances(spans_df), period.days, gather_days=False
        )
    return run.rows_processed


def fill_reports(
    source: TableSource,
    warehouse: Warehouse,
    period: Period,
    rules: Rules = STANDARD_RULES,
) -> int:
    """Overwrite the full months of ``period`` in the report table, using the stored marts."""
    with warehouse.audit.run(REPORT_PROCESS, f"trial balance of {period}") as run:
        turnover_df = warehouse.read(TURNOVER, period.days)
        balances_df = warehouse.read(BALANCES, list_balance_days(period))
        report_df = build_trial_balance(
            turnover_df,
            balances_df,
            source.read(ACCOUNTS),
            source.read(CHART),
            period,
            rules,
        )
        run.rows_processed = warehouse.replace_days(REPORT, report_df, period.months)
    return run.rows_processed


def fill_report(
    source: TableSource,
    warehouse: Warehouse,
    report_date: date,
    rules: Rules = STANDARD_RULES,
) -> int:
    """Overwrite the calendar month before ``report_date`` in the report table."""
    return fill_reports(source, warehouse, Period.month_before(report_date), rules)


def build_marts(
    source: TableSource,
    warehouse: Warehouse,
    period: Period,
    snapshot_day: date | None = None,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Seed the balances, then populate both marts for every day of ``period``.

    ``snapshot_day`` defaults to the day before ``period``. If it is earlier, the days in between are
    backfilled too, because each balance depends on the previous day's. If that day has stored balances
    but no snapshot, as after the previous month-end close, the marts continue from those balances. If
    ``source`` is another warehouse, its stored balances for that day take precedence over any snapshot.
    """
    snapshot_day = snapshot_day or period.eve
    if snapshot_day > period.eve:
        raise ValueError(f"the snapshot of {snapshot_day} cannot open {period}")
    fill_period = Period(snapshot_day + ONE_DAY, period.last)
    has_balances = snapshot_day in warehouse.stored_days(BALANCES)
    if not has_balances and snapshot_day in list_stored_balance_days(source):
        copy_balances(source, warehouse, snapshot_day)
    elif not (has_balances and source.read(SNAPSHOTS, [snapshot_day]).isEmpty()):
        seed_balances(source, warehouse, snapshot_day, rules)
    fill_turnover(source, warehouse, fill_period, rules)
    fill_balances(source, warehouse, fill_period)


def get_built_periods(
    warehouse: Warehouse, extra_period: Period | None = None
) -> list[Period]:
    """Return the contiguous periods of stored balances. Each opens with the balances of the preceding day."""
    stored_days = warehouse.stored_days(BALANCES)
    built_days = {day for day in stored_days if day - ONE_DAY in stored_days}
    return contiguous_periods(
        built_days.union(extra_period.days if extra_period else ())
    )


def control_totals(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return row counts and rouble totals of both stored marts for each day of ``period``, including empty days."""
    calendar_df = warehouse.spark.range(1, numPartitions=1).select(
        explode_dates(period.days).alias("on_date")
    )
    turnover_df = warehouse.read(TURNOVER, period.days).withColumn(
        "is_turnover", F.lit(True)
    )
    balances_df = warehouse.read(BALANCES, period.days).withColumn(
        "is_balance", F.lit(True)
    )
    return (
        union_all([calendar_df, turnover_df, balances_df])
        .groupBy("on_date")
        .agg(
            F.count("is_turnover").alias("turnover_rows"),
            to_total(sum_or_zero("debet_amount_rub")).alias("debet_rub"),
            to_total(sum_or_zero("credit_amount_rub")).alias("credit_rub"),
            F.count("is_balance").alias("balance_rows"),
            to_total(sum_or_zero("balance_out_rub")).alias("balance_rub"),
        )
    )
