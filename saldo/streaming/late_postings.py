"""Streaming jobs for the queue of back-dated postings, which may redeliver an entry at any later time.

Processed entries are tracked in a table rather than in streaming state. This retains them indefinitely
with no memory overhead and allows duplicates to be dropped before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.dates import month_start, utc_date, utc_hour
from saldo.jobs.restatement import append_new_entries
from saldo.operators.calendar import collect_distinct_dates
from saldo.periods import Period
from saldo.plans.ledger import read_balances
from saldo.plans.trial_balance import (
    SHEET_AMOUNT_COLUMNS,
    build_rolled_forward_sheet,
    summarize_sheet,
)
from saldo.plans.turnover import (
    compute_leg_totals,
    explode_posting_legs,
    sum_by_account_day,
    convert_leg_totals,
)
from saldo.rules import STANDARD_RULES, Rules
from saldo.sources.folder import TableSource
from saldo.sources.scratch import Staged
from saldo.sources.warehouse import Warehouse
from saldo.streaming import runner
from saldo.tables import (
    ACCOUNTS,
    AMOUNT,
    BIGINT,
    CHART,
    DATE,
    INT,
    LATE_POSTINGS,
    RATES,
    REPORT,
    TEXT,
    TIMESTAMP,
    TRACKED_POSTINGS,
    TURNOVER,
    Field,
    Table,
)

_ENTRY_FIELDS = (
    *LATE_POSTINGS.fields,
    Field("days_late", INT),
    Field("booked_on", DATE),
)

# Each stream tracks entries in its own table, so every table has a single writer.
LATE_ENTRIES = Table(
    "ds", "late_entries", _ENTRY_FIELDS, key=("entry_id",), partition="booked_on"
)
_MONITORED_ENTRIES = Table(
    "state", "monitored_entries", _ENTRY_FIELDS, partition="booked_on"
)
_REPORTED_ENTRIES = Table(
    "state", "entries", TRACKED_POSTINGS.fields, partition="oper_date"
)

BACKDATING = Table(
    "dm",
    "hourly_backdating",
    (
        Field("window_start", TIMESTAMP),
        Field("entries", BIGINT),
        Field("prior_month_entries", BIGINT),
        Field("oldest_oper_date", DATE),
    ),
    key=("window_start",),
)

# A month's leg totals excluding late entries, and the current per-account amounts its report is built from.
_CLOSED_TOTALS = Table(
    "state",
    "closed_totals",
    tuple(field for field in TURNOVER.fields if "_rub" not in field.name),
)
_ACCOUNT_SHEET = Table(
    "state",
    "account_sheet",
    (
        Field("to_date", DATE),
        Field("account_rk", BIGINT),
        *(
            Field(name, TEXT)
            for name in ("ledger_account", "chapter", "char_type", "currency_class")
        ),
        *(Field(name, AMOUNT) for name in SHEET_AMOUNT_COLUMNS),
    ),
    key=("account_rk",),
)


def _with_booking_columns(queue_df: DataFrame) -> DataFrame:
    booked_on = utc_date("booked_at")
    return queue_df.withColumns(
        {"days_late": F.datediff(booked_on, "oper_date"), "booked_on": booked_on}
    )


def stream_entries(
    queue_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Write each queue entry to ``LATE_ENTRIES`` exactly once, with its booking delay in days."""

    def append_batch(batch_df: DataFrame, _: int) -> None:
        append_new_entries(batch_df, warehouse, LATE_ENTRIES)

    warehouse.create(LATE_ENTRIES)
    return runner.start(
        "late_entries",
        _with_booking_columns(queue_df),
        warehouse,
        append_batch,
        interval,
    )


def stream_backdating(
    queue_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``BACKDATING`` with the entry counts and earliest operation date for each UTC booking hour."""

    def update_hourly_stats(batch_df: DataFrame, _: int) -> None:
        booking_dates = collect_distinct_dates(batch_df, "booked_on")
        append_new_entries(batch_df, warehouse, _MONITORED_ENTRIES, booking_dates)
        entries_df = warehouse.read(_MONITORED_ENTRIES, booking_dates)
        hourly_stats_df = entries_df.groupBy(
            utc_hour("booked_at").alias("window_start")
        ).agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("oper_date") < month_start("booked_on")).alias(
                "prior_month_entries"
            ),
            F.min("oper_date").alias("oldest_oper_date"),
        )
        warehouse.amend(BACKDATING, hourly_stats_df)

    warehouse.create(BACKDATING)
    return runner.start(
        "backdating",
        _with_booking_columns(queue_df),
        warehouse,
        update_hourly_stats,
        interval,
    )


def stream_report(
    queue_df: DataFrame,
    source: TableSource,
    warehouse: Warehouse,
    month: Period,
    interval: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Incrementally restate a closed month's trial balance as late entries arrive.

    Each micro-batch upserts only the affected accounts, recomputed from their closed totals and all their
    entries to date. The report is then re-aggregated across all accounts. Entries appended to the postings
    in ``source`` before the stream first started are also counted exactly once.
    """
    stream_name = f"report_{month.first:%Y_%m}"
    totals_table, entry_table, sheet_table = (
        replace(table, name=f"{stream_name}_{table.name}")
        for table in (_CLOSED_TOTALS, _REPORTED_ENTRIES, _ACCOUNT_SHEET)
    )

    def publish_report() -> None:
        warehouse.replace_days(
            REPORT, summarize_sheet(warehouse.read(sheet_table)), month.months
        )

    def build_account_sheet(
        filter_accounts: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        amounts_df = warehouse.read(totals_table).unionByName(
            compute_leg_totals(warehouse.read(entry_table))
        )
        totals_df = sum_by_account_day(filter_accounts(amounts_df))
        accounts_df = filter_accounts(source.read(ACCOUNTS))
        turnover_df = convert_leg_totals(
            totals_df, accounts_df, source.read(RATES), month.months, rules.default_rate
        )
        opening_df = filter_accounts(read_balances(source, month.eve, rules))
        return build_rolled_forward_sheet(
            opening_df, turnover_df, accounts_df, source.read(CHART), month, rules
        )

    def restate_report(batch_df: DataFrame, _: int) -> None:
        append_new_entries(batch_df, warehouse, entry_table)
        staged_keys = Staged(
            explode_posting_legs(batch_df).select("account_rk").distinct(), "accounts"
        )
        affected_keys_df = staged_keys.read(warehouse.spark)
        warehouse.amend(
            sheet_table,
            build_account_sheet(
                lambda df: df.join(affected_keys_df, "account_rk", "left_semi")
            ),
        )
        staged_keys.discard()
        publish_report()

    if not runner.has_started(stream_name, warehouse):
        postings_df = source.read(TRACKED_POSTINGS, month.days)
        warehouse.replace(entry_table, postings_df.where("entry_id IS NOT NULL"))
        warehouse.replace(
            totals_table, compute_leg_totals(postings_df.where("entry_id IS NULL"))
        )
        warehouse.replace(sheet_table, build_account_sheet(lambda df: df))
        publish_report()
    return runner.start(
        stream_name,
        queue_df.where(month.covers("oper_date")),
        warehouse,
        restate_report,
        interval,
    )
