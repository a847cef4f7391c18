"""Streaming jobs for incoming postings.

These jobs add new postings to the stored turnover, so each posting must be processed by only one of them,
and only if the mart does not already include it. Recomputing a day from the posting table overwrites
the streamed totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.jobs.marts import get_built_periods
from saldo.periods import Period, distinct_months
from saldo.plans.balances import balance_spans, balances_on
from saldo.plans.ledger import read_balances
from saldo.plans.turnover import (
    compute_leg_totals,
    sum_by_account_day,
    convert_leg_totals,
)
from saldo.rules import STANDARD_RULES, Rules
from saldo.sources.folder import TableSource
from saldo.sources.scratch import Staged
from saldo.sources.warehouse import Warehouse
from saldo.streaming import runner
from saldo.tables import ACCOUNTS, BALANCES, BIGINT, RATES, TURNOVER, Field, Table


def stream_turnover(
    postings: DataFrame,
    source: TableSource,
    warehouse: Warehouse,
    interval: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Incrementally update the turnover mart from a stream of postings."""
    return _start_turnover_stream(
        "turnover",
        postings,
        source,
        warehouse,
        interval,
        rules,
        lambda updates_df: None,
    )


def stream_closing_balances(
    postings: DataFrame,
    source: TableSource,
    warehouse: Warehouse,
    period: Period,
    interval: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Incrementally update the turnover and closing balances of ``period`` from a stream of postings.

    Opening balances are the stored balances for the day before the period, falling back to that day's snapshot.
    Any other stored dates that depend on the period's turnover are also updated. Each micro-batch recomputes
    only the affected accounts.
    """
    stream_name = f"balances_{period.last:%Y_%m_%d}"
    stored_dates = warehouse.stored_days(BALANCES)
    end_dates = (
        built_period.last
        for built_period in get_built_periods(warehouse)
        if built_period.eve <= period.last
    )
    affected_period = Period(period.first, max([period.last, *end_dates]))
    refresh_dates = [
        day for day in affected_period.days if day in stored_dates or day == period.last
    ]

    def build_spans(filter_accounts: Callable[[DataFrame], DataFrame]) -> DataFrame:
        opening_df = read_balances(
            warehouse if period.eve in stored_dates else source, period.eve, rules
        )
        input_dfs = (
            opening_df,
            warehouse.read(TURNOVER, affected_period.days),
            source.read(ACCOUNTS),
        )
        return balance_spans(*map(filter_accounts, input_dfs), affected_period)

    def update_balances(updates_df: DataFrame) -> None:
        affected_keys_df = updates_df.select("account_rk").distinct()
        warehouse.amend(
            BALANCES,
            balances_on(
                build_spans(
                    lambda df: df.join(affected_keys_df, "account_rk", "left_semi")
                ),
                refresh_dates,
            ),
        )

    warehouse.create(TURNOVER)
    if period.last not in stored_dates:
        warehouse.replace_days(
            BALANCES,
            balances_on(build_spans(lambda df: df), [period.last]),
            [period.last],
        )
    return _start_turnover_stream(
        stream_name,
        postings.where(period.covers("oper_date")),
        source,
        warehouse,
        interval,
        rules,
        update_balances,
    )


def _start_turnover_stream(
    stream_name: str,
    postings: DataFrame,
    source: TableSource,
    warehouse: Warehouse,
    interval: str | None,
    rules: Rules,
    after_merge: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Start a stream that adds each micro-batch to the stored totals per account and day.

    Updated rows are first saved with the batch ID for idempotency: a replayed batch writes the same rows
    instead of double-counting. Rouble amounts are converted from the full daily total, never per batch.
    """
    last_batch_table = Table(
        "state",
        f"{stream_name}_last_batch",
        (*TURNOVER.fields, Field("batch_id", BIGINT)),
    )

    def stage_updates(batch_df: DataFrame, batch_id: int) -> None:
        staged_totals = Staged(
            compute_leg_totals(batch_df), "totals", days=F.collect_set("on_date")
        )
        # Read with the warehouse session because adaptive query execution is disabled in the streaming session.
        totals_df = staged_totals.read(warehouse.spark)
        batch_dates = staged_totals.metrics["days"]
        existing_df = (
            warehouse.read(TURNOVER, batch_dates)
            .join(totals_df, list(TURNOVER.key), "left_semi")
            .select(totals_df.columns)
        )
        combined_df = sum_by_account_day(totals_df.unionByName(existing_df))
        updates_df = convert_leg_totals(
            combined_df,
            source.read(ACCOUNTS),
            source.read(RATES),
            distinct_months(batch_dates),
            rules.default_rate,
        )
        warehouse.replace(
            last_batch_table, updates_df.withColumn("batch_id", F.lit(batch_id))
        )
        staged_totals.discard()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (
            warehouse.read(last_batch_table)
            .where(F.col("batch_id") == batch_id)
            .isEmpty()
        ):
            stage_updates(batch_df, batch_id)
        updates_df = warehouse.read(last_batch_table).drop("batch_id")
        warehouse.amend(TURNOVER, updates_df)
        after_merge(updates_df)

    warehouse.create(TURNOVER)
    if not runner.has_started(stream_name, warehouse):
        warehouse.replace(last_batch_table, warehouse.read(TURNOVER, []))
    return runner.start(stream_name, postings, warehouse, merge_batch, interval)
