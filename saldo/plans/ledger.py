"""A period's data marts as lazy DataFrames, for read-only analyses."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from saldo.operators.calendar import collect_distinct_dates
from saldo.operators.schema import empty_table, union_all
from saldo.periods import ONE_DAY, Period
from saldo.plans.balances import (
    balance_spans,
    balances_on,
    opening_balances,
    stored_balances_to_spans,
)
from saldo.plans.trial_balance import (
    account_sheet,
    list_balance_days,
    build_rolled_forward_sheet,
    summarize_sheet,
    build_trial_balance,
)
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
    REPORT_MEASURES,
    SNAPSHOTS,
    TURNOVER,
)


def list_stored_balance_days(source: TableSource) -> set[date]:
    """Return the dates stored in the balance mart, or an empty set if the source is not a warehouse."""
    return source.stored_days(BALANCES) if isinstance(source, Warehouse) else set()


def read_balances(
    source: TableSource, day: date, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Read the stored balances for ``day``, falling back to that day's snapshot."""
    if day in list_stored_balance_days(source):
        return source.read(BALANCES, [day])
    return opening_balances(
        source.read(SNAPSHOTS, [day]), source.read(RATES), day, rules.default_rate
    )


def find_latest_opening_day(source: TableSource, period: Period) -> date:
    """The last day before ``period`` on which all balances are known: from the mart, or a month-end snapshot.

    Snapshots of other days usually hold only some accounts, so they open a period only if they are asked for.
    """
    candidate_days = {
        day for day in list_stored_balance_days(source) if day <= period.eve
    }
    if period.eve not in candidate_days:
        month_ends = source.read(SNAPSHOTS).where(
            f"on_date = last_day(on_date) AND on_date <= DATE'{period.eve}'"
        )
        candidate_days.update(collect_distinct_dates(month_ends, "on_date"))
    if not candidate_days:
        raise ValueError(
            f"neither stored balances nor a month-end snapshot come before {period}"
        )
    return max(candidate_days)


class Ledger:
    """Turnover, balances and the trial balance report, derived from the detail tables.

    Balances are rolled forward from ``read_balances`` for ``opening_day``, which defaults to the day before the period.
    """

    def __init__(
        self, source: TableSource, period: Period, opening_day: date | None = None
    ) -> None:
        self.source = source
        self.period = period
        self.opening_day = opening_day or period.eve

    @cached_property
    def accounts(self) -> DataFrame:
        return self.source.read(ACCOUNTS)

    @cached_property
    def rates(self) -> DataFrame:
        return self.source.read(RATES)

    @cached_property
    def chart(self) -> DataFrame:
        return self.source.read(CHART)

    @cached_property
    def opening(self) -> DataFrame:
        prior_day = self.period.eve
        if self.opening_day < prior_day:
            return balances_on(
                Ledger(
                    self.source, Period(self.opening_day + ONE_DAY, prior_day)
                ).spans,
                [prior_day],
            )
        return read_balances(self.source, prior_day)

    @cached_property
    def turnover(self) -> DataFrame:
        days = self.period.days
        return compute_account_turnover(
            self.source.read(POSTINGS, days), self.accounts, self.rates, days
        )

    @cached_property
    def spans(self) -> DataFrame:
        return balance_spans(self.opening, self.turnover, self.accounts, self.period)

    @cached_property
    def sheet(self) -> DataFrame:
        return build_rolled_forward_sheet(
            self.opening, self.turnover, self.accounts, self.chart, self.period
        )

    @cached_property
    def report(self) -> DataFrame:
        return summarize_sheet(self.sheet)

    def sections(self, *section_names: str) -> DataFrame:
        """Return the given report sections per month and ledger account, reading only the data they require."""
        report = (
            self.report
            if "balance_out" in section_names
            else self._report_without_closing(section_names)
        )
        measures = (
            measure for measure in REPORT_MEASURES if measure.startswith(section_names)
        )
        return report.select("from_date", "ledger_account", *measures)

    def _report_without_closing(self, section_names: Collection[str]) -> DataFrame:
        turnover, balances = (
            empty_table(self.source.spark, table) for table in (TURNOVER, BALANCES)
        )
        if "turn_deb" in section_names or "turn_cre" in section_names:
            turnover = self.turnover
        if "balance_in" in section_names:
            interim_month_ends = self.period.month_ends[:-1]
            balances = (
                self.opening.unionByName(balances_on(self.spans, interim_month_ends))
                if interim_month_ends
                else self.opening
            )
        return build_trial_balance(
            turnover, balances, self.accounts, self.chart, self.period
        )


class StoredLedger(Ledger):
    """A ``Ledger`` backed by a warehouse's materialized marts, which avoids scanning the postings."""

    @cached_property
    def turnover(self) -> DataFrame:
        return self.source.read(TURNOVER, self.period.days)

    @cached_property
    def spans(self) -> DataFrame:
        return stored_balances_to_spans(
            self.source.read(BALANCES, self.period.days), self.accounts, self.period
        )

    @cached_property
    def sheet(self) -> DataFrame:
        activity = union_all(
            [self.turnover, self.source.read(BALANCES, list_balance_days(self.period))]
        )
        return account_sheet(activity, self.accounts, self.chart, self.period)
