"""End-to-end job for the month-end close."""

from __future__ import annotations

from datetime import date

from saldo.jobs import loading, marts, reports
from saldo.periods import Period
from saldo.rules import STANDARD_RULES, Rules
from saldo.sources.report_csv import Export
from saldo.sources.warehouse import Warehouse
from saldo.tables import REPORT


def close_month(
    location: str,
    warehouse: Warehouse,
    report_date: date,
    export_folder: str | None = None,
    snapshot_day: date | None = None,
    options: loading.LoadOptions = loading.LoadOptions(),
    rules: Rules = STANDARD_RULES,
) -> Export:
    """Load the deliveries at ``location``, then build, store and export the month before ``report_date``.

    Balances are seeded from the snapshot of the day before the month, or of an earlier ``snapshot_day``,
    falling back to the previous month's stored closing balances. ``export_folder`` defaults to the
    warehouse's ``exports`` folder. Every stage is audited and overwrites its own output, so an
    interrupted close can safely be rerun.
    """
    month = Period.month_before(report_date)
    loading.load_detail_layer(location, warehouse, options)
    marts.build_marts(warehouse, warehouse, month, snapshot_day, rules)
    marts.fill_reports(warehouse, warehouse, month, rules)
    report_df = warehouse.read(REPORT, month.months)
    return reports.export_report(
        report_df, warehouse, export_folder or warehouse.export_folder
    )
