"""Merge new deliveries into a warehouse and restate months that are already closed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.jobs import loading, marts
from saldo.periods import Period
from saldo.plans import extracts
from saldo.plans.report_edits import diff_reports
from saldo.rules import STANDARD_RULES, Rules
from saldo.session import run_concurrently
from saldo.sources.deliveries import FILE_KEY, FileSet
from saldo.sources.scratch import Staged, materialize
from saldo.sources.warehouse import Warehouse
from saldo.tables import (
    DELIVERED_POSTINGS,
    DETAIL_TABLES,
    KEYED_DETAIL_TABLES,
    POSTINGS,
    REPORT,
    Table,
)

_LINEAGE_KEY = ["file_digest", "line_no"]


def merge_and_restate(
    location: str,
    warehouse: Warehouse,
    options: loading.LoadOptions = loading.LoadOptions(),
    rules: Rules = STANDARD_RULES,
    period: Period | None = None,
) -> DataFrame:
    """Merge the deliveries at ``location`` into the detail tables, then rebuild the marts and reports.

    A corrected account, rate or snapshot can affect any day, so all stored days are rebuilt, along with the reports
    for the full months they cover. ``period`` adds days that were closed but have no rows. Returns a row-level diff
    of these reports. The job is idempotent and safe to rerun after an interruption.
    """
    with warehouse.audit.run("merge_deliveries", f"deliveries at {location}") as run:
        accepted = loading.validate_and_accept_files(
            warehouse, run, location, DETAIL_TABLES, options
        )

        def merge_table(table: Table) -> int:
            counts = loading.upsert_table(
                warehouse,
                table,
                extracts.build_table_rows(accepted, table, options.default_date),
            )
            return counts["inserted"] + counts["overwritten"]

        merge_tasks = (partial(merge_table, table) for table in KEYED_DETAIL_TABLES)
        row_counts = run_concurrently(
            warehouse.spark,
            *merge_tasks,
            partial(_append_postings, accepted, warehouse, options),
        )
        run.rows_processed = sum(row_counts)

    built_periods = marts.get_built_periods(warehouse, period)
    months = [
        month.first
        for built_period in built_periods
        for month in built_period.whole_months
    ]
    warehouse.create(REPORT)
    old_report_df = materialize(warehouse.read(REPORT, months), "report")
    for built_period in built_periods:
        marts.build_marts(warehouse, warehouse, built_period, rules=rules)
        if full_months := built_period.whole_months:
            marts.fill_reports(
                warehouse,
                warehouse,
                Period(full_months[0].first, full_months[-1].last),
                rules,
            )
    return diff_reports(old_report_df, warehouse.read(REPORT, months))


def _append_postings(
    accepted: FileSet, warehouse: Warehouse, options: loading.LoadOptions
) -> int:
    """Append records that are not already in the posting table.

    Records are deduplicated by line number and file digest, a hash of the delivery ID and file content. Identical
    postings from other files or lines therefore count as new, and a rerun appends only the missing records.
    """
    posting_files = accepted.named(extracts.file_name(POSTINGS))
    digest = F.bit_xor(F.xxhash64("delivery_id", "line_no", "fields")).alias(
        "file_digest"
    )
    digests_df = materialize(
        posting_files.files.join(
            posting_files.records().groupBy(FILE_KEY).agg(digest), FILE_KEY
        ),
        "digests",
    )
    parsed_df = extracts.parse_records(
        posting_files.with_files(digests_df),
        POSTINGS.fields,
        default_date=options.default_date,
        file_facts=["file_digest"],
    )
    staged = Staged(
        parsed_df.drop(*FILE_KEY), "postings", days=F.collect_set(POSTINGS.partition)
    )
    warehouse.create(POSTINGS)
    existing_keys_df = (
        warehouse.read(DELIVERED_POSTINGS, staged.metrics["days"])
        .select(_LINEAGE_KEY)
        .dropna()
    )
    appended_count = warehouse.append(
        DELIVERED_POSTINGS,
        staged.rows.join(existing_keys_df, _LINEAGE_KEY, "left_anti"),
    )
    staged.discard()
    return appended_count
