"""Jobs that load delivered CSV files and account extracts into the detail layer.

All files are validated before any table is modified, and each file is accepted or rejected as a whole.
Rejected files are recorded in ``logs.refused_files`` under the run id. If a location has none of the
expected files, the job fails without changing any data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.parsing import DEFAULT_DATE
from saldo.operators.keyed import upsert_with_actions
from saldo.operators.schema import create_local_df
from saldo.plans import account_feed, extracts
from saldo.session import run_concurrently
from saldo.sources.audit import Run
from saldo.sources.deliveries import FileSet, named, read_lines
from saldo.sources.scratch import Staged, materialize
from saldo.sources.warehouse import Warehouse
from saldo.tables import (
    ACCOUNTS,
    DETAIL_TABLES,
    KEYED_DETAIL_TABLES,
    REFUSED_FILES,
    REJECTED_FEED_ROWS,
    Table,
)

log = logging.getLogger(__name__)


class IncompleteDelivery(ValueError):
    """Raised when a strict load finds a missing or rejected file. No target table is modified."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading deliveries.

    ``encoding`` overrides encoding detection. ``default_date`` replaces missing and unparseable dates.
    A ``strict`` load fails unless every delivery has a valid file for every table; otherwise a full
    refresh proceeds with the remaining files, even if all files are rejected.
    """

    encoding: str | None = None
    default_date: date = DEFAULT_DATE
    strict: bool = False


def require_complete_delivery(
    delivered: FileSet, accepted: FileSet, files_per_delivery: int
) -> None:
    expected_count = (
        max(delivered.files.select("delivery_id").distinct().count(), 1)
        * files_per_delivery
    )
    if missing_count := expected_count - accepted.files.count():
        raise IncompleteDelivery(
            f"{missing_count} of {expected_count} files are absent or refused"
        )


def rejection_reason() -> Column:
    """Build a file's rejection reason, such as ``bad_numbers: 2``, from the output of ``validate_files``."""
    error_counts = (
        F.expr(f"CASE WHEN {error} > 0 THEN '{error}: ' || {error} END")
        for error in extracts.ERROR_TYPES
    )
    return F.concat_ws(", ", F.when(F.col("bad_header"), "bad_header"), *error_counts)


def record_file_validation(
    warehouse: Warehouse, run: Run, validation_df: DataFrame, reason: Column
) -> DataFrame:
    """Materialize the file validation results, record rejected files in the warehouse, and return all results."""
    is_rejected = ~F.col("accepted")
    staged = Staged(validation_df, "verdicts", refused=F.count_if(is_rejected))
    warehouse.create(REFUSED_FILES)
    if count := staged.metrics["refused"]:
        rejected_df = staged.rows.where(is_rejected).withColumns(
            {"log_id": F.lit(run.log_id), "reason": reason}
        )
        warehouse.append(REFUSED_FILES, rejected_df.select(REFUSED_FILES.columns))
        run.message += f"; {count} files refused"
        log.warning(
            "run %s refused %s files, which are named in %s",
            run.log_id,
            count,
            warehouse.path(REFUSED_FILES),
        )
    return staged.rows


def validate_and_accept_files(
    warehouse: Warehouse,
    run: Run,
    location: str,
    tables: Sequence[Table],
    options: LoadOptions,
) -> FileSet:
    """Validate the files for ``tables`` at ``location``, record the rejected ones, and return the accepted ones."""
    tables_by_file = extracts.index_tables_by_file_name(tables)
    lines_df = named(
        read_lines(warehouse.spark, location, tables_by_file), *tables_by_file
    )
    files = FileSet.of(lines_df, encoding=options.encoding).split_once()
    validation_df = record_file_validation(
        warehouse,
        run,
        extracts.validate_files(files, tables_by_file),
        rejection_reason(),
    )
    accepted = files.with_files(validation_df).where("accepted")
    if options.strict:
        require_complete_delivery(files, accepted, len(tables))
    return accepted


def load_table(
    location: str,
    warehouse: Warehouse,
    table: Table,
    options: LoadOptions = LoadOptions(),
) -> int:
    """Overwrite one detail table with its accepted files from all deliveries at ``location``."""
    with warehouse.audit.run(
        f"load_{table.name}", f"full refresh of {table.name}"
    ) as run:
        accepted = validate_and_accept_files(warehouse, run, location, [table], options)
        run.rows_processed = warehouse.replace(
            table, extracts.build_table_rows(accepted, table, options.default_date)
        )
    return run.rows_processed


def load_detail_layer(
    location: str, warehouse: Warehouse, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Overwrite all six detail tables with the deliveries at ``location``.

    Loading of a delivery stops at its first missing or rejected file, so that postings are never loaded
    without their accounts and rates. Other deliveries are unaffected. Returns the outcome per delivery and table.
    """
    with warehouse.audit.run("full_load", "full refresh of the detail layer") as run:
        tables_by_file = extracts.index_tables_by_file_name(DETAIL_TABLES)
        delivered = FileSet.of(
            read_lines(warehouse.spark, location, tables_by_file),
            encoding=options.encoding,
        )
        files = delivered.named(*tables_by_file).split_once()
        validation_df = extracts.mark_loaded(
            extracts.validate_files(files, tables_by_file)
        )
        validated = files.with_files(
            record_file_validation(warehouse, run, validation_df, rejection_reason())
        )
        if options.strict:
            require_complete_delivery(
                delivered, validated.where("accepted"), len(DETAIL_TABLES)
            )
        loaded = validated.where("loaded")

        def refresh_table(table: Table) -> int:
            return warehouse.replace(
                table, extracts.build_table_rows(loaded, table, options.default_date)
            )

        def build_summary() -> DataFrame:
            deliveries_df = delivered.files.select("delivery_id")
            return materialize(
                extracts.summarize_load(deliveries_df, loaded, options.default_date),
                "summary",
            )

        # Start the postings first because they take the longest to load.
        refresh_tasks = (
            partial(refresh_table, table) for table in reversed(DETAIL_TABLES)
        )
        *row_counts, summary_df = run_concurrently(
            warehouse.spark, *refresh_tasks, build_summary
        )
        run.rows_processed = sum(row_counts)
    return summary_df


def upsert_detail_layer(
    location: str, warehouse: Warehouse, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Upsert the accepted files at ``location`` into the five keyed detail tables. No rows are deleted.

    Returns each table's row counts before and after, and the number of rows inserted and overwritten.
    """
    with warehouse.audit.run("upsert_load", "merge into the detail layer") as run:
        accepted = validate_and_accept_files(
            warehouse, run, location, KEYED_DETAIL_TABLES, options
        )

        def upsert(table: Table) -> dict[str, object]:
            return upsert_table(
                warehouse,
                table,
                extracts.build_table_rows(accepted, table, options.default_date),
            )

        table_stats = run_concurrently(
            warehouse.spark, *(partial(upsert, table) for table in KEYED_DETAIL_TABLES)
        )
        run.rows_processed = sum(
            stats["inserted"] + stats["overwritten"] for stats in table_stats
        )
    return create_local_df(warehouse.spark, table_stats)


def upsert_table(
    warehouse: Warehouse, table: Table, updates_df: DataFrame
) -> dict[str, object]:
    """Upsert ``updates_df``, which must have one row per key, into a stored table and return the row counts.

    For a date-partitioned table, only the partitions present in ``updates_df`` are rewritten.
    """
    warehouse.create(table)
    days = None
    if table.partition:
        staged = Staged(updates_df, "rows", days=F.collect_set(table.partition))
        updates_df = staged.rows
        days = staged.metrics["days"]
    merged_df = upsert_with_actions(warehouse.read(table, days), updates_df, table.key)
    action_counts = {
        action: F.count_if(F.col("action") == action) for action in ("inserted", "kept")
    }
    metrics = warehouse.overwrite(table, merged_df, days, **action_counts)
    rows_after = warehouse.read(table).count() if table.partition else metrics["rows"]
    return {
        "table_name": table.name,
        "rows_before": rows_after - metrics["inserted"],
        "inserted": metrics["inserted"],
        "overwritten": metrics["rows"] - metrics["inserted"] - metrics["kept"],
        "rows_after": rows_after,
    }


def quarantine_invalid_rows(warehouse: Warehouse, invalid_df: DataFrame) -> int:
    """Append invalid feed rows to ``logs.rejected_account_rows``, skipping rows that are already there."""
    warehouse.create(REJECTED_FEED_ROWS)
    return warehouse.append(
        REJECTED_FEED_ROWS, invalid_df.subtract(warehouse.read(REJECTED_FEED_ROWS))
    )


def upsert_accounts(feed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the valid rows of an account extract into the account table and quarantine the invalid ones.

    Returns the merged table with the ``action`` applied to each row.
    """
    with warehouse.audit.run("upsert_accounts", "merge of an account extract") as run:
        warehouse.create(ACCOUNTS)
        date_formats = account_feed.detect_date_formats(feed_df)
        latest_df = account_feed.get_latest_versions(feed_df, date_formats)
        run.message += f"; {quarantine_invalid_rows(warehouse, account_feed.get_invalid_rows(feed_df, date_formats))} rows set aside"
        merged_df = materialize(
            upsert_with_actions(warehouse.read(ACCOUNTS), latest_df, ACCOUNTS.key),
            "accounts",
        )
        run.rows_processed = warehouse.replace(ACCOUNTS, merged_df.drop("action"))
    return merged_df
