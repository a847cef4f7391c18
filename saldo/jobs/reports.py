"""Jobs that export the report, consolidate branch reports, and load edits and adjustments into the report copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.csv_text import UTF8
from saldo.functions.parsing import ISO_FORMAT
from saldo.jobs.loading import (
    IncompleteDelivery,
    record_file_validation,
    rejection_reason,
)
from saldo.plans import extracts
from saldo.plans.consolidation import consolidate
from saldo.plans.report_edits import (
    SAMPLE_EDITS,
    ReportEdit,
    apply_adjustments,
    diff_closing_balances,
    convert_edits_to_adjustments,
)
from saldo.sources.audit import Run
from saldo.sources.deliveries import FileSet, named, read_lines, read_named_files
from saldo.sources.report_csv import (
    DELIMITER,
    EXPORT_NAME,
    Export,
    read_report,
    write_report,
)
from saldo.sources.warehouse import Warehouse
from saldo.tables import CONSOLIDATED_REPORT, REPORT, REPORT_COPY, TRACKED_REPORT_COPY

REPORT_FILE = f"{EXPORT_NAME}.csv"
EDITED_EXPORT_NAME = f"{EXPORT_NAME}_modified"
CONSOLIDATED_EXPORT_NAME = f"{EXPORT_NAME}_consolidated"


def export_report(
    report_df: DataFrame,
    warehouse: Warehouse,
    folder: str,
    name: str = EXPORT_NAME,
    single_file: bool = False,
) -> Export:
    """Write report rows as sorted CSV to ``folder/name``, and return the path and the row count."""
    with warehouse.audit.run("report_export", f"export of {name}") as run:
        export = write_report(report_df, folder, name, single_file)
        run.rows_processed, run.message = export.rows, f"export to {export.path}"
    return export


def import_export(path: str, warehouse: Warehouse) -> int:
    """Overwrite the report copy with a machine-generated export. Any malformed data raises an error."""
    with warehouse.audit.run("report_import", f"import of {path}") as run:
        run.rows_processed = warehouse.replace(
            REPORT_COPY, read_report(warehouse.spark, path)
        )
    return run.rows_processed


def import_report(
    location: str | Sequence[str],
    warehouse: Warehouse,
    file_name: str = REPORT_FILE,
    strict: bool = False,
) -> int:
    """Overwrite the report copy with manually edited report files.

    Reads the files named ``file_name`` in the deliveries at ``location``. ``location`` can also be a list of paths
    to files of any name, or to folders of CSV files such as an export. Missing input fails without changing data.

    Columns may be missing or in any order, and unparseable dates become null. A file with any other
    error is rejected as a whole and recorded in ``logs.refused_files``. Totals are not recomputed. If a
    file is rejected, a ``strict`` import fails and leaves the copy unchanged.
    """
    with warehouse.audit.run("report_import", f"import from {location}") as run:
        records_df = _read_report_records(location, warehouse, run, file_name, strict)
        run.rows_processed = warehouse.replace(
            TRACKED_REPORT_COPY, records_df.drop("file_name")
        )
    return run.rows_processed


def consolidate_reports(
    location: str | Sequence[str],
    warehouse: Warehouse,
    folder: str,
    file_name: str = REPORT_FILE,
    strict: bool = False,
) -> Export:
    """Sum the branch reports, overwrite the consolidated report with the totals, and export it to ``folder``.

    Files are located and read as in ``import_report``. Each delivery, or each path in a list, is one branch.
    """
    with warehouse.audit.run(
        "report_consolidation", f"branch reports from {location}"
    ) as run:
        records_df = _read_report_records(location, warehouse, run, file_name, strict)
        run.rows_processed = warehouse.replace(
            CONSOLIDATED_REPORT, consolidate(records_df)
        )
    return export_report(
        warehouse.read(CONSOLIDATED_REPORT), warehouse, folder, CONSOLIDATED_EXPORT_NAME
    )


def _read_report_records(
    location: str | Sequence[str],
    warehouse: Warehouse,
    run: Run,
    file_name: str,
    strict: bool,
) -> DataFrame:
    """Validate the report files and parse the accepted ones into typed records."""
    if isinstance(location, list | tuple):
        lines_df = read_named_files(warehouse.spark, location)
    else:
        lines_df = named(read_lines(warehouse.spark, location, [file_name]), file_name)
    files = FileSet.of(lines_df, delimiter=DELIMITER).split_once()
    is_utf8 = F.col("encoding") == UTF8
    validation_df = extracts.validate_files(
        files, {extracts.ANY_FILE_NAME: REPORT_COPY}
    ).drop("date_formats")
    validation_df = validation_df.withColumn("accepted", F.col("accepted") & is_utf8)
    validation_df = record_file_validation(
        warehouse,
        run,
        validation_df,
        F.when(is_utf8, rejection_reason()).otherwise("invalid_utf8"),
    )
    if strict and not validation_df.agg(F.bool_and("accepted")).first()[0]:
        raise IncompleteDelivery("a report file is refused, or there is none")
    accepted = files.with_files(validation_df).where("accepted")
    return extracts.parse_records(
        accepted, REPORT_COPY.fields, date_format=ISO_FORMAT, default_date=None
    )


def adjust_report(
    report_df: DataFrame, adjustments_df: DataFrame, warehouse: Warehouse
) -> int:
    """Overwrite the report copy with ``report_df`` scaled by a table of adjustments."""
    with warehouse.audit.run("report_adjustment", "adjusted copy of the report") as run:
        run.rows_processed = warehouse.replace(
            REPORT_COPY, apply_adjustments(report_df, adjustments_df)
        )
    return run.rows_processed


def diff_report_copy(warehouse: Warehouse) -> DataFrame:
    """Return the closing rouble balances that differ between the stored report and its copy."""
    return diff_closing_balances(warehouse.read(REPORT), warehouse.read(REPORT_COPY))


def round_trip_report(
    report_df: DataFrame,
    warehouse: Warehouse,
    folder: str,
    edits: Sequence[ReportEdit] = SAMPLE_EDITS,
) -> int:
    """Export a report, write an edited export alongside it, and import the edited one into the report copy."""
    exported_df = read_report(
        warehouse.spark, export_report(report_df, warehouse, folder).path
    )
    # An empty ledger account is read back as null, which no edit could match.
    exported_df = exported_df.fillna({"ledger_account": ""})
    edited_df = (
        apply_adjustments(exported_df, convert_edits_to_adjustments(exported_df, edits))
        if edits
        else exported_df
    )
    return import_export(
        export_report(edited_df, warehouse, folder, EDITED_EXPORT_NAME).path, warehouse
    )
