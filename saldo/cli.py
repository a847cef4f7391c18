"""Command-line interface: ``python -m saldo COMMAND``. A failed job exits with a non-zero status."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from saldo import tables
from saldo.functions.csv_text import ENCODINGS
from saldo.jobs import (
    corrections,
    database_close,
    layers,
    loading,
    marts,
    month_end,
    recovery,
    reports,
    restatement,
)
from saldo.periods import Period
from saldo.queries.index import get_all_queries
from saldo.rules import STANDARD_RULES, Rules
from saldo.session import build_session, get_tuned_session
from saldo.sources.database import Database
from saldo.sources.folder import TableFolder
from saldo.sources.warehouse import Warehouse
from saldo.streaming import accounts, late_postings, postings

_TABLES = {
    table.name: table
    for table in (
        *tables.WAREHOUSE_TABLES,
        tables.CONSOLIDATED_REPORT,
        tables.REFUSED_FILES,
        tables.REJECTED_FEED_ROWS,
        late_postings.LATE_ENTRIES,
        late_postings.BACKDATING,
    )
}

# argparse settings for each command or query parameter, keyed by parameter name.
_OPTIONS = {
    "deliveries": {
        "help": "folder of CSV files, of numbered folders of them, or with csv_lines.parquet"
    },
    "inbox": {"help": "folder of input tables, each NAME.parquet"},
    "data_dir": {"help": "a warehouse, or a folder of tables, each NAME.parquet"},
    "output": {"help": "folder to write to"},
    "period": {
        "type": Period.parse,
        "help": "2018-01-15, 2018-01 or 2018-01-01..2018-03-31",
    },
    "month": {"type": Period.parse, "help": "such as 2018-01"},
    "training": {"type": Period.parse},
    "horizon": {"type": Period.parse},
    "day": {"type": date.fromisoformat},
    "start": {"type": date.fromisoformat},
    "snapshot_day": {
        "type": date.fromisoformat,
        "help": "by default the day before the period",
    },
    "report_date": {
        "type": date.fromisoformat,
        "help": "any day of the month after the reported one",
    },
    "table": {"choices": list(_TABLES)},
    "encoding": {"choices": ENCODINGS, "help": "by default detected for each file"},
    "catalog_prefix": {
        "help": "also declare the layers in the SQL catalog, with this before their names"
    },
    "interval": {
        "help": 'such as "1 minute"; by default the stream ends when it has caught up'
    },
    "lenient": {
        "action": "store_true",
        "help": "go ahead without absent and refused files instead of failing",
    },
    "name": {
        "help": "the table's name in the database, if it differs, optionally with a schema"
    },
    "files": {
        "nargs": "+",
        "help": "report files of any name, or folders of them such as exports",
    },
    "audit_each_day": {
        "action": "store_true",
        "help": "write an audit row per day, so that resume skips them all",
    },
    "single_file": {
        "action": "store_true",
        "help": "write one file rather than several in parallel",
    },
    "rows": {"type": int},
    "places": {"type": int},
    "origin": {"type": int},
}

# Options used to build the ``rules`` parameter.
_RULE_OPTIONS = {
    "default_rate": {
        "type": Decimal,
        "help": "the rate of a currency that has none, by default 1",
    },
    "rouble_codes": {
        "type": lambda text: tuple(text.split(",")),
        "help": "by default 643,810",
    },
    "ledger_digits": {
        "type": int,
        "help": "how many digits of an account number name its ledger account",
    },
}


def create(
    warehouse: Warehouse, inbox: str | None = None, catalog_prefix: str | None = None
) -> DataFrame:
    """Create missing tables, and overwrite any that have a matching Parquet table in the input folder."""
    folder = TableFolder(warehouse.spark, inbox) if inbox else None
    table_dfs = {
        table: folder.read(table)
        for table in tables.WAREHOUSE_TABLES
        if folder and folder.exists(table)
    }
    layers.create_layers(warehouse, table_dfs, catalog_prefix, validate=True)
    return layers.get_table_sizes(warehouse)


def load(
    warehouse: Warehouse,
    deliveries: str,
    table: str | None = None,
    encoding: str | None = None,
    lenient: bool = False,
) -> object:
    """Overwrite one or all detail tables from delivered CSV files."""
    options = loading.LoadOptions(encoding, strict=not lenient)
    if table:
        return loading.load_table(deliveries, warehouse, _TABLES[table], options)
    return loading.load_detail_layer(deliveries, warehouse, options).orderBy(
        "delivery_id", "table_name"
    )


def upsert(
    warehouse: Warehouse, deliveries: str, encoding: str | None = None
) -> DataFrame:
    """Upsert delivered CSV files into the detail tables by key."""
    return loading.upsert_detail_layer(
        deliveries, warehouse, loading.LoadOptions(encoding)
    )


def upsert_accounts(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Upsert an account extract into the account table."""
    feed_df = TableFolder(warehouse.spark, inbox).read(tables.ACCOUNT_FEED)
    return loading.upsert_accounts(feed_df, warehouse).groupBy("action").count()


def seed(warehouse: Warehouse, day: date, rules: Rules = STANDARD_RULES) -> int:
    """Seed the balance mart from one day's snapshot."""
    return marts.seed_balances(warehouse, warehouse, day, rules)


def turnover(
    warehouse: Warehouse,
    period: Period,
    audit_each_day: bool = False,
    rules: Rules = STANDARD_RULES,
) -> int:
    """Overwrite a date range in the turnover mart."""
    if audit_each_day:
        return sum(
            marts.fill_turnover_days(warehouse, warehouse, period.days, rules).values()
        )
    return marts.fill_turnover(warehouse, warehouse, period, rules)


def balances(warehouse: Warehouse, period: Period) -> int:
    """Overwrite a date range in the balance mart."""
    return marts.fill_balances(warehouse, warehouse, period)


def build_marts(
    warehouse: Warehouse,
    period: Period,
    snapshot_day: date | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Seed the balances and populate the turnover and balance marts."""
    marts.build_marts(warehouse, warehouse, period, snapshot_day, rules)
    return marts.control_totals(warehouse, period).orderBy("on_date")


def report(
    warehouse: Warehouse, report_date: date, rules: Rules = STANDARD_RULES
) -> int:
    """Overwrite one month in the report table."""
    return marts.fill_report(warehouse, warehouse, report_date, rules)


def close_month(
    warehouse: Warehouse,
    deliveries: str,
    report_date: date,
    output: str | None = None,
    snapshot_day: date | None = None,
    encoding: str | None = None,
    lenient: bool = False,
    rules: Rules = STANDARD_RULES,
) -> object:
    """Load CSV files, build the marts, and store and export the monthly report."""
    options = loading.LoadOptions(encoding, strict=not lenient)
    return month_end.close_month(
        deliveries, warehouse, report_date, output, snapshot_day, options, rules
    )


def export_report(
    warehouse: Warehouse,
    output: str | None = None,
    period: Period | None = None,
    single_file: bool = False,
) -> object:
    """Export the stored reports as CSV."""
    report_df = warehouse.read(tables.REPORT, period.months if period else None)
    return reports.export_report(
        report_df, warehouse, output or warehouse.export_folder, single_file=single_file
    )


def import_report(
    warehouse: Warehouse,
    deliveries: str | None = None,
    files: list[str] | None = None,
    lenient: bool = False,
) -> int:
    """Replace the report copy with hand-edited files: those given, or each f101_report.csv of some deliveries."""
    return reports.import_report(
        _resolve_report_input(deliveries, files), warehouse, strict=not lenient
    )


def consolidate(
    warehouse: Warehouse,
    deliveries: str | None = None,
    files: list[str] | None = None,
    output: str | None = None,
    lenient: bool = False,
) -> object:
    """Aggregate, store and export branch reports, given one file, export or delivery per branch."""
    folder = output or warehouse.export_folder
    return reports.consolidate_reports(
        _resolve_report_input(deliveries, files), warehouse, folder, strict=not lenient
    )


def _resolve_report_input(
    deliveries: str | None, files: list[str] | None
) -> str | list[str]:
    if (deliveries is None) == (files is None):
        raise ValueError("give either --deliveries or --files")
    return deliveries or files


def adjust_report(warehouse: Warehouse, inbox: str) -> int:
    """Overwrite the report copy with the stored reports, scaled by an adjustments table."""
    adjustments_df = TableFolder(warehouse.spark, inbox).read(tables.ADJUSTMENTS)
    return reports.adjust_report(
        warehouse.read(tables.REPORT), adjustments_df, warehouse
    )


def round_trip(warehouse: Warehouse, output: str | None = None) -> int:
    """Export the stored reports, edit four values, and import the result into the report copy."""
    return reports.round_trip_report(
        warehouse.read(tables.REPORT), warehouse, output or warehouse.export_folder
    )


def diff(warehouse: Warehouse) -> DataFrame:
    """List the closing balances that differ between the stored reports and their copy."""
    return reports.diff_report_copy(warehouse).orderBy(*tables.REPORT.key)


def restate(
    warehouse: Warehouse, inbox: str, period: Period, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Append late postings and propagate them to the given full months and all other stored days and reports."""
    late_postings_df = TableFolder(warehouse.spark, inbox).read(tables.LATE_POSTINGS)
    restatement.append_late_postings(late_postings_df, warehouse)
    return restatement.restate_reports(
        warehouse, warehouse, late_postings_df, period, rules
    ).orderBy(*tables.REPORT.key)


def merge_and_restate(
    warehouse: Warehouse,
    deliveries: str,
    encoding: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Merge delivered CSV files into the detail tables and rebuild every stored day and report."""
    changes_df = corrections.merge_and_restate(
        deliveries, warehouse, loading.LoadOptions(encoding), rules
    )
    return changes_df.orderBy(*tables.REPORT.key)


def resume(
    warehouse: Warehouse, period: Period, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """After an interruption, mark abandoned runs as failed and compute turnover for the incomplete days."""
    recovery.close_abandoned_runs(warehouse, datetime.now(UTC))
    return recovery.resume_turnover(warehouse, warehouse, period, rules)


def stream_turnover(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Update the turnover mart as posting files arrive."""
    stream_df = TableFolder(warehouse.spark, inbox).stream(tables.POSTINGS)
    postings.stream_turnover(
        stream_df, warehouse, warehouse, interval, rules
    ).awaitTermination()


def stream_balances(
    warehouse: Warehouse,
    inbox: str,
    period: Period,
    interval: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Update a period's turnover and closing balances as posting files arrive."""
    stream_df = TableFolder(warehouse.spark, inbox).stream(tables.POSTINGS)
    postings.stream_closing_balances(
        stream_df, warehouse, warehouse, period, interval, rules
    ).awaitTermination()


def stream_report(
    warehouse: Warehouse,
    inbox: str,
    month: Period,
    interval: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Update a closed month's report as late postings arrive."""
    stream_df = TableFolder(warehouse.spark, inbox).stream(tables.LATE_POSTINGS)
    late_postings.stream_report(
        stream_df, warehouse, warehouse, month, interval, rules
    ).awaitTermination()


def stream_entries(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> None:
    """Ingest late postings from the queue with exactly-once semantics."""
    stream_df = TableFolder(warehouse.spark, inbox).stream(tables.LATE_POSTINGS)
    late_postings.stream_entries(stream_df, warehouse, interval).awaitTermination()


def stream_backdating(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> None:
    """Update hourly counts of late postings as they arrive."""
    stream_df = TableFolder(warehouse.spark, inbox).stream(tables.LATE_POSTINGS)
    late_postings.stream_backdating(stream_df, warehouse, interval).awaitTermination()


def stream_accounts(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> None:
    """Update the account table as feed files arrive."""
    stream_df = TableFolder(warehouse.spark, inbox).stream(tables.ACCOUNT_FEED)
    accounts.stream_accounts(stream_df, warehouse, interval=interval).awaitTermination()


def compact(warehouse: Warehouse) -> None:
    """Compact streaming updates into each table's base files, for consumers that read those files directly."""
    for table in _TABLES.values():
        warehouse.compact(table)


def to_database(warehouse: Warehouse, table: str, name: str | None = None) -> int:
    """Overwrite a table in the database configured by spark.saldo.jdbc with the warehouse table."""
    base_table = _TABLES[table]
    full_table = tables.TABLES_WITH_LINEAGE.get(base_table, base_table)
    df = warehouse.read(full_table)
    # Include populated lineage columns, or copying the table back would allow late postings to be ingested twice.
    lineage_fields = full_table.fields[len(base_table.fields) :]
    target_table = base_table.extended(
        *(
            field
            for field in lineage_fields
            if not df.dropna(subset=field.name).isEmpty()
        )
    )
    return Database.from_settings(warehouse.spark).replace(
        target_table, df.select(target_table.columns), name
    )


def from_database(warehouse: Warehouse, table: str, name: str | None = None) -> None:
    """Overwrite a warehouse table from the database configured by spark.saldo.jdbc."""
    full_table = tables.TABLES_WITH_LINEAGE.get(_TABLES[table], _TABLES[table])
    df = Database.from_settings(warehouse.spark).read(full_table, name=name)
    layers.create_layers(warehouse, {full_table: df}, validate=True)


def close_in_database(
    warehouse: Warehouse, report_date: date, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Close a month in the database configured by spark.saldo.jdbc. Only audit records are written to the warehouse."""
    database = Database.from_settings(warehouse.spark)
    database_close.close_month(database, warehouse.audit, report_date, rules)
    return database_close.control_totals(database).orderBy("table_name", "on_date")


def show(warehouse: Warehouse, table: str, period: Period | None = None) -> DataFrame:
    """Show a table sorted by key. The audit table is shown with the latest run first."""
    table_def = _TABLES[table]
    df = warehouse.read(
        table_def, period.days if period and table_def.partition else None
    )
    return df.orderBy(
        *(table_def.key or table_def.columns), ascending=table_def != tables.RUNS
    )


_COMMANDS = (
    create,
    load,
    upsert,
    upsert_accounts,
    seed,
    turnover,
    balances,
    build_marts,
    report,
    close_month,
    export_report,
    import_report,
    consolidate,
    adjust_report,
    round_trip,
    diff,
    restate,
    merge_and_restate,
    resume,
    stream_turnover,
    stream_balances,
    stream_report,
    stream_entries,
    stream_backdating,
    stream_accounts,
    compact,
    to_database,
    from_database,
    close_in_database,
    show,
)


def _add_function_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., object]
) -> None:
    """Add a CLI option for each function parameter listed in ``_OPTIONS``, required unless it has a default."""
    for name, parameter in inspect.signature(function).parameters.items():
        if name in _OPTIONS:
            flag = f"--{name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag, required=required, default=argparse.SUPPRESS, **_OPTIONS[name]
            )
        elif name == "rules":
            for rule, option_kwargs in _RULE_OPTIONS.items():
                parser.add_argument(
                    f"--{rule.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **option_kwargs,
                )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="N",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all result rows to this new Parquet folder instead",
    )
    parser.set_defaults(function=function)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="saldo", description="A bank ledger warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _COMMANDS:
        summary = function.__doc__
        command_parser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        command_parser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        _add_function_arguments(command_parser, function)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query. It changes no table of a warehouse."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in get_all_queries().items():
        _add_function_arguments(
            query_subparsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            ),
            function,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    function, show_limit, save_path = (
        arguments.pop(name) for name in ("function", "show", "save")
    )
    if rule_overrides := {
        name: arguments.pop(name) for name in _RULE_OPTIONS if name in arguments
    }:
        arguments["rules"] = Rules(**rule_overrides)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("saldo").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    target = (
        Warehouse(get_tuned_session(spark), arguments.pop("warehouse"))
        if "warehouse" in arguments
        else spark
    )
    result = function(target, **arguments)
    if isinstance(result, DataFrame) and save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.show(show_limit, truncate=False)
    elif result is not None:
        print(f"{result} rows" if isinstance(result, int) else result)
