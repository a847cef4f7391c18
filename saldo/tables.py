"""Table definitions: schemas, constraints, keys and partitioning.

The spellings ``debet`` (debit) and ``cource`` (rate) come from the source systems.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(23, 8)
RATE = DecimalType(14, 8)
TOTAL = DecimalType(38, 8)
FACTOR = DecimalType(9, 4)
BIGINT = LongType()
INT = IntegerType()
DATE = DateType()
TEXT = StringType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class Field:
    """A column definition with the validation and normalization rules applied on load.

    Strings longer than ``max_length`` are rejected, while strings longer than ``cut_to`` are truncated.
    ``is_code`` marks a numeric currency code stored as a string.
    """

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    cut_to: int | None = None
    is_code: bool = False


@dataclass(frozen=True)
class ValidityColumns:
    """Names of the entity key, start date and end date columns of an effective-dated table."""

    entity: str
    start: str = "data_actual_date"
    end: str = "data_actual_end_date"


@dataclass(frozen=True)
class Table:
    """A table definition within a layer. ``partition`` names the date partition column, if any."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition: str | None = None
    validity: ValidityColumns | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def date_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == DATE]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def extended(self, *fields: Field) -> Table:
        """Return the same physical table with extra metadata columns, which are null in rows written without them."""
        return replace(self, fields=self.fields + fields)


# Detail layer tables.

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("account_number", TEXT, required=True, max_length=20),
        Field("char_type", TEXT, required=True, cut_to=30),
        Field("currency_rk", BIGINT, required=True),
        Field("currency_code", TEXT, required=True, is_code=True),
    ),
    key=("account_rk", "data_actual_date"),
    validity=ValidityColumns("account_rk"),
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", BIGINT, required=True),
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_code", TEXT, is_code=True),
        Field("code_iso_char", TEXT, max_length=3),
    ),
    key=("currency_rk", "data_actual_date"),
    validity=ValidityColumns("currency_rk"),
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_rk", BIGINT, required=True),
        Field("reduced_cource", RATE),
        Field("code_iso_num", TEXT, is_code=True),
    ),
    key=("currency_rk", "data_actual_date"),
    validity=ValidityColumns("currency_rk"),
)

CHART = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("ledger_account", BIGINT, required=True),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        Field("chapter", TEXT, max_length=30),
        Field("chapter_name", TEXT, cut_to=255),
        Field("section_number", INT),
        Field("section_name", TEXT, cut_to=255),
        Field("subsection_name", TEXT, cut_to=255),
        Field("ledger1_account", BIGINT),
        Field("ledger1_account_name", TEXT, cut_to=255),
        Field("ledger_account_name", TEXT, cut_to=255),
        Field("characteristic", TEXT, max_length=30),
    ),
    key=("ledger_account", "start_date"),
    validity=ValidityColumns("ledger_account", "start_date", "end_date"),
)

SNAPSHOTS = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("currency_rk", BIGINT),
        Field("balance_out", AMOUNT),
    ),
    key=("account_rk", "on_date"),
    partition="on_date",
)

POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", DATE, required=True),
        Field("credit_account_rk", BIGINT, required=True),
        Field("debet_account_rk", BIGINT, required=True),
        Field("credit_amount", AMOUNT),
        Field("debet_amount", AMOUNT),
    ),
    partition="oper_date",
)

# Listed in load order for a delivery.
DETAIL_TABLES = (ACCOUNTS, CURRENCIES, RATES, CHART, SNAPSHOTS, POSTINGS)
KEYED_DETAIL_TABLES = tuple(table for table in DETAIL_TABLES if table.key)
VERSIONED_TABLES = tuple(table for table in DETAIL_TABLES if table.validity)

# Data mart tables.

TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("credit_amount", AMOUNT),
        Field("credit_amount_rub", AMOUNT),
        Field("debet_amount", AMOUNT),
        Field("debet_amount_rub", AMOUNT),
    ),
    key=("on_date", "account_rk"),
    partition="on_date",
)

BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("balance_out", AMOUNT),
        Field("balance_out_rub", AMOUNT),
    ),
    key=("on_date", "account_rk"),
    partition="on_date",
)

# Opening balance, debits, credits and closing balance, each split into rouble, non-rouble and total amounts.
REPORT_SECTIONS = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_MEASURES = tuple(
    f"{section}_{suffix}"
    for section in REPORT_SECTIONS
    for suffix in ("rub", "val", "total")
)

# Loaded from manually edited files, so every column is nullable and duplicate rows are allowed.
REPORT_COPY = Table(
    "dm",
    "dm_f101_round_f_v2",
    (
        Field("from_date", DATE),
        Field("to_date", DATE),
        Field("chapter", TEXT, max_length=30),
        Field("ledger_account", TEXT, max_length=5),
        Field("characteristic", TEXT, max_length=30),
        *(Field(measure, AMOUNT) for measure in REPORT_MEASURES),
    ),
)

REPORT = Table(
    "dm",
    "dm_f101_round_f",
    (Field("from_date", DATE, required=True), *REPORT_COPY.fields[1:]),
    key=("ledger_account", "from_date"),
    partition="from_date",
)

# Totals across the submitted branch reports, with the number of branches contributing to each row.
CONSOLIDATED_REPORT = Table(
    "dm",
    "dm_f101_consolidated",
    tuple(
        replace(field, type=TOTAL) if field.type == AMOUNT else field
        for field in REPORT.fields
    ),
    key=REPORT.key,
).extended(Field("branches", BIGINT))

# Audit log.

RUNS = Table(
    "logs",
    "etl_logs",
    (
        Field("log_id", BIGINT, required=True),
        Field("process_name", TEXT, required=True, max_length=255),
        Field("start_time", TIMESTAMP),
        Field("end_time", TIMESTAMP),
        Field("status", TEXT, max_length=50),
        Field("rows_processed", BIGINT),
        Field("message", TEXT),
    ),
    key=("log_id",),
)

WAREHOUSE_TABLES = (*DETAIL_TABLES, TURNOVER, BALANCES, REPORT, REPORT_COPY, RUNS)

# Landing tables for input not yet loaded into the warehouse.

CSV_LINES = Table(
    "inbox",
    "csv_lines",
    (
        Field("delivery_id", BIGINT, required=True),
        Field("file_name", TEXT, required=True),
        Field("line_no", BIGINT, required=True),
        Field("line_bytes", BinaryType(), required=True),
    ),
    key=("delivery_id", "file_name", "line_no"),
)

ACCOUNT_FEED = Table(
    "inbox",
    "account_feed",
    (
        Field("line_no", BIGINT, required=True),
        *(Field(name, TEXT) for name in ACCOUNTS.columns),
    ),
    key=("line_no",),
)

LATE_POSTINGS = Table(
    "inbox",
    "late_postings",
    (
        Field("entry_id", BIGINT, required=True),
        Field("booked_at", TIMESTAMP, required=True),
        *POSTINGS.fields,
    ),
)

REPORT_ARCHIVE = Table("inbox", "f101_archive", REPORT.fields, key=REPORT.key)

CLOSING_SNAPSHOTS = replace(SNAPSHOTS, layer="inbox", name="closing_snapshots")

ADJUSTMENTS = Table(
    "inbox",
    "f101_adjustments",
    (
        Field("adjustment_id", BIGINT, required=True),
        Field("from_date", DATE),
        Field("ledger_account", TEXT),
        Field("measure_name", TEXT),
        Field("factor", FACTOR),
    ),
    key=("adjustment_id",),
)

# Lineage columns and log tables that jobs add to the warehouse on first use.

# Tracks the source queue entry of a late posting so that it is never appended twice.
TRACKED_POSTINGS = POSTINGS.extended(Field("entry_id", BIGINT))

# Tracks the source file and line of a merged posting so that a delivered file is never appended twice.
DELIVERED_POSTINGS = TRACKED_POSTINGS.extended(
    Field("file_digest", BIGINT), Field("line_no", BIGINT)
)

# Tracks the source feed line of an account version so that an older line never overwrites a newer one.
TRACKED_ACCOUNTS = ACCOUNTS.extended(Field("source_line_no", BIGINT))

# Tracks the source line in the manually edited file for each row of the report copy.
TRACKED_REPORT_COPY = REPORT_COPY.extended(
    Field("delivery_id", BIGINT), Field("line_no", BIGINT)
)

# Maps each table to its definition with all lineage columns, which must be preserved when copying the table.
TABLES_WITH_LINEAGE = {
    POSTINGS: DELIVERED_POSTINGS,
    ACCOUNTS: TRACKED_ACCOUNTS,
    REPORT_COPY: TRACKED_REPORT_COPY,
}

REJECTED_FEED_ROWS = Table("logs", "rejected_account_rows", ACCOUNT_FEED.fields)

REFUSED_FILES = Table(
    "logs",
    "refused_files",
    (
        Field("log_id", BIGINT, required=True),
        Field("delivery_id", BIGINT, required=True),
        Field("file_name", TEXT, required=True),
        Field("reason", TEXT),
    ),
    key=("log_id", "delivery_id", "file_name"),
)
