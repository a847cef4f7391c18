"""Builders for small test tables. All data is synthetic."""

from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from saldo import TableFolder, tables
from tests.compare import to_sorted_rows

INPUT_TABLES = (
    *tables.DETAIL_TABLES,
    tables.CSV_LINES,
    tables.ACCOUNT_FEED,
    tables.LATE_POSTINGS,
    tables.CLOSING_SNAPSHOTS,
    tables.REPORT_ARCHIVE,
    tables.ADJUSTMENTS,
    tables.RUNS,
)

OPEN_END_DATE = date(2099, 12, 31)


def jan(day):
    """Return a date in January 2018. Day 0 is 2017-12-31, and days past 31 roll over into later months."""
    return date(2017, 12, 31) + timedelta(days=day)


def to_arrow(table, rows):
    """Build an Arrow table from dicts or tuples in column order. Decimals may be given as integers or strings."""

    def cast_value(field, value):
        return (
            Decimal(value)
            if isinstance(field.type, DecimalType) and value is not None
            else value
        )

    row_dicts = (
        row if isinstance(row, dict) else dict(zip(table.columns, row, strict=True))
        for row in rows
    )
    records = [
        {field.name: cast_value(field, row.get(field.name)) for field in table.fields}
        for row in row_dicts
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_df(spark, table, rows):
    return spark.createDataFrame(to_arrow(table, rows))


def write_tables(path, rows_by_table):
    """Write every input table to ``path`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow(table, rows_by_table.get(table, [])),
            f"{path}/{table.name}.parquet",
        )
    return str(path)


def make_table_folder(spark, path, rows_by_table):
    return TableFolder(spark, write_tables(path, rows_by_table))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return to_sorted_rows((df.select(*columns) if columns else df).toArrow())


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_account_row(
    account_rk,
    first=1,
    last=31,
    char_type="А",
    ledger=30102,
    currency_rk=34,
    code="643",
):
    return (
        jan(first),
        jan(last),
        account_rk,
        f"{ledger}{account_rk:015d}",
        char_type,
        currency_rk,
        code,
    )


def make_chart_row(ledger, chapter="А"):
    return {
        "ledger_account": ledger,
        "start_date": date(2008, 1, 1),
        "end_date": OPEN_END_DATE,
        "chapter": chapter,
    }


def make_csv_line_rows(delivery_id, file_name, content):
    """Split file content, given as str or bytes, into ``CSV_LINES`` rows."""
    content = content.encode() if isinstance(content, str) else content
    return [
        (delivery_id, file_name, line_no, line)
        for line_no, line in enumerate(content.split(b"\n"), 1)
    ]


# One month of data, small enough to verify by hand. Account 3 is in USD, 4 has a validity gap, and 5 closes early.
SMALL_BANK = {
    tables.ACCOUNTS: [
        make_account_row(1),
        make_account_row(2, char_type="П", ledger=30111, code="810"),
        make_account_row(3, currency_rk=35, code="840"),
        make_account_row(4, last=10, char_type="П", ledger=30111),
        make_account_row(4, first=15, char_type="П", ledger=30111),
        make_account_row(5, last=20),
    ],
    tables.CHART: [make_chart_row(30102), make_chart_row(30111)],
    tables.RATES: [(jan(0), jan(9), 35, 50, "840"), (jan(10), jan(19), 35, 60, "840")],
    tables.SNAPSHOTS: [
        (jan(0), 1, 34, 1000),
        (jan(0), 2, 34, 500),
        (jan(0), 3, 35, 10),
        (jan(0), 4, 34, 70),
        (jan(0), 5, 34, 30),
    ],
    tables.POSTINGS: [
        (jan(9), 2, 1, 200, 200),
        (jan(10), 1, 3, 120, 2),
        (jan(12), 4, 1, 40, 40),
        (jan(16), 4, 5, 25, 25),
        (jan(25), 3, 2, 1, 60),
    ],
}
