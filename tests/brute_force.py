"""Naive pure-Python reference implementations of the queries that cannot be expressed in SQL.

Each public function takes a directory of tables and returns the expected rows for the corresponding query.
"""

import csv
import functools
import re
import tempfile
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq

from saldo import tables
from saldo.queries import marts_sql
from tests.builders import jan, write_tables
from tests.compare import run_sql

_FORMATS = ("D.M.Y", "Y-M-D", "D-M-Y", "D/M/Y")
_MARKS = {"semicolon": ";", "comma": ",", "tab": "\t"}
_EXTRACTS = {f"{table.name}.csv": table for table in tables.DETAIL_TABLES}
_LENGTHS = {
    "account_number": 20,
    "code_iso_char": 3,
    "chapter": 30,
    "characteristic": 30,
}
_CODES = ("currency_code", "code_iso_num")
_BAD = object()


def _rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def _date(text, date_format):
    if text is None or date_format is None:
        return None
    tokens = text.split(date_format[1])
    parts = dict(zip(date_format[::2], tokens))
    if len(tokens) != 3 or not all(
        token.isascii() and token.isdigit() for token in tokens
    ):
        return None
    if len(parts["Y"]) != 4 or len(parts["M"]) > 2 or len(parts["D"]) > 2:
        return None
    try:
        return date(int(parts["Y"]), int(parts["M"]), int(parts["D"]))
    except ValueError:
        return None


def _parse_value(text, field):
    """Parse a non-date field, returning ``_BAD`` for a malformed or out-of-range number."""
    if text is None:
        return "0" if field.name in _CODES else None
    if field.type == tables.TEXT and field.name not in _CODES:
        return text[
            : (
                30
                if field.name == "char_type"
                else 255 if field.name.endswith("_name") else None
            )
        ]
    match = re.fullmatch(r"(-?)([0-9]+)([.,][0-9]+)?", text.strip(" "))
    if not match:
        return _BAD
    if field.name in _CODES:
        return _BAD if match[1] else str(int(match[2]))[:3]
    if field.type in (tables.BIGINT, tables.INT):
        limit = 2**63 if field.type == tables.BIGINT else 2**31
        return (
            int(match[0]) if not match[3] and -limit <= int(match[0]) < limit else _BAD
        )
    rounded = Decimal(match[0].replace(",", ".")).quantize(
        Decimal("1e-8"), ROUND_HALF_UP, Context(prec=500)
    )
    return rounded if abs(rounded) < 10 ** (field.type.precision - 8) else _BAD


@dataclass
class _CsvFile:
    delivery_id: int
    name: str
    encoding: str
    delimiter: str
    header: list
    records: dict

    @classmethod
    def parse(cls, key, lines, delimiter):
        line_numbers = sorted(lines)
        content = b"\n".join(lines[line_no] for line_no in line_numbers).removeprefix(
            b"\xef\xbb\xbf"
        )
        for encoding in ("utf-8", "cp1251", "koi8-r"):
            try:
                header, *data_lines = (
                    line.removesuffix("\r")
                    for line in content.decode(encoding).split("\n")
                )
                break
            except UnicodeDecodeError:
                continue
        outside_quotes = "".join(header.split('"')[::2])
        delimiter = delimiter or next(
            (name for name, char in _MARKS.items() if char in outside_quotes), "comma"
        )

        def split_line(line):
            # Mask embedded carriage returns, which the csv module would treat as line terminators.
            fields = next(
                csv.reader([line.replace("\r", "\0")], delimiter=_MARKS[delimiter])
            ) or [""]
            return [field.replace("\0", "\r") for field in fields]

        records = {
            line_no: split_line(line)
            for line_no, line in zip(line_numbers[1:], data_lines)
            if line
        }
        return cls(
            *key,
            encoding,
            delimiter,
            [name.lower() for name in split_line(header)],
            records,
        )

    def cells(self, fields):
        return [
            (name, (fields[index:] or [""])[0] or None)
            for index, name in enumerate(self.header)
        ]

    def column(self, column_name):
        return [
            text
            for fields in self.records.values()
            for name, text in self.cells(fields)
            if name == column_name
        ]

    def date_format(self, name):
        values = self.column(name)
        return next(
            (
                candidate
                for candidate in _FORMATS
                if any(_date(text, candidate) for text in values)
            ),
            None,
        )

    def faults(self, table):
        """Count records with extra fields, missing values, overlong text and invalid numbers.

        Return None if the header does not match the table schema.
        """
        names = set(self.header)
        required = {field.name for field in table.fields if field.required}
        if len(names) < len(self.header) or not required <= names <= set(table.columns):
            return None
        max_lengths = _LENGTHS | (
            {"ledger_account": 5} if table == tables.REPORT_COPY else {}
        )
        counts = [0, 0, 0, 0]
        for fields in self.records.values():
            cells = [
                (name, text)
                for name, text in self.cells(fields)
                if not name.endswith("_date")
            ]
            counts[0] += len(fields) > len(self.header)
            counts[1] += any(
                text is None and name in required - {"currency_code"}
                for name, text in cells
            )
            counts[2] += any(
                name in max_lengths and len(text or "") > max_lengths[name]
                for name, text in cells
            )
            counts[3] += any(
                _parse_value(text, table.field(name)) is _BAD for name, text in cells
            )
        return counts

    def fits(self, table):
        return self.faults(table) == [0, 0, 0, 0]

    def typed(self, table):
        is_report = table == tables.REPORT_COPY
        formats = {
            name: "Y-M-D" if is_report else self.date_format(name)
            for name in table.date_columns
        }
        for line_no, fields in self.records.items():
            row = dict.fromkeys(table.columns)
            for name, text in self.cells(fields):
                if name in formats:
                    row[name] = _date(text, formats[name]) or (
                        None if is_report else jan(1)
                    )
                else:
                    row[name] = _parse_value(text, table.field(name))
            yield line_no, row


@functools.cache
def _parse_csv_files(data_dir, delimiter=None):
    lines_by_file = defaultdict(dict)
    for row in _rows(data_dir, tables.CSV_LINES):
        lines_by_file[row["delivery_id"], row["file_name"]][row["line_no"]] = row[
            "line_bytes"
        ]
    return [
        _CsvFile.parse(key, lines_by_file[key], delimiter)
        for key in sorted(lines_by_file)
    ]


def _get_loaded_rows(files, table):
    valid_files = [
        file for file in files if _EXTRACTS.get(file.name) == table and file.fits(table)
    ]
    rows = [row for file in valid_files for _, row in file.typed(table)]
    if table.key:
        rows = {tuple(row[name] for name in table.key): row for row in rows}.values()
    return [tuple(row.values()) for row in rows]


def _get_load_steps(data_dir):
    """Yield (delivery_id, table, status, file) in load order. The file is None unless it was loaded."""
    files = {(file.delivery_id, file.name): file for file in _parse_csv_files(data_dir)}
    for delivery_id in sorted({delivery_id for delivery_id, _ in files}):
        status = "LOADED"
        for name, table in _EXTRACTS.items():
            file = files.get((delivery_id, name))
            status = (
                "SKIPPED"
                if status != "LOADED"
                else "LOADED" if file and file.fits(table) else "FAILED"
            )
            yield delivery_id, table, status, file if status == "LOADED" else None


def compute_expected_detail_tables(data_dir):
    files = [file for *_, file in _get_load_steps(data_dir) if file]
    return {table: _get_loaded_rows(files, table) for table in tables.DETAIL_TABLES}


def csv_detect_dialect(data_dir):
    return [
        (
            file.delivery_id,
            file.name,
            file.encoding,
            file.delimiter,
            len(file.header),
            len(file.records),
        )
        for file in _parse_csv_files(data_dir)
    ]


def csv_read_cells(data_dir):
    return [
        (file.delivery_id, file.name, line_no, column_no, *cell)
        for file in _parse_csv_files(data_dir)
        for line_no, fields in file.records.items()
        for column_no, cell in enumerate(file.cells(fields), 1)
    ]


def csv_date_formats(data_dir):
    for file in _parse_csv_files(data_dir):
        for name in set(file.header):
            if (
                name.endswith("_date")
                and file.records
                and file.name != "f101_report.csv"
            ):
                values, detected_format = file.column(name), file.date_format(name)
                dates = [_date(text, detected_format) for text in values]
                loaded_dates = [day or jan(1) for day in dates]
                counts = (
                    values.count(None),
                    len(dates) - dates.count(None),
                    dates.count(None),
                )
                yield file.delivery_id, file.name, name, detected_format, *counts, min(
                    loaded_dates
                ), max(loaded_dates)


def load_profile(data_dir):
    for file in (file for file in _parse_csv_files(data_dir) if file.records):
        for index, name in enumerate(file.header):
            values = [
                text
                for fields in file.records.values()
                if (text := file.cells(fields)[index][1])
            ]
            stats = (
                len(file.records),
                len(file.records) - len(values),
                max(map(len, values), default=None),
            )
            yield file.delivery_id, file.name, index + 1, name, *stats, next(
                iter(values), None
            )


def csv_validate_files(data_dir):
    for file in _parse_csv_files(data_dir):
        if table := _EXTRACTS.get(file.name):
            error_counts = file.faults(table)
            yield file.delivery_id, file.name, error_counts is None, *(
                error_counts or [None] * 4
            ), file.fits(table)


def csv_faulty_cells(data_dir):
    header_lines = {}
    for row in sorted(
        _rows(data_dir, tables.CSV_LINES), key=lambda row: -row["line_no"]
    ):
        header_lines[row["delivery_id"], row["file_name"]] = row["line_no"]
    for file in (file for file in _parse_csv_files(data_dir) if file.name in _EXTRACTS):
        table, key = _EXTRACTS[file.name], (file.delivery_id, file.name)
        if file.faults(table) is None:
            yield *key, header_lines[key], None, "bad_header", ";".join(file.header)
            continue
        for line_no, fields in file.records.items():
            if len(fields) > len(file.header):
                yield *key, line_no, None, "surplus_fields", None
            for name, text in (
                cell for cell in file.cells(fields) if cell[0] not in table.date_columns
            ):
                value = _parse_value(text, table.field(name))
                if value is _BAD:
                    yield *key, line_no, name, "bad_numbers", text
                elif value is None and table.field(name).required:
                    yield *key, line_no, name, "missing_values", text
                elif name in _LENGTHS and len(text or "") > _LENGTHS[name]:
                    yield *key, line_no, name, "too_long", text


def _load(table, data_dir):
    return _get_loaded_rows(_parse_csv_files(data_dir), table)


load_accounts = functools.partial(_load, tables.ACCOUNTS)
load_currencies = functools.partial(_load, tables.CURRENCIES)
load_exchange_rates = functools.partial(_load, tables.RATES)
load_ledger_chart = functools.partial(_load, tables.CHART)
load_balance_snapshots = functools.partial(_load, tables.SNAPSHOTS)
load_postings = functools.partial(_load, tables.POSTINGS)


def load_detail_layer(data_dir):
    return [
        (
            delivery_id,
            table.name,
            status,
            *(
                (len(file.records), len(_get_loaded_rows([file], table)))
                if file
                else (0, 0)
            ),
        )
        for delivery_id, table, status, file in _get_load_steps(data_dir)
    ]


def upsert_detail_layer(data_dir):
    for table in tables.KEYED_DETAIL_TABLES:
        old_keys = {
            tuple(row[name] for name in table.key) for row in _rows(data_dir, table)
        }
        new_keys = {
            tuple(row[table.columns.index(name)] for name in table.key)
            for row in _load(table, data_dir)
        }
        yield table.name, len(old_keys), len(new_keys - old_keys), len(
            new_keys & old_keys
        ), len(new_keys | old_keys)


def import_report(data_dir):
    return [
        (file.delivery_id, line_no, *row.values())
        for file in _parse_csv_files(data_dir, "semicolon")
        if file.name == "f101_report.csv"
        and file.encoding == "utf-8"
        and file.fits(tables.REPORT_COPY)
        for line_no, row in file.typed(tables.REPORT_COPY)
    ]


def consolidate_branch_reports(data_dir):
    records = sorted(import_report(data_dir), key=lambda record: record[:2])
    latest_rows = {
        (row[0], row[3], branch): row
        for branch, _, *row in records
        if row[0] and row[3] is not None
    }
    groups = defaultdict(list)
    for (*key, _), row in latest_rows.items():
        groups[tuple(key)].append(row)
    for (from_date, ledger_account), rows in groups.items():
        _, to_dates, chapters, _, characteristics, *amounts = (
            [v for v in column if v is not None] for column in zip(*rows)
        )
        subtotals = [
            (sum(amounts[index]), sum(amounts[index + 1])) for index in range(0, 12, 3)
        ]
        dimensions = (
            max(to_dates, default=None),
            min(chapters, default=None),
            ledger_account,
            min(characteristics, default=None),
        )
        yield from_date, *dimensions, *(
            value for rub, val in subtotals for value in (rub, val, rub + val)
        ), len(rows)


def merge_and_restate(data_dir):
    def merge_rows(table):
        rows = _rows(data_dir, table) + [
            dict(zip(table.columns, row)) for row in _load(table, data_dir)
        ]
        return (
            list({tuple(row[name] for name in table.key): row for row in rows}.values())
            if table.key
            else rows
        )

    def compute_reports(input_dir):
        rows = run_sql(input_dir, marts_sql.QUARTER_TRIAL_BALANCES).to_pylist()
        return {(row["from_date"], row["ledger_account"]): row for row in rows}

    with tempfile.TemporaryDirectory() as tmp_dir:
        old = compute_reports(data_dir)
        new = compute_reports(
            write_tables(
                tmp_dir, {table: merge_rows(table) for table in _EXTRACTS.values()}
            )
        )
    for key in old | new:
        before, after = old.get(key, {}), new.get(key, {})
        change_type = (
            "added"
            if not before
            else "removed" if not after else "same" if before == after else "changed"
        )
        deltas = (
            after.get(f"{name}_total", 0) - before.get(f"{name}_total", 0)
            for name in tables.REPORT_SECTIONS
        )
        yield *key, change_type, before.get("balance_out_total"), after.get(
            "balance_out_total"
        ), *deltas


def imported_report_diff(data_dir):
    archived_rows = {
        (row["from_date"], row["ledger_account"]): row
        for row in _rows(data_dir, tables.REPORT_ARCHIVE)
    }
    for (
        delivery_id,
        line_no,
        from_date,
        _,
        _,
        ledger_account,
        _,
        *amounts,
    ) in import_report(data_dir):
        if row := archived_rows.get((from_date, ledger_account)):
            for measure, amount in zip(tables.REPORT_MEASURES, amounts):
                if amount != row[measure]:
                    yield delivery_id, line_no, from_date, ledger_account, measure, row[
                        measure
                    ], amount


def imported_report_total_check(data_dir):
    for (
        delivery_id,
        line_no,
        from_date,
        _,
        _,
        ledger_account,
        _,
        *amounts,
    ) in import_report(data_dir):
        for index, section in enumerate(tables.REPORT_SECTIONS):
            rub, val, total = amounts[3 * index : 3 * index + 3]
            expected = (rub or 0) + (val or 0)
            if (total or 0) != expected:
                yield delivery_id, line_no, section, ledger_account, from_date, total, expected, (
                    total or 0
                ) - expected


def _links(data_dir):
    return [
        (row["credit_account_rk"], row["debet_account_rk"], row)
        for row in _rows(data_dir, tables.POSTINGS)
    ]


def account_clusters(data_dir):
    neighbours = defaultdict(set)
    for credit_account, debit_account, _ in _links(data_dir):
        neighbours[credit_account].add(debit_account)
        neighbours[debit_account].add(credit_account)
    while neighbours:
        component, frontier = set(), {min(neighbours)}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        component_id = min(component)
        yield from ((account, component_id, len(component)) for account in component)


def account_flow_rank(data_dir):
    edges = [
        (source, target) for source, target, _ in _links(data_dir) if source != target
    ]
    out_degree = Counter(source for source, _ in edges)
    accounts = {account for edge in edges for account in edge}
    scores = {account: 1 / len(accounts) for account in accounts}
    for _ in range(20):
        dangling_mass = sum(
            score for account, score in scores.items() if not out_degree[account]
        )
        contributions = {account: dangling_mass / len(accounts) for account in accounts}
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contributions[account]
            for account in accounts
        }
    return scores.items()


def trace_funds(data_dir):
    transfers = [
        (credit_account, debit_account, row["oper_date"])
        for credit_account, debit_account, row in _links(data_dir)
        if credit_account != debit_account and (row["debet_amount"] or 0) > 0
    ]
    if not transfers:
        return []
    in_degree = Counter(target for _, target, _ in transfers)
    origin = min(in_degree, key=lambda account: (-in_degree[account], account))
    arrival_dates = {origin: jan(1)}
    previous_dates = None
    while arrival_dates != previous_dates:
        previous_dates = dict(arrival_dates)
        for source, target, day in transfers:
            if (
                arrival_dates.get(source, date.max)
                <= day
                < arrival_dates.get(target, date.max)
            ):
                arrival_dates[target] = day
    return [(account, origin, day) for account, day in arrival_dates.items()]


def compute_expected_audit_counts(data_dir):
    queries = (
        marts_sql.SEED_BALANCES,
        marts_sql.TURNOVER_BACKFILL,
        marts_sql.BALANCE_BACKFILL,
        marts_sql.TRIAL_BALANCE,
    )
    return [run_sql(data_dir, sql).num_rows for sql in queries]
