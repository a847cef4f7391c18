"""Generate a small, skewed banking dataset in which most rows are edge cases.

A single hot key accounts for a third of the rows in most tables. All data is synthetic, including
the deliberately corrupted text and bytes.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from saldo import tables
from saldo.periods import Period
from tests.builders import OPEN_END_DATE, jan

HOT_ACCOUNT = 7
ACCOUNT_IDS = [-(2**63), -5, 0, 2**63 - 1, *range(1, 37)]
UNUSED_ACCOUNT_IDS = [50, 51]
LEDGER_ACCOUNTS = [30102, 30111, 40702, 47422, 123]
CURRENCY_IDS = [34, 35, 36, 37]
EDGE_CASE_STRINGS = [
    "А",
    "П",
    "A",
    "а",
    " А",
    "Б ",
    'say "x"',
    "a;b",
    "a,b",
    "back\\slash",
    "NULL",
    "#",
    "😀",
]


def generate_edge_case_tables(seed=1):
    return _EdgeCaseGenerator(seed).content()


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def content(self):
        return {
            tables.ACCOUNTS: self.keyed(tables.ACCOUNTS, self.account_version, 170),
            tables.CURRENCIES: self.keyed(tables.CURRENCIES, self.currency, 9),
            tables.RATES: self.keyed(tables.RATES, self.rate, 40),
            tables.CHART: self.keyed(tables.CHART, self.chart_version, 25),
            tables.SNAPSHOTS: self.keyed(tables.SNAPSHOTS, self.snapshot, 120),
            tables.POSTINGS: self.postings(),
            tables.LATE_POSTINGS: self.late_postings(),
            tables.CSV_LINES: self.csv_lines(),
            tables.ACCOUNT_FEED: [
                self.feed_row(line_no)
                for line_no in self.random.sample(range(-9, 900), 200)
            ],
            tables.REPORT_ARCHIVE: self.keyed(
                tables.REPORT_ARCHIVE, self.report_row, 40
            ),
            tables.ADJUSTMENTS: [
                self.adjustment(adjustment_id) for adjustment_id in range(300)
            ],
            tables.RUNS: [self.run(log_id) for log_id in [2**62, *range(-3, 150)]],
            tables.CLOSING_SNAPSHOTS: self.keyed(
                tables.SNAPSHOTS, self.closing_snapshot, 60
            ),
        }

    def closing_snapshot(self):
        return jan(self.pick(0, 30, 31, 59, 90, 91)), *self.snapshot()[1:]

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, common_value, *rare_values, share=0.85):
        return common_value if self.random.random() < share else self.pick(*rare_values)

    def keyed(self, table, row_factory, count):
        rows = (
            dict(zip(table.columns, row_factory(), strict=True)) for _ in range(count)
        )
        return list(
            {tuple(row[name] for name in table.key): row for row in rows}.values()
        )

    def account_id(self):
        return self.mostly(self.pick(*ACCOUNT_IDS), HOT_ACCOUNT, share=0.67)

    def amount(self):
        random_amount = Decimal(self.random.randint(-(10**11), 10**12)).scaleb(-8)
        return self.mostly(
            random_amount,
            None,
            None,
            0,
            100,
            "0.00000001",
            "-0.00000001",
            "12345678901.23456789",
            share=0.7,
        )

    def interval(self, *extra_end_dates):
        start = self.mostly(
            jan(self.random.randint(-30, 70)),
            date(1, 1, 1),
            date(1969, 12, 31),
            jan(1),
            jan(31),
        )
        end = max(start, jan(-40)) + timedelta(days=self.pick(-2, 0, 1, 3, 9, 20, 45))
        return start, self.mostly(
            end, OPEN_END_DATE, date(9999, 12, 31), jan(31), *extra_end_dates, share=0.6
        )

    def account_version(self):
        account_number = self.mostly(
            f"{self.pick(*LEDGER_ACCOUNTS):05d}000",
            "301",
            "3010x000",
            " 3010200",
            "99999000",
            "３０１０２",
        )
        char_type = self.mostly(self.pick("А", "П"), *EDGE_CASE_STRINGS)
        currency = self.pick(34, 34, *CURRENCY_IDS), self.pick("643", "810", "840", "0")
        account_id = self.mostly(self.account_id(), *UNUSED_ACCOUNT_IDS, share=0.93)
        return *self.interval(), account_id, account_number, char_type, *currency

    def currency(self):
        codes = self.pick("643", "810", "840", None), self.pick("RUB", None)
        return self.pick(*CURRENCY_IDS), *self.interval(None), *codes

    def rate(self):
        rate = self.pick(None, 0, "0.5", "0.33333333", "57.6002", "1.00000001")
        return *self.interval(None), self.pick(35, 36, 38), rate, None

    def chart_version(self):
        ledger_account = self.pick(*LEDGER_ACCOUNTS)
        hierarchy = (
            self.pick("А", "Б", "B", None),
            None,
            self.pick(1, 2, None),
            None,
            None,
            self.pick(ledger_account // 100, None),
        )
        return (
            ledger_account,
            *self.interval(None),
            *hierarchy,
            None,
            None,
            self.pick("А", "П", None),
        )

    def snapshot(self):
        day = jan(self.pick(-31, -2, -1, 0, 0, 0, 1))
        return (
            day,
            self.pick(98, *ACCOUNT_IDS),
            self.pick(None, *CURRENCY_IDS),
            self.amount(),
        )

    def posting(self):
        day = self.mostly(
            jan(self.random.randint(-2, 93)),
            date(1969, 12, 31),
            date(2100, 2, 28),
            share=0.98,
        )
        amount = self.amount()
        return (
            day,
            self.mostly(self.account_id(), 99),
            self.account_id(),
            amount,
            self.mostly(amount, self.amount()),
        )

    def postings(self):
        rows = [self.posting() for _ in range(900)]
        reversals = [
            (day, debit_rk, credit_rk, debit_amount, credit_amount)
            for day, credit_rk, debit_rk, credit_amount, debit_amount in rows[:30]
        ]
        isolated_postings = [
            (jan(5), 200, 200, 1, 1),
            (jan(5), 301, 300, None, None),
            (jan(6), 301, 302, 1, 1),
        ]
        return (
            rows
            + rows[20:60]
            + reversals
            + isolated_postings
            + [(jan(15), 3, HOT_ACCOUNT, "0.01", "0.01")] * 450
        )

    def instant(self):
        seconds = self.random.randint(0, 120) * 86_400 + self.pick(
            -1, 0, 1, 3599, 3600, 68_400.25
        )
        return datetime(2018, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)

    def late_postings(self):
        entries = [
            (entry_id, self.instant(), *self.posting()) for entry_id in range(120)
        ]
        copies_with_new_ids = [
            (entry_id + 1000, *payload) for entry_id, *payload in entries[:10]
        ]
        return (
            entries
            + copies_with_new_ids
            + entries[5:25]
            + [(-1, self.instant(), jan(20), 1, HOT_ACCOUNT, 5, 5)] * 70
        )

    def feed_row(self, line_no):
        edge_case_dates = (
            None,
            "",
            "31.02.2018",
            "2018-01-05",
            "5/1/2018",
            " 1.1.2018",
            "1.1.18",
            "1.1.2018\n",
        )
        edge_case_ids = (
            None,
            "",
            " ",
            "007",
            " 7 ",
            "-5",
            "+7",
            "7.0",
            "7\t",
            "7\n",
            "9223372036854775808",
            "٧",
        )
        edge_case_codes = (
            None,
            "",
            " ",
            "036",
            "643.0",
            "0,5",
            "000",
            "12345",
            "9" * 50,
            "-1",
            "RUB",
            "1.",
        )
        return (
            line_no,
            self.mostly(
                self.pick("1.1.2018", "01.01.2018", "31.1.2018", "05.02.2018"),
                *edge_case_dates,
            ),
            self.mostly(
                self.pick("2099-12-31", "2018-2-3"),
                None,
                "3-2-2018",
                "2018-02-30",
                "2018-02-03T00",
            ),
            self.mostly(str(self.account_id()), *edge_case_ids),
            self.mostly("30102000", None, "", " ", "0" * 20, "0" * 21, "😀" * 20),
            self.mostly(self.pick("А", "П"), None, "", "я" * 31, *EDGE_CASE_STRINGS),
            self.mostly("34", *edge_case_ids),
            self.mostly("643", *edge_case_codes, share=0.6),
        )

    def report_key(self):
        month = self.mostly(
            date(2017, self.random.randint(8, 12), 1), jan(1), share=0.7
        )
        return month, self.pick("30102", "00123", "", "9", "a", "Z", "Я", "😀", "ｚ")

    def report_row(self):
        from_date, ledger_account = self.report_key()
        text_values = [
            self.pick(
                None,
                "",
                " ",
                '"',
                "two\nlines",
                "cr\r",
                "\r\nx",
                "\tx",
                *EDGE_CASE_STRINGS,
            )
            for _ in range(2)
        ]
        amounts = [self.amount() for _ in tables.REPORT_MEASURES]
        return (
            from_date,
            self.mostly(Period.month_of(from_date).last, from_date),
            text_values[0],
            ledger_account,
            text_values[1],
            *amounts,
        )

    def adjustment(self, adjustment_id):
        from_date, ledger_account = self.report_key()
        measure = self.mostly(
            self.pick("balance_out_rub", self.pick(*tables.REPORT_MEASURES)),
            None,
            "TURN_DEB_RUB",
        )
        factor = self.pick(None, 0, 1, -1, "0.5", "1.0001", "2.3456")
        return (
            adjustment_id,
            self.mostly(from_date, None),
            self.mostly(ledger_account, None),
            measure,
            factor,
        )

    def run(self, log_id):
        other_processes = ("fill_account_balance_f", "x", "Fill_account_turnover_f")
        process_name = self.mostly(
            "fill_account_turnover_f", *other_processes, share=0.6
        )
        start_time = self.mostly(
            self.instant(), None, datetime(2018, 4, 30, tzinfo=UTC), share=0.6
        )
        status = self.pick("SUCCESS", "SUCCESS", "STARTED", "FAILED", "started", None)
        day = jan(self.random.randint(-2, 93))
        message = self.mostly(
            f"day\n{day} of 2018-01-09", None, "no day", f"2018-02-30 {day}", f"1{day}1"
        )
        return (
            log_id,
            process_name,
            start_time,
            self.mostly(self.instant(), None),
            status,
            self.pick(None, 5),
            message,
        )

    def csv_lines(self):
        tables_by_file_name = {
            f"{table.name}.csv": table for table in tables.DETAIL_TABLES
        } | {"f101_report.csv": tables.REPORT}
        files = {
            (delivery_id, file_name): self.csv_file(
                table, records=self.pick(0, 6, 25), fault_rate=fault_rate
            )
            for delivery_id, fault_rate in enumerate(
                [0, 0, 0, 0, 0.003, 0.003, 0.01, 0.01, 0.1, 0.3], start=-1
            )
            for file_name, table in tables_by_file_name.items()
            if self.random.random() > 8 * fault_rate or fault_rate > 0.05
        }
        files |= {
            (20, "notes.txt"): [b"", b"after an empty header", b"\r", b"\r\r"],
            (20, "MD_ACCOUNT_D.CSV"): [
                b'"a;b",due_date,due_date',
                b'"x""y",1/2/2018,2018-3-4,extra',
                b"z",
            ],
            (20, "остатки.csv"): ["СЧЁТ;Сумма_RUB".encode("cp1251"), b"1;2"],
            (21, "md_account_d.csv"): [b"account_rk|char_type", b"1|\x98\xff"],
            (21, "ft_balance_f.csv"): [b"on_date;account_rk;ON_DATE"],
            (21, "md_currency_d.csv"): [
                b"\xef\xbb\xbfcurrency_rk;data_actual_date;code_iso_char",
                b"9;;\xc0\xc1",
            ],
            (21, "f101_report.csv"): [b"ledger_account;chapter", b"1;\xc0"],
            (22, "f101_report.csv"): [b"ledger_account,chapter", b"1,2"],
            (23, "f101_report.csv"): [b"ledger_account", b"1,2"],
        }
        rows = [
            (*key, 3 * index - 4, line)
            for key, lines in files.items()
            for index, line in enumerate(lines)
        ]
        return self.random.sample(rows, len(rows))

    def csv_file(self, table, records, fault_rate):
        is_report = table == tables.REPORT
        delimiter = ";" if is_report else self.pick(";", ",", "\t")
        encoding = (
            "utf-8" if is_report else self.pick("utf-8", "utf-8", "cp1251", "koi8-r")
        )
        line_ending = self.pick("", "\r")
        quote_all = self.pick(True, False, False)
        date_format = (
            "%Y-%m-%d"
            if is_report
            else self.pick("%d.%m.%Y", "%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y")
        )
        fields = [
            field
            for field in table.fields
            if field.required or self.random.random() < 0.9
        ]
        self.random.shuffle(fields)

        def encode_line(values):
            quoted = (
                (
                    '"' + v.replace('"', '""') + '"'
                    if quote_all or delimiter in v or '"' in v
                    else v
                )
                for v in values
            )
            return (delimiter.join(quoted) + line_ending).encode(encoding, "replace")

        def generate_record():
            values = [
                self.cell(field, date_format, self.random.random() < fault_rate)
                for field in fields
            ]
            return self.mostly(
                values,
                values[:-2],
                [*values, ""],
                [*values, "x", "y"],
                share=1 - fault_rate,
            )

        header = encode_line(
            [self.pick(field.name, field.name.upper()) for field in fields]
        )
        bom = self.pick(b"", b"\xef\xbb\xbf") if encoding == "utf-8" else b""
        return [
            bom + header,
            *(
                self.mostly(encode_line(generate_record()), b"", b"\r", share=0.95)
                for _ in range(records)
            ),
        ]

    def cell(self, field, date_format, is_malformed):
        if is_malformed:
            return self.pick(
                "",
                " ",
                "x" * 31,
                "1e3",
                "+1",
                "1,",
                ".5",
                "-1",
                "1 000",
                "9" * 19,
                "999999.999999995",
            )
        if not field.required and self.random.random() < 0.1:
            return ""
        if field.type == tables.DATE:
            days = (
                (OPEN_END_DATE, OPEN_END_DATE, jan(20))
                if "end" in field.name
                else (jan(0), jan(0), jan(self.random.randint(1, 31)))
            )
            days = (jan(1),) if field.name == "from_date" else days
            edge_case_dates = ("", "31.02.2018", "5/1/2018", " 1.1.2018", "0000-1-1")
            return self.mostly(self.pick(*days).strftime(date_format), *edge_case_dates)
        if field.is_code:
            return self.pick("643", "810", "840", "036", " 643.0 ", "0,9", "1" * 45, "")
        if field.type in (tables.AMOUNT, tables.RATE):
            return self.pick(
                "1,5",
                "1.5",
                " 100 ",
                "-0,25",
                "0.000000005",
                "-0.000000005",
                "0012.123456784" + "9" * 40,
            )
        if field.type in (tables.BIGINT, tables.INT):
            candidate_values = {
                "ledger_account": LEDGER_ACCOUNTS,
                "currency_rk": CURRENCY_IDS,
            }.get(field.name, range(-1, 9))
            return self.pick("{}", "{}", " {} ", "{:04d}").format(
                self.pick(*candidate_values)
            )
        if field.name in ("account_number", "ledger_account"):
            return f"{self.pick(*LEDGER_ACCOUNTS):05d}".ljust(field.max_length, "0")
        return self.pick("А", "Иван " * 60, *EDGE_CASE_STRINGS)[: field.max_length]
