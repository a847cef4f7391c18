from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saldo import Period, tables
from saldo.functions import csv_text, money, parsing


def evaluate_expression(spark, expression, values, value_type=pa.string()):
    """Evaluate ``expression`` on a ``value`` column built from ``values`` and return an input-to-result dict."""
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), value_type)}))
    return dict(
        df.select(
            "value", F.expr(expression) if isinstance(expression, str) else expression
        ).collect()
    )


def test_parse_code_strips_fraction_and_leading_zeros(spark):
    cases = {
        "643.0": "643",
        "036": "36",
        "12345": "123",
        None: "0",
        "000": "0",
        " 8,5 ": "8",
        "-1": None,
        "RUB": None,
    }
    assert evaluate_expression(spark, parsing.parse_code("value"), cases) == cases


def test_parse_integer_accepts_only_ascii_digits_in_int64_range(spark):
    cases = {" 007 ": 7, "-9223372036854775808": -(2**63), "9223372036854775808": None}
    cases |= dict.fromkeys(["+7", "7.0", "7\n", "\t7", "٧", ""])
    assert evaluate_expression(spark, parsing.parse_integer("value"), cases) == cases


def test_parse_decimal_accepts_comma_or_point_and_rounds_half_away_from_zero(spark):
    cases = {
        "1,5": Decimal("1.5"),
        "2.5": Decimal("2.5"),
        " 100 ": 100,
        "-0,000000005": Decimal("-1e-8"),
    }
    cases |= {"123456789012345.12345678": Decimal("123456789012345.12345678")}
    cases |= dict.fromkeys(["999999999999999.999999995", "1e3", "1,", ",5", "1 000"])
    assert (
        evaluate_expression(spark, parsing.parse_decimal("value", tables.AMOUNT), cases)
        == cases
    )


def test_string_matches_at_most_one_date_format(spark):
    cases = {
        "9.1.2018": "D.M.Y",
        "2018-1-09": "Y-M-D",
        "09-01-2018": "D-M-Y",
        "9/01/2018": "D/M/Y",
    }
    assert set(
        evaluate_expression(spark, parsing.parse_any_date("value"), cases).values()
    ) == {date(2018, 1, 9)}
    cases |= {"31.12.2999": "D.M.Y", "29.2.2020": "D.M.Y"}
    cases |= dict.fromkeys(
        [
            "29.2.2018",
            "9.1-2018",
            "9.1.18",
            "2018.1.9",
            " 9.1.2018",
            "2018-01",
            "1.1.0000",
            None,
        ]
    )
    assert (
        evaluate_expression(
            spark, parsing.date_format_name(parsing.date_format_rank("value")), cases
        )
        == cases
    )


@pytest.mark.parametrize("default", [parsing.DEFAULT_DATE, None])
def test_parse_date_returns_default_on_format_mismatch(spark, default):
    cases = {"31.12.2017": date(2017, 12, 31), "2018-01-05": default, None: default}
    assert (
        evaluate_expression(
            spark, parsing.parse_date("value", "'D.M.Y'", default), cases
        )
        == cases
    )


def test_parse_value_truncates_strings_by_character_count_and_preserves_null(spark):
    cases = {"я" * 300: "я" * 255, "a ": "a ", None: None}
    assert (
        evaluate_expression(
            spark,
            parsing.parse_value("value", tables.CHART.field("section_name")),
            cases,
        )
        == cases
    )


def test_split_fields_handles_quoted_and_long_fields(spark):
    long_text = 'a"b;' * 50_000
    cases = {
        'a;"b;c";"say ""x""";': ["a", "b;c", 'say "x"', ""],
        '"";\\;" "': ["", "\\", " "],
        '"' + long_text.replace('"', '""') + '";z': [long_text, "z"],
    }
    assert (
        evaluate_expression(spark, csv_text.split_fields("value", "';'"), cases)
        == cases
    )


def test_scale_amount_multiplies_exactly_and_rounds_once(spark):
    min_amount = Decimal("0.00000001")
    cases = {
        min_amount: min_amount,
        -min_amount: -min_amount,
        Decimal("123456789012345.12345677"): Decimal("61728394506172.56172839"),
    }
    halved = money.scale_amount("value", F.lit(Decimal("0.5")).cast(tables.RATE))
    assert evaluate_expression(spark, halved, cases, pa.decimal128(23, 8)) == cases


def test_format_decimal_comma_keeps_at_least_one_decimal_place(spark):
    cases = {
        Decimal(0): "0,0",
        Decimal(1500): "1500,0",
        Decimal("-0.25"): "-0,25",
        Decimal("1e-8"): "0,00000001",
    }
    assert (
        evaluate_expression(
            spark, money.format_decimal_comma("value"), cases, pa.decimal128(23, 8)
        )
        == cases
    )


@pytest.mark.parametrize(
    ("report_date", "month"),
    [
        (date(2018, 2, 15), "2018-01-01..2018-01-31"),
        (date(2018, 1, 1), "2017-12"),
        (date(2020, 3, 31), "2020-02..2020-02-29"),
    ],
)
def test_month_before_returns_previous_calendar_month(report_date, month):
    assert Period.month_before(report_date) == Period.parse(month)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period.parse("2018-02..2018-01")
