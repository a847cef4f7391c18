"""The monthly trial balance (Form 101) and its underlying per-account amounts.

A month's report includes the accounts that are valid on its last day and whose account number on
that day starts with a ledger account in the chart. Functions take a period of whole months and
report each month separately.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.accounts import currency_class, ledger_number, ledger_prefix
from saldo.functions.money import to_amount
from saldo.operators.keyed import keep_latest_by_key
from saldo.operators.schema import conform_to_schema, union_all
from saldo.operators.skew import lookup_join
from saldo.operators.validity import explode_valid_days
from saldo.periods import Period
from saldo.plans.balances import balance_spans
from saldo.rules import STANDARD_RULES, Rules
from saldo.tables import ACCOUNTS, CHART, REPORT, REPORT_SECTIONS

# Monthly measures per account, in the same order as REPORT_SECTIONS.
SHEET_MEASURES = ("opening", "debit", "credit", "closing")
SHEET_AMOUNT_COLUMNS = (
    *SHEET_MEASURES,
    *(f"{measure}_rub" for measure in SHEET_MEASURES),
)


def list_balance_days(period: Period) -> list[date]:
    """Return the dates that supply the opening and closing balances for each month of the period."""
    return [period.eve, *period.month_ends]


def get_valid_ledger_accounts(
    chart: DataFrame, days: Collection[date], date_column: str
) -> DataFrame:
    """Return one row per day and ``ledger_number`` with a valid chart row, taking the minimum ``chapter``."""
    valid_chart = explode_valid_days(chart, CHART.validity, days, date_column)
    return valid_chart.groupBy(
        date_column, F.col("ledger_account").alias("ledger_number")
    ).agg(F.min("chapter").alias("chapter"))


def get_report_accounts(
    accounts: DataFrame, chart: DataFrame, period: Period, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return one row per month (identified by ``to_date``) and account included in that month's report."""
    valid_versions = explode_valid_days(
        accounts, ACCOUNTS.validity, period.month_ends, "to_date"
    ).select(
        "to_date",
        "account_rk",
        "data_actual_date",
        "char_type",
        ledger_prefix(digits=rules.ledger_digits).alias("ledger_account"),
        currency_class(codes=rules.rouble_codes).alias("currency_class"),
    )
    latest_versions = keep_latest_by_key(
        valid_versions, ["to_date", "account_rk"], ["data_actual_date"]
    )
    matched_accounts = lookup_join(
        latest_versions.withColumn(
            "ledger_number", ledger_number("ledger_account", rules.ledger_digits)
        ),
        get_valid_ledger_accounts(chart, period.month_ends, "to_date"),
        ["to_date", "ledger_number"],
        repeats=len(period.months),
    )
    return matched_accounts.select(
        "to_date",
        "account_rk",
        "ledger_account",
        "chapter",
        "char_type",
        "currency_class",
    )


def aggregate_account_amounts(activity: DataFrame, period: Period) -> DataFrame:
    """Compute ``SHEET_AMOUNT_COLUMNS`` per month and account. An amount is null if there is nothing to sum.

    ``activity`` has the columns of both the turnover and balance marts, null where they do not apply to a row.
    A single conditional aggregation avoids one join per report section.
    """
    # A month-end balance is both that month's closing balance and the next month's opening balance.
    month_ends_sql = "if(on_date = month_end, array(month_end, last_day(date_add(month_end, 1))), array(month_end))"
    measure_sources = {
        "opening": ("balance_out", "to_date > month_end"),
        "debit": ("debet_amount", "to_date = month_end"),
        "credit": ("credit_amount", "to_date = month_end"),
        "closing": ("balance_out", "to_date = on_date"),
    }
    sum_exprs = [
        F.expr(f"sum({column}{suffix}) FILTER (WHERE {condition}) AS {measure}{suffix}")
        for suffix in ("", "_rub")
        for measure, (column, condition) in measure_sources.items()
    ]
    return (
        activity.selectExpr("*", "last_day(on_date) AS month_end")
        .selectExpr("*", f"explode({month_ends_sql}) AS to_date")
        .where(period.covers("to_date"))
        .groupBy("to_date", "account_rk")
        .agg(*sum_exprs)
    )


def account_sheet(
    activity: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    period: Period,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Left-join ``get_report_accounts`` to ``aggregate_account_amounts``, filling null or missing amounts with 0."""
    if (period.first, period.last) != (period.months[0], period.month_ends[-1]):
        raise ValueError(f"a report covers whole months, not {period}")
    report_accounts = get_report_accounts(accounts, chart, period, rules)
    sheet = report_accounts.join(
        aggregate_account_amounts(activity, period), ["to_date", "account_rk"], "left"
    )
    return sheet.withColumns(
        {name: to_amount(f"coalesce({name}, 0)") for name in SHEET_AMOUNT_COLUMNS}
    )


def build_rolled_forward_sheet(
    opening_balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    period: Period,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Build the ``account_sheet`` without a balance mart. Spans include turnover, so it is computed only once."""
    spans = balance_spans(
        opening_balances, turnover, accounts, period
    ).withColumnRenamed("last_day", "on_date")
    return account_sheet(
        union_all([spans, opening_balances]), accounts, chart, period, rules
    )


def summarize_sheet(sheet: DataFrame) -> DataFrame:
    """Aggregate an ``account_sheet`` into the report, summing rouble amounts per month and ledger account.

    Closing balances come from the mart rather than being derived from the other sections, and debits
    need not equal credits.
    """
    sum_exprs, measure_exprs = [], []
    for section, measure in zip(REPORT_SECTIONS, SHEET_MEASURES):
        for suffix in ("rub", "val"):
            class_amount_sql = (
                f"if(currency_class = '{suffix.upper()}', {measure}_rub, 0)"
            )
            sum_exprs.append(F.expr(f"sum({class_amount_sql}) AS {section}_{suffix}"))
        exprs_by_suffix = {
            "rub": f"{section}_rub",
            "val": f"{section}_val",
            "total": f"{section}_rub + {section}_val",
        }
        measure_exprs += [
            f"{expr} AS {section}_{suffix}" for suffix, expr in exprs_by_suffix.items()
        ]
    ledger_totals = sheet.groupBy("to_date", "ledger_account").agg(
        F.min("chapter").alias("chapter"),
        F.min("char_type").alias("characteristic"),
        *sum_exprs,
    )
    dimension_exprs = (
        "trunc(to_date, 'month') AS from_date",
        "to_date",
        "chapter",
        "ledger_account",
        "characteristic",
    )
    return conform_to_schema(
        ledger_totals.selectExpr(*dimension_exprs, *measure_exprs), REPORT
    )


def build_trial_balance(
    turnover: DataFrame,
    balances: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    period: Period,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Build the trial balance for each month of the period from the turnover and balance marts."""
    return summarize_sheet(
        account_sheet(union_all([turnover, balances]), accounts, chart, period, rules)
    )
