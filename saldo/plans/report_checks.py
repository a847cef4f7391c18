"""Arithmetic checks and subtotals for trial balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.accounts import ledger_number, signed_amount
from saldo.functions.money import zero_if_null, to_total
from saldo.operators.validity import snapshot_as_of
from saldo.plans.trial_balance import SHEET_MEASURES
from saldo.tables import CHART, REPORT_SECTIONS

# The chart hierarchy from the top down, and the rollup levels that group by its first 0, 1, 2 or 3 columns.
HIERARCHY_COLUMNS = ("chapter", "section_number", "ledger1_account")
ROLLUP_LEVELS = ("total", "chapter", "section", "ledger1")


def find_stale_totals(imported: DataFrame) -> DataFrame:
    """Return the sections of imported report rows whose total is not the sum of the ``rub`` and ``val`` amounts."""
    section_structs = [
        F.struct(
            F.lit(section).alias("section"),
            F.col(f"{section}_total").alias("stated_total"),
            (zero_if_null(f"{section}_rub") + zero_if_null(f"{section}_val")).alias(
                "expected_total"
            ),
        )
        for section in REPORT_SECTIONS
    ]
    difference = zero_if_null("stated_total") - F.col("expected_total")
    return (
        imported.select(
            "delivery_id",
            "line_no",
            "ledger_account",
            "from_date",
            F.inline(F.array(*section_structs)),
        )
        .where(difference != 0)
        .select(
            "delivery_id",
            "line_no",
            "section",
            "ledger_account",
            "from_date",
            "stated_total",
            to_total("expected_total").alias("expected_total"),
            to_total(difference).alias("difference"),
        )
    )


def find_continuity_breaks(reports: DataFrame) -> DataFrame:
    """Return report rows whose start date or opening balance does not continue the ledger account's previous row."""
    ledger_window = Window.partitionBy("ledger_account").orderBy("from_date")
    with_previous = reports.select(
        "ledger_account",
        "from_date",
        F.lag("to_date").over(ledger_window).alias("previous_to_date"),
        F.lag(zero_if_null("balance_out_total"))
        .over(ledger_window)
        .alias("previous_closing"),
        zero_if_null("balance_in_total").alias("opening"),
    )
    difference = F.col("opening") - F.col("previous_closing")
    is_period_break = F.datediff("from_date", "previous_to_date") != 1
    return with_previous.select(
        "ledger_account",
        "from_date",
        F.when(is_period_break, "period_break")
        .when(difference != 0, "balance_break")
        .alias("issue"),
        "previous_to_date",
        "previous_closing",
        "opening",
        to_total(difference).alias("difference"),
    ).where(F.col("issue").isNotNull())


def check_roll_forward(report: DataFrame) -> DataFrame:
    """Reconcile opening balance and turnover with the closing balance, per ledger account and currency class.

    Differences are reported rather than treated as errors, since validity gaps and mixed account types cause them.
    """

    def build_measures_struct(currency_class: str) -> Column:
        columns = (
            F.col(f"{section}_{currency_class.lower()}") for section in REPORT_SECTIONS
        )
        aliased = (
            column.alias(measure) for column, measure in zip(columns, SHEET_MEASURES)
        )
        return F.struct(F.lit(currency_class).alias("currency_class"), *aliased)

    unpivoted = report.select(
        "ledger_account",
        "characteristic",
        F.inline(F.array(build_measures_struct("RUB"), build_measures_struct("VAL"))),
    )
    expected_closing = F.col("opening") + signed_amount(
        F.col("debit") - F.col("credit"), "characteristic"
    )
    difference = F.col("closing") - expected_closing
    return unpivoted.select(
        "ledger_account",
        "currency_class",
        *SHEET_MEASURES,
        to_total(expected_closing).alias("expected_closing"),
        to_total(difference).alias("difference"),
        (difference == 0).alias("balanced"),
    )


def compute_subtotals(report: DataFrame, chart: DataFrame, day: date) -> DataFrame:
    """Roll up one month's report to every level of the chart of accounts valid on ``day``."""
    hierarchy = snapshot_as_of(
        chart.select(*CHART.key, "end_date", *HIERARCHY_COLUMNS), CHART.validity, day
    )
    total_columns = [f"{section}_total" for section in REPORT_SECTIONS]
    ledger_totals = report.select(
        ledger_number("ledger_account").alias("ledger_account"), *total_columns
    )
    # grouping_id distinguishes a rolled-up column from one that is null in the chart.
    level = F.get(
        F.lit(list(ROLLUP_LEVELS)),
        len(HIERARCHY_COLUMNS) - F.bit_count(F.grouping_id()),
    )
    sum_exprs = (to_total(F.sum(name)).alias(name) for name in total_columns)
    return (
        ledger_totals.join(hierarchy, "ledger_account", "left")
        .rollup(*HIERARCHY_COLUMNS)
        .agg(level.alias("level"), F.count("*").alias("ledger_accounts"), *sum_exprs)
        .where(F.col("ledger_accounts") > 0)
        .select("level", *HIERARCHY_COLUMNS, "ledger_accounts", *total_columns)
    )
