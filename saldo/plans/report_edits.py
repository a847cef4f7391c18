"""Adjustments to filed reports and comparisons between report versions."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.money import (
    zero_if_null,
    scale_amount,
    to_amount,
    to_kopecks,
    to_total,
)
from saldo.operators.numbering import first_rows
from saldo.operators.skew import SALT, lookup_join, deterministic_salt
from saldo.tables import ADJUSTMENTS, FACTOR, REPORT, REPORT_MEASURES, REPORT_SECTIONS


class ReportEdit(NamedTuple):
    """An edit that multiplies ``measure`` by ``factor`` in report row ``row_no`` (1-based, in key order)."""

    row_no: int
    measure: str
    factor: Decimal


# The four edits applied in the standard export/import scenario.
SAMPLE_EDITS = (
    ReportEdit(1, "balance_out_rub", Decimal("1.1")),
    ReportEdit(1, "balance_out_val", Decimal("0.9")),
    ReportEdit(2, "turn_deb_rub", Decimal("1.05")),
    ReportEdit(2, "turn_cre_rub", Decimal("0.95")),
)


def convert_edits_to_adjustments(
    report: DataFrame, edits: Sequence[ReportEdit]
) -> DataFrame:
    """Convert positional edits to keyed adjustments. Edits beyond the last row are skipped."""
    numbered_keys = first_rows(
        report.select(*REPORT.key),
        REPORT.key,
        max(edit.row_no for edit in edits),
        "row_no",
    )
    edit_structs = [
        F.struct(
            F.lit(index).alias("adjustment_id"),
            F.lit(edit.row_no).alias("edited_row"),
            F.lit(edit.measure).alias("measure_name"),
            F.lit(edit.factor).cast(FACTOR).alias("factor"),
        )
        for index, edit in enumerate(edits)
    ]
    return (
        numbered_keys.select("*", F.inline(F.array(*edit_structs)))
        .where("row_no = edited_row")
        .select(ADJUSTMENTS.columns)
    )


def apply_adjustments(report: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Multiply each targeted report cell by its latest adjustment factor. Totals are not recomputed."""

    def get_latest_factor(measure: str) -> Column:
        return F.expr(
            f"max_by(factor, adjustment_id) FILTER (WHERE measure_name = '{measure}') AS {measure}_factor"
        )

    factors = (
        adjustments.dropna()
        .groupBy(*REPORT.key)
        .agg(*map(get_latest_factor, REPORT_MEASURES))
    )
    adjusted_columns = {
        measure: F.coalesce(scale_amount(measure, f"{measure}_factor"), measure)
        for measure in REPORT_MEASURES
    }
    return (
        report.join(factors, list(REPORT.key), "left")
        .withColumns(adjusted_columns)
        .select(report.columns)
    )


def classify_adjustments(report: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Label each adjustment with its ``outcome``: applied, or the reason ``apply_adjustments`` skips it.

    The latest adjustment per cell is found with a salted aggregation, to avoid skew when many target one cell.
    """
    cell_key = [*REPORT.key, "measure_name"]
    salted = adjustments.dropna().withColumn(
        SALT, deterministic_salt(adjustments, "adjustment_id")
    )
    latest_id = F.max(F.max("adjustment_id")).over(Window.partitionBy(*cell_key))
    latest_ids = salted.groupBy(*cell_key, SALT).agg(latest_id.alias("latest_id"))
    cell_status = latest_ids.join(
        report.select(*REPORT.key, F.lit(True).alias("has_row")),
        list(REPORT.key),
        "left",
    )
    outcome = (
        F.when(~F.col("measure_name").isin(*REPORT_MEASURES), "unknown_measure")
        .when(F.col("has_row").isNull(), "unknown_row")
        .when(F.col("adjustment_id") < F.col("latest_id"), "superseded")
        .otherwise("applied")
    )
    complete = salted.join(cell_status, [*cell_key, SALT]).select(
        *adjustments.columns, outcome.alias("outcome")
    )
    incomplete = adjustments.where(
        " OR ".join(f"{name} IS NULL" for name in adjustments.columns)
    )
    return complete.unionByName(incomplete.withColumn("outcome", F.lit("incomplete")))


def find_edited_cells(filed: DataFrame, imported: DataFrame) -> DataFrame:
    """Return each imported amount that differs from the filed amount for the same month and ledger account."""
    filed_amounts = filed.selectExpr(
        *REPORT.key, f"struct({', '.join(REPORT_MEASURES)}) AS filed"
    )
    stack_args = ", ".join(
        f"'{measure}', filed.{measure}, {measure}" for measure in REPORT_MEASURES
    )
    unpivot_sql = f"stack({len(REPORT_MEASURES)}, {stack_args}) AS (measure_name, filed_value, imported_value)"
    return (
        lookup_join(imported, filed_amounts, REPORT.key)
        .selectExpr(
            "delivery_id", "line_no", "from_date", "ledger_account", unpivot_sql
        )
        .where("NOT filed_value <=> imported_value")
    )


def diff_closing_balances(original: DataFrame, modified: DataFrame) -> DataFrame:
    """Return the months and ledger accounts whose rouble-account closing balance differs between two reports."""
    before = original.select(
        *REPORT.key, F.col("balance_out_rub").alias("original_balance")
    )
    after = modified.select(
        *REPORT.key, F.col("balance_out_rub").alias("modified_balance")
    )
    difference = F.col("modified_balance") - F.col("original_balance")
    joined = before.join(after, ["from_date", "ledger_account"])
    return joined.where(difference != 0).withColumn(
        "difference", to_kopecks(difference)
    )


def compute_restatement_effect(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return old and new closing totals and the turnover and closing changes, per month and ledger account."""

    def compute_change(measure: str) -> Column:
        return to_amount(
            zero_if_null(f"new.{measure}") - zero_if_null(f"old.{measure}")
        )

    joined = old.alias("old").join(
        new.alias("new"), ["from_date", "ledger_account"], "full"
    )
    return joined.select(
        "from_date",
        "ledger_account",
        zero_if_null("old.balance_out_total").alias("old_closing"),
        zero_if_null("new.balance_out_total").alias("new_closing"),
        compute_change("turn_deb_total").alias("debit_change"),
        compute_change("turn_cre_total").alias("credit_change"),
        compute_change("balance_out_total").alias("closing_change"),
    )


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each month and ledger account as added, removed, changed or same, with the change in each total."""
    before, after = F.col("before"), F.col("after")
    joined = old.select(*REPORT.key, F.struct(REPORT.columns).alias("before")).join(
        new.select(*REPORT.key, F.struct(REPORT.columns).alias("after")),
        list(REPORT.key),
        "full",
    )
    outcome = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before == after, "same")
    )
    total_columns = zip(
        ("opening", "debit", "credit", "closing"),
        (f"{section}_total" for section in REPORT_SECTIONS),
    )
    return joined.select(
        "from_date",
        "ledger_account",
        outcome.otherwise("changed").alias("outcome"),
        before.balance_out_total.alias("old_closing"),
        after.balance_out_total.alias("new_closing"),
        *(
            to_total(zero_if_null(after[column]) - zero_if_null(before[column])).alias(
                f"{name}_change"
            )
            for name, column in total_columns
        ),
    )
