"""Views and consistency checks for accounts, the chart of accounts, currencies and balance snapshots."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.accounts import (
    ACTIVE,
    PASSIVE,
    currency_class,
    is_rouble,
    ledger_number,
    ledger_prefix,
)
from saldo.functions.money import zero_if_null, to_total
from saldo.operators import history
from saldo.operators.schema import union_all
from saldo.operators.skew import lookup_join
from saldo.operators.validity import snapshot_as_of
from saldo.periods import ONE_DAY
from saldo.tables import ACCOUNTS, CHART, CURRENCIES, Table

_ENTITY_KEY = ("table_name", "entity_id")


def build_account_register(
    accounts: DataFrame, currencies: DataFrame, day: date
) -> DataFrame:
    """Return the accounts valid on ``day`` with their ledger account, currency class and ISO currency code."""
    iso_codes = snapshot_as_of(currencies, CURRENCIES.validity, day).select(
        "currency_rk", "code_iso_char"
    )
    return lookup_join(
        snapshot_as_of(accounts, ACCOUNTS.validity, day),
        iso_codes,
        ["currency_rk"],
        "left",
    ).select(
        "account_rk",
        F.col("data_actual_date").alias("version_start"),
        "account_number",
        ledger_prefix().alias("ledger_account"),
        "char_type",
        "currency_rk",
        "currency_code",
        currency_class().alias("currency_class"),
        "code_iso_char",
    )


def find_account_issues(
    accounts: DataFrame, chart: DataFrame, currencies: DataFrame, day: date
) -> DataFrame:
    """Check the accounts valid on ``day`` against the chart and currency tables, returning one row per issue."""
    chart_lookup = snapshot_as_of(
        chart.select(*CHART.key, "end_date", "characteristic"), CHART.validity, day
    ).selectExpr(
        "ledger_account AS ledger_number", "characteristic", "true AS in_chart"
    )
    currency_lookup = snapshot_as_of(currencies, CURRENCIES.validity, day).selectExpr(
        "currency_rk", "currency_code AS listed_code", "true AS in_currencies"
    )
    versions = snapshot_as_of(accounts, ACCOUNTS.validity, day).withColumn(
        "ledger_number", ledger_number()
    )
    joined = lookup_join(
        lookup_join(versions, chart_lookup, ["ledger_number"], "left"),
        currency_lookup,
        ["currency_rk"],
        "left",
    )
    issue_conditions = {
        "bad_prefix": F.col("ledger_number").isNull(),
        "no_chart_row": F.col("ledger_number").isNotNull() & F.col("in_chart").isNull(),
        "type_differs": F.col("characteristic") != F.col("char_type"),
        "unknown_type": ~F.col("char_type").isin(ACTIVE, PASSIVE),
        "no_currency_row": F.col("in_currencies").isNull(),
        "code_differs": (F.col("listed_code") != F.col("currency_code"))
        & ~(is_rouble("listed_code") & is_rouble()),
    }
    issue = F.explode(
        F.array(
            *(F.when(condition, name) for name, condition in issue_conditions.items())
        )
    )
    return joined.select("account_rk", issue.alias("issue"), "account_number").where(
        F.col("issue").isNotNull()
    )


def find_snapshot_issues(
    snapshots: DataFrame, accounts: DataFrame, day: date
) -> DataFrame:
    """Check the snapshots for ``day`` against the account versions valid the next day and return the issues."""
    is_valid = F.lit(day + ONE_DAY).between(
        F.col("data_actual_date"), F.col("data_actual_end_date")
    )
    account_status = accounts.groupBy("account_rk").agg(
        F.bool_or(is_valid).alias("is_valid"),
        F.max_by("currency_rk", F.when(is_valid, F.col("data_actual_date"))).alias(
            "account_currency_rk"
        ),
    )
    snapshot = snapshots.where(F.col("on_date") == day).withColumnRenamed(
        "currency_rk", "snapshot_currency_rk"
    )
    issue = (
        F.when(F.col("on_date").isNull(), F.when(F.col("is_valid"), "no_snapshot"))
        .when(F.col("is_valid").isNull(), "unknown_account")
        .when(~F.col("is_valid"), "not_valid")
        .when(
            ~F.col("snapshot_currency_rk").eqNullSafe(F.col("account_currency_rk")),
            "currency_differs",
        )
        .when(F.col("balance_out").isNull(), "null_balance")
    )
    return (
        snapshot.join(account_status, "account_rk", "full")
        .select(
            "account_rk",
            issue.alias("issue"),
            "balance_out",
            "snapshot_currency_rk",
            "account_currency_rk",
        )
        .where(F.col("issue").isNotNull())
    )


def compute_snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Compute each account's day-over-day balance change, or null if the previous calendar day has no snapshot."""
    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    has_previous = F.datediff(
        "on_date", F.lag("on_date").over(account_window)
    ).eqNullSafe(1)
    with_previous = snapshots.select(
        "on_date",
        "account_rk",
        "balance_out",
        has_previous.alias("has_previous"),
        F.when(has_previous, F.lag("balance_out").over(account_window)).alias(
            "previous_balance"
        ),
    )
    change = to_total(zero_if_null("balance_out") - zero_if_null("previous_balance"))
    return with_previous.withColumn(
        "balance_change", F.when(F.col("has_previous"), change)
    )


def _union_validity_intervals(tables: Mapping[Table, DataFrame]) -> DataFrame:
    return union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.validity.entity).alias("entity_id"),
            F.col(table.validity.start).alias("start"),
            F.col(table.validity.end).alias("end"),
        )
        for table, df in tables.items()
    )


def find_validity_overlaps(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return pairs of rows with overlapping validity intervals for the same entity of an effective-dated table."""
    return history.find_overlaps(
        _union_validity_intervals(tables), _ENTITY_KEY, "start", "end"
    )


def find_validity_gaps(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the gaps between validity intervals for each entity of the given effective-dated tables."""
    return history.find_gaps(
        _union_validity_intervals(tables), _ENTITY_KEY, "start", "end"
    )
