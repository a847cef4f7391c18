"""Account statements: posting legs with a running balance per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import zero_if_null, to_amount
from saldo.operators.numbering import sorted_ranges
from saldo.operators.schema import union_all
from saldo.operators.skew import PLACE
from saldo.plans.journal import Journal
from saldo.plans.ledger import Ledger
from saldo.plans.postings import legs

_LINE_SORT_COLUMNS = ("account_rk", "oper_date", "side", "other_account_rk", "amount")

# Identifies a chunk: the legs of one account and day that fall in the same range partition.
_CHUNK_KEY = ["account_rk", "oper_date", "_part"]


def build_statements(journal: Journal, ledger: Ledger) -> DataFrame:
    """Return the period's legs, numbered per account, with before and after balances in the account's currency.

    Lines are ordered by date, side, counterparty account and amount. Null amounts sort last and do not change
    the balance. Each day's final balance equals the ledger's closing balance.
    """
    is_hot_account = F.col("account_rk").isin(list(journal.hot_accounts))
    closing_balances = ledger.spans.selectExpr(
        "account_rk", "first_day AS oper_date", "balance_out"
    )
    lines = _build_lines_by_account(
        journal.valid_by_account(
            union_all([legs(journal.postings), closing_balances]).where(~is_hot_account)
        )
    )
    if journal.hot_accounts:
        lines = lines.unionByName(
            _build_lines_for_skewed_accounts(
                journal.valid_legs().where(is_hot_account),
                closing_balances.where(is_hot_account),
            )
        )
    return lines


def _build_lines_by_account(legs_and_balances: DataFrame) -> DataFrame:
    """Build statement lines for accounts that fit in one task, using a single shuffle of their legs.

    ``legs_and_balances`` includes each day's closing balance as a row with a null ``side``.
    """
    order_by = ", ".join(f"{name} NULLS LAST" for name in _LINE_SORT_COLUMNS[2:])
    window_prefix = f"PARTITION BY account_rk, oper_date ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    running_window = f"OVER ({window_prefix} CURRENT ROW)"
    day_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    running_balances = legs_and_balances.withColumn(
        "change", zero_if_null("signed_amount")
    ).selectExpr(
        *_LINE_SORT_COLUMNS,
        "change",
        f"count(side) {running_window} AS line_of_day",
        f"max(balance_out) {day_window} - sum(change) {day_window} + sum(change) {running_window} AS balance",
    )
    prior_days_window = "OVER (PARTITION BY account_rk ORDER BY oper_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered = running_balances.selectExpr(
        "*", f"count(side) {prior_days_window} + line_of_day AS line_no"
    )
    return _select_statement_columns(numbered.where("side IS NOT NULL"))


def _build_lines_for_skewed_accounts(
    valid_legs: DataFrame, closing_balances: DataFrame
) -> DataFrame:
    """Build statement lines for skewed accounts, which have too many legs for a single window partition.

    The legs are range-partitioned and sorted in parallel. Each chunk's opening balance and line number
    offset are derived from the per-chunk totals.
    """
    changes = valid_legs.select(
        *_LINE_SORT_COLUMNS, PLACE, zero_if_null("signed_amount").alias("change")
    )
    sorted_lines = sorted_ranges(
        changes,
        [*(changes[name].asc_nulls_last() for name in _LINE_SORT_COLUMNS), PLACE],
    )

    chunk_totals = sorted_lines.groupBy(_CHUNK_KEY).agg(
        F.sum("change").alias("change"), F.count("*").alias("lines")
    )
    # Cast to a lower precision, because subtracting a 38-digit sum would lose a decimal place.
    remaining_change_sql = "CAST(sum(change) OVER (PARTITION BY account_rk, oper_date ORDER BY _part DESC) AS decimal(33, 8))"
    chunk_offsets = chunk_totals.join(
        closing_balances, ["account_rk", "oper_date"], "left"
    ).selectExpr(
        *_CHUNK_KEY,
        "sum(lines) OVER (PARTITION BY account_rk ORDER BY oper_date, _part) - lines AS earlier_lines",
        f"balance_out - {remaining_change_sql} AS opening",
    )

    running_window = f"OVER (PARTITION BY {', '.join(_CHUNK_KEY)} ORDER BY _position ROWS UNBOUNDED PRECEDING)"
    running_balances = sorted_lines.join(chunk_offsets, _CHUNK_KEY).selectExpr(
        "*",
        f"earlier_lines + count(*) {running_window} AS line_no",
        f"opening + sum(change) {running_window} AS balance",
    )
    return _select_statement_columns(running_balances)


def _select_statement_columns(running_balances: DataFrame) -> DataFrame:
    balance_columns = to_amount("balance - change").alias("balance_before"), to_amount(
        "balance"
    ).alias("balance_after")
    return running_balances.select(
        "account_rk", "line_no", *_LINE_SORT_COLUMNS[1:], *balance_columns
    )
