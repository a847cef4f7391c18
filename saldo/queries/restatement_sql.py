"""DuckDB SQL reference implementations of the restatement queries, each computed as a full rebuild."""

from saldo.queries.marts_sql import (
    AMOUNT,
    BALANCE_BACKFILL,
    TOTAL,
    TRIAL_BALANCE,
    with_mart_ctes,
    turnover,
)

ALL_POSTINGS = (
    "(FROM ft_posting_f UNION ALL BY NAME SELECT DISTINCT * FROM late_postings)"
)
RESTATED_REPORT = with_mart_ctes("SELECT * FROM report", postings=ALL_POSTINGS)

APPEND_LATE_POSTINGS = f"""
    SELECT oper_date, count(*) - count(entry_id) AS rows_before, count(entry_id) AS rows_added, count(*) AS rows_after,
           coalesce(sum(credit_amount), 0)::{TOTAL} AS credit_amount,
           coalesce(sum(debet_amount), 0)::{TOTAL} AS debet_amount
    FROM {ALL_POSTINGS} GROUP BY oper_date"""

RESTATE_TURNOVER = f"""
    SELECT *, on_date IN (SELECT oper_date FROM late_postings) AS recomputed
    FROM ({turnover("2018-01-01", "2018-01-31", ALL_POSTINGS)})"""

RESTATE_BALANCES = f"""
    SELECT n.*, o.balance_out AS old_balance, o.balance_out_rub AS old_balance_rub
    FROM ({with_mart_ctes("SELECT * FROM balances", postings=ALL_POSTINGS)}) n
    JOIN ({BALANCE_BACKFILL}) o USING (on_date, account_rk)
    WHERE n.balance_out <> o.balance_out OR n.balance_out_rub <> o.balance_out_rub"""

RESTATE_TRIAL_BALANCE = f"""
    SELECT ledger_account, o.balance_out_total AS old_closing, n.balance_out_total AS new_closing,
           (n.turn_deb_total - o.turn_deb_total)::{AMOUNT} AS debit_change,
           (n.turn_cre_total - o.turn_cre_total)::{AMOUNT} AS credit_change,
           (n.balance_out_total - o.balance_out_total)::{AMOUNT} AS closing_change
    FROM ({RESTATED_REPORT}) n JOIN ({TRIAL_BALANCE}) o USING (ledger_account)"""
