"""DuckDB reference SQL for the database queries. Transfers must leave the data unchanged."""

from saldo.queries.marts_sql import TOTAL, with_mart_ctes
from saldo.queries.reports_sql import NUMBERED_ARCHIVE

DATABASE_APPEND_POSTINGS = f"""
    SELECT oper_date, count(*) AS postings,
           count(*) FILTER (credit_amount IS NULL OR debet_amount IS NULL) AS null_amounts,
           coalesce(sum(credit_amount), 0)::{TOTAL} AS credit_amount,
           coalesce(sum(debet_amount), 0)::{TOTAL} AS debet_amount
    FROM ft_posting_f GROUP BY oper_date"""

DATABASE_SCAN_REPORT = NUMBERED_ARCHIVE

DATABASE_MONTH_CLOSE = with_mart_ctes(f"""
    SELECT table_name, on_date, count(*) AS row_count, coalesce(sum(debit), 0)::{TOTAL} AS debet_rub,
           coalesce(sum(credit), 0)::{TOTAL} AS credit_rub, coalesce(sum(balance), 0)::{TOTAL} AS balance_rub
    FROM (
        SELECT 'dm_account_turnover_f', on_date, debet_amount_rub, credit_amount_rub, 0 FROM turnover
        UNION ALL SELECT 'dm_account_balance_f', on_date, 0, 0, balance_out_rub FROM mart
        UNION ALL SELECT 'dm_f101_round_f', from_date, turn_deb_total, turn_cre_total, balance_out_total
        FROM (FROM report UNION ALL BY NAME FROM f101_archive WHERE from_date <> DATE '2018-01-01')
    ) stored (table_name, on_date, debit, credit, balance)
    GROUP BY ALL""")
