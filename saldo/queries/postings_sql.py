"""DuckDB reference SQL for the posting queries."""

from saldo.queries.marts_sql import (
    AMOUNT,
    TOTAL,
    valid_accounts_sql,
    with_mart_ctes,
    exchange_rate_sql,
    times,
    account_version_sql,
)

POSTING_LEGS = """(
    SELECT oper_date, debet_account_rk AS account_rk, 'debit' AS side, credit_account_rk AS other_account_rk,
           debet_amount AS amount FROM ft_posting_f
    UNION ALL
    SELECT oper_date, credit_account_rk, 'credit', debet_account_rk, credit_amount FROM ft_posting_f)"""

# Effective account version and exchange rate for each date on which an account is valid and has a posting leg.
ACCOUNT_VERSIONS_CTE = f"""
    WITH versions AS MATERIALIZED (
        SELECT l.*, left(a.account_number, 5) AS ledger_account, a.char_type, a.currency_rk, a.currency_code,
               r.rate_start, r.reduced_cource, coalesce(r.reduced_cource, 1)::DECIMAL(14,8) AS rate
        FROM (SELECT DISTINCT oper_date, account_rk FROM {POSTING_LEGS}) l
        JOIN {account_version_sql("l.account_rk", "l.oper_date")} a ON true
        LEFT JOIN {exchange_rate_sql("a.currency_rk", "l.oper_date")} r ON true)"""

POSTING_JOURNAL = f"""{ACCOUNT_VERSIONS_CTE}
    SELECT oper_date, account_rk, side, other_account_rk, ledger_account, amount, rate,
           {times("amount", "rate")} AS amount_rub,
           if((side = 'debit') = (char_type = chr(1040)), amount, -amount) AS signed_amount
    FROM {POSTING_LEGS} JOIN versions USING (oper_date, account_rk)"""

ACCOUNT_STATEMENTS = with_mart_ctes(
    f"""
    SELECT account_rk, line_no, oper_date, side, other_account_rk, amount,
           (balance - change)::{AMOUNT} AS balance_before, balance::{AMOUNT} AS balance_after
    FROM (
        SELECT l.*, coalesce(eve.balance_out, 0)
                    + sum(change) OVER (PARTITION BY l.account_rk, oper_date ORDER BY line_no) AS balance
        FROM (SELECT *, coalesce(signed_amount, 0) AS change, row_number() OVER in_order AS line_no
              FROM ({POSTING_JOURNAL}) WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
              WINDOW in_order AS (PARTITION BY account_rk ORDER BY oper_date, side, other_account_rk, amount)) l
        LEFT JOIN mart eve ON eve.account_rk = l.account_rk AND eve.on_date = l.oper_date - 1)""",
    last="2018-03-31",
)

SUM_POSTING_LEGS = f"""
    SELECT oper_date, account_rk, side, count(*) AS legs, coalesce(sum(amount), 0)::{TOTAL} AS amount
    FROM {POSTING_LEGS} GROUP BY ALL"""

DROPPED_POSTING_LEGS = f"""{ACCOUNT_VERSIONS_CTE}
    SELECT account_rk, side, reason, count(*) AS legs, coalesce(sum(amount), 0)::{TOTAL} AS amount,
           min(oper_date) AS first_date, max(oper_date) AS last_date
    FROM (SELECT l.*, (SELECT CASE WHEN count(*) = 0 THEN 'unknown_account'
                                   WHEN min(data_actual_date) > l.oper_date THEN 'not_yet_open'
                                   WHEN max(data_actual_end_date) < l.oper_date THEN 'closed'
                                   ELSE 'gap' END
                       FROM md_account_d a WHERE a.account_rk = l.account_rk) AS reason
          FROM {POSTING_LEGS} l ANTI JOIN versions USING (oper_date, account_rk))
    GROUP BY ALL"""

MISSING_RATE_EXPOSURE = f"""{ACCOUNT_VERSIONS_CTE}
    SELECT oper_date, currency_rk, if(rate_start IS NULL, 'no_rate', 'null_rate') AS reason,
           count(*) AS legs, count(DISTINCT account_rk) AS accounts,
           coalesce(sum(amount) FILTER (side = 'debit'), 0)::{TOTAL} AS debet_amount,
           coalesce(sum(amount) FILTER (side = 'credit'), 0)::{TOTAL} AS credit_amount
    FROM {POSTING_LEGS} JOIN versions USING (oper_date, account_rk)
    WHERE currency_code NOT IN ('643', '810') AND reduced_cource IS NULL
    GROUP BY ALL"""

DOUBLE_ENTRY_CHECK = f"""{ACCOUNT_VERSIONS_CTE}
    SELECT oper_date, count(*) AS postings, count(debit - credit) AS checked,
           count(*) FILTER (abs(debit - credit) > 1) AS unbalanced,
           coalesce(sum(debit) FILTER (credit IS NOT NULL), 0)::{TOTAL} AS debet_rub,
           coalesce(sum(credit) FILTER (debit IS NOT NULL), 0)::{TOTAL} AS credit_rub,
           coalesce(sum(debit - credit), 0)::{TOTAL} AS difference
    FROM (SELECT p.oper_date, {times("debet_amount", "d.rate")} AS debit, {times("credit_amount", "c.rate")} AS credit
          FROM ft_posting_f p
          LEFT JOIN versions d ON d.oper_date = p.oper_date AND d.account_rk = p.debet_account_rk
          LEFT JOIN versions c ON c.oper_date = p.oper_date AND c.account_rk = p.credit_account_rk)
    GROUP BY ALL"""

LEDGER_CORRESPONDENCE = f"""{ACCOUNT_VERSIONS_CTE}
    SELECT date_trunc('month', p.oper_date)::DATE AS month_start,
           d.ledger_account AS debet_ledger, c.ledger_account AS credit_ledger, count(*) AS postings,
           coalesce(sum({times("debet_amount", "d.rate")}), 0)::{TOTAL} AS amount_rub
    FROM ft_posting_f p
    JOIN versions d ON d.oper_date = p.oper_date AND d.account_rk = p.debet_account_rk
    JOIN versions c ON c.oper_date = p.oper_date AND c.account_rk = p.credit_account_rk
    GROUP BY ALL"""

DUPLICATE_POSTINGS = f"""
    SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies,
           (sum(credit_amount) - min(credit_amount))::{TOTAL} AS excess_credit,
           (sum(debet_amount) - min(debet_amount))::{TOTAL} AS excess_debet
    FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1"""

REVERSED_POSTINGS = """
    WITH shapes AS (SELECT *, count(*) AS n FROM ft_posting_f GROUP BY ALL)
    SELECT p.oper_date, p.debet_account_rk AS low_account_rk, p.credit_account_rk AS high_account_rk,
           p.debet_amount AS low_amount, p.credit_amount AS high_amount,
           p.n AS low_debits, m.n AS low_credits, least(p.n, m.n) AS matched_pairs
    FROM shapes p JOIN shapes m
      ON m.oper_date = p.oper_date
     AND m.credit_account_rk = p.debet_account_rk AND m.credit_amount = p.debet_amount
     AND m.debet_account_rk = p.credit_account_rk AND m.debet_amount = p.credit_amount
    WHERE p.debet_account_rk < p.credit_account_rk"""

DORMANT_ACCOUNTS = f"""
    SELECT a.account_rk, a.account_number, max(l.oper_date) AS last_posting_date,
           (DATE '2018-03-31' - max(l.oper_date))::INT AS idle_days
    FROM {valid_accounts_sql("2018-03-31")} a
    LEFT JOIN {POSTING_LEGS} l ON l.account_rk = a.account_rk AND l.oper_date <= DATE '2018-03-31'
    GROUP BY ALL HAVING idle_days IS NULL OR idle_days >= 30"""

TURNOVER_SPIKES = f"""
    WITH active AS (
        SELECT debet_account_rk AS account_rk, oper_date AS on_date, sum(debet_amount)::{TOTAL} AS debet_amount
        FROM ft_posting_f WHERE debet_amount IS NOT NULL GROUP BY ALL)
    SELECT d.account_rk, d.on_date, d.debet_amount,
           count(*)::INT AS history_days, sum(h.debet_amount)::{TOTAL} AS history_amount
    FROM active d JOIN active h ON h.account_rk = d.account_rk AND d.on_date - h.on_date BETWEEN 1 AND 28
    GROUP BY d.account_rk, d.on_date, d.debet_amount
    HAVING history_days >= 5 AND history_amount > 0 AND d.debet_amount * history_days > 10 * history_amount"""
