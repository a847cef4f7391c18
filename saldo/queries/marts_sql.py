"""DuckDB reference SQL for the mart queries.

Versions are looked up with plain range joins and balances are computed day by day in a recursive CTE,
so the approach is independent of the Spark plans it verifies.
"""

from saldo.tables import REPORT_SECTIONS

AMOUNT = "DECIMAL(23,8)"
TOTAL = "DECIMAL(38,8)"


def times(amount: str, factor: str) -> str:
    """Build SQL for an exact product, rounded half away from zero to 8 decimal places."""
    return f"round(({amount})::{AMOUNT} * {factor}, 8)::{AMOUNT}"


def account_version_sql(account_col: str, date_col: str) -> str:
    """Build a lateral subquery that selects the account version effective on ``date_col``."""
    return f"""LATERAL (
        SELECT * FROM md_account_d version
        WHERE version.account_rk = {account_col} AND {date_col} BETWEEN version.data_actual_date AND version.data_actual_end_date
        ORDER BY version.data_actual_date DESC LIMIT 1)"""


def exchange_rate_sql(currency_col: str, date_col: str) -> str:
    """Build a lateral subquery that selects the exchange rate effective on ``date_col``."""
    return f"""LATERAL (
        SELECT fx.reduced_cource, fx.data_actual_date AS rate_start FROM md_exchange_rate_d fx
        WHERE fx.currency_rk = {currency_col} AND {date_col} BETWEEN fx.data_actual_date AND fx.data_actual_end_date
        ORDER BY fx.data_actual_date DESC LIMIT 1)"""


def valid_accounts_sql(as_of_date: str) -> str:
    """Build a subquery that selects the version of each account effective on ``as_of_date``."""
    return f"""(
        SELECT * FROM md_account_d WHERE DATE '{as_of_date}' BETWEEN data_actual_date AND data_actual_end_date
        QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1)"""


def calendar_sql(first: str, last: str) -> str:
    return f"(SELECT day::DATE AS on_date FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) s(day))"


def turnover(first: str, last: str, postings: str = "ft_posting_f") -> str:
    return f"""
    SELECT t.on_date, t.account_rk,
           t.credit::{AMOUNT} AS credit_amount,
           {times("t.credit", "coalesce(r.reduced_cource, 1)")} AS credit_amount_rub,
           t.debit::{AMOUNT} AS debet_amount,
           {times("t.debit", "coalesce(r.reduced_cource, 1)")} AS debet_amount_rub
    FROM (
        SELECT oper_date AS on_date, account_rk,
               coalesce(c.total, CASE WHEN d.legs > 0 THEN 0 END) AS credit,
               coalesce(d.total, CASE WHEN c.legs > 0 THEN 0 END) AS debit
        FROM (SELECT oper_date, credit_account_rk AS account_rk, sum(credit_amount) AS total, count(*) AS legs
              FROM {postings} GROUP BY ALL) c
        FULL JOIN (SELECT oper_date, debet_account_rk AS account_rk, sum(debet_amount) AS total, count(*) AS legs
                   FROM {postings} GROUP BY ALL) d USING (oper_date, account_rk)
        WHERE oper_date BETWEEN DATE '{first}' AND DATE '{last}') t
    JOIN {account_version_sql("t.account_rk", "t.on_date")} a ON true
    LEFT JOIN {exchange_rate_sql("a.currency_rk", "t.on_date")} r ON true"""


SEED_BALANCES = f"""
    SELECT b.on_date, b.account_rk, b.balance_out,
           {times("b.balance_out", "coalesce(r.reduced_cource, 1)")} AS balance_out_rub
    FROM ft_balance_f b LEFT JOIN {exchange_rate_sql("b.currency_rk", "b.on_date")} r ON true
    WHERE b.on_date = DATE '2017-12-31'"""

_REPORT_MEASURES = ", ".join(
    f"coalesce(sum({measure}_rub) FILTER (currency_class IN ({currency_classes})), 0)::{AMOUNT} AS {section}_{suffix}"
    for section, measure in zip(
        REPORT_SECTIONS, ("opening", "debit", "credit", "closing")
    )
    for suffix, currency_classes in (
        ("rub", "'RUB'"),
        ("val", "'VAL'"),
        ("total", "'RUB', 'VAL'"),
    )
)


def with_mart_ctes(
    query: str, last: str = "2018-01-31", postings: str = "ft_posting_f"
) -> str:
    """Prepend the ``turnover``, ``mart``, ``balances``, ``account_days``, ``sheet`` and ``report`` CTEs to ``query``.

    ``mart`` contains the rows of ``balances`` plus those of the opening snapshot date.
    """
    return f"""
    WITH RECURSIVE
    turnover AS MATERIALIZED ({turnover("2018-01-01", last, postings)}),
    account_days AS MATERIALIZED (
        SELECT d.on_date, a.*, CASE WHEN a.char_type = chr(1040) THEN 1 ELSE -1 END AS direction
        FROM {calendar_sql("2018-01-01", last)} d
        JOIN md_account_d a ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
        QUALIFY row_number() OVER (PARTITION BY a.account_rk, d.on_date ORDER BY a.data_actual_date DESC) = 1),
    changes AS MATERIALIZED (
        SELECT on_date, account_rk,
               direction * (coalesce(debet_amount, 0) - coalesce(credit_amount, 0)) AS own,
               direction * (coalesce(debet_amount_rub, 0) - coalesce(credit_amount_rub, 0)) AS rub
        FROM account_days LEFT JOIN turnover USING (on_date, account_rk)
        UNION ALL {SEED_BALANCES}),
    mart AS (
        SELECT on_date, account_rk, own::{AMOUNT} AS balance_out, rub::{AMOUNT} AS balance_out_rub
        FROM changes c
        WHERE NOT EXISTS (FROM changes p WHERE p.account_rk = c.account_rk AND p.on_date = c.on_date - 1)
        UNION ALL
        SELECT c.on_date, c.account_rk,
               (coalesce(m.balance_out, 0) + c.own)::{AMOUNT}, (coalesce(m.balance_out_rub, 0) + c.rub)::{AMOUNT}
        FROM mart m JOIN changes c ON c.account_rk = m.account_rk AND c.on_date = m.on_date + 1),
    balances AS (FROM mart WHERE on_date >= DATE '2018-01-01'),
    charted AS (
        SELECT a.on_date, a.account_rk, left(a.account_number, 5) AS ledger_account, a.char_type,
               CASE WHEN a.currency_code IN ('643', '810') THEN 'RUB' ELSE 'VAL' END AS currency_class,
               min(c.chapter) AS chapter
        FROM account_days a JOIN md_ledger_account_s c
          ON c.ledger_account = try_cast(regexp_extract(a.account_number, '^[0-9]{{5}}') AS BIGINT)
         AND a.on_date BETWEEN c.start_date AND c.end_date
        GROUP BY ALL),
    sheet AS (
        SELECT a.*,
               coalesce(o.balance_out, 0) AS opening, coalesce(o.balance_out_rub, 0) AS opening_rub,
               coalesce(t.debit, 0)::{AMOUNT} AS debit, coalesce(t.debit_rub, 0)::{AMOUNT} AS debit_rub,
               coalesce(t.credit, 0)::{AMOUNT} AS credit, coalesce(t.credit_rub, 0)::{AMOUNT} AS credit_rub,
               c.balance_out AS closing, c.balance_out_rub AS closing_rub
        FROM charted a
        JOIN mart c ON c.account_rk = a.account_rk AND c.on_date = a.on_date
        LEFT JOIN mart o ON o.account_rk = a.account_rk AND o.on_date = a.on_date - day(a.on_date)::INT
        LEFT JOIN (SELECT last_day(on_date) AS month_end, account_rk,
                          sum(debet_amount) AS debit, sum(debet_amount_rub) AS debit_rub,
                          sum(credit_amount) AS credit, sum(credit_amount_rub) AS credit_rub
                   FROM turnover GROUP BY ALL) t ON t.account_rk = a.account_rk AND t.month_end = a.on_date
        WHERE a.on_date = last_day(a.on_date)),
    report AS (
        SELECT date_trunc('month', on_date)::DATE AS from_date, on_date AS to_date, min(chapter) AS chapter,
               ledger_account, min(char_type) AS characteristic, {_REPORT_MEASURES}
        FROM sheet GROUP BY on_date, ledger_account)
    {query}"""


TURNOVER_BACKFILL = turnover("2018-01-01", "2018-01-31")
DAILY_TURNOVER = turnover("2018-01-15", "2018-01-15")
BALANCE_BACKFILL = with_mart_ctes("SELECT * FROM balances")
DAILY_BALANCE = with_mart_ctes("SELECT * FROM balances", last="2018-01-01")
TRIAL_BALANCE = with_mart_ctes("SELECT * FROM report")
QUARTER_TRIAL_BALANCES = with_mart_ctes("SELECT * FROM report", last="2018-03-31")

BUILD_MARTS = with_mart_ctes(f"""
    SELECT on_date, coalesce(t.n, 0) AS turnover_rows,
           coalesce(t.debit, 0)::{TOTAL} AS debet_rub, coalesce(t.credit, 0)::{TOTAL} AS credit_rub,
           coalesce(b.n, 0) AS balance_rows, coalesce(b.balance, 0)::{TOTAL} AS balance_rub
    FROM {calendar_sql("2017-12-31", "2018-01-31")}
    LEFT JOIN (SELECT on_date, count(*) AS n, sum(debet_amount_rub) AS debit, sum(credit_amount_rub) AS credit
               FROM turnover GROUP BY ALL) t USING (on_date)
    LEFT JOIN (SELECT on_date, count(*) AS n, sum(balance_out_rub) AS balance
               FROM mart GROUP BY ALL) b USING (on_date)""")
