"""DuckDB reference SQL for the analysis queries, based on one balance row per account and day."""

from saldo.queries.marts_sql import (
    AMOUNT,
    TOTAL,
    with_mart_ctes,
    exchange_rate_sql,
    times,
)
from saldo.queries.registers_sql import CHART_AT_MONTH_END
from saldo.tables import REPORT_SECTIONS


def _mean(balance_col: str) -> str:
    """Build SQL for the exact mean, rounded half away from zero to 2 decimal places using integer arithmetic."""
    scaled_sum = f"(abs(sum({balance_col})) * 100000000)::HUGEINT"
    mean_kopecks = f"sign(sum({balance_col})) * (({scaled_sum} + 500000 * count(*)) // (1000000 * count(*)))"
    return f"(({mean_kopecks})::DECIMAL(30,0) * 0.01)::DECIMAL(23,2)"


def _roll_forward_sql(currency_class: str) -> str:
    return f"""
    SELECT ledger_account, '{currency_class.upper()}' AS currency_class, balance_in_{currency_class} AS opening,
           turn_deb_{currency_class} AS debit, turn_cre_{currency_class} AS credit, balance_out_{currency_class} AS closing,
           (opening + if(characteristic = chr(1040), debit - credit, credit - debit))::{TOTAL} AS expected_closing,
           (closing - expected_closing)::{TOTAL} AS difference, difference = 0 AS balanced
    FROM report"""


def _subtotal_sql(
    level: str, chapter: str = "NULL", section: str = "NULL", ledger1: str = "NULL"
) -> str:
    sum_exprs = ", ".join(
        f"sum({name}_total)::{TOTAL} AS {name}_total" for name in REPORT_SECTIONS
    )
    return f"""
    SELECT '{level}' AS level, {chapter} AS chapter, {section} AS section_number, {ledger1} AS ledger1_account,
           count(*) AS ledger_accounts, {sum_exprs}
    FROM report r JOIN {CHART_AT_MONTH_END} c ON c.ledger_account = r.ledger_account::BIGINT
    GROUP BY 1, 2, 3, 4"""


DISTINCT_ACCOUNTS = with_mart_ctes("""
    SELECT on_date AS to_date, account_rk, ledger_account, chapter, char_type, currency_class
    FROM charted WHERE on_date = DATE '2018-01-31'""")

OPENING_BALANCES = with_mart_ctes(
    "SELECT from_date, ledger_account, COLUMNS('^balance_in') FROM report"
)
PERIOD_TURNOVERS = with_mart_ctes(
    "SELECT from_date, ledger_account, COLUMNS('^turn_') FROM report"
)
CLOSING_BALANCES = with_mart_ctes(
    "SELECT from_date, ledger_account, COLUMNS('^balance_out') FROM report"
)

ACCOUNT_TURNOVER_SHEET = with_mart_ctes("""
    SELECT account_rk, ledger_account, currency_class, opening, debit, credit, closing,
           opening_rub, debit_rub, credit_rub, closing_rub
    FROM sheet""")

ROLL_FORWARD_CHECK = with_mart_ctes(
    f"{_roll_forward_sql('rub')} UNION ALL {_roll_forward_sql('val')}"
)

TRIAL_BALANCE_ROLLUP = with_mart_ctes(
    " UNION ALL ".join(
        [
            _subtotal_sql(
                "ledger1", "c.chapter", "c.section_number", "c.ledger1_account"
            ),
            _subtotal_sql("section", "c.chapter", "c.section_number"),
            _subtotal_sql("chapter", "c.chapter"),
            _subtotal_sql("total"),
        ]
    )
)

BALANCES_LOST_AT_CLOSURE = with_mart_ctes(
    """
    SELECT account_rk, on_date AS last_date, balance_out, balance_out_rub,
           (SELECT min(n.on_date) FROM mart n WHERE n.account_rk = m.account_rk AND n.on_date > m.on_date) AS resumed_on
    FROM mart m
    WHERE on_date < DATE '2018-01-31' AND (balance_out <> 0 OR balance_out_rub <> 0)
      AND NOT EXISTS (FROM mart n WHERE n.account_rk = m.account_rk AND n.on_date = m.on_date + 1)"""
)

SNAPSHOT_RECONCILIATION = with_mart_ctes(
    f"""
    SELECT on_date, account_rk, s.balance_out AS snapshot_balance, b.balance_out AS mart_balance,
           (coalesce(b.balance_out, 0) - coalesce(s.balance_out, 0))::{TOTAL} AS difference
    FROM ft_balance_f s LEFT JOIN balances b USING (on_date, account_rk)
    WHERE last_day(on_date) = DATE '2018-01-31' AND (mart_balance IS NULL OR difference <> 0)"""
)

CLOSING_SNAPSHOT_CHECK = with_mart_ctes(
    f"""
    SELECT on_date, account_rk, s.balance_out AS snapshot_balance, b.balance_out AS mart_balance,
           (coalesce(b.balance_out, 0) - coalesce(s.balance_out, 0))::{TOTAL} AS difference
    FROM closing_snapshots s LEFT JOIN balances b USING (on_date, account_rk)
    WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31' AND (mart_balance IS NULL OR difference <> 0)""",
    last="2018-03-31",
)

NEGATIVE_BALANCE_SPELLS = with_mart_ctes("""
    SELECT account_rk, min(on_date) AS start_date, max(on_date) AS end_date, count(*)::INT AS days,
           min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_date
    FROM (SELECT *, on_date - row_number() OVER (PARTITION BY account_rk ORDER BY on_date)::INT AS spell
          FROM balances WHERE balance_out < 0)
    GROUP BY account_rk, spell""")

AVERAGE_DAILY_BALANCES = with_mart_ctes(f"""
    SELECT account_rk, count(*)::INT AS days,
           {_mean("balance_out")} AS average_balance, {_mean("balance_out_rub")} AS average_balance_rub,
           min(balance_out) AS min_balance, max(balance_out) AS max_balance
    FROM balances GROUP BY account_rk""")

DAILY_LEDGER_BALANCES = with_mart_ctes(f"""
    SELECT on_date, ledger_account, count(*) AS accounts,
           sum(if(currency_class = 'RUB', balance_out_rub, 0))::{TOTAL} AS balance_rub,
           sum(if(currency_class = 'VAL', balance_out_rub, 0))::{TOTAL} AS balance_val,
           sum(balance_out_rub)::{TOTAL} AS balance_total
    FROM balances JOIN charted USING (on_date, account_rk) GROUP BY ALL""")

DAILY_CURRENCY_POSITION = with_mart_ctes(f"""
    SELECT on_date, currency_rk, count(*) AS accounts,
           sum(if(direction = 1, balance_out, 0))::{TOTAL} AS assets,
           sum(if(direction = -1, balance_out, 0))::{TOTAL} AS liabilities,
           sum(direction * balance_out)::{TOTAL} AS net_position
    FROM balances JOIN account_days USING (on_date, account_rk) GROUP BY ALL""")

REVALUATION_DIFFERENCES = with_mart_ctes(f"""
    SELECT b.account_rk, a.currency_rk, b.balance_out, b.balance_out_rub AS booked_rub, r.reduced_cource AS rate,
           {times("b.balance_out", "r.reduced_cource")} AS revalued_rub,
           (revalued_rub - booked_rub)::{AMOUNT} AS difference
    FROM balances b JOIN account_days a USING (on_date, account_rk)
    LEFT JOIN {exchange_rate_sql("a.currency_rk", "b.on_date")} r ON true
    WHERE b.on_date = DATE '2018-01-31' AND a.currency_code NOT IN ('643', '810')""")

TOP_ACCOUNTS_PER_LEDGER = with_mart_ctes(f"""
    SELECT ledger_account,
           row_number() OVER (PARTITION BY ledger_account ORDER BY turnover_rub DESC, account_rk)::INT AS place,
           account_rk, turnover_rub,
           turnover_rub::DOUBLE / nullif(sum(turnover_rub) OVER (PARTITION BY ledger_account), 0)::DOUBLE AS share
    FROM (SELECT left(a.account_number, 5) AS ledger_account, a.account_rk,
                 sum(coalesce(debet_amount_rub, 0) + coalesce(credit_amount_rub, 0))::{TOTAL} AS turnover_rub
          FROM turnover t JOIN account_days a ON a.account_rk = t.account_rk AND a.on_date = DATE '2018-01-31'
          GROUP BY ALL)
    QUALIFY place <= 5""")
