"""DuckDB SQL reference implementations of the register queries."""

from saldo.queries.marts_sql import (
    TOTAL,
    valid_accounts_sql,
    calendar_sql,
    account_version_sql,
)

CHART_AT_MONTH_END = """(
    SELECT * FROM md_ledger_account_s WHERE DATE '2018-01-31' BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1)"""

_CURRENCIES_AT_MONTH_END = """(
    SELECT * FROM md_currency_d WHERE DATE '2018-01-31' BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY currency_rk ORDER BY data_actual_date DESC) = 1)"""

_INTERVALS_CTE = """
    WITH intervals AS (
        FROM (SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
              UNION ALL SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
              UNION ALL SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date
                        FROM md_exchange_rate_d
              UNION ALL SELECT 'md_ledger_account_s', ledger_account, start_date, end_date FROM md_ledger_account_s
             ) t(table_name, entity_id, since, until)
        WHERE since <= until)"""

PREVIEW_ACCOUNTS = """
    SELECT row_number() OVER (ORDER BY account_rk, data_actual_date)::INT AS row_no, *
    FROM md_account_d QUALIFY row_no <= 30"""

ACCOUNTS_ON_DATE = f"""
    SELECT a.account_rk, a.data_actual_date AS version_start, a.account_number,
           left(a.account_number, 5) AS ledger_account, a.char_type, a.currency_rk, a.currency_code,
           if(a.currency_code IN ('643', '810'), 'RUB', 'VAL') AS currency_class, c.code_iso_char
    FROM {valid_accounts_sql("2018-01-31")} a LEFT JOIN {_CURRENCIES_AT_MONTH_END} c USING (currency_rk)"""

ACCOUNT_REFERENCE_CHECK = f"""
    FROM (
        SELECT a.account_rk, unnest([
                   CASE WHEN a.prefix IS NULL THEN 'bad_prefix' END,
                   CASE WHEN a.prefix IS NOT NULL AND l.ledger_account IS NULL THEN 'no_chart_row' END,
                   CASE WHEN l.characteristic <> a.char_type THEN 'type_differs' END,
                   CASE WHEN a.char_type NOT IN (chr(1040), chr(1055)) THEN 'unknown_type' END,
                   CASE WHEN c.currency_rk IS NULL THEN 'no_currency_row' END,
                   CASE WHEN replace(c.currency_code, '810', '643') <> replace(a.currency_code, '810', '643')
                        THEN 'code_differs' END]) AS issue,
               a.account_number
        FROM (SELECT *, try_cast(regexp_extract(account_number, '^[0-9]{{5}}') AS BIGINT) AS prefix
              FROM {valid_accounts_sql("2018-01-31")}) a
        LEFT JOIN {CHART_AT_MONTH_END} l ON l.ledger_account = a.prefix
        LEFT JOIN {_CURRENCIES_AT_MONTH_END} c ON c.currency_rk = a.currency_rk)
    WHERE issue IS NOT NULL"""

ACCOUNT_VERSION_CHANGES = " UNION ALL ".join(
    f"""
    SELECT n.account_rk, n.data_actual_date AS changed_on, '{name}' AS attribute,
           o.{name}::VARCHAR AS old_value, n.{name}::VARCHAR AS new_value
    FROM md_account_d n
    ASOF LEFT JOIN md_account_d o ON n.account_rk = o.account_rk AND n.data_actual_date > o.data_actual_date
    WHERE coalesce(o.{name}, n.{name}) <> n.{name}"""
    for name in ("account_number", "char_type", "currency_rk", "currency_code")
)

COMPACT_ACCOUNT_VERSIONS = f"""
    WITH turning_points AS (
        SELECT account_rk, data_actual_date AS since FROM md_account_d
        UNION SELECT account_rk, data_actual_end_date + 1 FROM md_account_d),
    states AS (
        SELECT p.*, a.account_number, a.char_type, a.currency_rk, a.currency_code,
               [a.account_number, a.char_type, a.currency_rk::VARCHAR, a.currency_code] AS state
        FROM turning_points p LEFT JOIN {account_version_sql("p.account_rk", "p.since")} a ON true),
    changes AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_rk ORDER BY since))
    SELECT since AS data_actual_date, lead(since) OVER (PARTITION BY account_rk ORDER BY since) - 1
           AS data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
    FROM changes QUALIFY account_number IS NOT NULL"""

VALIDITY_OVERLAPS = f"""{_INTERVALS_CTE}
    SELECT table_name, entity_id, a.since AS first_start, b.since AS second_start,
           least(a.until, b.until) AS overlap_end, (overlap_end - second_start + 1)::INT AS overlap_days
    FROM intervals a JOIN intervals b USING (table_name, entity_id)
    WHERE a.since < b.since AND b.since <= a.until"""

VALIDITY_GAPS = f"""{_INTERVALS_CTE}
    SELECT table_name, entity_id, a.until + 1 AS gap_start, min(b.since) - 1 AS gap_end,
           (min(b.since) - a.until - 1)::INT AS gap_days
    FROM intervals a JOIN intervals b USING (table_name, entity_id)
    WHERE b.until > a.until
    GROUP BY table_name, entity_id, a.until HAVING gap_days > 0"""

DAILY_RATE_CALENDAR = f"""
    SELECT d.on_date, c.currency_rk, count(r.currency_rk) OVER same_day AS matches, r.data_actual_date AS rate_start,
           coalesce(r.reduced_cource, 1)::DECIMAL(14,8) AS rate, r.reduced_cource IS NULL AS is_default
    FROM {calendar_sql("2017-12-31", "2018-03-31")} d
    JOIN (SELECT currency_rk FROM md_currency_d UNION SELECT currency_rk FROM md_exchange_rate_d
          UNION SELECT currency_rk FROM md_account_d) c ON true
    LEFT JOIN md_exchange_rate_d r
      ON r.currency_rk = c.currency_rk AND d.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    WINDOW same_day AS (PARTITION BY d.on_date, c.currency_rk)
    QUALIFY r.data_actual_date IS NOT DISTINCT FROM max(r.data_actual_date) OVER same_day"""

SNAPSHOT_DAILY_CHANGE = f"""
    SELECT b.on_date, b.account_rk, b.balance_out, p.on_date IS NOT NULL AS has_previous,
           p.balance_out AS previous_balance,
           if(has_previous, coalesce(b.balance_out, 0) - coalesce(p.balance_out, 0), NULL)::{TOTAL} AS balance_change
    FROM ft_balance_f b LEFT JOIN ft_balance_f p ON p.account_rk = b.account_rk AND p.on_date = b.on_date - 1"""

SNAPSHOT_MISMATCHES = f"""
    SELECT account_rk,
           CASE WHEN b.on_date IS NULL THEN 'no_snapshot'
                WHEN b.account_rk NOT IN (SELECT account_rk FROM md_account_d) THEN 'unknown_account'
                WHEN a.account_rk IS NULL THEN 'not_valid'
                WHEN b.currency_rk IS DISTINCT FROM a.currency_rk THEN 'currency_differs'
                WHEN b.balance_out IS NULL THEN 'null_balance' END AS issue,
           b.balance_out, b.currency_rk AS snapshot_currency_rk, a.currency_rk AS account_currency_rk
    FROM (FROM ft_balance_f WHERE on_date = DATE '2017-12-31') b
    FULL JOIN {valid_accounts_sql("2018-01-01")} a USING (account_rk)
    WHERE issue IS NOT NULL"""
