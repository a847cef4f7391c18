"""DuckDB SQL reference implementations of the filed report queries."""

from saldo.queries.marts_sql import TOTAL, times
from saldo.tables import REPORT, REPORT_MEASURES

NUMBERED_ARCHIVE = "SELECT row_number() OVER (ORDER BY ledger_account, from_date) AS row_no, * FROM f101_archive"


def _csv_field_sql(name: str) -> str:
    text = f"{name}::VARCHAR"
    if name in REPORT_MEASURES:
        decimals = f"coalesce(nullif(rtrim(split_part({text}, '.', 2), '0'), ''), '0')"
        return f"CASE WHEN {name} IS NULL THEN '' ELSE split_part({text}, '.', 1) || ',' || {decimals} END"
    return rf"""CASE WHEN regexp_matches({text}, '[;"\r\n]') THEN '"' || replace({text}, '"', '""') || '"'
                     ELSE coalesce({text}, '') END"""


def _edited_measure_sql(row_no: int, measure: str, factor: str) -> str:
    return f"CASE WHEN row_no = {row_no} THEN {times(measure, factor)} ELSE {measure} END AS {measure}"


def _adjusted_measure_sql(measure: str) -> str:
    factor = f"""coalesce((
        SELECT factor FROM f101_adjustments j
        WHERE j.from_date = a.from_date AND j.ledger_account = a.ledger_account
          AND j.measure_name = '{measure}' AND j.factor IS NOT NULL
        ORDER BY adjustment_id DESC LIMIT 1), 1.0)"""
    return f"{times(measure, factor)} AS {measure}"


EXPORT_REPORT = f"""
    SELECT 1::BIGINT AS line_no, '{";".join(REPORT.columns)}' AS line_text
    UNION ALL
    SELECT row_no + 1, concat_ws(';', {", ".join(map(_csv_field_sql, REPORT.columns))}) FROM ({NUMBERED_ARCHIVE})"""

REPORT_ROUND_TRIP = f"""
    SELECT * EXCLUDE (row_no) REPLACE (
        nullif(chapter, '') AS chapter,
        nullif(ledger_account, '') AS ledger_account,
        nullif(characteristic, '') AS characteristic,
        {_edited_measure_sql(1, "balance_out_rub", "1.1")},
        {_edited_measure_sql(1, "balance_out_val", "0.9")},
        {_edited_measure_sql(2, "turn_deb_rub", "1.05")},
        {_edited_measure_sql(2, "turn_cre_rub", "0.95")})
    FROM ({NUMBERED_ARCHIVE})"""

APPLY_REPORT_ADJUSTMENTS = f"SELECT * REPLACE ({', '.join(map(_adjusted_measure_sql, REPORT_MEASURES))}) FROM f101_archive a"

ADJUSTMENT_OUTCOMES = f"""
    SELECT j.*,
           CASE WHEN j.from_date IS NULL OR j.ledger_account IS NULL OR measure_name IS NULL OR factor IS NULL
                THEN 'incomplete'
                WHEN measure_name NOT IN {REPORT_MEASURES} THEN 'unknown_measure'
                WHEN a.from_date IS NULL THEN 'unknown_row'
                WHEN count(factor) OVER (PARTITION BY j.from_date, j.ledger_account, measure_name
                                         ORDER BY adjustment_id DESC) > 1 THEN 'superseded'
                ELSE 'applied' END AS outcome
    FROM f101_adjustments j
    LEFT JOIN f101_archive a ON a.from_date = j.from_date AND a.ledger_account = j.ledger_account"""

REPORT_DIFF = f"""
    SELECT from_date, ledger_account, o.balance_out_rub AS original_balance, m.balance_out_rub AS modified_balance,
           round(m.balance_out_rub - o.balance_out_rub, 2)::DECIMAL(23,2) AS difference
    FROM f101_archive o JOIN ({APPLY_REPORT_ADJUSTMENTS}) m USING (from_date, ledger_account)
    WHERE o.balance_out_rub <> m.balance_out_rub"""

REPORT_CONTINUITY_CHECK = f"""
    SELECT a.ledger_account, a.from_date,
           CASE WHEN p.to_date + 1 <> a.from_date THEN 'period_break' ELSE 'balance_break' END AS issue,
           p.to_date AS previous_to_date, coalesce(p.balance_out_total, 0) AS previous_closing,
           coalesce(a.balance_in_total, 0) AS opening, (opening - previous_closing)::{TOTAL} AS difference
    FROM f101_archive a ASOF JOIN f101_archive p ON a.ledger_account = p.ledger_account AND a.from_date > p.from_date
    WHERE issue = 'period_break' OR difference <> 0"""
