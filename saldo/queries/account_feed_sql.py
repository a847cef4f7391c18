"""DuckDB SQL equivalents of the account feed queries."""

from saldo.tables import ACCOUNTS

# Supported date formats as (regex, strptime format) pairs, in order of preference.
_DATE_FORMATS = (
    (r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y"),
    (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
)
_COLUMNS = ", ".join(ACCOUNTS.columns)


def parse_date_sql(column: str, format_index: int) -> str:
    regex, date_format = _DATE_FORMATS[format_index]
    return f"CASE WHEN regexp_full_match({column}, '{regex}') THEN try_strptime({column}, '{date_format}')::DATE END"


def _detect_and_parse_date_sql(column: str) -> str:
    parse_exprs = [
        parse_date_sql(column, format_index)
        for format_index in range(len(_DATE_FORMATS))
    ]
    when_clauses = " ".join(
        f"WHEN (SELECT count({expr}) FROM account_feed) > 0 THEN {expr}"
        for expr in parse_exprs
    )
    return f"CASE {when_clauses} END"


def _parse_integer_sql(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, ' *-?\d+ *') THEN try_cast({column} AS BIGINT) END"


_CURRENCY_CODE_SQL = r"""CASE WHEN coalesce(currency_code, '') = '' THEN '0'
                 WHEN regexp_full_match(currency_code, ' *\d+([.,]\d+)? *')
                 THEN coalesce(nullif(left(ltrim(regexp_extract(currency_code, '\d+'), '0'), 3), ''), '0') END"""

_COLUMN_PARSERS = {
    "data_actual_date": _detect_and_parse_date_sql("data_actual_date"),
    "data_actual_end_date": _detect_and_parse_date_sql("data_actual_end_date"),
    "account_rk": _parse_integer_sql("account_rk"),
    "account_number": "nullif(account_number, '')",
    "char_type": "nullif(left(char_type, 30), '')",
    "currency_rk": _parse_integer_sql("currency_rk"),
    "currency_code": _CURRENCY_CODE_SQL,
}


def clean_feed_sql(**date_parsers: str) -> str:
    parsers = {**_COLUMN_PARSERS, **date_parsers}
    for name in ACCOUNTS.date_columns:
        parsers[name] = f"coalesce({parsers[name]}, DATE '2018-01-01')"
    not_null_condition = " AND ".join(f"{name} IS NOT NULL" for name in parsers)
    select_list = ", ".join(f"{parser} AS {name}" for name, parser in parsers.items())
    return f"""
    SELECT *, {not_null_condition} AND length(account_number) <= 20 AS is_valid
    FROM (SELECT line_no, {select_list} FROM account_feed)"""


def deduplicate_feed_sql(cleaned_sql: str) -> str:
    return f"""
    SELECT {_COLUMNS}, line_no, count(*) OVER same_key AS copies FROM ({cleaned_sql}) WHERE is_valid
    WINDOW same_key AS (PARTITION BY account_rk, data_actual_date)
    QUALIFY line_no = max(line_no) OVER same_key"""


def _violation_sql(column: str, rule: str, condition: str) -> str:
    return f"""
    SELECT line_no, '{column}' AS column_name, '{rule}' AS rule_name, raw.{column} AS raw_value
    FROM account_feed raw JOIN clean USING (line_no) WHERE {condition}"""


CLEAN_ACCOUNT_FEED = clean_feed_sql()
ACCOUNT_FEED_KEEP_LAST = deduplicate_feed_sql(CLEAN_ACCOUNT_FEED)

ACCOUNT_FEED_VIOLATIONS = f"WITH clean AS MATERIALIZED ({CLEAN_ACCOUNT_FEED})" + " UNION ALL ".join(
    [
        *(
            _violation_sql(name, "not_null", f"coalesce(raw.{name}, '') = ''")
            for name in ("account_rk", "account_number", "char_type", "currency_rk")
        ),
        *(
            _violation_sql(
                name, "not_a_number", f"raw.{name} <> '' AND clean.{name} IS NULL"
            )
            for name in ("account_rk", "currency_rk", "currency_code")
        ),
        _violation_sql("account_number", "too_long", "length(raw.account_number) > 20"),
        _violation_sql(
            "account_rk",
            "duplicate_key",
            "clean.account_rk IS NOT NULL"
            " QUALIFY count(*) OVER (PARTITION BY clean.account_rk, clean.data_actual_date) > 1",
        ),
    ]
)

ACCOUNT_FEED_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count(text) AS missing_values,
           count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length,
           arg_min(text, line_no) AS first_value, count(text) FILTER (parsed IS NULL) AS unreadable_values
    FROM (SELECT line_no, nullif({name}, '') AS text, {parser} AS parsed FROM account_feed)"""
    for name, parser in _COLUMN_PARSERS.items()
)

UPSERT_ACCOUNTS = f"""
    WITH incoming AS MATERIALIZED (SELECT {_COLUMNS} FROM ({ACCOUNT_FEED_KEEP_LAST}))
    SELECT *, 'inserted' AS action FROM incoming ANTI JOIN md_account_d USING (account_rk, data_actual_date)
    UNION ALL SELECT *, 'kept' FROM md_account_d ANTI JOIN incoming USING (account_rk, data_actual_date)
    UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM md_account_d)
    UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM md_account_d)
                                  SEMI JOIN md_account_d USING (account_rk, data_actual_date)"""
