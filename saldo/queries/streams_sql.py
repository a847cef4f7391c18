"""DuckDB SQL reference implementations of the streaming queries, whose final results must match a full batch run."""

from saldo.queries.account_feed_sql import (
    clean_feed_sql,
    parse_date_sql,
    deduplicate_feed_sql,
)
from saldo.queries.marts_sql import with_mart_ctes, turnover
from saldo.queries.restatement_sql import RESTATED_REPORT

_DISTINCT_ENTRIES = "(SELECT DISTINCT *, make_timestamp(epoch_us(booked_at)) AS booked_utc FROM late_postings)"
_CLEAN_FEED = clean_feed_sql(
    data_actual_date=parse_date_sql("data_actual_date", 0),
    data_actual_end_date=parse_date_sql("data_actual_end_date", 1),
)

STREAM_DAILY_TURNOVER = turnover("0001-01-01", "9999-12-31")

STREAM_MONTH_END_BALANCES = with_mart_ctes(
    "SELECT * EXCLUDE (on_date) FROM balances WHERE on_date = DATE '2018-01-31'"
)

STREAM_TRIAL_BALANCE = RESTATED_REPORT

STREAM_DEDUPE_LATE_POSTINGS = f"""
    SELECT * EXCLUDE (booked_utc), (booked_utc::DATE - oper_date)::INT AS days_late FROM {_DISTINCT_ENTRIES}"""

STREAM_BACKDATING_MONITOR = f"""
    SELECT to_timestamp(epoch(date_trunc('hour', booked_utc))) AS window_start, count(*) AS entries,
           count(*) FILTER (last_day(oper_date) < booked_utc::DATE) AS prior_month_entries,
           min(oper_date) AS oldest_oper_date
    FROM {_DISTINCT_ENTRIES} GROUP BY ALL"""

STREAM_UPSERT_ACCOUNTS = f"""
    WITH incoming AS MATERIALIZED (
        SELECT * EXCLUDE (line_no, copies), line_no AS source_line_no FROM ({deduplicate_feed_sql(_CLEAN_FEED)}))
    FROM incoming
    UNION ALL SELECT *, NULL FROM md_account_d ANTI JOIN incoming USING (account_rk, data_actual_date)"""
