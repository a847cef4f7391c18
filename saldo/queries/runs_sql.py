"""DuckDB SQL reference implementations of the audit queries."""

from saldo.queries.marts_sql import calendar_sql, turnover

_AS_OF_TIMESTAMP = "TIMESTAMPTZ '2018-05-01 00:00:00+00'"

LATEST_RUN = "SELECT * FROM etl_logs WHERE log_id = (SELECT max(log_id) FROM etl_logs)"

LATEST_OPEN_RUN = """
    SELECT process_name, log_id, start_time, message, count(*) OVER process AS open_runs
    FROM etl_logs WHERE status = 'STARTED'
    WINDOW process AS (PARTITION BY process_name)
    QUALIFY log_id = max(log_id) OVER process"""

RUN_HISTORY = """
    SELECT row_number() OVER (ORDER BY start_time DESC NULLS FIRST, log_id DESC) AS row_no, *
    FROM etl_logs WHERE process_name IN ('fill_account_turnover_f', 'fill_account_balance_f')"""

RUN_STATISTICS = """
    SELECT process_name, make_timestamp(epoch_us(start_time))::DATE AS run_date, count(*) AS runs,
           count(*) FILTER (status = 'SUCCESS') AS succeeded,
           count(*) FILTER (status = 'FAILED') AS failed,
           count(*) FILTER (status = 'STARTED') AS still_open,
           coalesce(sum(rows_processed) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_processed,
           avg(duration) FILTER (status = 'SUCCESS' AND duration >= 0) AS mean_seconds,
           max(duration) FILTER (status = 'SUCCESS' AND duration >= 0) AS max_seconds
    FROM (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration FROM etl_logs)
    GROUP BY ALL"""

CLOSE_ABANDONED_RUNS = f"""
    SELECT * REPLACE (if(closed_now, {_AS_OF_TIMESTAMP}, end_time) AS end_time, if(closed_now, 'FAILED', status) AS status)
    FROM (SELECT *, status IS NOT DISTINCT FROM 'STARTED'
                    AND (start_time IS NULL OR epoch_us({_AS_OF_TIMESTAMP}) - epoch_us(start_time) > 86400000000) AS closed_now
          FROM etl_logs)"""

RESUME_TURNOVER_DAYS = rf"""
    SELECT on_date, log_id AS last_log_id, status AS last_status, coalesce(n, 0) AS rows_written
    FROM {calendar_sql("2018-01-01", "2018-03-31")}
    LEFT JOIN (SELECT try_cast(regexp_extract(message, '\d{{4}}-\d\d-\d\d') AS DATE) AS run_day, log_id, status
               FROM etl_logs WHERE process_name = 'fill_account_turnover_f'
               QUALIFY log_id = max(log_id) OVER (PARTITION BY run_day)) ON run_day = on_date
    LEFT JOIN (SELECT on_date, count(*) AS n FROM ({turnover("2018-01-01", "2018-03-31")}) GROUP BY ALL) USING (on_date)
    WHERE status IS DISTINCT FROM 'SUCCESS'"""
