"""Validation checks for queries with no single expected result: approximations, ML models and audit IDs.

Each public function validates the query of the same name, given its result as an Arrow table and its input directory.
"""

import math
import tempfile
from bisect import bisect_left, bisect_right

import numpy as np

from saldo.queries import marts_sql
from saldo.queries.marts_sql import TOTAL, valid_accounts_sql, calendar_sql
from saldo.queries.postings_sql import (
    POSTING_LEGS,
    POSTING_JOURNAL,
    ACCOUNT_VERSIONS_CTE,
)
from tests import brute_force
from tests.builders import write_tables
from tests.compare import assert_same_table, to_sorted_rows, run_sql


def _pair_with_exact_values(result, data_dir, sql):
    """Return (estimate, exact) pairs from the last column, after asserting that all other columns match exactly."""
    expected = run_sql(data_dir, sql)
    assert (
        result.schema.names == expected.schema.names
        and result.schema.types == expected.schema.types
    )
    assert [row[:-1] for row in to_sorted_rows(result)] == [
        row[:-1] for row in to_sorted_rows(expected)
    ]
    return [
        (actual_row[-1], expected_row[-1])
        for actual_row, expected_row in zip(
            to_sorted_rows(result), to_sorted_rows(expected)
        )
    ]


def _is_within_tolerance(estimate, exact, share, abs_tol):
    return abs(estimate - exact) <= max(share * exact, abs_tol)


def files_to_trial_balance(result, data_dir):
    with tempfile.TemporaryDirectory() as detail_dir:
        write_tables(detail_dir, brute_force.compute_expected_detail_tables(data_dir))
        assert_same_table(result, run_sql(detail_dir, marts_sql.TRIAL_BALANCE))


def run_audit(result, data_dir):
    steps, log_ids, processes, statuses, counts = zip(*to_sorted_rows(result))
    ((previous_max_log_id,),) = to_sorted_rows(
        run_sql(data_dir, "SELECT coalesce(max(log_id), 0) FROM etl_logs")
    )
    assert steps == (1, 2, 3, 4) and set(statuses) == {"SUCCESS"}
    assert previous_max_log_id < log_ids[0] < log_ids[1] < log_ids[2] < log_ids[3]
    assert processes == (
        "seed_balances",
        "fill_account_turnover_f",
        "fill_account_balance_f",
        "fill_f101_round_f",
    )
    assert list(counts) == brute_force.compute_expected_audit_counts(data_dir)


def approx_active_accounts(result, data_dir):
    sql = " UNION ALL ".join(
        f"""SELECT '{grain}' AS grain, date_trunc('{grain}', oper_date)::DATE AS period_start,
                   count(*) // 2 AS postings, count(DISTINCT account_rk) AS active_accounts
            FROM {POSTING_LEGS} GROUP BY period_start"""
        for grain in ("day", "week", "month")
    )
    assert all(
        _is_within_tolerance(*pair, 0.05, 2)
        for pair in _pair_with_exact_values(result, data_dir, sql)
    )


def approx_counterparties(result, data_dir):
    sql = f"""SELECT account_rk, count(*) AS postings, count(DISTINCT other_account_rk) AS counterparties
              FROM {POSTING_LEGS} WHERE account_rk <> other_account_rk GROUP BY ALL"""
    pairs = _pair_with_exact_values(result, data_dir, sql)
    assert all(
        estimate >= 1 and _is_within_tolerance(estimate, exact, 0.25, 5)
        for estimate, exact in pairs
    )
    assert sum(_is_within_tolerance(*pair, 0.1, 2) for pair in pairs) >= 0.99 * len(
        pairs
    )


def approx_amount_quantiles(result, data_dir):
    sql = f"""{ACCOUNT_VERSIONS_CTE}
        SELECT date_trunc('month', oper_date)::DATE, currency_rk, list(amount ORDER BY amount)
        FROM {POSTING_LEGS} JOIN versions USING (oper_date, account_rk)
        WHERE side = 'debit' AND amount IS NOT NULL GROUP BY ALL"""
    for actual_row, (*group_key, amounts) in zip(
        to_sorted_rows(result), to_sorted_rows(run_sql(data_dir, sql)), strict=True
    ):
        count, estimates = len(amounts), list(actual_row[3:])
        assert actual_row[:3] == (*group_key, count) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def approx_busiest_accounts(result, data_dir):
    counts = run_sql(
        data_dir, f"SELECT side, account_rk, count(*) FROM {POSTING_LEGS} GROUP BY ALL"
    )
    exact = {(side, account): count for side, account, count in to_sorted_rows(counts)}
    estimated = {
        (side, account): count for side, account, count in to_sorted_rows(result)
    }
    total = sum(exact.values()) / 2
    assert len(estimated) == result.num_rows
    assert all(
        key in estimated for key, count in exact.items() if count >= 0.005 * total
    )
    assert all(
        exact[key] >= 0.004 * total
        and abs(exact[key] - estimated[key]) <= 0.001 * total
        for key in estimated
    )


def forecast_ledger_turnover(result, data_dir):
    debits_cte = f"""WITH debits AS MATERIALIZED (
        SELECT ledger_account, oper_date AS on_date, coalesce(sum(amount_rub), 0) AS amount
        FROM ({POSTING_JOURNAL}) WHERE side = 'debit' GROUP BY ALL),
        known AS (SELECT ledger_account, count(*) AS days, sum(amount)::DOUBLE / 59 AS mean FROM debits
                  WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-02-28' GROUP BY ALL)"""
    actuals_sql = f"""{debits_cte}
        SELECT ledger_account, on_date, coalesce(amount, 0)::{TOTAL} AS actual_rub
        FROM known JOIN {calendar_sql("2018-03-01", "2018-03-31")} ON true
        LEFT JOIN debits USING (ledger_account, on_date)"""
    assert_same_table(
        result.drop_columns("forecast_rub"), run_sql(data_dir, actuals_sql)
    )
    assert all(
        math.isfinite(value) and value >= 0
        for value in result["forecast_rub"].to_pylist()
    )

    active_accounts = run_sql(
        data_dir, f"{debits_cte} FROM known WHERE days >= 20"
    ).to_pandas()
    if len(active_accounts) >= 30:
        forecasts = (
            result.to_pandas().merge(active_accounts).astype({"actual_rub": float})
        )
        forecasts["gain"] = (forecasts["actual_rub"] - forecasts["mean"]).abs() - (
            forecasts["actual_rub"] - forecasts["forecast_rub"]
        ).abs()
        assert (forecasts.groupby("ledger_account")["gain"].sum() > 0).mean() >= 0.9


def predict_quiet_accounts(result, data_dir):
    sql = f"""
        SELECT account_rk, count(*) FILTER (last_day(oper_date) = DATE '2018-02-28') AS february_legs,
               count(*) FILTER (last_day(oper_date) = DATE '2018-03-31') = 0 AS went_quiet
        FROM {valid_accounts_sql("2018-02-28")} LEFT JOIN {POSTING_LEGS} USING (account_rk) GROUP BY ALL"""
    assert_same_table(result.drop_columns("score"), run_sql(data_dir, sql))
    accounts = result.to_pandas()
    assert accounts["score"].between(0, 1).all()

    n_inactive = accounts["went_quiet"].sum()
    n_active = (~accounts["went_quiet"]).sum()

    def compute_roc_auc(scores):
        return (
            scores.rank()[accounts["went_quiet"]].sum()
            - n_inactive * (n_inactive + 1) / 2
        ) / (n_inactive * n_active)

    if min(n_inactive, n_active) >= 100:
        assert (
            compute_roc_auc(accounts["score"])
            >= compute_roc_auc(-accounts["february_legs"]) - 0.01
        )


def segment_accounts(result, data_dir):
    sql = f"""
        SELECT account_rk, count(*) FILTER (side = 'debit') AS debit_legs,
               count(*) FILTER (side = 'credit') AS credit_legs,
               count(DISTINCT oper_date) AS active_days, coalesce(avg(abs(amount)), 0) AS mean_amount
        FROM {POSTING_LEGS} GROUP BY ALL"""
    assert_same_table(result.drop_columns("segment"), run_sql(data_dir, sql))
    accounts = result.to_pandas()
    feature_cols = result.schema.names[1:-1]
    assert accounts["segment"].between(0, 5).all()
    assert (accounts.groupby(feature_cols)["segment"].nunique() == 1).all()
    if len(accounts) >= 100:
        log_features = np.log1p(accounts[feature_cols])
        scaled_features = (log_features - log_features.mean()) / log_features.std(
            ddof=0
        )
        residuals = scaled_features - scaled_features.groupby(
            accounts["segment"]
        ).transform("mean")
        assert (residuals**2).sum().sum() <= 0.35 * (scaled_features**2).sum().sum()


def score_unusual_postings(result, data_dir):
    assert_same_table(result.select(range(5)), run_sql(data_dir, "FROM ft_posting_f"))
    scores = result.select(
        ["amount_score", "counterparty_score", "weekday_score", "score"]
    ).to_pandas()
    assert np.isfinite(scores).all().all() and (scores >= 0).all().all()
    assert np.allclose(scores.pop("score"), scores.sum(axis=1))
