"""Edge-case tests for the analysis queries, checked against hand-computed expected rows."""

from decimal import Decimal

import pytest

from saldo.queries import analysis
from saldo.tables import ACCOUNTS, POSTINGS, RATES, SNAPSHOTS
from tests.builders import make_account_row, jan, collect_sorted_rows, write_tables

MIN_AMOUNT = Decimal("0.00000001")


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, input_tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path, input_tables))
    )


def debit(day, account_rk, amount):
    return (jan(day), 99, account_rk, 0, amount)


def test_negative_balance_period_ends_at_zero_balance_validity_gap_or_month_end(run):
    input_tables = {
        ACCOUNTS: [
            make_account_row(1, last=20),
            make_account_row(1, first=22, last=40),
        ],
        SNAPSHOTS: [(jan(0), 1, 34, -5)],
        POSTINGS: [
            debit(day, 1, amount)
            for day, amount in [(2, 1), (3, -1), (5, 5), (20, -MIN_AMOUNT), (22, -3)]
        ],
    }
    assert run(analysis.negative_balance_spells, input_tables) == [
        (1, jan(1), jan(4), 4, -5, jan(1)),
        (1, jan(20), jan(20), 1, -MIN_AMOUNT, jan(20)),
        (1, jan(22), jan(31), 10, -3, jan(22)),
    ]


def test_reports_balances_lost_at_gap_or_closure_before_month_end_including_rouble_only(
    run,
):
    input_tables = {
        ACCOUNTS: [
            *(
                make_account_row(1, first_day, last_day)
                for first_day, last_day in [(1, 5), (6, 10), (12, 20)]
            ),
            make_account_row(2, last=30),
            make_account_row(3, last=31),
            make_account_row(4, last=9, currency_rk=35),
        ],
        RATES: [(jan(0), jan(0), 35, 50, None), (jan(1), jan(9), 35, 60, None)],
        SNAPSHOTS: [
            *((jan(0), account_rk, 34, 7) for account_rk in (1, 2, 3, 8)),
            (jan(0), 4, 35, 1),
            (jan(0), 9, 34, None),
        ],
        POSTINGS: [debit(2, 4, -1)],
    }
    assert run(analysis.balances_lost_at_closure, input_tables) == [
        (1, jan(10), 7, 7, jan(12)),
        (2, jan(30), 7, 7, None),
        (4, jan(9), 0, -10, None),
        (8, jan(0), 7, 7, None),
    ]


def test_average_balance_rounds_half_away_from_zero(run):
    kopeck = Decimal("0.01")
    amounts = {1: kopeck, 2: -kopeck, 3: kopeck - MIN_AMOUNT}
    input_tables = {
        ACCOUNTS: [make_account_row(account_rk, first=30) for account_rk in amounts],
        POSTINGS: [
            debit(31, account_rk, amount) for account_rk, amount in amounts.items()
        ],
    }
    assert run(analysis.average_daily_balances, input_tables) == [
        (1, 2, kopeck, kopeck, 0, kopeck),
        (2, 2, -kopeck, -kopeck, -kopeck, 0),
        (3, 2, 0, 0, 0, kopeck - MIN_AMOUNT),
    ]
