import shutil
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from saldo import Period, Rules, Warehouse
from saldo.jobs import layers, marts, recovery, restatement
from saldo.plans import balance_analysis
from saldo.plans.balances import balances_on
from saldo.plans.ledger import Ledger, StoredLedger
from saldo.plans.turnover import compute_account_turnover
from saldo.queries import marts as mart_queries
from saldo.queries.common import open_ledger, create_warehouse_with_marts
from saldo.queries.loading import create_layers
from saldo.streaming.late_postings import stream_report
from saldo.tables import (
    ACCOUNTS,
    BALANCES,
    CHART,
    LATE_POSTINGS,
    POSTINGS,
    RATES,
    REPORT,
    RUNS,
    SNAPSHOTS,
    TURNOVER,
)
from tests.builders import (
    SMALL_BANK,
    make_account_row,
    make_chart_row,
    make_table_folder,
    make_df,
    jan,
    collect_sorted_rows,
)

JANUARY = Period(jan(1), jan(31))


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    return make_table_folder(spark, tmp_path_factory.mktemp("bank"), SMALL_BANK)


@pytest.fixture(scope="module")
def closed_once(spark, bank, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("closed"))
    layers.create_layers(warehouse, {table: bank.read(table) for table in SMALL_BANK})
    marts.build_marts(warehouse, warehouse, JANUARY)
    marts.fill_report(warehouse, warehouse, date(2018, 2, 15))
    return warehouse


@pytest.fixture
def closed(spark, closed_once, tmp_path):
    """Return a per-test copy of the ``SMALL_BANK`` warehouse with January closed."""
    return Warehouse(spark, shutil.copytree(closed_once.root, tmp_path / "closed"))


def test_month_close_matches_hand_calculated_values(spark, bank, closed):
    assert collect_sorted_rows(closed.read(BALANCES, [jan(31)]).drop("on_date")) == [
        (1, 1120, 1120),
        (2, 640, 640),
        (3, 11, 619),
        (4, 25, 25),
    ]
    assert collect_sorted_rows(closed.read(REPORT)) == [
        (
            jan(1),
            jan(31),
            "А",
            "30102",
            "А",
            1000,
            500,
            1500,
            240,
            120,
            360,
            120,
            1,
            121,
            1120,
            619,
            1739,
        ),
        (
            jan(1),
            jan(31),
            "А",
            "30111",
            "П",
            570,
            0,
            570,
            60,
            0,
            60,
            225,
            0,
            225,
            665,
            0,
            665,
        ),
    ]
    assert [
        count
        for _, count in collect_sorted_rows(
            closed.read(RUNS), "log_id", "rows_processed"
        )
    ] == [5, 9, 140, 2]

    stored_ledger = open_ledger(spark, closed.root, JANUARY)
    derived_ledger = Ledger(bank, JANUARY)
    assert isinstance(stored_ledger, StoredLedger) and collect_sorted_rows(
        stored_ledger.report
    ) == collect_sorted_rows(closed.read(REPORT))
    averages = [
        collect_sorted_rows(balance_analysis.average_balances(ledger.spans))
        for ledger in (stored_ledger, derived_ledger)
    ]
    assert averages[0] == averages[1]


def test_incremental_build_matches_full_build_and_is_idempotent(
    spark, bank, warehouse, tmp_path
):
    marts.build_marts(bank, warehouse, Period(jan(9), jan(17)), snapshot_day=jan(0))
    incremental_warehouse = Warehouse(spark, tmp_path / "pieces")
    marts.seed_balances(bank, incremental_warehouse, jan(0))
    marts.build_marts(bank, incremental_warehouse, Period(jan(1), jan(9)))
    marts.fill_turnover(bank, incremental_warehouse, Period(jan(9), jan(17)))
    for start_day, end_day in [(10, 10), (10, 12), (13, 17)]:
        marts.fill_balances(
            bank, incremental_warehouse, Period(jan(start_day), jan(end_day))
        )
    assert collect_sorted_rows(
        incremental_warehouse.read(TURNOVER)
    ) == collect_sorted_rows(warehouse.read(TURNOVER))
    assert collect_sorted_rows(
        incremental_warehouse.read(BALANCES)
    ) == collect_sorted_rows(warehouse.read(BALANCES))


def test_next_month_rolls_forward_from_stored_balances_without_snapshot(spark, closed):
    closed.replace(ACCOUNTS, make_df(spark, ACCOUNTS, [make_account_row(1, last=32)]))
    marts.build_marts(closed, closed, Period.parse("2018-02"))
    balances_df = closed.read(BALANCES, [jan(31), jan(32), jan(33)]).where(
        "account_rk = 1"
    )
    assert collect_sorted_rows(balances_df, "on_date", "balance_out") == [
        (jan(31), 1120),
        (jan(32), 1120),
    ]


def test_empty_result_clears_only_target_day_or_month(spark, closed, tmp_path):
    empty_source = make_table_folder(spark, tmp_path / "nothing", {})
    closed.append(
        REPORT,
        make_df(
            spark, REPORT, [{"from_date": date(2017, 12, 1), "ledger_account": "30102"}]
        ),
    )
    assert marts.fill_turnover(empty_source, closed, Period.day(jan(9))) == 0
    assert marts.fill_balances(empty_source, closed, Period.day(jan(9))) == 0
    assert marts.fill_report(empty_source, closed, date(2018, 2, 1)) == 0
    totals_df = marts.control_totals(closed, Period(jan(9), jan(10)))
    assert collect_sorted_rows(
        totals_df, "on_date", "turnover_rows", "balance_rows"
    ) == [(jan(9), 0, 0), (jan(10), 2, 5)]
    assert collect_sorted_rows(closed.read(REPORT), "from_date") == [
        (date(2017, 12, 1),)
    ]


def test_latest_starting_version_determines_sign_and_balance_carries_forward(
    spark, tmp_path
):
    latin_a = "A"
    rows_by_table = {
        ACCOUNTS: [
            make_account_row(1),
            make_account_row(1, first=10, last=12, char_type=latin_a),
            make_account_row(2, first=2),
        ],
        SNAPSHOTS: [(jan(0), 1, None, 100), (jan(0), 2, None, 100)],
        POSTINGS: [
            (jan(day), 9, 1, 0, amount) for day, amount in [(9, 1), (11, 20), (13, 300)]
        ],
    }
    spans_df = Ledger(make_table_folder(spark, tmp_path, rows_by_table), JANUARY).spans
    balances = collect_sorted_rows(
        balances_on(spans_df, [jan(9), jan(12), jan(13)]),
        "account_rk",
        "on_date",
        "balance_out",
    )
    assert [balance for *_, balance in balances] == [101, 81, 381, 0, 0, 0]


def test_opening_balance_equals_previous_month_closing_balance(spark, tmp_path):
    rows_by_table = SMALL_BANK | {ACCOUNTS: [make_account_row(1, last=90)]}
    ledger = Ledger(
        make_table_folder(spark, tmp_path, rows_by_table),
        Period.parse("2018-01..2018-02"),
    )
    for report_df in (ledger.report, ledger.sections("balance_in")):
        assert collect_sorted_rows(report_df, "from_date", "balance_in_total") == [
            (jan(1), 1000),
            (jan(32), 1120),
        ]


def compute_turnover_rows(spark, postings, rates=(), **options):
    accounts_df = make_df(spark, ACCOUNTS, [make_account_row(1), make_account_row(2)])
    turnover_df = compute_account_turnover(
        make_df(spark, POSTINGS, postings),
        accounts_df,
        make_df(spark, RATES, rates),
        [jan(1)],
        **options,
    )
    return collect_sorted_rows(turnover_df.drop("on_date"))


def test_turnover_side_is_null_only_if_all_legs_are_on_that_side_and_null(spark):
    postings = [(jan(1), 1, 2, None, None), (jan(1), 2, 9, None, 5)]
    assert compute_turnover_rows(spark, postings) == [
        (1, None, None, 0, 0),
        (2, 0, 0, 0, 0),
    ]


def test_rouble_turnover_converts_daily_sum_at_effective_rate_before_rounding(spark):
    postings = [(jan(1), 1, 9, "0.00000001", 0)] * 2
    min_amount = Decimal("0.00000001")
    rates = [
        (jan(-9), jan(9), 34, 70, None),
        (jan(0), jan(1), 34, "0.5", None),
        (jan(1), None, 34, 90, None),
    ]
    assert compute_turnover_rows(spark, postings, rates) == [
        (1, 2 * min_amount, min_amount, 0, 0)
    ]
    assert compute_turnover_rows(spark, postings, default_rate=None) == [
        (1, 2 * min_amount, None, 0, None)
    ]


def test_turnover_raises_on_decimal_overflow(spark):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        compute_turnover_rows(spark, [(jan(1), 1, 2, 9 * 10**14, 0)] * 2)


def test_resume_turnover_skips_completed_days(spark, bank, warehouse):
    def make_run_row(log_id, day, status):
        return (
            log_id,
            marts.TURNOVER_PROCESS,
            None,
            None,
            status,
            None,
            f"turnover of {jan(day)}",
        )

    warehouse.replace(
        RUNS,
        make_df(
            spark,
            RUNS,
            [
                make_run_row(1, 9, "SUCCESS"),
                make_run_row(2, 10, "SUCCESS"),
                make_run_row(3, 10, "FAILED"),
            ],
        ),
    )
    period = Period(jan(9), jan(11))
    resumed_df = recovery.resume_turnover(bank, warehouse, period)
    assert collect_sorted_rows(resumed_df) == [
        (jan(10), 3, "FAILED", 2),
        (jan(11), None, None, 0),
    ]
    assert warehouse.stored_days(TURNOVER) == {jan(10)}
    assert collect_sorted_rows(recovery.resume_turnover(bank, warehouse, period)) == []


def test_late_postings_are_deduplicated_and_restated_from_posting_date(spark, closed):
    booked_at = datetime(2018, 3, 1, tzinfo=UTC)
    entries = [(entry_id, booked_at, jan(29), 2, 1, 7, 7) for entry_id in (1, 1, 2)]
    late_postings_df = make_df(spark, LATE_POSTINGS, entries)
    unaffected_files = (
        closed.read(BALANCES, [jan(28)]).inputFiles()
        + closed.read(TURNOVER, [jan(25)]).inputFiles()
    )

    # The first append simulates a run that was interrupted after writing part of the queue.
    assert (
        restatement.append_late_postings(
            make_df(spark, LATE_POSTINGS, entries[:1]), closed
        )
        == 1
    )
    assert restatement.append_late_postings(late_postings_df, closed) == 1
    assert restatement.append_late_postings(late_postings_df, closed) == 0

    changes_df = restatement.restate_reports(closed, closed, late_postings_df, JANUARY)
    assert collect_sorted_rows(changes_df.drop("from_date")) == [
        ("30102", 1739, 1753, 14, 0, 14),
        ("30111", 665, 679, 0, 14, 14),
    ]
    assert (
        collect_sorted_rows(
            restatement.restate_balances(closed, closed, late_postings_df, JANUARY)
        )
        == []
    )
    assert set(unaffected_files) <= {
        *closed.read(BALANCES).inputFiles(),
        *closed.read(TURNOVER).inputFiles(),
    }


def test_report_stream_does_not_double_count_already_appended_entries(
    spark, closed, tmp_path
):
    entries = [
        (entry_id, datetime(2018, 3, 1, tzinfo=UTC), jan(29), 2, 1, 7, 7)
        for entry_id in (1, 2, 3)
    ]
    restatement.append_late_postings(make_df(spark, LATE_POSTINGS, entries[:2]), closed)
    stream_df = make_table_folder(
        spark, tmp_path / "inbox", {LATE_POSTINGS: entries[1:]}
    ).stream(LATE_POSTINGS)
    stream_report(stream_df, closed, closed, JANUARY).awaitTermination()
    assert collect_sorted_rows(
        closed.read(REPORT), "ledger_account", "balance_out_total"
    ) == [("30102", 1760), ("30111", 686)]


def test_create_warehouse_with_marts_stores_every_day_and_logs_row_count(bank):
    warehouse = create_warehouse_with_marts(bank, JANUARY)
    assert warehouse.stored_days(BALANCES) == {jan(day) for day in range(32)}
    logged_count = dict(
        collect_sorted_rows(warehouse.read(RUNS), "process_name", "rows_processed")
    )[marts.BALANCE_PROCESS]
    assert logged_count == warehouse.read(BALANCES, JANUARY.days).count() == 140


@pytest.mark.parametrize(
    "restate", [restatement.restate_balances, restatement.restate_reports]
)
def test_restatement_propagates_to_last_stored_day(spark, closed, warehouse, restate):
    february = Period.parse("2018-02")
    full_period = Period.parse("2018-01..2018-02")
    closed.replace(
        ACCOUNTS,
        make_df(
            spark, ACCOUNTS, [make_account_row(1, last=90), *SMALL_BANK[ACCOUNTS][1:]]
        ),
    )
    marts.build_marts(closed, closed, february)
    marts.fill_reports(closed, closed, february)
    june_report_df = make_df(
        spark, REPORT, [{"from_date": date(2018, 6, 1), "ledger_account": "30102"}]
    )
    closed.append(REPORT, june_report_df)
    unaffected_files = closed.read(BALANCES, Period(jan(0), jan(28)).days).inputFiles()

    booked_at = datetime(2018, 3, 1, tzinfo=UTC)
    late_postings_df = make_df(
        spark,
        LATE_POSTINGS,
        [(1, booked_at, jan(29), 2, 1, 7, 7), (2, booked_at, jan(40), 2, 1, 100, 100)],
    )
    restatement.append_late_postings(late_postings_df, closed)
    restate(closed, closed, late_postings_df, JANUARY)
    account_balances_df = closed.read(
        BALANCES, [jan(28), jan(31), jan(32), jan(59)]
    ).where("account_rk = 1")
    assert collect_sorted_rows(account_balances_df, "balance_out") == [
        (1120,),
        (1127,),
        (1127,),
        (1227,),
    ]
    assert set(unaffected_files) <= set(closed.read(BALANCES).inputFiles())

    marts.build_marts(closed, warehouse, full_period)
    marts.fill_reports(closed, warehouse, full_period)
    warehouse.append(REPORT, june_report_df)
    for table in (TURNOVER, BALANCES, REPORT):
        assert collect_sorted_rows(closed.read(table)) == collect_sorted_rows(
            warehouse.read(table)
        )


def test_queries_use_stored_balances_or_roll_forward_from_snapshot(spark, bank, closed):
    closed.replace(SNAPSHOTS, make_df(spark, SNAPSHOTS, [(jan(15), 2, 34, 5)]))
    for root in (closed.root, bank.root):
        balances_df = mart_queries.daily_balance(spark, root, jan(16))
        assert collect_sorted_rows(
            balances_df.where("account_rk = 1"), "balance_out"
        ) == [(1120,)]

    closed.replace(ACCOUNTS, make_df(spark, ACCOUNTS, [make_account_row(1, last=90)]))
    trial_balance_df = mart_queries.trial_balance(spark, closed.root, date(2018, 3, 1))
    for report_df in (
        trial_balance_df,
        open_ledger(spark, closed.root, Period.parse("2018-03")).report,
    ):
        assert collect_sorted_rows(
            report_df, "balance_in_total", "balance_out_total"
        ) == [(1120, 1120)]
    with pytest.raises(
        ValueError, match="neither stored balances nor a month-end snapshot"
    ):
        mart_queries.daily_balance(spark, bank.root, jan(-5))


def test_create_layers_populates_from_existing_warehouse(spark, closed_once):
    assert ("dm_f101_round_f", 2) in collect_sorted_rows(
        create_layers(spark, closed_once.root), "table_name", "row_count"
    )


def test_default_rate_rouble_codes_and_prefix_length_are_configurable(
    spark, warehouse, tmp_path
):
    source = make_table_folder(
        spark, tmp_path / "bank", SMALL_BANK | {CHART: [make_chart_row(301)]}
    )
    rules = Rules(default_rate=Decimal(2), rouble_codes=("840",), ledger_digits=3)
    marts.build_marts(source, warehouse, JANUARY, rules=rules)
    marts.fill_reports(source, warehouse, JANUARY, rules)
    columns = ("ledger_account", "balance_in_rub", "balance_in_val", "turn_cre_rub")
    assert collect_sorted_rows(warehouse.read(REPORT), *columns) == [
        ("301", 500, 3140, 2)
    ]
