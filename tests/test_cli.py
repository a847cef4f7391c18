"""End-to-end tests for the daily CLI workflow. Month-end close from CSV files is covered by the file tests."""

from datetime import UTC, datetime

import pytest

from saldo import cli, tables
from saldo.jobs.restatement import append_late_postings
from saldo.streaming.late_postings import LATE_ENTRIES
from tests.builders import (
    SMALL_BANK,
    make_df,
    jan,
    settings,
    collect_sorted_rows,
    write_tables,
)

SMALL_BANK_WITH_FEEDS = SMALL_BANK | {
    tables.LATE_POSTINGS: [(1, datetime(2018, 3, 1, tzinfo=UTC), jan(31), 2, 1, 7, 7)]
    * 2,
    tables.ADJUSTMENTS: [(1, jan(1), "30111", "balance_out_rub", 2)],
    tables.ACCOUNT_FEED: [
        (1, "1.2.2018", "2099-12-31", "9", "30102", "А", "34", "643")
    ],
}


def test_setup_close_restate_and_publish_workflow(spark, warehouse, tmp_path, capsys):
    def run_cli(command, *args):
        cli.main([command, "--warehouse", warehouse.root, *args])
        return capsys.readouterr().out.replace(" ", "")

    inbox_args = ("--inbox", write_tables(tmp_path / "inbox", SMALL_BANK_WITH_FEEDS))
    assert "|ds|ft_posting_f|5|5|" in run_cli("create", *inbox_args)
    assert run_cli("seed", "--day", "2017-12-31") == "5rows\n"
    assert (
        run_cli("turnover", "--period", "2018-01-08..2018-01-09", "--audit-each-day")
        == "2rows\n"
    )
    assert "2018-01-09" not in run_cli("resume", "--period", "2018-01")
    assert run_cli("balances", "--period", "2018-01") == "140rows\n"
    assert (
        run_cli(
            "report",
            "--report-date",
            "2018-02-01",
            "--ledger-digits",
            "3",
            "--rouble-codes",
            "1,2",
        )
        == "0rows\n"
    )
    assert run_cli("report", "--report-date", "2018-02-01") == "2rows\n"
    assert "|30111|665.00000000|672.00000000|" in run_cli(
        "restate", *inbox_args, "--period", "2018-01"
    )
    assert run_cli("adjust-report", *inbox_args) == "2rows\n"
    assert "|30111|672.00000000|1344.00000000|672.00|" in run_cli("diff")
    assert "|inserted|1|" in run_cli("upsert-accounts", *inbox_args)

    cli.main(["query", "export_report", "--data-dir", warehouse.root])
    assert "2018-01-01;2018-01-31;А;30111;П;570,0;" in capsys.readouterr().out

    run_cli("stream-entries", *inbox_args)
    assert collect_sorted_rows(
        warehouse.read(LATE_ENTRIES), "entry_id", "days_late"
    ) == [(1, 29)]

    expected_accounts = collect_sorted_rows(warehouse.read(tables.ACCOUNTS))
    with settings(
        spark, {"spark.saldo.jdbc.url": f"jdbc:derby:{tmp_path}/bank;create=true"}
    ):
        assert (
            run_cli("to-database", "--table", "md_account_d", "--name", "accounts")
            == "7rows\n"
        )
        run_cli("from-database", "--table", "md_account_d", "--name", "accounts")
        assert (
            run_cli("to-database", "--table", "ft_posting_f", "--name", "ds.postings")
            == "6rows\n"
        )
        run_cli("from-database", "--table", "ft_posting_f", "--name", "ds.postings")
    assert (
        append_late_postings(
            make_df(
                spark, tables.LATE_POSTINGS, SMALL_BANK_WITH_FEEDS[tables.LATE_POSTINGS]
            ),
            warehouse,
        )
        == 0
    )
    run_cli("compact")
    run_cli("show", "--table", "md_account_d", "--save", str(tmp_path / "saved"))
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "saved")))
        == expected_accounts
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["turnover", "--warehouse", "bank"],
        ["seed", "--warehouse", "bank", "--day", "soon"],
        ["query", "everything"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
