"""Tests for loading from and exporting to files on disk. All file contents, including errors, are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from saldo import cli, tables
from saldo.jobs import corrections, loading, month_end, reports
from saldo.sources import deliveries
from saldo.tables import (
    ACCOUNTS,
    CHART,
    CSV_LINES,
    POSTINGS,
    REFUSED_FILES,
    REPORT,
    REPORT_COPY,
    RUNS,
    SNAPSHOTS,
)
from tests.builders import (
    SMALL_BANK,
    make_account_row,
    make_csv_line_rows,
    make_df,
    jan,
    settings,
    to_arrow,
    collect_sorted_rows,
)


def write_delivery_file(folder, name, content):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(
        content.encode() if isinstance(content, str) else content
    )


def write_small_bank_delivery(folder):
    for table in tables.DETAIL_TABLES:
        rows = to_arrow(table, SMALL_BANK.get(table, [])).to_pylist()
        records = [
            ";".join("" if value is None else str(value) for value in row.values())
            for row in rows
        ]
        text = "\r\n".join([";".join(table.columns).upper(), *records, ""])
        write_delivery_file(
            folder,
            f"{table.name}.csv",
            text.encode("cp1251" if table == ACCOUNTS else "utf-8-sig"),
        )


def read_exported_csv(path):
    return b"".join(
        part.read_bytes() for part in sorted(Path(path).glob("*.csv"))
    ).decode()


def test_read_lines_preserves_bytes_and_line_numbers_across_file_splits(
    spark, tmp_path
):
    content = (
        b"a;b\r\n" + b"".join(b"%d;\x98\xff\r\n\n" % i for i in range(2000)) + b"last"
    )
    write_delivery_file(tmp_path / "in box" / "12", "big file+.csv", content)
    write_delivery_file(tmp_path / "in box", "top.csv", "x")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines_df = deliveries.read_lines(spark, tmp_path / "in box")
    assert collect_sorted_rows(lines_df) == make_csv_line_rows(
        0, "top.csv", "x"
    ) + make_csv_line_rows(12, "big file+.csv", content)


def test_read_lines_raises_on_non_numeric_delivery_folder(spark, tmp_path):
    write_delivery_file(tmp_path / "old", "md_account_d.csv", "x")
    with pytest.raises(Exception, match="not in a numbered delivery folder"):
        deliveries.read_lines(spark, tmp_path)


def test_encoding_is_detected_from_whole_file_unless_specified(spark):
    ascii_prefix = b"name\n" + b"ascii\n" * 500
    suffixes = {
        "a": "Ж".encode(),
        "b": "Ж".encode("cp1251"),
        "c": "Ж≤".encode("koi8-r"),
    }
    lines_df = make_df(
        spark,
        CSV_LINES,
        [
            row
            for name, suffix in suffixes.items()
            for row in make_csv_line_rows(1, name, ascii_prefix + suffix)
        ],
    )
    file_set = deliveries.FileSet.of(lines_df)
    assert collect_sorted_rows(file_set.files, "file_name", "encoding") == [
        ("a", "utf-8"),
        ("b", "cp1251"),
        ("c", "koi8-r"),
    ]
    assert collect_sorted_rows(
        file_set.cells().where("line_no = 502"), "cell_value"
    ) == [("Ж",), ("Ж",), ("Ж≤",)]
    cp1252_file_set = deliveries.FileSet.of(
        deliveries.named(lines_df, "b"), encoding="cp1252"
    )
    assert collect_sorted_rows(
        cp1252_file_set.cells().where("line_no = 502"), "cell_value"
    ) == [("Æ",)]


def test_shuffle_fallback_matches_broadcast_result(spark, data_dir, monkeypatch):
    file_set = deliveries.FileSet.of(deliveries.read_lines(spark, data_dir))
    expected = collect_sorted_rows(file_set.cells())
    monkeypatch.setattr(deliveries, "BROADCAST_BYTES", 0)
    assert collect_sorted_rows(file_set.cells()) == expected


def test_rejected_file_is_logged_and_not_loaded(warehouse, tmp_path):
    header = "on_date,account_rk,balance_out\n"
    write_delivery_file(
        tmp_path / "in" / "9",
        "ft_balance_f.csv",
        header + "31.12.2017,1,1\n31.12.2017,2,2",
    )
    write_delivery_file(
        tmp_path / "in" / "10",
        "ft_balance_f.csv",
        header + '2017-12-31,1,7\n2017-12-31,01,"1,5"',
    )
    write_delivery_file(
        tmp_path / "in" / "11",
        "ft_balance_f.csv",
        header + "2017-12-31,2,9\n2017-12-31,,many",
    )
    assert loading.load_table(tmp_path / "in", warehouse, SNAPSHOTS) == 2
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS)) == [
        (jan(0), 1, None, Decimal("1.5")),
        (jan(0), 2, None, 2),
    ]
    rejected_df = warehouse.read(REFUSED_FILES).join(warehouse.read(RUNS), "log_id")
    assert collect_sorted_rows(
        rejected_df, "delivery_id", "file_name", "reason", "status"
    ) == [(11, "ft_balance_f.csv", "missing_values: 1, bad_numbers: 1", "SUCCESS")]


def test_strict_load_with_invalid_file_leaves_tables_unchanged(
    spark, warehouse, tmp_path
):
    warehouse.replace(ACCOUNTS, make_df(spark, ACCOUNTS, [make_account_row(77)]))
    write_small_bank_delivery(tmp_path / "in")
    write_delivery_file(tmp_path / "in", "ft_posting_f.csv", "not;the;header")
    with pytest.raises(loading.IncompleteDelivery, match="1 of 6 files"):
        loading.load_detail_layer(
            tmp_path / "in", warehouse, loading.LoadOptions(strict=True)
        )
    assert collect_sorted_rows(warehouse.read(ACCOUNTS)) == [make_account_row(77)]
    assert collect_sorted_rows(warehouse.read(RUNS), "status") == [("FAILED",)]


@pytest.mark.parametrize("job", [loading.load_detail_layer, reports.import_report])
def test_missing_input_path_fails_run_without_writing_tables(warehouse, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(tmp_path / "nowhere", warehouse)
    assert collect_sorted_rows(warehouse.read(RUNS), "status") == [("FAILED",)]
    assert not warehouse.exists(ACCOUNTS) and not warehouse.exists(REPORT_COPY)


FILE_READING_JOBS = {
    "load_table": lambda location, warehouse: loading.load_table(
        location, warehouse, ACCOUNTS
    ),
    "load_detail_layer": loading.load_detail_layer,
    "close_month": lambda location, warehouse: month_end.close_month(
        location, warehouse, date(2018, 2, 1)
    ),
    "merge_and_restate": corrections.merge_and_restate,
    "import_report": reports.import_report,
    "consolidate": lambda location, warehouse: reports.consolidate_reports(
        location, warehouse, location
    ),
}


@pytest.mark.parametrize("name", FILE_READING_JOBS)
def test_folder_without_expected_files_fails_run_and_leaves_tables_unchanged(
    spark, warehouse, tmp_path, name
):
    warehouse.replace(ACCOUNTS, make_df(spark, ACCOUNTS, [make_account_row(77)]))
    warehouse.replace(
        REPORT_COPY, make_df(spark, REPORT, [{"ledger_account": "30102"}])
    )
    paths_before = set(Path(warehouse.root).glob("d?/**/*"))
    (tmp_path / "empty").mkdir()
    write_delivery_file(tmp_path / "other", "notes.csv", "a;b")
    for location in ("empty", "other"):
        with pytest.raises(FileNotFoundError, match="holds no"):
            FILE_READING_JOBS[name](tmp_path / location, warehouse)
    assert collect_sorted_rows(warehouse.read(RUNS), "status") == [("FAILED",)] * 2
    assert set(Path(warehouse.root).glob("d?/**/*")) == paths_before


def test_consolidate_sums_stores_and_exports_branch_reports_with_any_file_name(
    spark, warehouse, tmp_path
):
    rows = [
        {
            "from_date": jan(1),
            "ledger_account": f"301{n:02d}",
            "chapter": "Б",
            "balance_in_rub": n,
        }
        for n in (1, 2)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        north_path = reports.export_report(
            make_df(spark, REPORT, rows), warehouse, tmp_path / "north"
        ).path
    records = [
        "2018-01-01;30102;А;9;9",
        "2018-01-01;30102;В;0,5;77",
        ";30102;А;1000;1000",
    ]
    header = "from_date;ledger_account;chapter;balance_in_val;balance_in_total"
    write_delivery_file(tmp_path, "south.txt", "\n".join([header, *records]))
    write_delivery_file(
        tmp_path,
        "west.csv",
        "from_date;ledger_account;balance_in_rub\n2018-01-01;30102;much",
    )
    paths = [north_path, tmp_path / "south.txt", tmp_path / "west.csv"]

    export = reports.consolidate_reports(paths, warehouse, tmp_path / "out")
    assert "2018-01-01;;Б;30102;;2,0;0,5;2,5;0,0;" in read_exported_csv(export.path)
    assert collect_sorted_rows(
        warehouse.read(REFUSED_FILES), "delivery_id", "file_name"
    ) == [(2, "west.csv")]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        reports.consolidate_reports(
            [north_path, tmp_path / "east.csv"], warehouse, tmp_path / "out"
        )
    stored_rows = collect_sorted_rows(
        warehouse.read(tables.CONSOLIDATED_REPORT),
        "ledger_account",
        "balance_in_total",
        "branches",
    )
    assert stored_rows == [("30101", 1, 1), ("30102", Decimal("2.5"), 2)]


def test_merging_delivery_into_closed_month_is_idempotent(spark, warehouse, tmp_path):
    def merge_delivery(location):
        return collect_sorted_rows(
            corrections.merge_and_restate(tmp_path / location, warehouse),
            "outcome",
            "closing_change",
        )

    write_small_bank_delivery(tmp_path / "in")
    month_end.close_month(tmp_path / "in", warehouse, date(2018, 2, 1))
    header = "oper_date;credit_account_rk;debet_account_rk;debet_amount"
    write_delivery_file(
        tmp_path / "new", "ft_posting_f.csv", header + "\n29.01.2018;9;1;7" * 2
    )
    write_delivery_file(
        tmp_path / "new",
        "ft_balance_f.csv",
        "on_date;account_rk;balance_out\n31.12.2017;1;1100",
    )
    assert merge_delivery("new") == [("changed", 114), ("same", 0)]

    # Simulate an interrupted run that wrote only one of the file's two postings.
    stored_df = warehouse.read(tables.DELIVERED_POSTINGS, [jan(29)])
    warehouse.replace_days(
        tables.DELIVERED_POSTINGS, stored_df.where("line_no = 2"), [jan(29)]
    )
    assert merge_delivery("new") == [("same", 0)] * 2
    write_delivery_file(
        tmp_path / "newer", "ft_posting_f.csv", header + "\n29.01.2018;9;1;7"
    )
    assert merge_delivery("newer") == [("changed", 7), ("same", 0)]
    assert warehouse.read(POSTINGS, [jan(29)]).count() == 3


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, warehouse):
    warehouse.replace(
        SNAPSHOTS,
        make_df(
            spark,
            SNAPSHOTS,
            [(jan(0), 1, 34, 1), (jan(0), 2, 34, 2), (jan(1), 1, 34, 3)],
        ),
    )
    updates_df = make_df(
        spark, SNAPSHOTS, [(jan(0), 1, None, None), (jan(2), 1, 35, 4)]
    )
    expected = [
        (jan(0), 1, None, None),
        (jan(0), 2, 34, 2),
        (jan(1), 1, 34, 3),
        (jan(2), 1, 35, 4),
    ]
    for expected_counts in ([3, 1, 1, 4], [4, 0, 2, 4]):
        assert list(
            loading.upsert_table(warehouse, SNAPSHOTS, updates_df).values()
        ) == ["ft_balance_f", *expected_counts]
        assert collect_sorted_rows(warehouse.read(SNAPSHOTS)) == expected


def test_invalid_feed_rows_are_quarantined_without_duplicates(spark, warehouse):
    valid_row = (1, "1.1.2018", "2018-01-31", "1", "x", "П", "34", "643")
    invalid_row = (2, None, None, "one", "x", "П", "34", "")
    warehouse.replace(ACCOUNTS, make_df(spark, ACCOUNTS, [make_account_row(1)]))
    for expected_action in ("updated", "unchanged"):
        merged_df = loading.upsert_accounts(
            make_df(spark, tables.ACCOUNT_FEED, [valid_row, invalid_row]), warehouse
        )
        assert collect_sorted_rows(merged_df, "action") == [(expected_action,)]
    assert collect_sorted_rows(warehouse.read(ACCOUNTS)) == [
        (jan(1), jan(31), 1, "x", "П", 34, "643")
    ]
    assert collect_sorted_rows(warehouse.read(tables.REJECTED_FEED_ROWS)) == [
        invalid_row
    ]


def test_export_overwrites_only_previous_export(spark, warehouse, tmp_path):
    write_delivery_file(tmp_path / "out", "notes.txt", "keep me")
    rows = [
        {
            "from_date": date(2017, 1, 1),
            "ledger_account": "9",
            "chapter": 'a;"b"\n',
            "balance_in_rub": "-0.25",
        },
        {
            "ledger_account": "10",
            "chapter": " А ",
            "characteristic": "",
            "balance_out_total": 1500,
        },
    ]
    header = ";".join(REPORT.columns) + "\n"
    export = reports.export_report(
        make_df(spark, REPORT, rows), warehouse, tmp_path / "out"
    )
    assert export.rows == 2
    records = [
        ";; А ;10;;;;;;;;;;;;;1500,0\n",
        '2017-01-01;;"a;""b""\n";9;;-0,25;;;;;;;;;;;\n',
    ]
    assert read_exported_csv(export.path) == header + "".join(records)

    export = reports.export_report(
        make_df(spark, REPORT, []), warehouse, tmp_path / "out"
    )
    assert export.rows == 0 and read_exported_csv(export.path) == header
    assert (tmp_path / "out" / "notes.txt").read_text() == "keep me"

    write_delivery_file(Path(export.path), "edited.csv", "hours of work")
    with pytest.raises(FileExistsError, match="edited.csv"):
        reports.export_report(make_df(spark, REPORT, rows), warehouse, tmp_path / "out")


def test_importing_malformed_export_leaves_report_copy_unchanged(
    spark, warehouse, tmp_path
):
    warehouse.replace(
        REPORT_COPY, make_df(spark, REPORT, [{"ledger_account": "30102"}])
    )
    write_delivery_file(
        tmp_path / "export",
        "part.csv",
        ";".join(REPORT.columns) + "\n" + ";" * 16 + "much\n",
    )
    with pytest.raises(Exception, match="unreadable balance_out_total: much"):
        reports.import_export(str(tmp_path / "export"), warehouse)
    assert collect_sorted_rows(warehouse.read(REPORT_COPY), "ledger_account") == [
        ("30102",)
    ]


def test_cli_closes_month_idempotently_and_diffs_edited_report(
    warehouse, tmp_path, capsys
):
    def run_cli(command, *args):
        cli.main([command, "--warehouse", warehouse.root, *map(str, args)])
        return capsys.readouterr().out

    write_small_bank_delivery(tmp_path / "in")
    for _ in range(2):
        assert "2 rows in" in run_cli(
            "close-month",
            "--deliveries",
            tmp_path / "in",
            "--report-date",
            "2018-02-01",
        )
    assert collect_sorted_rows(warehouse.read(POSTINGS)) == SMALL_BANK[POSTINGS]
    assert collect_sorted_rows(warehouse.read(ACCOUNTS)) == sorted(SMALL_BANK[ACCOUNTS])
    assert collect_sorted_rows(warehouse.read(CHART), "chapter") == [("А",), ("А",)]
    assert collect_sorted_rows(warehouse.read(RUNS), "status") == [("SUCCESS",)] * 12

    edited_csv = read_exported_csv(f"{warehouse.export_folder}/f101_report").replace(
        ";1120,0;", ";1232.5;"
    )
    write_delivery_file(tmp_path / "edited", "f101_report.csv", edited_csv)
    assert run_cli("import-report", "--deliveries", tmp_path / "edited") == "2 rows\n"
    write_delivery_file(tmp_path, "my copy.txt", edited_csv)
    assert run_cli("import-report", "--files", tmp_path / "my copy.txt") == "2 rows\n"
    assert "|30102|1120.00000000|1232.50000000|112.50|" in run_cli("diff").replace(
        " ", ""
    )

    cli.main(["query", "latest_run", "--data-dir", warehouse.root])
    assert "report_import" in capsys.readouterr().out
