"""Tests that streaming output is independent of input order, micro-batch boundaries and restarts."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from saldo import Period, TableFolder, Warehouse, tables
from saldo.jobs import layers, marts
from saldo.queries import streams_sql
from saldo.streaming import accounts, late_postings, postings
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    SMALL_BANK,
    make_table_folder,
    make_df,
    jan,
    to_arrow,
    collect_sorted_rows,
)
from tests.compare import assert_same_table, run_sql

JANUARY = Period(jan(1), jan(31))

# Stream name -> (input table, start function, output table, reference SQL over the full input).
STREAMS = {
    "turnover": (
        tables.POSTINGS,
        postings.stream_turnover,
        tables.TURNOVER,
        streams_sql.STREAM_DAILY_TURNOVER,
    ),
    "balances": (
        tables.POSTINGS,
        lambda df, source, warehouse: postings.stream_closing_balances(
            df, source, warehouse, JANUARY
        ),
        tables.BALANCES,
        streams_sql.STREAM_MONTH_END_BALANCES,
    ),
    "report": (
        tables.LATE_POSTINGS,
        lambda df, source, warehouse: late_postings.stream_report(
            df, source, warehouse, JANUARY
        ),
        tables.REPORT,
        streams_sql.STREAM_TRIAL_BALANCE,
    ),
    "entries": (
        tables.LATE_POSTINGS,
        lambda df, source, warehouse: late_postings.stream_entries(df, warehouse),
        late_postings.LATE_ENTRIES,
        streams_sql.STREAM_DEDUPE_LATE_POSTINGS,
    ),
    "backdating": (
        tables.LATE_POSTINGS,
        lambda df, source, warehouse: late_postings.stream_backdating(df, warehouse),
        late_postings.BACKDATING,
        streams_sql.STREAM_BACKDATING_MONITOR,
    ),
    "accounts": (
        tables.ACCOUNT_FEED,
        lambda df, source, warehouse: accounts.stream_accounts(df, warehouse),
        tables.TRACKED_ACCOUNTS,
        streams_sql.STREAM_UPSERT_ACCOUNTS,
    ),
}


class FaultInjectingWarehouse(Warehouse):
    """Warehouse that can fail a micro-batch after its first write or upsert, before the batch is committed."""

    stops = stops_amending = False

    def _write(self, *args, **kwargs):
        result = super()._write(*args, **kwargs)
        if self.stops:
            raise RuntimeError("stopped halfway")
        return result

    def amend(self, table, df):
        super().amend(table, df)
        if self.stops_amending:
            raise RuntimeError("stopped halfway")


def run_in_two_batches(spark, name, source, content, home):
    input_table, start_stream, output_table, _ = STREAMS[name]
    rows = random.Random(name).sample(content[input_table], len(content[input_table]))
    landing = TableFolder(spark, home / "inbox")
    warehouse = FaultInjectingWarehouse(spark, home / "warehouse")
    Path(landing.path(input_table)).mkdir(parents=True)
    warehouse.replace(tables.ACCOUNTS, source.read(tables.ACCOUNTS))

    def run_stream():
        start_stream(landing.stream(input_table), source, warehouse).awaitTermination()

    # Keep the second batch small so that most existing rows must be preserved unchanged.
    pq.write_table(
        to_arrow(input_table, rows[40:]), f"{landing.path(input_table)}/first.parquet"
    )
    run_stream()
    pq.write_table(
        to_arrow(input_table, rows[:40]), f"{landing.path(input_table)}/second.parquet"
    )
    warehouse.stops = True
    with pytest.raises(StreamingQueryException, match="stopped halfway"):
        run_stream()
    warehouse.stops = False
    run_stream()
    run_stream()
    return warehouse.read(output_table).toArrow()


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows_by_table = generate_edge_case_tables(seed=2)
    source = make_table_folder(spark, tmp_path_factory.mktemp("tables"), rows_by_table)
    work_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMS}
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        futures = {
            name: pool.submit(
                run_in_two_batches, spark, name, source, rows_by_table, work_dirs[name]
            )
            for name in work_dirs
        }
        yield source, futures


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    name, outputs
):
    source, futures = outputs
    expected = run_sql(source.root, STREAMS[name][-1])
    assert_same_table(futures[name].result().select(expected.schema.names), expected)


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("closed"))
    layers.create_layers(
        warehouse,
        {table: make_df(spark, table, rows) for table, rows in SMALL_BANK.items()},
    )
    marts.build_marts(warehouse, warehouse, JANUARY)
    marts.fill_reports(warehouse, warehouse, JANUARY)
    return warehouse.root


# An extra debit of 1 on a day when account 1 already has 200 in debits, and a new version of that account.
DEBIT_POSTING = (jan(9), 99, 1, 1, 1)
SAMPLE_ROW_BY_TABLE = {
    tables.POSTINGS: DEBIT_POSTING,
    tables.LATE_POSTINGS: (1, datetime(2018, 3, 1, tzinfo=UTC), *DEBIT_POSTING),
    tables.ACCOUNT_FEED: (1, "1.1.2018", "2018-01-31", "1", "30102", "А", "77", "643"),
}


@pytest.mark.parametrize(
    ("name", "rows", "column", "expected"),
    [
        ("turnover", "account_rk = 1", "debet_amount", [0, 40, 201]),
        (
            "balances",
            "account_rk = 1 AND day(on_date) IN (8, 9, 31)",
            "balance_out",
            [1000, 1000, 1121, 1201],
        ),
        ("report", "true", "balance_out_total", [665, 1740]),
        ("accounts", "account_rk < 3", "currency_rk", [34, 77]),
    ],
)
def test_single_row_is_applied_incrementally_without_rewriting_files(
    spark, bank, tmp_path, name, rows, column, expected
):
    input_table, start_stream, output_table, _ = STREAMS[name]
    warehouse = FaultInjectingWarehouse(spark, shutil.copytree(bank, tmp_path / "bank"))
    landing = TableFolder(spark, tmp_path / "inbox")
    Path(landing.path(input_table)).mkdir(parents=True)

    def run_stream():
        start_stream(
            landing.stream(input_table), warehouse, warehouse
        ).awaitTermination()

    run_stream()
    original_files = {
        path for path in Path(warehouse.root).rglob("*.parquet") if path.is_file()
    }
    pq.write_table(
        to_arrow(input_table, [SAMPLE_ROW_BY_TABLE[input_table]]),
        f"{landing.path(input_table)}/one.parquet",
    )
    warehouse.stops_amending = True
    with pytest.raises(StreamingQueryException, match="stopped halfway"):
        run_stream()
    warehouse.stops_amending = False
    run_stream()
    assert [
        value
        for (value,) in collect_sorted_rows(
            warehouse.read(output_table).where(rows), column
        )
    ] == expected
    assert all(
        path.exists() or tables.REPORT.name in str(path) or "last_batch" in str(path)
        for path in original_files
    )
