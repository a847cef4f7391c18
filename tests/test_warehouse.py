import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from saldo import Warehouse
from saldo.jobs import layers, recovery
from saldo.operators.constraints import ConstraintError, count_constraint_violations
from saldo.operators.schema import conform_to_schema
from saldo.sources import scratch
from saldo.sources import warehouse as warehouse_module
from saldo.sources.catalog import register_tables
from saldo.tables import ACCOUNTS, POSTINGS, RUNS, SNAPSHOTS
from tests.builders import make_account_row, make_df, jan, collect_sorted_rows


def make_snapshots_df(spark, *days, balance=1):
    return make_df(spark, SNAPSHOTS, [(jan(day), 1, None, balance) for day in days])


def test_replace_days_overwrites_only_given_partitions_and_clears_those_without_rows(
    spark, warehouse
):
    warehouse.replace(SNAPSHOTS, make_snapshots_df(spark, 1, 2, 3))
    assert (
        warehouse.replace_days(
            SNAPSHOTS,
            make_snapshots_df(spark, 1, 2, balance=5),
            [jan(2), jan(3), jan(4)],
        )
        == 1
    )
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS), "on_date", "balance_out") == [
        (jan(1), 1),
        (jan(2), 5),
    ]


def test_replace_overwrites_entire_table(spark, warehouse):
    warehouse.replace(SNAPSHOTS, make_snapshots_df(spark, 1, 2))
    warehouse.replace(ACCOUNTS, make_df(spark, ACCOUNTS, [make_account_row(1)]))
    assert warehouse.replace(SNAPSHOTS, make_snapshots_df(spark, 3)) == 1
    assert warehouse.replace(ACCOUNTS, make_df(spark, ACCOUNTS, [])) == 0
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS), "on_date") == [(jan(3),)]
    assert collect_sorted_rows(warehouse.read(ACCOUNTS)) == []


@pytest.mark.parametrize(
    ("table", "rows"),
    [
        (ACCOUNTS, [make_account_row(1), make_account_row(2)]),
        (SNAPSHOTS, [(jan(1), 1, None, 1), (jan(2), 2, None, 1)]),
    ],
    ids=["unpartitioned", "partitioned"],
)
def test_failed_write_preserves_existing_data(spark, warehouse, table, rows):
    warehouse.replace(table, make_df(spark, table, rows))
    failing_df = warehouse.read(table).withColumn(
        "currency_rk", F.expr("if(account_rk = 2, raise_error('lost'), 9)")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(table, failing_df)
    assert collect_sorted_rows(warehouse.read(table)) == rows


def test_append_ignores_temporary_files_from_killed_application(spark, warehouse):
    orphaned_task_dir = (
        f"{warehouse.path(SNAPSHOTS)}/_temporary/0/task_20180101000000_0001_m_000000"
    )
    make_snapshots_df(spark, 1).write.partitionBy("on_date").parquet(orphaned_task_dir)
    assert warehouse.append(SNAPSHOTS, make_snapshots_df(spark, 1)) == 1
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS), "on_date") == [(jan(1),)]


def test_latest_upsert_takes_precedence_until_partition_is_overwritten(
    spark, warehouse
):
    warehouse.replace(SNAPSHOTS, make_snapshots_df(spark, 1, 2))
    warehouse.amend(SNAPSHOTS, make_snapshots_df(spark, 2, 3, 4, balance=5))
    warehouse.amend(SNAPSHOTS, make_snapshots_df(spark, 2, balance=None))
    warehouse.replace_days(SNAPSHOTS, make_snapshots_df(spark), [jan(4)])
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS), "on_date", "balance_out") == [
        (jan(1), 1),
        (jan(2), None),
        (jan(3), 5),
    ]
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS, [jan(3)]), "balance_out") == [
        (5,)
    ]
    assert warehouse.stored_days(SNAPSHOTS) >= {jan(1), jan(2), jan(3)}


@pytest.mark.parametrize(
    "table", [ACCOUNTS, SNAPSHOTS], ids=["unpartitioned", "partitioned"]
)
def test_upserts_are_compacted_into_base_table_at_revision_threshold(
    spark, warehouse, monkeypatch, table
):
    monkeypatch.setattr(warehouse_module, "_REVISIONS_BEFORE_COMPACTION", 3)
    for revision, (account_rk, currency_rk) in enumerate(
        [(1, 5), (2, 6), (1, 7), (2, 8)], 1
    ):
        row = (
            make_account_row(account_rk, currency_rk=currency_rk)
            if table == ACCOUNTS
            else (jan(1), account_rk, currency_rk, 0)
        )
        warehouse.amend(table, make_df(spark, table, [row]))
        assert any(
            "amendments" in Path(file).parts
            for file in warehouse.read(table).inputFiles()
        ) == (revision != 3)
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.path(table)), "account_rk", "currency_rk"
    ) == [(1, 7), (2, 6)]
    assert collect_sorted_rows(warehouse.read(table), "account_rk", "currency_rk") == [
        (1, 7),
        (2, 8),
    ]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(AnalysisException):
        warehouse.read(POSTINGS)
    with pytest.raises(FileNotFoundError):
        warehouse.read(POSTINGS, [jan(1)])


def test_conform_to_schema_matches_column_names_case_insensitively(spark):
    df = spark.sql("SELECT 7 AS ACCOUNT_RK, '2018-01-01' AS On_Date")
    assert collect_sorted_rows(conform_to_schema(df, SNAPSHOTS)) == [
        (jan(1), 7, None, None)
    ]
    with pytest.raises(ValueError, match=r"unknown columns \['extra'\]"):
        conform_to_schema(df.withColumn("extra", F.lit(1)), SNAPSHOTS)
    with pytest.raises(ValueError, match=r"absent columns \['on_date'\]"):
        conform_to_schema(df.drop("on_date"), SNAPSHOTS)


def test_constraint_violation_prevents_all_table_overwrites(spark, warehouse):
    invalid_row = dict(zip(ACCOUNTS.columns, make_account_row(2))) | {
        "account_number": "1" * 21,
        "char_type": None,
    }
    accounts_df = make_df(
        spark, ACCOUNTS, [make_account_row(1), make_account_row(1, last=5), invalid_row]
    )
    assert collect_sorted_rows(
        count_constraint_violations(accounts_df, ACCOUNTS)
        .where("violations > 0")
        .drop("table_name")
    ) == [
        ("account_number", "too_long", 1),
        ("account_rk, data_actual_date", "duplicate_key", 2),
        ("char_type", "not_null", 1),
    ]
    with pytest.raises(ConstraintError, match="duplicate_key"):
        layers.create_layers(
            warehouse,
            {SNAPSHOTS: make_snapshots_df(spark, 1), ACCOUNTS: accounts_df},
            validate=True,
        )
    assert warehouse.stored_days(SNAPSHOTS) == set()


def test_create_layers_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path))
    dfs_by_table = {
        SNAPSHOTS: make_snapshots_df(spark, 1),
        ACCOUNTS: make_df(spark, ACCOUNTS, [make_account_row(1)]),
    }
    layers.create_layers(warehouse, dfs_by_table, catalog_prefix="bank_")
    layers.create_layers(warehouse, dfs_by_table, catalog_prefix="bank_")
    layers.create_layers(warehouse)
    warehouse.append(SNAPSHOTS, make_snapshots_df(spark, 2))
    register_tables(warehouse, "bank_")
    joined_df = spark.sql(
        "SELECT on_date FROM bank_ds.ft_balance_f JOIN bank_ds.md_account_d USING (account_rk)"
    )
    assert collect_sorted_rows(joined_df) == [(jan(1),), (jan(2),)]
    assert (
        dict(spark.table("bank_dm.dm_f101_round_f_v2").dtypes)["balance_in_rub"]
        == "decimal(23,8)"
    )


def test_run_is_logged_on_start_and_updates_only_its_own_row(spark, warehouse):
    previous_run = (2**62, "job", None, None, "STARTED", None, "never closed")
    warehouse.replace(RUNS, make_df(spark, RUNS, [previous_run]))
    with warehouse.audit.run("job", "work") as run:
        assert collect_sorted_rows(warehouse.read(RUNS), "log_id", "status") == [
            (2**62, "STARTED"),
            (2**62 + 1, "STARTED"),
        ]
        run.rows_processed = 3
    first_row, (_, _, start_time, end_time, *outcome) = collect_sorted_rows(
        warehouse.read(RUNS)
    )
    assert (
        first_row == previous_run
        and start_time <= end_time
        and outcome == ["SUCCESS", 3, "work"]
    )


def test_failed_run_is_logged_and_error_is_reraised(spark, warehouse):
    with pytest.raises(KeyError), warehouse.audit.run("job", "work"):
        raise KeyError("rate")
    with Warehouse(spark, warehouse.root).audit.run("job", "again"):
        pass
    outcomes = [
        row[1:]
        for row in collect_sorted_rows(
            warehouse.read(RUNS), "log_id", "status", "message"
        )
    ]
    assert outcomes == [("FAILED", "work; KeyError: 'rate'"), ("SUCCESS", "again")]


def test_close_abandoned_runs_persists_changes_and_is_idempotent(spark, warehouse):
    now = datetime(2018, 5, 1, tzinfo=UTC)
    one_day_ago = datetime(2018, 4, 30, tzinfo=UTC)
    runs = [
        (log_id, "job", start_time, None, "STARTED", None, None)
        for log_id, start_time in enumerate([None, one_day_ago])
    ]
    warehouse.replace(RUNS, make_df(spark, RUNS, runs))
    for expected_closed_now in (True, False):
        result_df = recovery.close_abandoned_runs(warehouse, now)
        assert collect_sorted_rows(result_df, "log_id", "closed_now") == [
            (0, expected_closed_now),
            (1, False),
        ]
        assert collect_sorted_rows(warehouse.read(RUNS), "status", "end_time") == [
            ("FAILED", now),
            ("STARTED", None),
        ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in scratch.materialize(spark.range(3), "numbers").inputFiles()[0]
    )


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    class FakeClusterSession:
        conf = {"spark.master": "yarn"}
        sparkContext = type(
            "Context", (), {"getCheckpointDir": staticmethod(lambda: None)}
        )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(FakeClusterSession, "numbers")
