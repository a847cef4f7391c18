"""Tests for partition sizing, broadcast joins and shuffle avoidance on large tables. All data is synthetic."""

from pyspark.sql import DataFrameWriter, SparkSession

from saldo import session
from saldo.jobs import marts
from saldo.operators.schema import create_local_df
from saldo.queries import analysis, common, models, streams
from saldo.tables import ACCOUNTS, BALANCES, DETAIL_TABLES, POSTINGS, SNAPSHOTS
from tests.builders import (
    SMALL_BANK,
    make_table_folder,
    settings,
    collect_sorted_rows,
    write_tables,
)
from tests.compare import assert_same_table

PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def run_with_small_partitions(spark, query, path):
    """Return a query's result, asserting that it uses 16 MiB partitions and leaves the caller's config unchanged."""
    with settings(spark, dict.fromkeys(PARTITION_SIZE_KEYS, "1g")):
        original_conf = spark.conf.getAll
        result_df = query(spark, write_tables(path, SMALL_BANK))
        assert spark.conf.getAll == original_conf
    assert [result_df.sparkSession.conf.get(key) for key in PARTITION_SIZE_KEYS] == [
        str(16 * 2**20)
    ] * 2
    return result_df


def test_tuned_session_inherits_config_and_scales_shuffle_partitions_with_input_size(
    spark,
):
    with settings(
        spark, {PARTITION_SIZE_KEYS[0]: "1m", "spark.saldo.jdbc.user": "clerk"}
    ):
        tuned = session.get_tuned_session(spark)
        assert (
            tuned.conf.get(PARTITION_SIZE_KEYS[0]),
            tuned.conf.get("spark.saldo.jdbc.user"),
        ) == (str(2**20), "clerk")
        assert session.get_tuned_session(tuned) is tuned
    assert (
        session.get_tuned_session(spark).conf.get("spark.saldo.jdbc.user", None) is None
    )
    assert [
        session.get_shuffle_partitions(session.get_tuned_session(spark, size))
        for size in (0, 2**33)
    ] == [8, 1024]


def test_tuned_session_does_not_replace_active_session(spark):
    assert collect_sorted_rows(
        create_local_df(session.get_tuned_session(spark), [{"rows": 1}])
    ) == [(1,)]
    assert SparkSession.getActiveSession() is spark


def test_turnover_stream_uses_small_partitions(spark, tmp_path):
    assert (
        run_with_small_partitions(
            spark, streams.stream_daily_turnover, tmp_path
        ).count()
        == 9
    )


def test_anomaly_scoring_uses_small_partitions(spark, tmp_path):
    assert (
        run_with_small_partitions(
            spark, models.score_unusual_postings, tmp_path
        ).count()
        == 5
    )


def test_large_file_is_split_into_multiple_partitions_on_single_core(spark, tmp_path):
    df = spark.range(2_500_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS debet_account_rk"
    )
    df.write.parquet(f"{tmp_path}/{POSTINGS.name}.parquet")
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert (
            common.open_tables(spark, str(tmp_path))
            .read(POSTINGS)
            .rdd.getNumPartitions()
            == 2
        )


def test_snapshot_check_uses_small_partitions_and_sorts_only_net_amounts(
    spark, tmp_path, capsys
):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "200"}):
        run_with_small_partitions(
            spark, analysis.closing_snapshot_check, tmp_path
        ).explain()
    downstream_plan, _, events_plan = capsys.readouterr().out.partition("Union")
    assert (
        "Window" in downstream_plan
        and "debet_amount" not in downstream_plan
        and "debet_amount" in events_plan
    )


def test_account_versions_are_broadcast_only_if_all_months_of_quarter_fit_threshold(
    spark, tmp_path, capsys, monkeypatch
):
    folder = write_tables(tmp_path, SMALL_BANK)
    results = []
    for threshold_months, expected_join in (
        (3, "BroadcastHashJoin"),
        (2, "SortMergeJoin"),
    ):
        monkeypatch.setattr(
            "saldo.operators.validity._BROADCAST_ROWS",
            threshold_months * len(SMALL_BANK[ACCOUNTS]),
        )
        analysis.closing_snapshot_check(spark, folder).explain()
        (join_node,) = (
            line
            for line in capsys.readouterr().out.splitlines()
            if "Join" in line and "_span_month" in line
        )
        assert expected_join in join_node
        results.append(
            common.open_ledger(spark, folder, common.DEFAULT_QUARTER).spans.toArrow()
        )
    assert_same_table(*results)


def test_table_copies_and_marts_are_written_without_rebalancing(
    spark, tmp_path, capsys, monkeypatch
):
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write_parquet(writer, path),
    )
    warehouse = common.create_warehouse_with_tables(
        make_table_folder(spark, tmp_path, SMALL_BANK), *DETAIL_TABLES
    )
    marts.build_marts(warehouse, warehouse, common.DEFAULT_MONTH)
    assert "REBALANCE" not in capsys.readouterr().out
    assert {file.split(".")[-2] for file in warehouse.read(BALANCES).inputFiles()} == {
        "zstd"
    }
