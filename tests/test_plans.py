"""Tests for the physical plan properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from saldo import Period, TableFolder
from saldo.jobs import loading
from saldo.operators import graph, skew
from saldo.operators.keyed import deduplicate_new_rows
from saldo.plans.balances import daily_balances
from saldo.plans.ledger import Ledger
from saldo.queries import analysis, registers, runs
from saldo.tables import ACCOUNTS, LATE_POSTINGS, POSTINGS
from tests.builders import make_df, jan, settings, collect_sorted_rows

JANUARY = Period(jan(1), jan(31))


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Yield a function that returns a DataFrame's physical plan when no table is small enough to broadcast."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with settings(spark, no_broadcast_conf):
        yield explain


@pytest.mark.parametrize(
    "query",
    [
        analysis.trial_balance_rollup,
        analysis.daily_ledger_balances,
        registers.validity_overlaps,
        registers.compact_account_versions,
        registers.daily_rate_calendar,
        runs.run_history,
    ],
)
def test_plan_has_no_cartesian_product_broadcast_single_partition_or_python_udf(
    spark, data_dir, plan_of, query
):
    assert not re.findall(
        "Cartesian|Broadcast|SinglePartition|Python|Pandas",
        plan_of(query(spark, data_dir)),
    )


def test_turnover_scans_postings_once_and_aggregates_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(Ledger(TableFolder(spark, data_dir), JANUARY).turnover)
    (scan,) = (line for line in plan.splitlines() if POSTINGS.name in line)
    assert "PushedFilters: [In(oper_date" in scan
    assert "partial_sum" in plan.partition(scan)[0].rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("query", "scans"),
    [(analysis.roll_forward_check, 1), (analysis.opening_balances, 0)],
)
def test_report_avoids_redundant_postings_scans(spark, data_dir, plan_of, query, scans):
    assert plan_of(query(spark, data_dir)).count(POSTINGS.name) == scans


def test_daily_balances_explodes_spans_after_last_shuffle(spark, data_dir, plan_of):
    plan = plan_of(daily_balances(Ledger(TableFolder(spark, data_dir), JANUARY).spans))
    assert plan.index("Generate explode(sequence(first_day") < plan.index("Exchange")


def test_top_accounts_applies_partial_window_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(analysis.top_accounts_per_ledger(spark, data_dir)),
    )


def test_entries_are_deduplicated_before_join(spark, data_dir, plan_of):
    late_postings_df = TableFolder(spark, data_dir).read(LATE_POSTINGS)
    plan = plan_of(
        deduplicate_new_rows(
            late_postings_df, spark.range(5).toDF("entry_id"), "entry_id"
        )
    )
    assert plan.index("Join") < plan.index("HashAggregate")


def test_lookup_join_broadcasts_only_within_row_limit_and_matches_plain_join(
    spark, plan_of, monkeypatch
):
    facts_df = spark.range(90).selectExpr("id % 3 AS key", "id")
    lookup_df = spark.range(2).selectExpr("id AS key", "-id")
    for row_limit, expect_broadcast in [(2, True), (1, False)]:
        monkeypatch.setattr(skew, "BROADCAST_ROWS", row_limit)
        joined_df = skew.lookup_join(facts_df, lookup_df, ["key"], "left")
        assert ("Broadcast" in plan_of(joined_df)) == expect_broadcast
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts_df.join(lookup_df, "key", "left")
        )


def test_read_lists_only_requested_date_partitions(spark, warehouse):
    warehouse.replace(
        POSTINGS,
        make_df(spark, POSTINGS, [(jan(day), 1, 2, 1, 1) for day in (1, 2, 3)]),
    )
    (file,) = warehouse.read(POSTINGS, [jan(2), jan(9)]).inputFiles()
    assert "oper_date=2018-01-02" in file


def test_load_scans_csv_lines_three_times_without_sorting(
    data_dir, warehouse, capsys, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or original_parquet(writer, path),
    )
    loading.load_detail_layer(data_dir, warehouse).explain()
    line_scan_plans = [
        plan
        for plan in capsys.readouterr().out.split("== Physical Plan ==")
        if "line_bytes" in plan
    ]
    assert [
        len(re.findall("FileScan.*line_bytes", plan)) for plan in line_scan_plans
    ] == [1, 1, 1]
    assert not any("Sort" in plan for plan in line_scan_plans)


NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def compute_partition_skew(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return (
        max(partition_sizes)
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / sum(partition_sizes)
    )


def test_connected_components_avoids_join_skew_on_star_graph(spark, monkeypatch):
    original_join = skew.salted_join
    skew_by_join_key = {}

    def join_and_record_skew(facts, lookup, on, *args):
        joined_df = original_join(facts, lookup, on, *args)
        if joined_df.count() > 1000:
            skew_by_join_key[on[0]] = compute_partition_skew(joined_df)
        return joined_df

    monkeypatch.setattr(skew, "salted_join", join_and_record_skew)
    star_with_tail_df = spark.range(1, 4003).selectExpr(
        "if(id > 4000, id - 1, 0) AS source", "id AS target"
    )
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert collect_sorted_rows(
            graph.connected_components(star_with_tail_df).drop("node").distinct()
        ) == [(0, 4003)]
    assert (
        set(skew_by_join_key) == {"source", "target", "parent"}
        and max(skew_by_join_key.values()) < 2
    )
