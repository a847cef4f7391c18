import random
from datetime import timedelta

import pyarrow as pa

from saldo.functions.dates import explode_dates
from saldo.operators import graph, history
from saldo.operators.validity import Timeline
from saldo.periods import distinct_months
from saldo.tables import ACCOUNTS
from tests.builders import make_account_row, make_df, jan, settings, collect_sorted_rows


def generate_overlapping_versions(seed):
    """Generate versions of 40 accounts whose validity ranges overlap, nest, leave gaps or end before they start."""
    rng = random.Random(seed)
    return [
        make_account_row(
            account_rk,
            start_day,
            start_day + rng.choice([-1, 0, 1, 4, 17, 90]),
            currency_rk=rng.randint(1, 3),
        )
        for account_rk in range(40)
        for start_day in rng.sample(range(-20, 80), rng.randint(1, 25))
    ]


def compute_expected_daily_currencies(versions):
    """Return each account's currency per day. Where versions overlap, the latest start date takes precedence."""
    currency_by_account_day = {}
    for start, end, account_rk, _, _, currency_rk, _ in sorted(versions):
        currency_by_account_day |= {
            (account_rk, start + timedelta(offset)): currency_rk
            for offset in range((end - start).days + 1)
        }
    return sorted(
        (*key, currency_rk) for key, currency_rk in currency_by_account_day.items()
    )


def test_timeline_join_matches_one_version_per_day_with_and_without_salting(spark):
    versions = generate_overlapping_versions(1)
    days = [jan(offset) for offset in range(-25, 175)]
    timeline = Timeline(
        make_df(spark, ACCOUNTS, versions), ACCOUNTS.validity, distinct_months(days)
    )
    facts_df = spark.range(41).toDF("account_rk").withColumn("day", explode_dates(days))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for hot_keys in ({}, {3: 5, 7: 40}):
            assert collect_sorted_rows(
                timeline.join(facts_df, "day", ["currency_rk"], hot_keys=hot_keys)
            ) == compute_expected_daily_currencies(versions)


def test_compact_preserves_daily_values_and_merges_adjacent_identical_versions(spark):
    versions = generate_overlapping_versions(2)
    compacted = collect_sorted_rows(
        history.compact(make_df(spark, ACCOUNTS, versions), ACCOUNTS.validity)
    )
    assert compute_expected_daily_currencies(
        compacted
    ) == compute_expected_daily_currencies(versions)
    assert sum((end - start).days + 1 for start, end, *_ in compacted) == len(
        compute_expected_daily_currencies(versions)
    )
    version_starts = {(start, *attributes) for start, _, *attributes in compacted}
    assert not any(
        (end + timedelta(1), *attributes) in version_starts
        for _, end, *attributes in compacted
    )


def test_compact_handles_deeply_nested_versions(spark):
    depth = 5000
    versions = [
        make_account_row(1, level, 2 * depth - level, currency_rk=level)
        for level in range(depth)
    ]
    compacted = collect_sorted_rows(
        history.compact(make_df(spark, ACCOUNTS, versions), ACCOUNTS.validity)
    )
    assert [row[5] for row in compacted] == [*range(depth), *range(depth - 2, -1, -1)]


def count_steps(monkeypatch):
    steps, original_staged = [], graph.Staged
    monkeypatch.setattr(
        graph,
        "Staged",
        lambda *args, **kwargs: steps.append(1) or original_staged(*args, **kwargs),
    )
    return steps


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    steps = count_steps(monkeypatch)
    edges_df = spark.range(5, 505).selectExpr("id + 1 AS source", "id AS target")
    assert collect_sorted_rows(graph.connected_components(edges_df)) == [
        (node, 5, 501) for node in range(5, 506)
    ]
    assert len(steps) < 20


def test_earliest_arrivals_converges_quickly_on_long_chain_and_respects_time_order(
    spark, monkeypatch
):
    steps = count_steps(monkeypatch)
    days = [
        jan(1 + edge_index // 100) if edge_index != 450 else jan(2)
        for edge_index in range(500)
    ]
    edges_df = spark.createDataFrame(
        pa.table({"source": range(500), "target": range(1, 501), "day": days})
    )
    assert collect_sorted_rows(graph.earliest_arrivals(edges_df, 0, jan(1))) == list(
        enumerate([jan(1), *days[:450]])
    )
    assert len(steps) < 20
