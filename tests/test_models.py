import random
import shutil
from datetime import date
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from saldo.queries import estimates, models
from saldo.tables import ACCOUNTS, POSTINGS, RATES
from tests import quality
from tests.builders import (
    make_account_row,
    jan,
    settings,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def before_march(data_dir, tmp_path_factory):
    """Copy the standard test tables without the holdout postings (March onward), which models must not train on."""
    folder = tmp_path_factory.mktemp("before_march")
    for table in (ACCOUNTS, RATES):
        shutil.copyfile(
            f"{data_dir}/{table.name}.parquet", folder / f"{table.name}.parquet"
        )
    postings = pq.read_table(
        f"{data_dir}/{POSTINGS.name}.parquet",
        filters=pc.field("oper_date") < date(2018, 3, 1),
    )
    pq.write_table(postings, folder / f"{POSTINGS.name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (models.forecast_ledger_turnover, "actual_rub"),
        (models.predict_quiet_accounts, "went_quiet"),
    ],
)
def test_holdout_postings_do_not_leak_into_predictions(
    spark, data_dir, before_march, query, outcome
):
    assert collect_sorted_rows(
        query(spark, data_dir).drop(outcome)
    ) == collect_sorted_rows(query(spark, before_march).drop(outcome))


def test_segments_do_not_depend_on_partitioning(spark, data_dir):
    expected = collect_sorted_rows(models.segment_accounts(spark, data_dir))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_sorted_rows(models.segment_accounts(spark, data_dir)) == expected


def test_accounts_with_identical_features_form_one_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            POSTINGS: [
                (jan(1), account_rk, account_rk, 5, 5) for account_rk in range(20)
            ]
        },
    )
    assert (
        collect_sorted_rows(models.segment_accounts(spark, data_dir), "segment")
        == [(0,)] * 20
    )


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    rng = random.Random(1)
    weekdays = [jan(day) for day in range(1, 60) if jan(day).weekday() < 5]
    normal_postings = [
        (rng.choice(weekdays), 1, rng.choice([2, 3]), 0, rng.randint(80, 120))
        for _ in range(600)
    ]
    anomalies = {
        "amount": (jan(9), 1, 2, 0, 5_000_000),
        "counterparty": (jan(9), 1, 4, 0, 100),
        "weekday": (jan(14), 1, 2, 0, 100),
    }
    rows_by_table = {
        ACCOUNTS: [make_account_row(account_rk, last=90) for account_rk in range(1, 5)],
        POSTINGS: [*normal_postings, *anomalies.values()],
    }
    ranked_df = models.score_unusual_postings(
        spark, write_tables(tmp_path, rows_by_table)
    ).orderBy("score", ascending=False)
    assert collect_sorted_rows(ranked_df.limit(3), "reason", *POSTINGS.columns) == [
        (reason, *row) for reason, row in anomalies.items()
    ]


def test_quantiles_distinguish_amounts_beyond_double_precision(spark, tmp_path):
    postings = [
        (jan(1), 2, 1, None, 10**14 + Decimal(i).scaleb(-8)) for i in range(5000)
    ]
    data_dir = write_tables(
        tmp_path, {ACCOUNTS: [make_account_row(1)], POSTINGS: postings}
    )
    quality.approx_amount_quantiles(
        estimates.approx_amount_quantiles(spark, data_dir).toArrow(), data_dir
    )
