"""Tests for JDBC reads and writes, using a Derby database embedded in the test JVM."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from saldo.sources import database as database_module
from saldo.sources import scratch
from saldo.sources.database import Database
from saldo.tables import (
    ACCOUNTS,
    BALANCES,
    POSTINGS,
    REPORT,
    REPORT_ARCHIVE,
    RUNS,
    TURNOVER,
)
from tests.builders import make_df, jan, settings, collect_sorted_rows

ROWS = [(jan(1), 1, 2, None, Decimal("123456789012345.12345678"))] * 2 + [
    (jan(30), 3, 4, Decimal("-1e-8"), 0)
]


@pytest.fixture
def database(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/bank;create=true"
    options = {
        "url": url,
        "connections": "3",
        "schema.dm": "marts",
        "table.ft_posting_f": "journal",
    }
    spark_conf = {f"spark.saldo.jdbc.{name}": value for name, value in options.items()}
    with settings(spark, spark_conf):
        return Database.from_settings(spark)


@pytest.fixture(
    params=["{path}", "file:{path}", "file://{path}", "viewfs://{name}/shared"]
)
def any_checkpoint_folder(request, spark, tmp_path, monkeypatch):
    """Point scratch directories at a local path in each URI format, or at a ViewFS mount only Spark can access."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    mount_key = f"fs.viewfs.mounttable.{tmp_path.name}.link./shared"
    hadoop_conf.set(mount_key, tmp_path.as_uri())
    base_dir = request.param.format(path=tmp_path, name=tmp_path.name)
    monkeypatch.setattr(
        scratch, "_shared_folder", lambda spark: f"{base_dir}/check points"
    )
    yield
    hadoop_conf.unset(mount_key)


def test_replace_overwrites_and_append_keeps_existing_rows(spark, database):
    postings_df = make_df(spark, POSTINGS, ROWS)
    assert (
        database.replace(POSTINGS, postings_df)
        == database.replace(POSTINGS, postings_df)
        == 3
    )
    database.append(
        POSTINGS,
        postings_df.select(postings_df.columns[::-1]).where("credit_account_rk = 3"),
    )
    stored_df = database.read(POSTINGS)
    assert collect_sorted_rows(stored_df) == ROWS + ROWS[2:]
    assert stored_df.rdd.getNumPartitions() == 3


def test_reloads_only_day_duplicated_by_task_retry(spark, database, monkeypatch):
    original_write, row_counts = Database._write, []

    def write_with_one_retry(self, table, df, name, mode):
        original_write(self, table, df, name, mode)
        row_counts.append(df.count())
        if row_counts == [0, 3]:
            original_write(self, table, df.where("credit_account_rk = 3"), name, mode)

    monkeypatch.setattr(Database, "_write", write_with_one_retry)
    assert database.replace(POSTINGS, make_df(spark, POSTINGS, ROWS)) == 3
    assert (
        row_counts == [0, 3, 1] and collect_sorted_rows(database.read(POSTINGS)) == ROWS
    )


def test_skewed_day_is_read_across_partitions_after_batched_load(
    spark, database, monkeypatch
):
    monkeypatch.setattr(database_module, "_ROWS_PER_TRANSACTION", 2)
    rows = [(jan(5 if i > 9 else i + 1), -i, 7, 1, 1) for i in range(300)]
    database.replace(POSTINGS, make_df(spark, POSTINGS, rows))
    stored_df = database.read(POSTINGS)
    assert collect_sorted_rows(stored_df) == sorted(rows)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                stored_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 200
    )


def test_rejects_embedded_database_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(database_module, "runs_in_one_process", lambda spark: False)
    with pytest.raises(RuntimeError, match="spark.saldo.jdbc.url"):
        Database.from_settings(spark, or_embedded=True)
