"""Queries over the account feed, an extract of new and corrected account versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs import loading
from saldo.plans import account_feed
from saldo.queries.common import open_tables, create_warehouse_with_tables
from saldo.tables import ACCOUNT_FEED, ACCOUNTS


def clean_account_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed row with typed, cleaned columns and a flag for whether it is valid to load."""
    feed = open_tables(spark, data_dir).read(ACCOUNT_FEED)
    return account_feed.clean_feed(feed, account_feed.detect_date_formats(feed))


def account_feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every not-null, type, length and key constraint violation in the feed."""
    feed = open_tables(spark, data_dir).read(ACCOUNT_FEED)
    return account_feed.violations(feed, account_feed.detect_date_formats(feed))


def account_feed_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, returning the last valid row in file order and the valid row count for each key."""
    feed = open_tables(spark, data_dir).read(ACCOUNT_FEED)
    return account_feed.get_latest_versions(
        feed, account_feed.detect_date_formats(feed)
    )


def account_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data profiling statistics for each feed column."""
    return account_feed.profile_feed(open_tables(spark, data_dir).read(ACCOUNT_FEED))


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the account table and return the result with each row's merge action."""
    source = open_tables(spark, data_dir)
    return loading.upsert_accounts(
        source.read(ACCOUNT_FEED), create_warehouse_with_tables(source, ACCOUNTS)
    )
