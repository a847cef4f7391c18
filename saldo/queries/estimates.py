"""Queries that compute approximate posting statistics using sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.plans import estimates
from saldo.plans.journal import Journal
from saldo.queries.common import open_tables
from saldo.tables import POSTINGS


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts with postings per day, week and month."""
    return estimates.active_accounts(open_tables(spark, data_dir).read(POSTINGS))


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct counterparties per account."""
    return estimates.counterparties(open_tables(spark, data_dir).read(POSTINGS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of posting amounts by month and currency."""
    return estimates.estimate_amount_quantiles(Journal(open_tables(spark, data_dir)))


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with an estimated 0.5% or more of all debits or of all credits."""
    return estimates.estimate_busiest_accounts(
        open_tables(spark, data_dir).read(POSTINGS)
    )
