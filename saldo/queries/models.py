"""Queries that train and apply models on the postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.models import quiet_accounts, segments, turnover_forecast, unusual_postings
from saldo.periods import Period
from saldo.plans.journal import Journal
from saldo.queries.common import DEFAULT_QUARTER, open_tables
from saldo.tables import ACCOUNTS, POSTINGS

_MARCH = Period.month_of(DEFAULT_QUARTER.last)
_FEBRUARY = Period.month_before(DEFAULT_QUARTER.last)
_TRAINING = Period(DEFAULT_QUARTER.first, _FEBRUARY.last)


def forecast_ledger_turnover(
    spark: SparkSession,
    data_dir: str,
    training: Period = _TRAINING,
    horizon: Period = _MARCH,
) -> DataFrame:
    """Fit on ``training`` and return actual and forecast daily debit turnover by ledger account over ``horizon``."""
    return turnover_forecast.forecast_debits(
        Journal(open_tables(spark, data_dir)), training, horizon
    )


def predict_quiet_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of no March postings, and the actual outcome, for accounts open at the end of February."""
    source = open_tables(spark, data_dir)
    predictions_df = quiet_accounts.predict_dormancy(
        source.read(POSTINGS), source.read(ACCOUNTS), _FEBRUARY
    )
    return predictions_df.withColumnRenamed("legs", "february_legs")


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by posting behaviour and return each account's features and segment."""
    return segments.segment_accounts(open_tables(spark, data_dir).read(POSTINGS))


def score_unusual_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each posting from its accounts' usual amounts, counterparties and weekdays."""
    return unusual_postings.score_postings(Journal(open_tables(spark, data_dir)))
