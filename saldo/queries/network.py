"""Queries over the graph of postings between accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.plans import network
from saldo.queries.common import DEFAULT_MONTH, open_tables
from saldo.tables import POSTINGS


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the posting graph, revealing accounts that only transact with each other."""
    return network.find_connected_components(
        open_tables(spark, data_dir).read(POSTINGS)
    )


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank centrality in the posting graph."""
    return network.compute_pagerank(open_tables(spark, data_dir).read(POSTINGS))


def trace_funds(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_MONTH.first,
    origin: int | None = None,
) -> DataFrame:
    """Return the earliest date funds from ``origin`` (default: the busiest recipient) can reach each account."""
    return network.trace_funds(
        open_tables(spark, data_dir).read(POSTINGS), start, origin
    )
