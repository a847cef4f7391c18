"""Graph analysis of postings, with edges directed from the credited account to the debited account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators import graph
from saldo.plans.postings import is_between_different_accounts


def _links(postings: DataFrame) -> DataFrame:
    return postings.selectExpr(
        "credit_account_rk AS source", "debet_account_rk AS target", "oper_date AS day"
    )


def find_connected_components(postings: DataFrame) -> DataFrame:
    """Label each account with the ID (the minimum account ID) and size of its connected component."""
    return graph.connected_components(_links(postings)).toDF(
        "account_rk", "cluster_id", "cluster_size"
    )


def compute_pagerank(postings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank, with one edge per posting and self-loops excluded."""
    return graph.page_rank(
        _links(postings.where(is_between_different_accounts())), iterations
    ).toDF("account_rk", "score")


def trace_funds(
    postings: DataFrame, start_date: date, origin: int | None = None
) -> DataFrame:
    """Find the earliest date on which funds held in ``origin`` on ``start_date`` can reach each account.

    Only transfers are followed: postings with a positive debit amount between two different accounts.
    ``origin`` defaults to the account debited by the most transfers.
    """
    transfers = _links(
        postings.where(is_between_different_accounts() & (F.col("debet_amount") > 0))
    )
    if origin is None:
        most_debited = (
            transfers.groupBy("target")
            .count()
            .orderBy(F.desc("count"), "target")
            .first()
        )
        if most_debited is None:
            return transfers.selectExpr(
                "target AS account_rk", "source AS origin_rk", "day AS reached_on"
            )
        origin = most_debited.target
    arrivals = graph.earliest_arrivals(transfers, origin, start_date)
    return arrivals.selectExpr(
        "node AS account_rk", f"{origin:d}L AS origin_rk", "reached_on"
    )
