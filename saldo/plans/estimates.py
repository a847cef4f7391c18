"""Approximate posting statistics computed with mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import month_start
from saldo.functions.money import to_amount
from saldo.operators.skew import lookup_join
from saldo.plans.journal import Journal
from saldo.plans.postings import CREDIT, DEBIT, is_between_different_accounts, legs
from saldo.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# HyperLogLog sketches of 2**14 and 2**12 registers have standard errors of 0.8% and 1.6%.
_PERIOD_SKETCH_BITS = 14
_ACCOUNT_SKETCH_BITS = 12

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_TIE_STEPS = 500

# A frequent-items sketch of this size has a count error of at most 0.03% of the row count.
_TRACKED_ACCOUNTS = 10_000


def active_accounts(postings: DataFrame) -> DataFrame:
    """Count postings and estimate distinct accounts per day, week and month by merging daily sketches."""
    sketches = (
        F.hll_sketch_agg(name, _PERIOD_SKETCH_BITS)
        for name in ("credit_account_rk", "debet_account_rk")
    )
    daily = postings.groupBy("oper_date").agg(
        F.count("*").alias("postings"), F.hll_union(*sketches).alias("accounts")
    )
    grains_expr = """stack(3, 'day', oper_date, 'week', trunc(oper_date, 'week'), 'month', trunc(oper_date, 'month'))
                 AS (grain, period_start)"""
    return (
        daily.selectExpr(grains_expr, "postings", "accounts")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("postings").alias("postings"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
        )
    )


def counterparties(postings: DataFrame) -> DataFrame:
    """Count each account's postings with other accounts and estimate its number of distinct counterparties."""
    sketch = F.hll_sketch_agg("other_account_rk", _ACCOUNT_SKETCH_BITS)
    return (
        legs(postings.where(is_between_different_accounts()))
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("postings"),
            F.hll_sketch_estimate(sketch).alias("counterparties"),
        )
    )


def estimate_busiest_accounts(
    postings: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find accounts with at least ``min_share`` of all debits or all credits. May include some just below it."""
    threshold = 0.9 * min_share
    top_k_args = f"{int(1 / threshold) + 1}, {_TRACKED_ACCOUNTS}"
    top_k = postings.selectExpr(
        "count(*) AS postings",
        f"approx_top_k(debet_account_rk, {top_k_args}) AS debited",
        f"approx_top_k(credit_account_rk, {top_k_args}) AS credited",
    )
    return (
        top_k.selectExpr(
            "postings",
            f"stack(2, '{DEBIT}', debited, '{CREDIT}', credited) AS (side, accounts)",
        )
        .selectExpr(
            "postings", "side", "inline(accounts) AS (account_rk, estimated_postings)"
        )
        .where(F.col("estimated_postings") >= threshold * F.col("postings"))
        .drop("postings")
    )


def estimate_amount_quantiles(
    journal: Journal, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Count debit amounts and estimate their quantiles per month and currency of the debited account."""
    debits = journal.postings.select(
        "oper_date", "debet_account_rk", "debet_amount"
    ).dropna()
    amounts = journal.with_account(
        debits, "debet", {"currency_rk": "currency_rk"}
    ).select(
        month_start("oper_date").alias("month_start"),
        "currency_rk",
        F.col("debet_amount").alias("amount"),
    )
    return _decimal_quantiles(amounts, ["month_start", "currency_rk"], quantiles)


def _decimal_quantiles(
    amounts: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles per group, returning decimal values that actually occur in ``amount``.

    Spark's sketch stores doubles, and many high-precision amounts can round to the same double. A second
    pass therefore counts the amounts below each estimate and, for those tied with it, sketches their offsets
    from the estimate, which are small enough to be represented without losing precision.
    """
    amounts = amounts.withColumn("rough", F.col("amount").cast("double"))
    sketch = F.percentile_approx("rough", list(quantiles.values()), _QUANTILE_ACCURACY)
    first_pass = amounts.groupBy(*group_cols).agg(
        *(sketch[index].alias(name) for index, name in enumerate(quantiles))
    )
    estimates = materialize(first_pass, "quantiles")
    percentile_grid = (
        f"array({', '.join(f'{step / _TIE_STEPS}D' for step in range(_TIE_STEPS + 1))})"
    )

    def refine_quantile(name: str, quantile: float) -> str:
        offset = f"amount - CAST({name} AS decimal(24, 8))"
        offsets = f"percentile_approx({offset}, {percentile_grid}, {_QUANTILE_ACCURACY}) FILTER (WHERE rough = {name})"
        relative_rank = f"({quantile}D * count(*) - count_if(rough < {name})) / count_if(rough = {name})"
        grid_index = (
            f"int(round({_TIE_STEPS} * least(greatest({relative_rank}, 0), 1)))"
        )
        return f"CAST(min({name}) AS decimal(24, 8)) + get({offsets}, {grid_index})"

    aggs = (
        to_amount(F.expr(refine_quantile(name, quantile))).alias(name)
        for name, quantile in quantiles.items()
    )
    return (
        lookup_join(amounts, estimates, group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("postings"), *aggs)
    )
