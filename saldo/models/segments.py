"""Segments of accounts with similar posting behaviour, found by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.plans.postings import CREDIT, DEBIT, legs
from saldo.sources.scratch import Staged

BEHAVIOUR_FEATURES = ("debit_legs", "credit_legs", "active_days", "mean_amount")

# Accounts are fitted as weighted cells of a grid with this many steps per standard deviation. The
# cells are dealt to a fixed number of partitions, so the seeded fit does not depend on the cluster.
_GRID_STEPS = 10
_FIT_PARTITIONS = 4
_SEED = 101


def behaviour(postings: DataFrame) -> DataFrame:
    """Each account's debit legs, credit legs, days with a posting and mean absolute amount."""
    # Days are counted as bits of 64-day blocks, which needs no shuffle of one row per account and day.
    day = "unix_date(oper_date)"
    blocks = (
        legs(postings)
        .groupBy("account_rk", F.expr(f"shiftright({day}, 6)"))
        .agg(
            F.count_if(F.col("side") == DEBIT).alias("debit_legs"),
            F.count_if(F.col("side") == CREDIT).alias("credit_legs"),
            F.expr(f"bit_count(bit_or(shiftleft(1L, {day} & 63)))").alias(
                "active_days"
            ),
            F.sum(F.abs("amount")).alias("amount"),
            F.count("amount").alias("amounts"),
        )
    )
    mean_amount = F.coalesce(
        F.try_divide(F.sum("amount").cast("double"), F.sum("amounts")), F.lit(0.0)
    )
    counts = (
        F.sum(name).alias(name) for name in ("debit_legs", "credit_legs", "active_days")
    )
    return blocks.groupBy("account_rk").agg(*counts, mean_amount.alias("mean_amount"))


def segment_accounts(postings: DataFrame, segments: int = 6) -> DataFrame:
    """The ``behaviour`` of each account with its ``segment``, numbered from the fewest debits to the most."""
    moments = {f"{name}_mean": F.avg(F.log1p(name)) for name in BEHAVIOUR_FEATURES}
    moments |= {
        f"{name}_spread": F.stddev_pop(F.log1p(name)) for name in BEHAVIOUR_FEATURES
    }
    accounts = Staged(behaviour(postings), "behaviour", count=F.count("*"), **moments)
    if not accounts.metrics["count"]:
        return accounts.rows.withColumn("segment", F.lit(0))

    def standardized(name: str) -> Column:
        mean, spread = (
            round(accounts.metrics[f"{name}_{moment}"], 9)
            for moment in ("mean", "spread")
        )
        return (F.log1p(name) - mean) / spread if spread else F.lit(0.0)

    features = [standardized(name) for name in BEHAVIOUR_FEATURES]
    cell = F.array(
        *(F.round(feature * _GRID_STEPS) / _GRID_STEPS for feature in features)
    )
    centres = _fit_centroids(
        accounts.rows.groupBy(cell.alias("cell")).count(), segments
    )

    def distance_to(centre: list[float]) -> Column:
        return sum(
            F.pow(feature - value, 2) for feature, value in zip(features, centre)
        )

    distances = F.array(*map(distance_to, sorted(centres)))
    return accounts.rows.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(cells: DataFrame, segments: int) -> list[list[float]]:
    """The k-means centres of weighted cells. With no more cells than segments, each is its own centre."""
    if len(few := cells.take(segments + 1)) <= segments:
        return [row.cell for row in few]
    ordered = cells.repartition(_FIT_PARTITIONS, "cell").sortWithinPartitions("cell")
    k_means = KMeans(k=segments, weightCol="count", seed=_SEED, tol=0.01)
    model = k_means.fit(ordered.withColumn("features", array_to_vector("cell")))
    return [centre.round(6).tolist() for centre in model.clusterCenters()]
