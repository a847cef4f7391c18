"""Mix sources to target weights by hierarchical budget allocation, using only built-in Spark operations.

The corpus is modelled as a tree, by default domain, language and source. A token budget is allocated top-down
by weight. A node's shortfall is redistributed to its siblings, and to its parent's siblings only once those
are exhausted too. Each leaf then fills its budget by sampling its documents in seeded epochs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.corpus import stage_and_free_shuffle, unpack_row
from saldo.llm.expressions import empty_if_null, words
from saldo.operators.skew import lookup_join
from saldo.session import get_shuffle_partitions

# Range-partition each leaf's sort key into this many slices per task, so that no task sorts an entire leaf.
_SLICES_PER_TASK = 16


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a grouping column and the relative weights of its values among siblings.

    A key of ``weights`` is either a column value or a full path such as ``("web", "en")``, which takes precedence.
    Unlisted values and null use ``default``. A node with weight 0 gets no budget, even during redistribution.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, path: Column) -> Column:
        weight = F.when(F.lit(False), None)
        for key, value in sorted(
            self.weights.items(), key=lambda item: isinstance(item[0], str)
        ):
            matches_key = (
                F.element_at(path, -1) == key
                if isinstance(key, str)
                else path == F.lit(list(key))
            )
            weight = weight.when(matches_key, float(value))
        return weight.otherwise(float(self.default))


@dataclass(frozen=True)
class Mixture:
    """Sampling config: a budget of ``tokens`` (or ``share`` of the corpus if unset), capped at ``max_epochs`` per document."""

    levels: tuple[MixtureLevel, ...] = (
        MixtureLevel("domain"),
        MixtureLevel("lang"),
        MixtureLevel("source"),
    )
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.tokens or 0) < 0
        ):
            raise ValueError(
                "a mixture needs a level, an epoch and a budget that is not negative"
            )


def mix_sources(
    docs: DataFrame, mixture: Mixture, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row each time a row of ``docs`` is sampled, with its zero-based ``epoch`` and ``n_tokens``.

    ``n_tokens`` defaults to the word count. Each epoch of a leaf has its own seeded order, and the leaf
    contributes the longest prefix of its epochs that fits its budget, so the shortfall is less than one
    document. The result is independent of input partitioning. Rows with no tokens are never sampled, null is
    treated as a regular node value, and duplicate rows are sampled separately.
    """
    leaf_df = _leaf_rows(docs, mixture, n_tokens)
    token_counts = stage_and_free_shuffle(
        leaf_df.drop("row"), "token-counts", tokens=F.sum("n_tokens")
    )
    budgets = _allocate_budgets(
        token_counts.rows, token_counts.metrics["tokens"], mixture
    ).where("budget > 0")
    epoch_plan = stage_and_free_shuffle(
        budgets.selectExpr(
            "path", "budget DIV tokens AS epochs", "budget % tokens AS rest"
        ),
        "budgets",
    ).rows

    # Only the final, partial epoch needs sorting. Split it into sort-key ranges and compute each slice's starting
    # offset from the slice totals, so that the running sum window never spans more than one slice.
    preceding_slices_window = (
        Window.partitionBy("path")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = _with_last_epoch_order(token_counts.rows, epoch_plan).groupBy(
        "path", "slice"
    )
    offsets = stage_and_free_shuffle(
        slices.agg(
            F.zeroifnull(F.sum(F.sum("n_tokens")).over(preceding_slices_window)).alias(
                "offset"
            )
        ),
        "slices",
    ).rows
    token_counts.discard()

    running_sum_window = (
        Window.partitionBy("path", "slice")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_budget = F.col("offset") + F.sum("n_tokens").over(
        running_sum_window
    ) <= F.col("rest")
    with_offsets = _with_last_epoch_order(leaf_df, epoch_plan).join(
        offsets, ["path", "slice"]
    )
    with_sample_counts = with_offsets.withColumn(
        "times",
        F.when(F.col("n_tokens") > 0, F.col("epochs") + within_budget.cast("long")),
    )
    sampled_df = with_sample_counts.where("times > 0").withColumn(
        "epoch", F.explode(F.expr("sequence(0, int(times) - 1)"))
    )
    return unpack_row(sampled_df, epoch=F.col("epoch"), n_tokens=F.col("n_tokens"))


def compute_leaf_budgets(
    docs: DataFrame, mixture: Mixture, n_tokens: Column | None = None
) -> DataFrame:
    """Preview the ``mix_sources`` allocation: return ``path``, ``tokens`` and ``budget`` for each leaf with tokens.

    Budgets sum to the mixture's total, or to the maximum that the weights and epoch limit allow if that is lower.
    """
    leaf_totals = (
        _leaf_rows(docs, mixture, n_tokens)
        .groupBy("path")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    token_counts = stage_and_free_shuffle(
        leaf_totals, "token-counts", tokens=F.sum("n_tokens")
    )
    return _allocate_budgets(token_counts.rows, token_counts.metrics["tokens"], mixture)


def _leaf_rows(docs: DataFrame, mixture: Mixture, n_tokens: Column | None) -> DataFrame:
    token_count = F.size(words("text")) if n_tokens is None else n_tokens
    return docs.select(
        F.array(
            *(F.col(level.column).cast("string") for level in mixture.levels)
        ).alias("path"),
        F.greatest(token_count, F.lit(0)).cast("long").alias("n_tokens"),
        F.xxhash64(F.lit(mixture.seed), "doc_id", empty_if_null("text")).alias("draw"),
        F.struct("*").alias("row"),
    )


def _with_last_epoch_order(df: DataFrame, epoch_plan: DataFrame) -> DataFrame:
    """Join the leaf's epoch plan and add each row's last-epoch sort key (``order``) and range bucket (``slice``)."""
    slice_bits = (
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    sort_key = F.xxhash64("draw", "epochs")
    return lookup_join(df, epoch_plan, ["path"]).withColumns(
        {"order": sort_key, "slice": F.shiftright(sort_key, 64 - slice_bits)}
    )


def _allocate_budgets(
    token_counts: DataFrame, corpus_tokens: int | None, mixture: Mixture
) -> DataFrame:
    """Allocate the budget level by level, operating on per-node aggregates rather than documents."""
    levels = list(enumerate(mixture.levels, start=1))
    has_positive_weights = (
        F.array_min(
            F.array(
                *(level.weight(F.slice("path", 1, depth)) for depth, level in levels)
            )
        )
        > 0
    )
    leaves = (
        token_counts.groupBy("path")
        .agg(F.sum("n_tokens").alias("tokens"))
        .where("tokens > 0")
    )
    capacity = F.when(
        has_positive_weights, F.col("tokens") * mixture.max_epochs
    ).otherwise(0)
    leaves = stage_and_free_shuffle(
        leaves.withColumn("capacity", capacity), "leaves"
    ).rows

    total_budget = (
        round(mixture.share * (corpus_tokens or 0))
        if mixture.tokens is None
        else mixture.tokens
    )
    budgets = None
    for depth, level in levels:
        nodes = leaves.where("capacity > 0").groupBy(
            F.slice("path", 1, depth).alias("path")
        )
        nodes = nodes.agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": level.weight(F.col("path")),
            }
        )
        if budgets is None:
            nodes = nodes.withColumn("available", F.lit(total_budget))
        else:
            nodes = nodes.join(budgets.toDF("parent", "available"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return leaves.join(budgets, "path", "left").select(
        "path", "tokens", F.zeroifnull("budget").alias("budget")
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` to each node, at the rate that exhausts ``available`` (water-filling).

    Siblings saturate in ascending order of capacity / weight. Assuming that the first i are saturated gives a
    lower bound on the rate, which is exact for the correct i, so the rate is the maximum of these bounds.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_order = [F.col("capacity") / F.col("weight"), F.col("path")]
    preceding_window = sibling_window.orderBy(*saturation_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = sibling_window.orderBy(
        *map(F.desc, saturation_order)
    ).rowsBetween(Window.unboundedPreceding, 0)
    rate = (
        F.col("available") - F.zeroifnull(F.sum("capacity").over(preceding_window))
    ) / F.sum("weight").over(remaining_window)
    exact_budget = F.least(
        "capacity", F.max("rate").over(sibling_window) * F.col("weight")
    )
    allocations = (
        nodes.withColumn("rate", rate)
        .withColumn("exact", exact_budget)
        .withColumn("whole", F.floor("exact"))
    )

    # Distribute the tokens left over from rounding down using the largest remainder method.
    below_capacity = F.col("whole") < F.col("capacity")
    remainder_rank = F.row_number().over(
        sibling_window.orderBy(
            F.desc(below_capacity), F.col("whole") - F.col("exact"), "path"
        )
    )
    should_round_up = below_capacity & (
        remainder_rank <= F.col("available") - F.sum("whole").over(sibling_window)
    )
    return allocations.select(
        "path", (F.col("whole") + should_round_up.cast("long")).alias("budget")
    )
