"""Quality rules with statistically calibrated thresholds (Learn then Test; Angelopoulos et al., 2021).

Two base rules always apply. The other rules' cutoffs are calibrated per stratum on labelled documents, so that
with probability ``1 - delta`` they reject at most a fraction ``alpha`` of the good documents in every stratum:

1. A quarter of the labels is used to greedily build a path of increasingly strict cutoffs, highest gain first.
2. The remaining labels are held out. At each step of the path, an exact binomial test checks that the false
   rejection rate is within ``alpha``, stopping at the first step it cannot confirm. This fixed-sequence testing
   corrects for multiple steps, and a Bonferroni correction of ``delta`` accounts for multiple strata.

The guarantee assumes that the labelled documents are a random sample of those that pass the base rules.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.batches import TokenizedTexts, map_texts
from saldo.llm.corpus import stage_and_free_shuffle, unpack_row
from saldo.llm.expressions import empty_if_null
from saldo.llm.text_statistics import COUNTS, compute_text_counts

# Maps the name of each enabled rule to its cutoff.
Cutoffs = Mapping[str, float]

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_TUNING_FOLDS = 4


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose ``count / per`` ratio exceeds a cutoff. ``grid`` lists candidate cutoffs, loosest first."""

    name: str
    count: str
    per: str
    grid: tuple[float, ...]

    def exceeds(self, cutoff: Column | float) -> Column:
        return F.coalesce(F.try_divide(self.count, self.per) > cutoff, F.lit(False))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (1.0, 0.4, 0.2, 0.1, 0.05)),
    QualityRule("capitals", "n_capitals", "word_chars", (0.6, 0.4, 0.3, 0.2)),
    QualityRule(
        "letterless_words", "n_letterless_words", "n_words", (0.6, 0.4, 0.3, 0.2)
    ),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", (0.7, 0.5, 0.4, 0.3)),
    QualityRule("repeated_words", "n_repeat_words", "n_words", (0.4, 0.3, 0.2)),
    QualityRule("long_words", "word_chars", "n_words", (20.0, 14.0, 10.0, 8.0)),
    QualityRule("short_words", "n_words", "word_chars", (1 / 2, 1 / 3)),
)


@dataclass(frozen=True)
class Thresholds:
    """Calibrated cutoffs. Strata not in ``by_stratum``, including the null stratum, fall back to ``pooled``."""

    rules: Sequence[QualityRule]
    stratum: str
    by_stratum: Mapping[str, Cutoffs]
    pooled: Cutoffs

    def cutoff(self, rule: QualityRule) -> Column:
        """Return the rule's cutoff for each row, or null where the rule is disabled."""
        cutoff = F.when(F.lit(False), None)
        for name, cutoffs in self.by_stratum.items():
            cutoff = cutoff.when(
                F.col(self.stratum).cast("string") == name, cutoffs.get(rule.name)
            )
        return cutoff.otherwise(self.pooled.get(rule.name)).cast("double")


def measure(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add the ``COUNTS`` columns to ``docs``, computed over the full text. All counts are 0 for null text."""

    def compute_batch_counts(batch: pa.RecordBatch) -> list[np.ndarray]:
        counts = compute_text_counts(batch["text"], TokenizedTexts(batch["text"]))
        return [counts[name] for name in COUNTS]

    row_struct = F.struct("*") if keep_text else F.struct("*").dropFields("text")
    input_df = docs.select(row_struct.alias("row"), empty_if_null("text").alias("text"))
    stats_df = map_texts(
        input_df,
        compute_batch_counts,
        ", ".join(f"{name} long" for name in COUNTS),
        keep=["row"],
    )
    return unpack_row(stats_df, **{name: F.col(name) for name in COUNTS})


def apply_quality_rules(stats_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (non-base rule names) and ``kept``. A value equal to its cutoff passes."""
    names_if_failed = [
        F.when(rule.exceeds(thresholds.cutoff(rule)), rule.name)
        for rule in thresholds.rules
    ]
    base_failed = F.expr(BASE_FAILURE_CONDITION)
    failed_rules = F.array_compact(F.array(*names_if_failed))
    passes_all_rules = ~base_failed & (F.size(failed_rules) == 0)
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "failed_rules": failed_rules,
            "kept": passes_all_rules,
        }
    )


def filter_passing_docs(docs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the rows of ``docs`` that pass all rules, unchanged. No text is shuffled."""
    nested_df = docs.select(
        F.struct("*").dropFields("text").alias("fields"), "text", thresholds.stratum
    )
    passing_df = apply_quality_rules(measure(nested_df), thresholds).where("kept")
    return passing_df.select(
        *(
            name if name.lower() == "text" else passing_df["fields"][name].alias(name)
            for name in docs.columns
        )
    )


def calibrate_thresholds(
    stats_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    alpha: float = 0.05,
    delta: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
    max_strata: int = 500,
) -> Thresholds:
    """Calibrate cutoffs from the output of ``measure`` and all ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Null labels are ignored, and a document with conflicting labels counts as good. Strata with too few good
    holdout examples to pass any test are pooled, and the guarantee holds for the pool as a whole. If no step
    can be confirmed, only the base rules apply. Raises ``ValueError`` if there are more than ``max_strata``
    large strata. Only histograms over the rules' grids are collected to the driver.
    """
    if not (0 < alpha < 1 and 0 < delta < 1):
        raise ValueError("alpha and delta must lie between 0 and 1")
    examples = stage_and_free_shuffle(
        _build_calibration_examples(stats_df, labels, stratum, rules),
        "quality-examples",
    )
    path = _greedy_threshold_path(examples.rows.where("tunes"), rules)
    histograms = _holdout_histograms(
        examples.rows.where("good AND NOT tunes"), path, alpha, delta, max_strata
    )
    examples.discard()

    def select_cutoffs(first_rejections: Counter) -> Cutoffs:
        cumulative_rejections = itertools.accumulate(
            first_rejections[step] for step in range(len(path))
        )
        p_values = (
            binomial_cdf(count, first_rejections.total(), alpha)
            for count in cumulative_rejections
        )
        n_confirmed = len(
            list(itertools.takewhile(lambda p: p <= delta / len(histograms), p_values))
        )
        rule_levels = (
            zip(rules, path[n_confirmed - 1], strict=True) if n_confirmed else ()
        )
        return {rule.name: rule.grid[level - 1] for rule, level in rule_levels if level}

    cutoffs_by_stratum = {
        name: select_cutoffs(histogram) for name, histogram in histograms.items()
    }
    pooled_cutoffs = cutoffs_by_stratum.pop(None, {})
    return Thresholds(rules, stratum, cutoffs_by_stratum, pooled_cutoffs)


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the exact binomial probability P(X <= ``successes``), the p-value underlying a Clopper-Pearson bound."""
    k = np.arange(1, successes + 1)
    log_ratios = np.log((trials - k + 1) / k * rate / (1 - rate))
    return float(
        np.exp(trials * math.log1p(-rate) + np.append(0, np.cumsum(log_ratios))).sum()
    )


def _build_calibration_examples(
    stats_df: DataFrame, labels: DataFrame, stratum: str, rules: Sequence[QualityRule]
) -> DataFrame:
    """Return one row per labelled document that passes the base rules.

    ``tolerates`` holds, for each rule, the number of grid cutoffs that the document passes. Level n of a rule
    is its n-th cutoff, and level 0 disables it.
    """
    passed_levels = [
        sum((~rule.exceeds(cutoff)).cast("int") for cutoff in rule.grid)
        for rule in rules
    ]
    passing_df = stats_df.where(f"NOT ({BASE_FAILURE_CONDITION})")
    features = passing_df.select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        F.array(*passed_levels),
    )
    doc_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    examples = (
        features.toDF("doc_id", "stratum", "tolerates")
        .distinct()
        .join(doc_labels, "doc_id")
    )
    return examples.withColumn(
        "tunes", F.pmod(F.xxhash64("doc_id"), F.lit(_TUNING_FOLDS)) == 0
    )


def _greedy_threshold_path(
    examples: DataFrame, rules: Sequence[QualityRule]
) -> list[tuple[int, ...]]:
    """Return all rule levels at each step, greedily tightening one rule to maximise new bad minus good rejections."""
    histogram = (
        examples.groupBy("tolerates")
        .agg(F.sum(F.when(F.col("good"), -1).otherwise(1)))
        .collect()
    )
    passed_levels = np.array([row[0] for row in histogram], int).reshape(-1, len(rules))
    gains = np.array([row[1] for row in histogram], int)
    candidate_steps = [
        (rule_index, level + 1)
        for rule_index, rule in enumerate(rules)
        for level in range(len(rule.grid))
    ]
    path, levels = [], [0] * len(rules)
    while True:
        step_gains = [
            gains[passed_levels[:, rule_index] < level].sum()
            for rule_index, level in candidate_steps
        ]
        if max(step_gains) <= 0:
            return path
        rule_index, level = candidate_steps[int(np.argmax(step_gains))]
        gains[passed_levels[:, rule_index] < level] = 0
        levels[rule_index] = level
        path.append(tuple(levels))


def _holdout_histograms(
    good_holdouts: DataFrame,
    path: Sequence[tuple[int, ...]],
    alpha: float,
    delta: float,
    max_strata: int,
) -> dict[str | None, Counter]:
    """Count each stratum's good holdout examples by the first step that rejects them (-1 if never rejected)."""

    def min_sample_size(n_strata: int) -> float:
        return math.log(delta / n_strata) / math.log1p(-alpha)

    def is_rejected(levels: Column) -> Column:
        return F.array_max(
            F.zip_with(
                "tolerates", levels, lambda passed_level, level: passed_level < level
            )
        )

    stratum_sizes = (
        good_holdouts.dropna(subset="stratum")
        .groupBy("stratum")
        .count()
        .where(F.col("count") >= min_sample_size(1))
    )
    candidates = stratum_sizes.take(max_strata + 1)
    if len(candidates) > max_strata:
        raise ValueError(
            f"there are more than {max_strata} strata; use a coarser column or raise max_strata"
        )
    unpooled_strata = [
        name
        for name, size in candidates
        if size >= min_sample_size(len(candidates) + 1)
    ]

    steps = F.lit([list(levels) for levels in path]).cast("array<array<int>>")
    first_rejection = F.array_position(F.transform(steps, is_rejected), True) - 1
    counts = good_holdouts.groupBy(
        F.when(F.col("stratum").isin(unpooled_strata), F.col("stratum")),
        first_rejection,
    ).count()
    histograms = defaultdict(Counter)
    for name, step, count in counts.collect():
        histograms[name][step] = count
    return histograms
