"""URL filtering with association rules mined from labelled URLs by FP-growth, plus manual overrides.

A URL is represented as a set of tokens such as ``host:casino`` or ``path:login``. A mined rule is an itemset
that is frequent among blocked URLs (support) and rare among other URLs (confidence). Rules are indexed by
their rarest token, so each URL is compared only with the few rules whose join key is one of its tokens.
"""

from __future__ import annotations

import functools
import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.corpus import stage_and_free_shuffle, unpack_row
from saldo.llm.expressions import empty_if_null
from saldo.operators import skew
from saldo.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Spark's FP-growth enumerates every subset of a frequent basket, so baskets with more tokens than this are mined
# level by level, only up to the maximum rule length. This threshold affects performance, not results.
_MAX_SHORT_BASKET_SIZE = 12


@dataclass(frozen=True)
class UrlOverride:
    """A manual verdict for URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class MiningConfig:
    """Rule mining thresholds.

    A rule has at most ``max_length`` tokens. It must match at least a ``min_support`` fraction of the blocked
    URLs, and no fewer than ``min_count`` of them.
    """

    min_support: float = 0.01
    min_count: int = 10
    min_confidence: float = 0.9
    max_length: int = 3


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return _lower_ascii(F.regexp_extract(empty_if_null(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(empty_if_null(url), _URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct alphanumeric tokens in a URL's host, path and query, with numbers normalized to ``0``."""

    def tokenize_part(part: str, group: int) -> Column:
        text = F.regexp_replace(
            _lower_ascii(
                F.regexp_extract(empty_if_null(url), _URL_PARTS_PATTERN, group)
            ),
            "[0-9]+",
            "0",
        )
        words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def match_override(
    host: Column, path: Column, overrides: Sequence[UrlOverride]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching override, or null. Ties go to the first listed."""
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for override in sorted(overrides, key=lambda candidate: -len(candidate.name)):
        outcome = F.struct(
            F.lit(override.name).alias("rule"), F.lit(override.verdict).alias("verdict")
        )
        best_match = best_match.when(override.fits(host, path), outcome)
    return best_match


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine blocking rules from the ``url`` and boolean ``blocked`` columns.

    Rows with a null are ignored. URLs are deduplicated and count as blocked if any of their rows is blocked.
    Rules that are supersets of another rule are pruned. The result has ``antecedent``, ``key`` (the rule's
    rarest token), ``support`` (the number of matching blocked URLs) and ``confidence``.
    """
    distinct_urls = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    examples = stage_and_free_shuffle(
        distinct_urls.withColumn("tokens", tokenize_url("url")),
        "labelled-urls",
        blocked=F.count_if("blocked"),
    )
    blocked_count = examples.metrics["blocked"]
    min_count = max(config.min_count, math.ceil(config.min_support * blocked_count), 1)
    confidence = F.col("support") / F.col("urls")
    is_frequent = F.col("support") >= min_count
    is_confident = confidence >= config.min_confidence
    count_exprs = [F.count("*").alias("urls"), F.count_if("blocked").alias("support")]

    url_tokens = examples.rows.select(
        "url", "blocked", F.explode("tokens").alias("token")
    )
    frequent_tokens = stage_and_free_shuffle(
        url_tokens.groupBy("token").agg(*count_exprs).where(is_frequent), "url-tokens"
    ).rows
    # Skip tokens that are rules on their own, since every larger itemset containing one is redundant.
    tokens_by_url = skew.lookup_join(
        url_tokens, frequent_tokens.where(~is_confident), ["token"]
    ).groupBy("url", "blocked")
    baskets = stage_and_free_shuffle(
        tokens_by_url.agg(F.sort_array(F.collect_list("token")).alias("tokens")).drop(
            "url"
        ),
        "baskets",
    )
    itemsets = _candidate_itemsets(
        baskets.rows.where("blocked").select("tokens"), min_count, config.max_length
    )

    itemset_tokens = itemsets.select(
        "antecedent", F.explode("antecedent").alias("token")
    ).join(frequent_tokens, "token")
    rarest_token = F.min_by("token", F.struct("urls", "token")).alias("key")
    candidate_rules = stage_and_free_shuffle(
        itemset_tokens.groupBy("antecedent").agg(rarest_token), "proposed-rules"
    ).rows
    matches_by_rule = _match_rules(
        _aggregate_baskets(baskets.rows, *count_exprs), candidate_rules
    ).groupBy("antecedent", "key")
    rule_counts = matches_by_rule.agg(
        *(F.sum(name).alias(name) for name in ("urls", "support"))
    )
    rule_counts = rule_counts.union(
        frequent_tokens.select(F.array("token"), "token", "urls", "support")
    )
    rules = (
        rule_counts.where(is_frequent & is_confident)
        .withColumn("confidence", confidence)
        .drop("urls")
    )
    confident_rules = stage_and_free_shuffle(rules, "confident-rules").rows
    for staged in (examples, baskets):
        staged.discard()

    subset_matches = _match_rules(
        confident_rules.select(F.col("antecedent").alias("tokens")), confident_rules
    )
    redundant_rules = subset_matches.where("size(antecedent) < size(tokens)").select(
        F.col("tokens").alias("antecedent")
    )
    return stage_and_free_shuffle(
        confident_rules.join(redundant_rules, "antecedent", "left_anti"), "url-rules"
    ).rows


def classify_urls(
    pages: DataFrame, rules: DataFrame, overrides: Sequence[UrlOverride] = ()
) -> DataFrame:
    """Return every row of ``pages`` (``page_id``, ``url``) with its ``host``, ``path`` and ``verdict``.

    A matching override takes precedence and is named in ``rule``. Otherwise a URL is blocked if it contains all
    tokens of any of ``rules``; the best match is reported in ``mined_rule``. Null URLs and URLs without ``://``
    are allowed.
    """
    # Salt the join key and classify each URL once per salt, so that no task gets all pages of a hot URL.
    salt = skew.deterministic_salt(pages, "page_id")
    salted_pages = pages.select(
        F.struct("*").alias("row"),
        empty_if_null("url").alias("url"),
        salt.alias("piece"),
    )
    urls = (
        salted_pages.select("url", "piece")
        .distinct()
        .withColumn("tokens", tokenize_url("url"))
    )
    best_antecedent = F.max(F.struct("confidence", "support", "antecedent"))[
        "antecedent"
    ]
    matches = (
        _match_rules(urls, rules)
        .groupBy("url", "piece")
        .agg(F.array_join(best_antecedent, " ").alias("mined_rule"))
    )

    parsed = salted_pages.join(matches, ["url", "piece"], "left").withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    classified = parsed.withColumn(
        "override", match_override(F.col("host"), F.col("path"), overrides)
    )
    verdict = F.coalesce(
        "override.verdict", F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    )
    output_columns = {
        "host": classified.host,
        "path": classified.path,
        "rule": classified.override.rule,
    }
    return unpack_row(
        classified, **output_columns, verdict=verdict, mined_rule=classified.mined_rule
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _candidate_itemsets(
    baskets: DataFrame, min_count: int, max_length: int
) -> DataFrame:
    """Return candidate itemsets of 2 to ``max_length`` tokens as sorted ``antecedent`` arrays.

    The result includes every such itemset that occurs in at least ``min_count`` baskets. Short and long baskets
    are mined separately, with support thresholds that sum to ``min_count + 1``, so an itemset below both
    thresholds occurs in fewer than ``min_count`` baskets.
    """
    is_short = F.size("tokens") <= _MAX_SHORT_BASKET_SIZE
    short_count, long_count = baskets.agg(
        F.count_if(is_short), F.count_if(~is_short)
    ).first()
    long_threshold = min(
        long_count + 1, max(min_count - short_count, math.ceil(min_count / 2))
    )
    short_threshold = min_count + 1 - long_threshold

    itemset_dfs = [baskets.select(F.col("tokens").alias("antecedent")).limit(0)]
    if short_count >= short_threshold:
        # FP-growth rounds minSupport up to a count; the epsilon stops floating-point error from raising that count.
        min_support = (short_threshold - 1e-6) / short_count
        fp_growth = FPGrowth(
            itemsCol="tokens",
            minSupport=min_support,
            numPartitions=get_shuffle_partitions(baskets.sparkSession),
        )
        itemset_dfs.append(
            fp_growth.fit(baskets.where(is_short)).freqItemsets.select(
                F.sort_array("items")
            )
        )
    if long_count >= long_threshold:
        itemset_dfs.extend(
            _grow_frequent_itemsets(
                baskets.where(~is_short), long_threshold, max_length
            )
        )
    return functools.reduce(DataFrame.union, itemset_dfs).where(
        F.size("antecedent").between(2, max_length)
    )


def _grow_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_length: int
) -> Iterator[DataFrame]:
    """Yield the itemsets in at least ``min_count`` baskets, level by level. Only frequent prefixes are extended."""
    prefixes = _aggregate_baskets(baskets, F.count("*").alias("copies")).withColumn(
        "antecedent", F.array().cast("array<string>")
    )
    for _ in range(max_length):
        extended = prefixes.select(
            "*", F.posexplode("tokens").alias("at", "token")
        ).select(
            F.array_append("antecedent", F.col("token")).alias("antecedent"),
            F.slice("tokens", F.col("at") + 2, F.size("tokens")).alias("tokens"),
            "copies",
        )
        itemset_counts = extended.groupBy("antecedent").agg(
            F.sum("copies").alias("copies")
        )
        frequent_itemsets = stage_and_free_shuffle(
            itemset_counts.where(F.col("copies") >= min_count).select("antecedent"),
            "combinations",
        ).rows
        yield frequent_itemsets
        prefixes = skew.lookup_join(extended, frequent_itemsets, ["antecedent"])


def _aggregate_baskets(baskets: DataFrame, *count_exprs: Column) -> DataFrame:
    """Aggregate identical baskets with ``count_exprs``, then repartition because each expands into many itemsets."""
    return (
        baskets.groupBy("tokens")
        .agg(*count_exprs)
        .repartition(get_shuffle_partitions(baskets.sparkSession))
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose antecedent is a subset of its ``tokens``, using ``key`` as the join key."""
    exploded = df.withColumn("key", F.explode_outer("tokens"))
    has_all_tokens = F.forall(
        "antecedent", lambda token: F.array_contains("tokens", token)
    )
    return skew.lookup_join(exploded, rules, ["key"]).where(has_all_tokens)
