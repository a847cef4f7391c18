"""Anomaly scores that help auditors find postings which deviate from their accounts' usual behaviour.

Each account is profiled separately for its debits and its credits: the distribution of its log rouble
amounts, its counterparties, and its weekdays. Each score component is a surprisal in nats, taking the
maximum over the two accounts, so components can be summed and compared. Counterparty and weekday
surprisals are relative to the account's own baseline, so accounts with many counterparties or very
little history are not flagged for that alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.operators.skew import PLACE, hot_keys_by_count, salted_join
from saldo.plans.journal import Journal
from saldo.sources.scratch import materialize
from saldo.tables import POSTINGS

ANOMALY_FEATURES = ("amount", "counterparty", "weekday")

_SIDES = ("debet", "credit")
_ACCOUNT_PAIR_KEY = [f"{side}_account_rk" for side in _SIDES]

# Prior variance of each account's log amounts, and its weight as a number of pseudo-observations.
_PRIOR_VARIANCE = 4.0
_PRIOR_POSTINGS = 3

# Log amounts are scored with a Student's t distribution, so that no single amount dominates the score.
_DEGREES_OF_FREEDOM = 8


def score_postings(journal: Journal) -> DataFrame:
    """Return every posting with its rouble value, scores for ``ANOMALY_FEATURES``, their sum and the main ``reason``."""
    valued_postings = journal.with_value(journal.postings, "debet", "left").select(
        *POSTINGS.columns,
        PLACE,
        F.col("debet_rub").alias("amount_rub"),
        F.log1p(F.abs("debet_rub")).alias("size"),
        F.weekday("oper_date").alias("weekday"),
    )
    pair_aggregates = valued_postings.groupBy(_ACCOUNT_PAIR_KEY).agg(
        F.count("*").alias("together"),
        F.count("size").alias("size_count"),
        F.sum("size").alias("size_sum"),
        F.sum(F.pow("size", 2)).alias("size_squares"),
        *(
            F.count_if(F.col("weekday") == weekday).alias(f"on_{weekday}")
            for weekday in range(7)
        ),
    )
    pair_stats = materialize(pair_aggregates, "pairs")

    # Join the profiles to the account pairs first, so that the postings are shuffled only once.
    pair_profiles = pair_stats.select(*_ACCOUNT_PAIR_KEY, "together")
    for side, account_col in zip(_SIDES, _ACCOUNT_PAIR_KEY):
        pair_profiles = salted_join(
            pair_profiles,
            _build_account_profiles(pair_stats, account_col).toDF(account_col, side),
            [account_col],
            journal.hot_accounts,
        )
    profiles = [F.col(side) for side in _SIDES]
    pair_id = F.xxhash64(*_ACCOUNT_PAIR_KEY).alias("pair_id")
    pair_profiles = pair_profiles.select(
        pair_id,
        *_ACCOUNT_PAIR_KEY,
        _score(
            profile.usual_together - F.log("together") for profile in profiles
        ).alias("counterparty_score"),
        F.array(
            *(
                _score(profile.weekdays[weekday] for profile in profiles)
                for weekday in range(7)
            )
        ).alias("weekday_scores"),
        *(
            profile.sizes.alias(f"{side}_sizes")
            for side, profile in zip(_SIDES, profiles)
        ),
    )

    # A hot account is spread over many pairs, so this join is salted on hot pairs instead.
    hot_pairs = hot_keys_by_count(
        pair_stats.select(pair_id, "together"),
        "pair_id",
        "together",
        journal.posting_count,
    )
    scored = salted_join(
        valued_postings.select("*", pair_id),
        pair_profiles,
        ["pair_id", *_ACCOUNT_PAIR_KEY],
        hot_pairs,
    ).select(
        *POSTINGS.columns,
        "amount_rub",
        _score(_amount_anomaly_score(F.col(f"{side}_sizes")) for side in _SIDES).alias(
            "amount_score"
        ),
        "counterparty_score",
        F.get("weekday_scores", "weekday").alias("weekday_score"),
    )
    feature_scores = [F.col(f"{feature}_score") for feature in ANOMALY_FEATURES]
    reason = F.when(F.greatest(*feature_scores) == 0, None)
    for feature, feature_score in zip(ANOMALY_FEATURES, feature_scores):
        reason = reason.when(feature_score == F.greatest(*feature_scores), feature)
    return scored.withColumns(
        {"score": _score([sum(feature_scores)]), "reason": reason}
    )


def _score(surprisals: Iterable[Column]) -> Column:
    """Return the maximum surprisal rounded to 4 decimal places, or 0 if none is positive."""
    return F.rint(F.greatest(*surprisals, F.lit(0.0)) * 10_000) / 10_000


def _build_account_profiles(pair_stats: DataFrame, account_col: str) -> DataFrame:
    """Build one profile struct per account on one side. Baselines are log counts averaged over its postings."""
    pair_count = F.col("together")
    posting_count = F.sum("together")
    weekday_counts = [F.sum(f"on_{weekday}") for weekday in range(7)]
    weekday_baseline = (
        sum(count * F.log(F.greatest(count, F.lit(1))) for count in weekday_counts)
        / posting_count
    )
    profile = F.struct(
        F.struct(
            *(F.sum(f"size_{name}").alias(name) for name in ("count", "sum", "squares"))
        ).alias("sizes"),
        (F.sum(pair_count * F.log(pair_count)) / posting_count).alias("usual_together"),
        F.array(*(weekday_baseline - F.log(count) for count in weekday_counts)).alias(
            "weekdays"
        ),
    )
    return pair_stats.groupBy(account_col).agg(profile)


def _amount_anomaly_score(amount_stats: Column) -> Column:
    """Return the leave-one-out surprisal of a posting's log amount, or null if the account has no other amounts."""
    log_amount = F.col("size")
    other_count = amount_stats["count"] - 1
    mean = F.try_divide(amount_stats["sum"] - log_amount, other_count)
    squared_deviations = (
        amount_stats["squares"] - log_amount * log_amount - other_count * mean * mean
    )
    variance = (squared_deviations + _PRIOR_POSTINGS * _PRIOR_VARIANCE) / (
        other_count + _PRIOR_POSTINGS
    )
    z_squared = F.pow(log_amount - mean, 2) * F.try_divide(
        other_count, variance * amount_stats["count"]
    )
    return (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z_squared / _DEGREES_OF_FREEDOM)
