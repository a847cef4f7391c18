"""Dormancy prediction: a logistic regression for which open accounts will have no postings next month.

The model is trained on the previous month, whose labels are known, and applied to the current month. The
features are discretized, so the training set aggregates to a bounded size for any number of accounts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.operators.schema import create_local_df
from saldo.periods import ONE_DAY, Period
from saldo.plans.postings import legs
from saldo.sources.scratch import materialize

_REGULARIZATION = 0.001

# Pseudo-observations: one account that stayed dormant and one that stayed active. They keep the fit
# well defined when the training data is empty or contains a single class.
_PRIOR_EXAMPLES = [
    {"features": [0.0, 0.0, 0.0, 1.0], "label": 1.0, "weight": 1},
    {"features": [4.0, 4.0, 1.0, 0.0], "label": 0.0, "weight": 1},
]


def predict_dormancy(
    postings: DataFrame, accounts: DataFrame, month: Period
) -> DataFrame:
    """Return a dormancy ``score`` from 0 to 1 for each account valid at the end of ``month``.

    ``legs`` is the account's leg count in that month. ``went_quiet`` is the actual outcome: whether the account
    has no postings in the following month. The score does not use it.
    """
    previous_month = Period.month_before(month.first)
    next_month = Period.month_of(month.last + ONE_DAY)
    months = {"previous": previous_month, "current": month, "next": next_month}
    activity = materialize(_monthly_activity(postings, accounts, months), "activity")

    examples = (
        activity.where("open_previous")
        .groupBy(
            F.array(*_feature_columns(previous=previous_month)).alias("features"),
            (F.col("legs_current") == 0).cast("double").alias("label"),
        )
        .agg(F.count("*").alias("weight"))
        .unionByName(create_local_df(postings.sparkSession, _PRIOR_EXAMPLES))
    )
    # A single sorted partition makes the floating-point sums, and therefore the model, deterministic.
    sorted_examples = examples.repartition(1).sortWithinPartitions(
        "features", "label", "weight"
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=_REGULARIZATION, tol=1e-4
    )
    model = regression.fit(
        sorted_examples.withColumn("features", array_to_vector("features"))
    )

    features = _feature_columns(previous=previous_month, current=month)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features)
    )
    return activity.where("open_current").select(
        "account_rk",
        F.col("legs_current").alias("legs"),
        (F.col("legs_next") == 0).alias("went_quiet"),
        (1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))).alias("score"),
    )


def _monthly_activity(
    postings: DataFrame, accounts: DataFrame, months: dict[str, Period]
) -> DataFrame:
    """Return each account's month-end open flag, leg count and bitmask of active days for each month."""
    day_bit = F.expr("shiftleft(1L, day(oper_date) - 1)")
    full_period = Period(months["previous"].first, months["next"].last)
    agg_exprs = []
    for name, month in months.items():
        in_month = month.covers("oper_date")
        agg_exprs += [
            F.count_if(in_month).alias(f"legs_{name}"),
            F.bit_or(F.when(in_month, day_bit)).alias(f"days_{name}"),
        ]
    activity = (
        legs(postings.where(full_period.covers("oper_date")))
        .groupBy("account_rk")
        .agg(*agg_exprs)
    )
    valid_from = F.col("data_actual_date")
    valid_to = F.col("data_actual_end_date")
    open_flags = (
        F.bool_or(F.lit(month.last).between(valid_from, valid_to)).alias(f"open_{name}")
        for name, month in months.items()
    )
    return (
        accounts.groupBy("account_rk")
        .agg(*open_flags)
        .join(activity, "account_rk", "left")
        .fillna(0)
    )


def _feature_columns(**observed_months: Period) -> list[Column]:
    """Build the feature columns as of the end of the last of ``observed_months``.

    The features are the log rate of legs per 30 days in that month and across all observed months, the
    fraction of that month's days with a posting, and the fraction since the last posting. The two rates are
    identical in training, so the fit splits their weight evenly and predictions draw on both months.
    """
    name, month = list(observed_months.items())[-1]
    days_in_month = len(month.days)
    active_days_mask = F.col(f"days_{name}")
    last_active_day = F.when(active_days_mask == 0, 0).otherwise(
        F.length(F.bin(active_days_mask))
    )

    def log_leg_rate(months: dict[str, Period]) -> Column:
        total_legs = sum(F.col(f"legs_{month_name}") for month_name in months)
        return F.round(
            F.log1p(
                total_legs * 30 / sum(len(period.days) for period in months.values())
            ),
            1,
        )

    return [
        log_leg_rate({name: month}),
        log_leg_rate(observed_months),
        F.bit_count(active_days_mask) / days_in_month,
        1 - last_active_day / days_in_month,
    ]
