"""Daily debit turnover forecasts for each ledger account.

Turnover is modelled as the bank's daily posting volume times the ledger account's rate in roubles per
unit of that volume. Volume is estimated per weekday across all ledger accounts. The rate is estimated
per ledger account, separately for working and non-working days. Both estimates are medians, which are
robust to holidays and outlier postings.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import zero_if_null, sum_or_zero, to_total
from saldo.periods import Period
from saldo.plans.journal import Journal
from saldo.sources.scratch import materialize

# A weekday with less than this fraction of the peak weekday volume is treated as a non-working day.
_DAY_OFF_SHARE = 0.5

_CALENDAR_SCHEMA = "array<struct<on_date: date, volume: double, day_off: boolean>>"


def forecast_debits(journal: Journal, training: Period, horizon: Period) -> DataFrame:
    """Return forecast and actual turnover for each day of ``horizon`` and ledger account debited in ``training``."""
    postings = journal.postings.where(
        training.covers("oper_date") | horizon.covers("oper_date")
    )
    debits = journal.with_value(
        postings.select("oper_date", "debet_account_rk", "debet_amount"), "debet"
    )
    grouped_debits = debits.groupBy(
        F.col("debet_ledger").alias("ledger_account"),
        F.col("oper_date").alias("on_date"),
    )
    daily_totals = materialize(
        grouped_debits.agg(
            F.count("*").alias("postings"), sum_or_zero("debet_rub").alias("actual_rub")
        ),
        "debits",
    )

    history = daily_totals.where(training.covers("on_date"))
    daily_volumes = dict(history.groupBy("on_date").agg(F.sum("postings")).collect())
    weekday_medians = _median_weekday_volumes(daily_volumes, training)

    def explode_calendar(volume_by_date: Mapping[date, float]) -> Column:
        calendar_rows = [
            {
                "on_date": str(day),
                "volume": volume,
                "day_off": weekday_medians[day.weekday()]
                < _DAY_OFF_SHARE * max(weekday_medians),
            }
            for day, volume in volume_by_date.items()
        ]
        return F.inline(F.from_json(F.lit(json.dumps(calendar_rows)), _CALENDAR_SCHEMA))

    join_keys = ["ledger_account", "on_date"]
    roubles_per_posting = zero_if_null("actual_rub").cast("double") / F.col("volume")
    rates = (
        history.select("ledger_account")
        .distinct()
        .select("ledger_account", explode_calendar(daily_volumes))
        .join(history, join_keys, "left")
        .groupBy("ledger_account")
        .agg(
            F.median(F.when(F.col("day_off"), roubles_per_posting)).alias(
                "on_days_off"
            ),
            F.median(F.when(~F.col("day_off"), roubles_per_posting)).alias(
                "on_working_days"
            ),
        )
    )
    rate = F.when(F.col("day_off"), F.col("on_days_off")).otherwise(
        F.col("on_working_days")
    )
    return (
        rates.select(
            "*",
            explode_calendar(
                {day: weekday_medians[day.weekday()] for day in horizon.days}
            ),
        )
        .join(daily_totals, join_keys, "left")
        .select(
            *join_keys,
            to_total(zero_if_null("actual_rub")).alias("actual_rub"),
            F.greatest(rate * F.col("volume"), F.lit(0.0)).alias("forecast_rub"),
        )
    )


def _median_weekday_volumes(
    daily_volumes: Mapping[date, int], training: Period
) -> list[float]:
    """Return the median posting count for each weekday, starting with Monday."""
    counts_by_weekday = (
        [daily_volumes.get(day, 0) for day in training.days if day.weekday() == weekday]
        for weekday in range(7)
    )
    return [median(counts or [0]) for counts in counts_by_weekday]
