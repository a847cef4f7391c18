"""Daily exchange rate lookup by currency."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import explode_date_range, explode_dates
from saldo.operators.schema import union_all
from saldo.operators.skew import lookup_join
from saldo.periods import Period
from saldo.rules import STANDARD_RULES
from saldo.tables import RATE

DEFAULT_RATE = STANDARD_RULES.default_rate


def with_rate(
    facts: DataFrame,
    rates: DataFrame,
    months: Collection[date],
    date_column: str = "on_date",
    default: Decimal | None = DEFAULT_RATE,
) -> DataFrame:
    """Add the exchange ``rate`` to each fact row in ``months``, joining on ``currency_rk`` and ``date_column``.

    ``matches`` counts the rate intervals valid on that date. The interval with the latest start date
    (``rate_start``) supplies the rate. If none matches or its rate is null, the rate falls back to
    ``default`` and ``is_default`` is true. Expired rates are never forward-filled.
    """
    start_sql = "greatest(data_actual_date, month)"
    end_sql = "least(data_actual_end_date, last_day(month))"
    daily_rates = (
        rates.withColumn("month", explode_dates(months))
        .where(f"data_actual_end_date IS NOT NULL AND {start_sql} <= {end_sql}")
        .withColumn(date_column, explode_date_range(start_sql, end_sql))
        .groupBy("currency_rk", date_column)
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("max(data_actual_date) AS rate_start"),
            F.expr("max_by(reduced_cource, data_actual_date) AS rate"),
        )
    )
    default_sql = f"CAST({'NULL' if default is None else Decimal(default)} AS {RATE.simpleString()})"
    return lookup_join(
        facts,
        daily_rates,
        ["currency_rk", date_column],
        "left",
        repeats=31 * len(months),
    ).selectExpr(
        *facts.columns,
        "coalesce(matches, 0) AS matches",
        "rate_start",
        f"coalesce(rate, {default_sql}) AS rate",
        "rate IS NULL AS is_default",
    )


def build_rate_calendar(
    rates: DataFrame, currencies: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return the daily rate the marts apply to each currency found in any of the three input tables."""
    currency_keys = union_all(
        df.select("currency_rk") for df in (rates, currencies, accounts)
    ).distinct()
    return with_rate(
        currency_keys.select(
            explode_dates(period.days).alias("on_date"), "currency_rk"
        ),
        rates,
        period.months,
    )
