"""Distinct date collection. The result size is bounded by the date range, regardless of table size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Return the distinct non-null values of a date column in ascending order."""
    return sorted(
        value for (value,) in df.select(date_col).dropna().distinct().collect()
    )
