"""Deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row of each key when sorted by ``order_by``, with nulls first.

    Keyword arguments add aggregates over all rows of the key. This uses an aggregation rather than a
    window, so each task shuffles only one row per key however often the key repeats.
    """
    value_cols = ", ".join(name for name in df.columns if name not in key)
    latest = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS _last"
    )
    grouped = df.groupBy(*key).agg(
        latest, *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.selectExpr(
        *(name if name in key else f"_last.{name}" for name in df.columns), *aggregates
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Return all rows of ``source``, plus the rows of ``target`` whose key is not in ``source``.

    If ``source`` was computed for the keys of a cheaper DataFrame, pass that as ``replaced`` to use it
    in the anti join instead.
    """
    unmatched = target.join(
        source if replaced is None else replaced, list(key), "left_anti"
    )
    return unmatched.select(target.columns).unionByName(source)


def upsert_with_actions(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target`` and label each row's ``action``: inserted, updated, unchanged or kept."""
    value_cols = [name for name in target.columns if name not in key]
    old, new = F.col("_old"), F.col("_new")
    joined = target.select(*key, F.struct(*value_cols).alias("_old")).join(
        source.select(*key, F.struct(*value_cols).alias("_new")), list(key), "full"
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        *key, F.coalesce(new, old).alias("_row"), action.alias("action")
    )
    return merged.select(
        *(name if name in key else f"_row.{name}" for name in target.columns), "action"
    )


def deduplicate_new_rows(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of ``df`` whose ``key`` is not in ``existing``, deduplicating before the join."""
    return df.distinct().join(existing, key, "left_anti").select(df.columns)
