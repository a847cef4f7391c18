"""Validation and compaction of the full history of effective-dated tables.

Nothing here explodes intervals into days or compares all pairs of an entity's versions, so far-future
end dates and long histories stay cheap. An entity has at most one version per start date, so the
size of its window partitions is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from saldo.functions.dates import day_count
from saldo.operators.schema import union_all
from saldo.tables import ValidityColumns

# Blocks of up to 2**21 days can cover any interval between the years 1 and 9999.
_BLOCK_LEVELS = 22


def _entity_window(entity_cols: Sequence[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(*entity_cols).orderBy(order_col)


def _max_previous_end(entity_cols: Sequence[str], start: str, end: str) -> Column:
    """Return the latest end date among the entity's earlier intervals."""
    return F.max(end).over(
        _entity_window(entity_cols, start).rowsBetween(Window.unboundedPreceding, -1)
    )


def find_gaps(
    intervals: DataFrame, entity_cols: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the date ranges between an entity's first and last valid day that none of its intervals covers."""
    valid = intervals.where(F.col(start) <= F.col(end))
    gaps = valid.select(
        *entity_cols,
        F.date_add(_max_previous_end(entity_cols, start, end), 1).alias("gap_start"),
        F.date_sub(start, 1).alias("gap_end"),
    )
    return gaps.withColumn("gap_days", day_count("gap_start", "gap_end")).where(
        F.col("gap_days") > 0
    )


def find_overlaps(
    intervals: DataFrame, entity_cols: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return each pair of an entity's intervals that overlap by at least one day.

    Sorted by start date, the later intervals that overlap a given one directly follow it, up to the
    last that starts on or before its end. A running count of start events (a sweep line) gives that
    range of row numbers, so only overlapping pairs are ever generated.
    """
    valid = intervals.where(F.col(start) <= F.col(end)).select(*entity_cols, start, end)
    events = valid.withColumn("is_end", F.explode(F.lit([False, True])))
    event_window = Window.partitionBy(*entity_cols).orderBy(
        F.when(F.col("is_end"), F.col(end)).otherwise(F.col(start))
    )
    running_counts = events.withColumn(
        "starts", F.count_if(~F.col("is_end")).over(event_window)
    )
    rank_ranges = running_counts.groupBy(*entity_cols, start, end).agg(
        F.min("starts").alias("own"), F.max("starts").alias("last")
    )

    earlier = (
        rank_ranges.where(F.col("last") > F.col("own"))
        .repartition(*entity_cols, "own")
        .select(
            *entity_cols,
            F.col(start).alias("first_start"),
            F.col(end).alias("first_end"),
            F.explode(F.sequence(F.col("own") + 1, "last")).alias("place"),
        )
    )
    later = valid.withColumn(
        "place", F.row_number().over(_entity_window(entity_cols, start))
    )
    pairs = earlier.join(later, [*entity_cols, "place"]).select(
        *entity_cols,
        "first_start",
        F.col(start).alias("second_start"),
        F.least("first_end", end).alias("overlap_end"),
    )
    return pairs.withColumn("overlap_days", day_count("second_start", "overlap_end"))


def find_attribute_changes(
    versions: DataFrame, validity: ValidityColumns, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute that changed from the previous version, with old and new values as strings."""
    entity, start = validity.entity, validity.start
    values = versions.select(
        entity,
        F.col(start).alias("changed_on"),
        F.array(*(F.col(name).cast("string") for name in attributes)).alias(
            "new_value"
        ),
    )
    with_previous = values.withColumn(
        "old_value", F.lag("new_value").over(_entity_window([entity], "changed_on"))
    )
    by_attribute = F.arrays_zip(
        F.lit(list(attributes)).alias("attribute"), "old_value", "new_value"
    )
    return (
        with_previous.where(F.col("old_value").isNotNull())
        .select(entity, "changed_on", F.inline(by_attribute))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def compact(versions: DataFrame, validity: ValidityColumns) -> DataFrame:
    """Return the minimal set of non-overlapping versions that gives the same attributes on every day.

    The effective version can change only on the day a version starts or the day after one ends. The
    history is split at those change points, and adjacent segments with equal attributes are merged.
    """
    entity = validity.entity
    start = validity.start
    end = validity.end
    attributes = [name for name in versions.columns if name not in (entity, start, end)]
    valid = versions.where(F.col(start) <= F.col(end)).select(
        F.col(entity).alias("entity"),
        F.unix_date(start).alias("start"),
        F.unix_date(end).alias("end"),
        F.struct(*attributes).alias("state"),
    )
    change_points = union_all(
        [
            valid.withColumn("day", F.col("start")),
            _find_resumed_versions(valid).join(valid, ["entity", "start"]),
        ]
    )

    window = _entity_window(["entity"], "day")
    segments = change_points.select(
        "entity",
        "day",
        "state",
        F.least("end", F.lead("day").over(window) - 1).alias("end"),
    )
    is_continuation = (F.lag("end").over(window) == F.col("day") - 1) & (
        F.lag("state").over(window) == F.col("state")
    )
    islands = segments.withColumn(
        "opens", F.when(is_continuation, None).otherwise(F.col("day"))
    )
    return (
        islands.withColumn("start", F.max("opens").over(window))
        .groupBy("entity", "start", "state")
        .agg(F.date_from_unix_date(F.max("end")).alias(end))
        .select(
            F.col("entity").alias(entity),
            F.date_from_unix_date("start").alias(start),
            end,
            "state.*",
        )
        .select(versions.columns)
    )


def _find_resumed_versions(versions: DataFrame) -> DataFrame:
    """Return each ``day`` on which an older version may become effective again, with that version's ``start``.

    That is the day after a version ends while an earlier one is still valid. To find the latest start
    among the versions that cover such a day, each version is indexed by aligned blocks of 1, 2, 4, ... days
    that together cover it, as in a segment tree, and the day is joined to the block of each size that contains it.
    """
    is_nested = _max_previous_end(["entity"], "start", "end") > F.col("end")
    flagged = versions.select("entity", "start", "end", is_nested.alias("is_outlived"))
    with_nesting = flagged.withColumn(
        "nests", F.bool_or("is_outlived").over(Window.partitionBy("entity"))
    ).where("nests")
    levels = F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_LEVELS - 1)))

    # The first and last complete block of each size suffice: larger blocks cover those in between.
    first_block = F.expr("shiftright(start - 1, level) + 1")
    last_block = F.expr("shiftright(end + 1, level) - 1")
    blocks = (
        with_nesting.withColumn("level", levels)
        .where(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy("entity", "level", "block")
        .agg(F.max("start").alias("start"))
    )
    resume_days = (
        with_nesting.where("is_outlived")
        .select("entity", (F.col("end") + 1).alias("day"))
        .distinct()
        .withColumn("level", levels)
        .withColumn("block", F.expr("shiftright(day, level)"))
    )
    latest_starts = (
        resume_days.join(blocks, ["entity", "level", "block"])
        .groupBy("entity", "day")
        .agg(F.max("start").alias("start"))
    )
    return latest_starts.where(F.col("start") < F.col("day"))
