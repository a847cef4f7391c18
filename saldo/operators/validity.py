"""Point-in-time lookups in effective-dated tables.

A row is valid from its start date to its end date, inclusive. A row whose end is null or before its
start is never valid. If an entity has several valid rows, the one with the latest start is effective.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import explode_dates
from saldo.operators.keyed import keep_latest_by_key
from saldo.operators.skew import (
    SALT,
    HotKeys,
    estimated_bytes,
    replicate_hot_keys,
    salt_hot_keys,
)
from saldo.sources.scratch import materialize
from saldo.tables import ValidityColumns

# Spark estimates broadcast size from the source table, ignoring that a timeline replicates it for every
# month. A timeline with more rows than this is shuffled instead, however few months it has.
_BROADCAST_ROWS = 2_000_000


def explode_valid_days(
    rows: DataFrame, validity: ValidityColumns, days: Collection[date], date_col: str
) -> DataFrame:
    """Repeat each row for every one of ``days`` on which it is valid, with that day in ``date_col``."""
    exploded = rows.withColumn(date_col, explode_dates(days))
    return exploded.where(
        f"{validity.start} <= {date_col} AND {date_col} <= {validity.end}"
    )


def snapshot_as_of(
    rows: DataFrame, validity: ValidityColumns, as_of_date: date
) -> DataFrame:
    """Return each entity's effective row on ``as_of_date``."""
    valid = rows.where(
        (F.col(validity.start) <= as_of_date) & (F.col(validity.end) >= as_of_date)
    )
    return keep_latest_by_key(valid, [validity.entity], [validity.start])


class Timeline:
    """An effective-dated table with its overlaps resolved, for a given set of calendar months.

    ``spans`` has the table's columns plus ``month``, ``valid_from`` and ``valid_to``. An entity's spans
    never overlap or cross a month boundary. A join on entity and month therefore compares each fact with
    at most 31 spans and matches at most one, however many versions the entity has.

    ``months`` is either a collection that applies to all entities or a DataFrame of entity id and ``month``.
    Use the DataFrame for full-history facts, so that each month includes only the entities with facts in it.
    """

    def __init__(
        self,
        rows: DataFrame,
        validity: ValidityColumns,
        months: Collection[date] | DataFrame,
    ) -> None:
        self.entity, self._rows = validity.entity, rows
        if isinstance(months, DataFrame):
            monthly = rows.join(months.select(self.entity, "month"), self.entity)
            self.spans = materialize(
                _day_mask_to_spans(_with_effective_day_mask(monthly, validity)),
                "timeline",
            )
            self._repeats = None
        else:
            self.spans = _day_mask_to_spans(
                _with_effective_day_mask(
                    rows.withColumn("month", explode_dates(months)), validity
                )
            )
            self._repeats = len(months)

    def join(
        self,
        facts: DataFrame,
        date_col: str,
        columns: Sequence[str] | Mapping[str, str] = (),
        *,
        entity: str | None = None,
        how: str = "inner",
        hot_keys: HotKeys | None = None,
        by_month: bool = True,
    ) -> DataFrame:
        """Join each fact to the ``columns`` of the version that is effective on its ``date_col``.

        Pass a mapping to rename the columns. ``entity`` names the facts' id column if it differs from the
        table's. ``hot_keys`` are salted to spread their facts over many tasks. Without ``by_month``, each fact is
        compared with the spans of all months, but a subsequent window partitioned by entity needs no extra shuffle.
        """
        entity = entity or self.entity
        aliases = (
            columns
            if isinstance(columns, Mapping)
            else {name: name for name in columns}
        )
        output_cols = facts.columns + list(aliases.values())
        spans = self.spans
        join_keys = {self.entity: entity}
        if by_month:
            join_keys["month"] = f"trunc({date_col}, 'month')"
        if hot_keys:
            facts = salt_hot_keys(facts, entity, hot_keys)
            spans = replicate_hot_keys(spans, self.entity, hot_keys)
            join_keys[SALT] = SALT
        spans = spans.selectExpr(
            *(
                f"{name} AS _span_{name}"
                for name in (*join_keys, "valid_from", "valid_to")
            ),
            *(f"{name} AS {alias}" for name, alias in aliases.items()),
        )
        key_condition = " AND ".join(
            f"{fact_expr} = _span_{name}" for name, fact_expr in join_keys.items()
        )
        join_condition = F.expr(
            f"{key_condition} AND _span_valid_from <= {date_col} AND {date_col} <= _span_valid_to"
        )
        return facts.join(
            spans.hint("merge") if self._is_too_large() else spans, join_condition, how
        ).selectExpr(output_cols)

    def _is_too_large(self) -> bool:
        """Return whether the replicated rows are too many to broadcast.

        The count is skipped if the table has no more bytes than the row limit.
        """
        if not self._repeats:
            return False
        max_rows = _BROADCAST_ROWS // self._repeats
        return estimated_bytes(self._rows) > max_rows and self._rows.count() > max_rows


def _with_effective_day_mask(rows: DataFrame, validity: ValidityColumns) -> DataFrame:
    """Add ``_days``, a bitmask of the days in each row's ``month`` on which the row is effective.

    Bit 0 is the first of the month. A row is effective on its valid days that no later-starting row covers.
    """
    start, end = validity.start, validity.end
    monthly = rows.where(
        f"{start} <= {end} AND {start} <= last_day(month) AND {end} >= month"
    )
    first_bit = f"datediff(greatest({start}, month), month)"
    last_bit = f"datediff(least({end}, last_day(month)), month)"
    with_valid_mask = monthly.selectExpr(
        "*", f"shiftleft(2L, {last_bit}) - shiftleft(1L, {first_bit}) AS _valid"
    )
    later_rows_window = f"""PARTITION BY {validity.entity}, month ORDER BY {start} DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return with_valid_mask.selectExpr(
        "* EXCEPT (_valid)",
        f"_valid & ~coalesce(bit_or(_valid) OVER ({later_rows_window}), 0) AS _days",
    )


def _day_mask_to_spans(df: DataFrame) -> DataFrame:
    """Return one row per run of set bits in ``_days``. Only the rare rows with several runs explode to every bit."""
    run_starts = "(_days & ~shiftleft(_days, 1))"
    bit_positions = f"if(bit_count({run_starts}) = 1, array(bit_count({run_starts} - 1)), sequence(0, 30))"
    exploded = df.selectExpr("*", f"explode({bit_positions}) AS _bit")
    # Adding 1 to a run carries through all of its bits and clears them.
    shifted_mask = "shiftright(_days, _bit)"
    return exploded.where(f"bit_get({run_starts}, _bit) = 1").selectExpr(
        "* EXCEPT (_days, _bit)",
        "date_add(month, _bit) AS valid_from",
        f"date_add(month, _bit + bit_count({shifted_mask} & ~({shifted_mask} + 1)) - 1) AS valid_to",
    )
