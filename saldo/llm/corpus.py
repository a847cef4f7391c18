"""Document keys, and helpers for joining annotations and aggregates back to the document rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.expressions import empty_if_null
from saldo.operators import skew
from saldo.session import default_settings, trim_native_memory
from saldo.sources.scratch import Staged

# ``doc`` is the document id, with nulls mapped to sort last. ``variant`` distinguishes texts that share an id.
DOC_KEY = ["doc", "variant"]

_MAX_DOC_ID = 2**63 - 1

# Broadcast threshold for annotations. Their size is estimated as the array payload plus a fixed per-row overhead.
FINDINGS_BROADCAST_BYTES = 32 * 2**20
_ROW_BYTES = 64


def _key_columns() -> list[Column]:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [doc.alias("doc"), F.xxhash64(empty_if_null("text")).alias("variant")]


def to_doc_id(doc: Column) -> Column:
    """Convert a ``doc`` key back to its nullable ``doc_id``."""
    return F.nullif(doc, F.lit(_MAX_DOC_ID))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text``, all non-null."""
    return docs.select(*_key_columns(), empty_if_null("text").alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and the input as a ``row`` struct, so its names cannot collide with intermediate columns."""
    return docs.select(*_key_columns(), F.struct("*").alias("row"))


def unpack_row(rows: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``updates`` replaces the field of the same name or is appended."""
    field_names = rows.schema["row"].dataType.names
    columns = [
        updates.get(name.lower(), F.col("row")[name]).alias(name)
        for name in field_names
    ]
    existing_names = {name.lower() for name in field_names}
    return rows.select(
        *columns,
        *(
            value.alias(name)
            for name, value in updates.items()
            if name not in existing_names
        ),
    )


def text_update_columns(docs: DataFrame, text: Column) -> dict[str, Column]:
    """Return the column updates that replace the text of ``docs`` and recompute ``n_chars`` if it is present."""
    return {"text": text} | (
        {"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {}
    )


def stage_and_free_shuffle(rows: DataFrame, label: str, **metrics: Column) -> Staged:
    """Stage ``rows`` in shared storage and clean up the upstream shuffle files, which can be larger than the corpus."""
    with default_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        staged = Staged(rows, label, **metrics)
    trim_native_memory(rows.sparkSession)
    return staged


class DocumentAnnotations:
    """A staged table with at most one row per document and an optional numeric array column, ``array_col``.

    Texts are far larger than annotations, so annotations are broadcast if their measured size is within the
    threshold. Larger tables fall back to a sort-merge join.
    """

    def __init__(
        self, rows: DataFrame, label: str, array_col: str | None = None
    ) -> None:
        array_size = F.size(array_col).cast("long") if array_col else F.lit(0)
        self._table = stage_and_free_shuffle(
            rows, label, size=F.sum(_ROW_BYTES + 8 * array_size)
        )
        can_broadcast = (self._table.metrics["size"] or 0) <= FINDINGS_BROADCAST_BYTES
        self.rows = self._table.rows.hint("broadcast" if can_broadcast else "merge")

    def discard(self) -> None:
        self._table.discard()


class GroupAggregates:
    """Staged aggregates of ``rows`` grouped by ``keys``, with each group's row count in ``members``.

    The first key must be numeric. Aggregating and joining back is equivalent to a window function, but avoids
    sending a large group to a single task.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        min_members: int = 1,
        **aggregates: Column,
    ) -> None:
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        grouped = rows.groupBy(*keys).agg(F.count("*").alias("members"), *agg_exprs)
        self._table = stage_and_free_shuffle(
            grouped.where(F.col("members") >= min_members),
            "groups",
            total=F.sum("members"),
        )
        self.keys, self.rows = keys, self._table.rows
        self.hot_keys = skew.hot_keys_by_count(
            self.rows, keys[0], "members", self._table.metrics["total"]
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the group aggregates onto ``rows``, salting hot keys."""
        return skew.salted_join(rows, self.rows, self.keys, self.hot_keys, how)

    def discard(self) -> None:
        self._table.discard()
