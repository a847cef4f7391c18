"""Helpers for starting streaming queries that write to a warehouse.

Spark replays a micro-batch if the query stopped before committing it, so all writes are idempotent:
each stream either upserts absolute values by key or appends only missing rows. No stream uses a
watermark, because a ledger must not drop late postings. State is stored in warehouse tables rather
than in Spark's state store, where it would grow without bound.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saldo.sources import files
from saldo.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], object]


def _get_checkpoint_path(stream_name: str, warehouse: Warehouse) -> str:
    return f"{warehouse.root}/checkpoints/{stream_name}"


def has_started(stream_name: str, warehouse: Warehouse) -> bool:
    """Return whether the stream has a checkpoint, in which case its tables are already initialized."""
    return files.exists(warehouse.spark, _get_checkpoint_path(stream_name, warehouse))


def start(
    stream_name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    on_batch: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with each micro-batch and its ID, resuming from the stream's checkpoint.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available input and terminates.
    """
    return (
        stream_df.writeStream.option(
            "checkpointLocation", _get_checkpoint_path(stream_name, warehouse)
        )
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(on_batch)
        .start()
    )
