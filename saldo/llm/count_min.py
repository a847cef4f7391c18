"""A count-min sketch (Cormode and Muthukrishnan, 2005) for finding 64-bit keys that may be duplicates.

To distinguish a count of one from two, the sketch must be about as wide as the data, so it stays distributed. A key
hashes to a *slot* of four rows of 16 counters, and to one counter in each row. Slots are partitioned into
fixed-size shards. Each task builds sparse partial sketches, which are shuffled by shard and summed. The merged
sketch is a table that probe rows are joined against. Counters saturate at 2 and never underestimate.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.batches import pack_by_destination, unpack_records

_ROWS, _COLUMN_BITS = 4, 4
_COLUMNS = 2**_COLUMN_BITS
_CHOICE_BITS = _ROWS * _COLUMN_BITS
_SLOTS_PER_SHARD = 2**15

# At this load factor, the false positive rate for keys that occur once is under 1%.
_KEYS_PER_SLOT = 4


class CountMinSketch:
    """Count-min sketch over the ``key`` column of ``rows``, sized for about ``count`` hashes."""

    def __init__(self, rows: DataFrame, key: str, count: int) -> None:
        self._key = key
        self._slots = count // _KEYS_PER_SLOT + 1
        partials = rows.select(key).mapInArrow(
            functools.partial(_build_partial_sketches, self._slots),
            "shard long, part binary",
        )
        self.table = partials.groupBy("shard").applyInArrow(
            _merge_partial_sketches, "_slot long, _full long"
        )

    def estimated_repeated(self, probe_df: DataFrame) -> DataFrame:
        """Return the rows of ``probe_df`` whose key has all its counters saturated. There are no false negatives."""
        key = F.col(self._key)

        def is_saturated(row: int) -> Column:
            column = (
                F.shiftright(key, row * _COLUMN_BITS)
                .bitwiseAND(_COLUMNS - 1)
                .cast("int")
            )
            return F.bit_get("_full", row * _COLUMNS + column) == 1

        slot_matches = F.shiftrightunsigned(key, _CHOICE_BITS) % self._slots == F.col(
            "_slot"
        )
        return probe_df.join(
            self.table, [slot_matches, *map(is_saturated, range(_ROWS))], "left_semi"
        )


def _build_partial_sketches(
    slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sparse sketches listing each key's slot and counter columns, twice if the key repeats in the batch."""
    for batch in batches:
        keys, counts = np.unique(
            batch[0].to_numpy().view(np.uint64), return_counts=True
        )
        high_bits, column_bits = np.divmod(
            np.repeat(keys, np.minimum(counts, 2)), 2**_CHOICE_BITS
        )
        shard, slot = np.divmod(high_bits % slots, _SLOTS_PER_SHARD)
        packed = pack_by_destination(
            shard.astype(np.int64), (slot << _CHOICE_BITS | column_bits).astype("<u4")
        )
        yield pa.record_batch(list(packed), ["shard", "part"])


def _merge_partial_sketches(parts: pa.Table) -> pa.Table:
    """Sum one shard's partial sketches. Return the slots a probe could match, with a bitmask of saturated counters."""
    slots, column_bits = np.divmod(
        unpack_records(parts["part"], "<u4"), 2**_CHOICE_BITS
    )
    rows = np.arange(_ROWS)
    counter_ids = (slots[:, None] * _ROWS + rows) * _COLUMNS + (
        column_bits[:, None] >> rows * _COLUMN_BITS
    ) % _COLUMNS
    counts = np.bincount(
        counter_ids.ravel(), minlength=_SLOTS_PER_SHARD * _ROWS * _COLUMNS
    )
    saturated = counts.reshape(_SLOTS_PER_SHARD, _ROWS, _COLUMNS) > 1
    candidate_slots = np.flatnonzero(saturated.any(axis=2).all(axis=1))
    bitmasks = np.packbits(saturated[candidate_slots], bitorder="little").view("<i8")
    return pa.table(
        {
            "_slot": parts["shard"][0].as_py() * _SLOTS_PER_SHARD + candidate_slots,
            "_full": bitmasks,
        }
    )
