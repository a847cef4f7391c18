"""NumPy tokenization and hashing helpers for operators that process text in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Approximate bytes of text that a task processes at a time. A single longer text is processed whole.
_BLOCK_BYTES = 2 * 2**20

# Spark's default batch size is 64 MB, and a Python worker and its JVM hold several copies of each batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty blocks with about ``block_bytes`` bytes of ``text``, which must not be null."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, count in zip(*runs(np.cumsum(lengths) // block_bytes), strict=True):
            yield batch.slice(start, count)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` to texts. If the Arrow batch size is unset, set a small one for the rest of the session."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    result_schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns, followed by the ``result_schema`` columns that ``func`` computes per block."""
    schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(result_schema)]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            yield pa.record_batch(
                [*(block[name] for name in keep), *func(block)], schema.names
            )

    return map_batches(df, process_batches, schema)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


def pack_by_destination(
    destinations: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct destinations and one binary value of records for each, as shuffle cost is mostly per row."""
    order = np.argsort(destinations, kind="stable")
    starts, _ = runs(destinations[order])
    offsets = (np.append(starts, len(order)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order).tobytes())]
    return destinations[order[starts]], pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    )


def unpack_records(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> np.ndarray:
    """Decode packed binary values into a single array of records."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix_hash(first * _GOLDEN + second)


def sliding_reduce(
    values: np.ndarray, size: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values in log(size) passes. The last ``size - 1`` results are invalid."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = combine(values, np.roll(values, -step, axis=0))
        span = span + step
    return values


class TokenizedTexts:
    """The words of a batch of texts, stored as flat arrays.

    ``ids`` holds each word's index in ``vocabulary``, and ``text_of`` the index of its text. ``counts``
    and ``starts`` hold each text's word count and start offset.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        self.ids = encoded.indices.to_numpy()[is_word]
        self.text_of = pc.list_parent_indices(tokens).to_numpy()[is_word]
        self.counts = np.bincount(self.text_of, minlength=len(texts))
        self.starts = np.cumsum(self.counts) - self.counts

    def wide_hashes(self) -> np.ndarray:
        """Return a 128-bit hash of each word, as two 64-bit columns."""
        digests = b"".join(map(xxhash.xxh3_128_digest, self._distinct_bytes()))
        return np.frombuffer(digests, "<u8").reshape(-1, 2)[self.ids]

    def hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._distinct_bytes()), np.uint64
        )[self.ids]

    def windows(self, size: int) -> np.ndarray:
        """Return the start offset of every n-gram of ``size`` words that lies within a single text."""
        return concat_ranges(self.starts, np.maximum(self.counts - size + 1, 0))

    def total(self, vocab_weights: pa.Array) -> np.ndarray:
        """Sum the word weights of each text, given one weight per vocabulary entry."""
        weights = vocab_weights.cast(pa.float64()).to_numpy()[self.ids]
        return np.bincount(self.text_of, weights, len(self.counts)).astype(np.int64)

    def _distinct_bytes(self) -> np.ndarray:
        return self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
