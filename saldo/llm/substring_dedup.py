"""Cross-document substring deduplication with a count-min sketch prefilter.

The first pass counts every sliding window of words in a count-min sketch. A window is keyed by its *minimizer*
(the ``anchor`` column), the minimum hash of any half window inside it. Equal windows have equal minimizers, so
the sketch can only overestimate. Adjacent windows usually share a minimizer, so about a dozen of them cost one
update and one probe.

The second pass groups the candidate duplicate windows by a 128-bit digest of their words. Each task resolves
duplicates within a block of texts locally, so even a passage shared by a third of the corpus is shuffled for
comparison only once per block.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.batches import (
    TokenizedTexts,
    split_into_blocks,
    chain,
    is_duplicated,
    map_batches,
    map_texts,
    concat_ranges,
    runs,
    sliding_reduce,
)
from saldo.llm.corpus import (
    DOC_KEY,
    select_keyed_rows,
    select_keyed_texts,
    text_update_columns,
    stage_and_free_shuffle,
    unpack_row,
)
from saldo.llm.count_min import CountMinSketch
from saldo.llm.expressions import empty_if_null

# A span of ``length`` consecutive windows in a document, the first of which begins at word offset ``start``.
_SPAN_SCHEMA = "doc long, variant long, start int, length int"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return every row of ``docs`` with deduplicated ``text``, the original ``n_words``, and ``n_removed``.

    A word and its trailing whitespace are removed if the word is part of ``window`` consecutive words that also
    occur in a document with a smaller id. All windows are evaluated against the original input. Repeats within
    one id are kept, and texts shorter than a window are unchanged. A null text becomes an empty string.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_keyed_texts(docs)
    find_minimizers, hash_windows = (
        functools.partial(func, window)
        for func in (_find_minimizer_spans, _hash_candidate_windows)
    )
    minimizer_spans = map_batches(
        texts, find_minimizers, f"{_SPAN_SCHEMA}, anchor long, twice boolean"
    )
    spans = stage_and_free_shuffle(minimizer_spans, "anchors", count=F.count("*"))

    # Minimizers duplicated within their own block skip the probe, which keeps hot keys out of the join.
    sketch = CountMinSketch(spans.rows, "anchor", spans.metrics["count"])
    candidate_spans = sketch.estimated_repeated(spans.rows.where("NOT twice")).union(
        spans.rows.where("twice")
    )
    candidates = stage_and_free_shuffle(
        _collect_document_spans(candidate_spans), "suspects"
    )
    spans.discard()

    windows = map_batches(
        texts.join(candidates.rows, DOC_KEY),
        hash_windows,
        f"{_SPAN_SCHEMA}, high long, low long, settled boolean",
    )
    is_duplicate = F.col("doc") > F.min("doc").over(Window.partitionBy("high", "low"))
    duplicates = stage_and_free_shuffle(
        _collect_document_spans(
            windows.withColumn("later", is_duplicate).where("settled OR later")
        ),
        "repeats",
    )
    candidates.discard()

    joined = select_keyed_rows(docs).join(duplicates.rows, DOC_KEY, "left")
    row_without_text = F.col("row").withField("text", F.lit("")).alias("row")
    rows = joined.select(
        row_without_text, empty_if_null("row.text").alias("text"), "stretches"
    )
    deduplicated = map_texts(
        rows,
        functools.partial(_remove_spans, window),
        "text string, n_words long, n_removed long",
        keep=["row"],
    )
    return unpack_row(
        deduplicated,
        **text_update_columns(docs, F.col("text")),
        n_words=F.col("n_words"),
        n_removed=F.col("n_removed"),
    )


def _collect_document_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct spans, packed as longs. The set size is bounded by its word count."""
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("length")
    return spans.groupBy(*DOC_KEY).agg(F.collect_set(packed).alias("stretches"))


def _build_span_batch(
    block: pa.RecordBatch,
    words: TokenizedTexts,
    span_starts: np.ndarray,
    lengths: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    row_indices = words.text_of[span_starts]
    span_columns = {
        "start": (span_starts - words.starts[row_indices]).astype(np.int32),
        "length": lengths.astype(np.int32),
    }
    return pa.record_batch(
        {name: block[name].take(row_indices) for name in DOC_KEY}
        | span_columns
        | extra_columns
    )


def _find_minimizer_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    half_window = (window + 1) // 2
    for block in split_into_blocks(batches):
        words = TokenizedTexts(block["text"])
        offsets = words.windows(window)
        min_hashes = sliding_reduce(
            sliding_reduce(words.hashes(), half_window),
            window - half_window + 1,
            np.minimum,
        )[offsets]
        run_starts, lengths = runs(words.text_of[offsets], min_hashes)
        # Minimum hashes are skewed towards low values, so rehash them.
        minimizers = chain(min_hashes[run_starts], np.uint64(window)).view(np.int64)
        yield _build_span_batch(
            block,
            words,
            offsets[run_starts],
            lengths,
            anchor=minimizers,
            twice=is_duplicated(minimizers),
        )


def _hash_candidate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate windows with their digests. ``settled`` marks duplicates of an earlier document in the block."""
    for block in split_into_blocks(batches):
        doc_ids, variants = (block[name].to_numpy() for name in DOC_KEY)
        doc_order = np.lexsort((variants, doc_ids))
        block = block.take(doc_order[runs(doc_ids[doc_order], variants[doc_order])[0]])
        words = TokenizedTexts(block["text"])
        starts, lengths = np.divmod(block["stretches"].flatten().to_numpy(), 2**32)
        offsets = np.sort(
            concat_ranges(
                words.starts[pc.list_parent_indices(block["stretches"]).to_numpy()]
                + starts,
                lengths,
            )
        )
        high, low = (
            sliding_reduce(words.wide_hashes(), window)[offsets].view(np.int64).T
        )
        window_doc_ids = block["doc"].to_numpy()[words.text_of[offsets]]

        # Documents are ordered and the sort is stable, so each group of equal windows starts with its earliest occurrence.
        digest_order = np.lexsort((low, high))
        run_starts, group_sizes = runs(high[digest_order], low[digest_order])
        is_duplicate = np.zeros(len(offsets), bool)
        is_duplicate[digest_order] = window_doc_ids[digest_order] > np.repeat(
            window_doc_ids[digest_order[run_starts]], group_sizes
        )

        # Merge adjacent windows into a span if they are known duplicates, or are equal because one word repeats. Known
        # duplicates only pass through the shuffle, so key them by document and position to spread them across partitions.
        high = np.where(is_duplicate, window_doc_ids, high)
        low = np.where(is_duplicate, offsets - np.arange(len(offsets)), low)
        run_starts, lengths = runs(
            offsets - np.arange(len(offsets)), words.text_of[offsets], high, low
        )
        digests = {
            "high": high[run_starts],
            "low": low[run_starts],
            "settled": is_duplicate[run_starts],
        }
        yield _build_span_batch(block, words, offsets[run_starts], lengths, **digests)


def _remove_spans(window: int, block: pa.RecordBatch) -> list[pa.Array]:
    texts = block["text"].cast(pa.binary()).to_pylist()
    n_words = np.array([len(text.split()) for text in texts], np.int64)
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(block["stretches"].is_valid()):
        starts, lengths = np.divmod(block["stretches"][row].values.to_numpy(), 2**32)
        start_counts, end_counts = (
            np.bincount(offsets, minlength=n_words[row] + 1)
            for offsets in (starts, starts + lengths + window - 1)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        leading_whitespace = texts[row][: len(texts[row]) - len(texts[row].lstrip())]
        texts[row] = leading_whitespace + b"".join(
            itertools.compress(re.findall(rb"\S+\s*", texts[row]), keep_mask.tolist())
        )
        n_removed[row] = np.count_nonzero(~keep_mask)
    return [pa.array(texts, pa.string()), pa.array(n_words), pa.array(n_removed)]
