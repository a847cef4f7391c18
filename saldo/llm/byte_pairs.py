"""Byte-level BPE: encoding with Spark's higher-order functions, and decoding.

A fold over the bytes of a word applies the merges in rank order, looking ranks up in a literal map. The fold is
slow, so words are deduplicated first: the most frequent ones are encoded once and broadcast, and each task encodes
the remaining distinct words in its own texts. Documents are then assembled from the token ids of their words,
which match those of the tiktoken library. Decoding concatenates the tokens' bytes. No text is shuffled.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import json
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from saldo.llm.batches import (
    to_list_array,
    split_into_blocks,
    map_batches,
    runs,
    unpack_records,
)
from saldo.llm.corpus import stage_and_free_shuffle
from saldo.llm.expressions import let, empty_if_null

# GPT-2's published pre-tokenization pattern: contractions, letters, digits, other characters and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible final bytes of a UTF-8 whitespace character. A space after any other byte always starts a new word,
# as does an ASCII non-letter after an ASCII letter.
_WHITESPACE_END_BYTES = sorted(
    {char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()}
)

# Words are deduplicated within blocks of this many bytes of text.
_BLOCK_BYTES = 8 * 2**20
_WORDS_PER_BATCH = 200_000

# Maximum number of broadcast words, their maximum length in bytes, and the fraction of texts sampled to pick them.
# These only affect performance: a word has the same ids wherever it is encoded.
_SHARED_WORDS = 500_000
_SHARED_WORD_BYTES = 32
_SAMPLED_SHARE = 0.2

# The fold is quadratic in word length. The rare longer words use an equivalent heap-based merge instead.
_MAX_SQL_WORD_LENGTH = 1024

# Each symbol of a word is packed into three bit fields: the rank of its merge with the next symbol, its index, and
# its token id. The minimum value therefore gives the best merge and its position, with ties going to the leftmost.
_FIELD_BITS = 21
_FIELD_MASK = _NO_MERGE = 2**_FIELD_BITS - 1

# Prime multiplier that spreads the many pairs of small ids across the buckets of the rank map.
_BUCKET_STRIDE = 4099


class BytePairCodec:
    """BPE encoder and decoder. ``ranks`` maps each token's bytes to its id and must include every single byte."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if not all(0 <= rank < _NO_MERGE for rank in ranks.values()):
            raise ValueError(f"ranks must lie from 0 to under {_NO_MERGE}")
        self.ranks = dict(ranks)

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a local rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(
        self, docs: DataFrame, packed: bool = False, round_trip: bool = False
    ) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each row's full text. Null text yields no ids.

        There are no special tokens. The ids are an array or, if ``packed``, little-endian uint32 values as in training
        files. ``round_trip`` also adds the ``decoded`` column of ``decode``, before the ids leave the worker.
        """
        vocab = self._pieces()
        ranks_bc = docs.sparkSession.sparkContext.broadcast(self.ranks)
        texts = docs.select(
            F.col("doc_id").cast("long"), empty_if_null("text").alias("text")
        )
        rank_map = _RankMap(docs.sparkSession, self.ranks)
        cache_bc = docs.sparkSession.sparkContext.broadcast(
            _encode_frequent_words(texts, vocab, rank_map)
        )
        blocks_df = map_batches(
            texts,
            lambda batches: (
                _build_word_batch(block, vocab, cache_bc.value)
                for block in split_into_blocks(batches, _BLOCK_BYTES)
            ),
            "doc_ids array<long>, counts binary, places binary,"
            " known array<array<int>>, words array<array<int>>, long_words array<binary>",
        )
        merged_df = rank_map.merge_words(blocks_df)
        schema = f"doc_id long, ids {'binary' if packed else 'array<int>'}"
        assemble = functools.partial(_assemble_documents, ranks=ranks_bc, packed=packed)
        if not round_trip:
            return merged_df.mapInArrow(assemble, schema)
        return merged_df.mapInArrow(
            lambda batches: _decode_batches(assemble(batches), vocab),
            f"{schema}, decoded binary",
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the concatenated token bytes of each row's ``ids``, packed or not.

        The bytes may end mid-character. Null ids decode to empty bytes, and an unknown id raises an error.
        """
        input_df = encoded_df.drop("decoded")
        vocab = self._pieces()
        schema = StructType([*input_df.schema, StructField("decoded", BinaryType())])
        return input_df.mapInArrow(
            lambda batches: _decode_batches(batches, vocab), schema
        )

    def _pieces(self) -> pa.BinaryArray:
        """Return the token bytes indexed by id, with null for ids missing from the vocabulary."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())


class _RankMap:
    """Lookup table of the rank of every mergeable token pair, for use as a constant in Spark expressions.

    Spark map lookups are linear scans, so the map is split into enough buckets that the left id alone identifies
    a pair within a bucket. It enters the query plan as a scalar subquery, which becomes a literal only at execution
    time. An inline literal would add megabytes to every plan description, and the application retains those.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        self._bucket_count = max(ranks.values()) + 1
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = (
            (ranks[head], ranks[tail], rank)
            for head, tail, rank in splits
            if head in ranks and tail in ranks
        )
        left_ids, right_ids, merged_ids = np.fromiter(pairs, (np.int64, 3)).T
        buckets = self._bucket_of(left_ids, right_ids)
        order = np.argsort(buckets)
        offsets = np.searchsorted(
            buckets[order], np.arange(self._bucket_count + 1)
        ).astype(np.int32)
        maps = pa.MapArray.from_arrays(offsets, left_ids[order], merged_ids[order])
        self._constant = spark.createDataFrame(
            pa.table({"buckets": to_list_array(maps, [len(maps)])})
        )

    def merge_words(self, df: DataFrame) -> DataFrame:
        """Apply the BPE merges to each entry of ``words``, converting its single-byte ids to token ids."""

        def apply_merges(buckets: Column) -> Column:
            def lookup_rank(left: Column, right: Column) -> Column:
                return buckets[self._bucket_of(left, right)][left]

            return F.transform("words", lambda word: _merge_word_ids(word, lookup_rank))

        with_ranks = df.withColumn("rank_map", self._constant.scalar())
        return with_ranks.withColumn(
            "words", let(with_ranks.rank_map, apply_merges)
        ).drop("rank_map")

    def _bucket_of[T: (np.ndarray, Column)](self, left: T, right: T) -> T:
        return (left * _BUCKET_STRIDE + right) % self._bucket_count


def _encode_frequent_words(
    texts: DataFrame, vocab: pa.BinaryArray, rank_map: _RankMap
) -> pa.Table:
    """Return ``word`` and ``ids`` for the words that occur in the most blocks of a sample of ``texts``."""

    def extract_block_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"word": _pretokenize(block["text"])[0]})
            for block in split_into_blocks(batches)
        )

    def to_initial_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = {
                "spellings": batch["word"],
                "words": _initial_token_ids(batch["word"], vocab),
            }
            yield pa.record_batch(
                {
                    name: to_list_array(values, [len(values)])
                    for name, values in arrays.items()
                }
            )

    words_df = map_batches(
        texts.sample(_SAMPLED_SHARE, seed=0), extract_block_words, "word binary"
    )
    counts_df = (
        words_df.where(F.length("word") <= _SHARED_WORD_BYTES).groupBy("word").count()
    )
    # Bin words into a few thousand priority levels (most frequent first, then shortest) and select whole levels.
    priority = F.floor(4 * F.log2("count")) * _SHARED_WORD_BYTES - F.length("word")
    staged = stage_and_free_shuffle(
        counts_df.select("word", priority.alias("priority")), "words"
    )
    levels = sorted(staged.rows.groupBy("priority").count().collect(), reverse=True)
    totals = itertools.accumulate(size for _, size in levels)
    top_priorities = [
        row.priority
        for row, total in zip(levels, totals, strict=True)
        if total <= _SHARED_WORDS
    ]

    frequent_df = staged.rows.where(F.col("priority").isin(top_priorities)).select(
        "word"
    )
    repartitioned_df = frequent_df.repartition(
        texts.sparkSession.sparkContext.defaultParallelism
    )
    unmerged_df = repartitioned_df.mapInArrow(
        to_initial_ids, "spellings array<binary>, words array<array<int>>"
    )
    encoded = rank_map.merge_words(unmerged_df).toArrow()
    staged.discard()
    return pa.table(
        {
            "word": pc.list_flatten(encoded["spellings"]),
            "ids": pc.list_flatten(encoded["words"]),
        }
    )


def _merge_word_ids(
    word: Column, lookup_rank: Callable[[Column, Column], Column]
) -> Column:
    """Merge adjacent ids of a word, lowest rank first, until no pair forms a token. A merge's rank is the new id."""

    def pack(index: Column, token_id: Column, next_id: Column) -> Column:
        rank = F.coalesce(lookup_rank(token_id, next_id), F.lit(_NO_MERGE))
        return F.shiftleft(
            F.shiftleft(rank, _FIELD_BITS).bitwiseOR(index), _FIELD_BITS
        ).bitwiseOR(token_id)

    def apply_merge(symbols: Column, best: Column) -> Column:
        # Drop the symbol after the best one. Only the merged symbol and its predecessor need new ranks.
        new_id = F.shiftright(best, 2 * _FIELD_BITS)

        def update_symbol(pos: Column, next_symbol: Column, index: Column) -> Column:
            return (
                F.when(index > pos, next_symbol - 2**_FIELD_BITS)
                .when(
                    index == pos,
                    pack(
                        index, new_id, F.get(symbols, index + 2).bitwiseAND(_FIELD_MASK)
                    ),
                )
                .when(
                    next_symbol == best,
                    pack(index, symbols[index].bitwiseAND(_FIELD_MASK), new_id),
                )
                .otherwise(symbols[index])
            )

        pos = F.shiftright(best, _FIELD_BITS).bitwiseAND(_FIELD_MASK)
        tail = F.slice(symbols, 2, _MAX_SQL_WORD_LENGTH)
        return let(
            pos.cast("int"),
            lambda pos: F.transform(tail, functools.partial(update_symbol, pos)),
        )

    def merge_best_pair(symbols: Column, _: Column) -> Column:
        can_merge = F.array_min(symbols) < _NO_MERGE << 2 * _FIELD_BITS
        return F.when(
            can_merge,
            let(F.array_min(symbols), lambda best: apply_merge(symbols, best)),
        ).otherwise(symbols)

    initial_symbols = F.transform(
        word, lambda token_id, i: pack(i, token_id.cast("long"), F.get(word, i + 1))
    )
    symbols = F.aggregate(word, initial_symbols, merge_best_pair)
    return F.transform(
        symbols, lambda symbol: symbol.bitwiseAND(_FIELD_MASK).cast("int")
    )


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word of any length, using a linked list of symbol offsets and a min-heap of candidate merges."""
    start_to_end = {start: start + 1 for start in range(len(word))}
    end_to_start = {end: start for start, end in start_to_end.items()}
    heap = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if (
            start is not None
            and end is not None
            and (rank := ranks.get(word[start:end])) is not None
        ):
            heapq.heappush(heap, (rank, start, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        if start_to_end.get(middle := start_to_end.get(start)) == end:
            del start_to_end[middle], end_to_start[middle]
            start_to_end[start], end_to_start[end] = end, start
            push_candidate(end_to_start.get(start), end)
            push_candidate(start, start_to_end.get(end))
    return [ranks[word[start:end]] for start, end in start_to_end.items()]


def _pretokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each word occurrence, and the word count of each text."""
    chunks, chunk_offsets = _split_at_spaces(texts.cast(pa.binary()))
    distinct_chunks = chunks.dictionary.cast(pa.string())
    # Fast path: nearly every chunk is a single run of letters. Only the rest need the full split pattern.
    is_word = pc.match_substring_regex(distinct_chunks, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    simple = to_list_array(distinct_chunks.filter(is_word), np.ones(is_word.sum()))
    split = pa.array(
        map(
            regex.compile(SPLIT_PATTERN).findall,
            distinct_chunks.filter(~is_word).to_pylist(),
        ),
        simple.type,
    )
    combined = pa.concat_arrays([simple, split])
    remap = np.argsort(np.argsort(~is_word, kind="stable"), kind="stable")
    words = combined.flatten().dictionary_encode()
    word_indices = pa.ListArray.from_arrays(combined.offsets, words.indices).take(
        remap[chunks.indices.to_numpy()]
    )
    word_counts = np.diff(word_indices.offsets.to_numpy()[chunk_offsets])
    return (
        words.dictionary.cast(pa.binary()),
        word_indices.values.to_numpy(),
        word_counts,
    )


def _build_word_batch(
    block: pa.RecordBatch, vocab: pa.BinaryArray, word_cache: pa.Table
) -> pa.RecordBatch:
    """Build one row holding a block's distinct words, grouped into cached, unmerged and long words.

    ``places`` holds the index of each word occurrence in the concatenation of those three groups.
    """
    words, word_indices, word_counts = _pretokenize(block["text"])
    matches = pc.index_in(word_cache["word"], words)
    cached_indices = matches.drop_null().to_numpy()
    is_long = pc.binary_length(words).to_numpy() > _MAX_SQL_WORD_LENGTH
    needs_merge = ~is_long
    needs_merge[cached_indices] = False
    remap = np.empty(len(words), np.int32)
    remap[
        np.concatenate(
            [cached_indices, np.flatnonzero(needs_merge), np.flatnonzero(is_long)]
        )
    ] = np.arange(len(words))
    arrays = {
        "known": word_cache["ids"].filter(matches.is_valid()).combine_chunks(),
        "words": _initial_token_ids(words.filter(needs_merge), vocab),
        "long_words": words.filter(is_long),
    }
    columns = {
        "doc_ids": to_list_array(block["doc_id"], [block.num_rows]),
        "counts": [word_counts.tobytes()],
        "places": _to_binary_array(
            pa.py_buffer(remap[word_indices]), np.int32([0, word_indices.nbytes])
        ),
    }
    return pa.record_batch(
        columns
        | {
            name: to_list_array(values, [len(values)])
            for name, values in arrays.items()
        }
    )


def _initial_token_ids(words: pa.BinaryArray, vocab: pa.BinaryArray) -> pa.ListArray:
    """Return each word's single-byte ids. A word that is itself a token gets that id, even if no merges reach it."""
    byte_ids = pc.index_in(
        pa.array([bytes([byte]) for byte in range(256)]), vocab
    ).to_numpy()
    word_byte_ids = to_list_array(
        byte_ids[unpack_records(words, "u1")], pc.binary_length(words).to_numpy()
    )
    whole_word_ids = pc.index_in(words, vocab)
    return pc.if_else(
        whole_word_ids.is_valid(),
        to_list_array(whole_word_ids, np.ones(len(words))),
        word_byte_ids,
    )


def _split_at_spaces(texts: pa.BinaryArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at guaranteed word boundaries. Return the dictionary-encoded chunks and each text's chunk offset."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data.slice(bounds[0], bounds[-1] - bounds[0])
    bounds = bounds - bounds[0]
    raw = np.frombuffer(data, np.uint8)
    is_letter = (raw | 0x20) - np.uint8(ord("a")) < 26
    maybe_whitespace = np.isin(np.arange(256), _WHITESPACE_END_BYTES).take(raw[:-1])
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = (raw[1:] == ord(" ")) & ~maybe_whitespace | is_letter[
        :-1
    ] & ~is_letter[1:] & (raw[1:] < 0x80)
    is_boundary[bounds] = True
    split_points = np.flatnonzero(is_boundary).astype(np.int32)
    return _to_binary_array(data, split_points).dictionary_encode(), np.searchsorted(
        split_points, bounds
    )


def _assemble_documents(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Expand blocks whose ``words`` are already encoded into one row of token ids per document."""
    for batch in batches:
        for doc_ids, counts, word_indices, cached, words, long_words in zip(
            *batch.columns, strict=True
        ):
            long_ids = pa.array(
                [_merge_long_word(word, ranks.value) for word in long_words.as_py()],
                words.values.type,
            )
            encoded = pa.concat_arrays([cached.values, words.values, long_ids])
            counts, word_indices = (
                np.frombuffer(value.as_buffer(), np.int32)
                for value in (counts, word_indices)
            )
            bounds = np.append(0, np.cumsum(counts))
            for start, size in zip(*runs(bounds[1:] // _WORDS_PER_BATCH), strict=True):
                slice_bounds = bounds[start : start + size + 1]
                word_tokens = encoded.take(
                    word_indices[slice_bounds[0] : slice_bounds[-1]]
                )
                offsets = word_tokens.offsets.to_numpy()[slice_bounds - slice_bounds[0]]
                values = word_tokens.values
                ids = (
                    _to_binary_array(values.buffers()[1], 4 * offsets)
                    if packed
                    else pa.ListArray.from_arrays(offsets, values)
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids.values.slice(start, size), "ids": ids}
                )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocab: pa.BinaryArray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_packed = not pa.types.is_list(batch["ids"].type)
        lengths = (
            pc.divide(pc.binary_length(batch["ids"]), 4)
            if is_packed
            else pc.list_value_length(batch["ids"])
        )
        bounds = np.append(0, np.cumsum(lengths.fill_null(0).to_numpy()))
        for start, size in zip(*runs(bounds[1:] // _WORDS_PER_BATCH), strict=True):
            rows = batch.slice(start, size)
            ids = (
                unpack_records(rows["ids"].drop_null(), "<u4")
                if is_packed
                else rows["ids"].flatten().to_numpy()
            )
            tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
            if tokens.null_count:
                raise ValueError(
                    f"unknown token id {ids[np.flatnonzero(tokens.is_null())[0]]}"
                )
            _, token_offsets, data = tokens.buffers()
            offsets = np.frombuffer(token_offsets, np.int32)[
                bounds[start : start + size + 1] - bounds[start]
            ]
            yield rows.append_column("decoded", _to_binary_array(data, offsets))


def _to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
