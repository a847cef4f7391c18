"""Parity sketches of shingle sets, computed for one block of texts or one tile of candidates at a time.

Each shingle is XORed into one cell of a sketch. Shingles common to two sets cancel out, so the Hamming distance
between two sketches (the number of differing cells) is a lower bound on the size of their symmetric difference.

There are two kinds of sketch. For join keys, cells are 64-bit *segments* holding the XOR of their shingles'
hashes: if similar sets differ in at most d shingles, then by the pigeonhole principle any d + 1 segments of
one set include a segment shared with the other. For candidate pruning, cells are single bits.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from saldo.llm.batches import TokenizedTexts, chain, concat_ranges, runs, sliding_reduce

_BITS_PER_SHINGLE = 8


class ShingleSets(NamedTuple):
    """Sets of 64-bit shingle hashes, each sorted ascending and concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def each(self) -> list[np.ndarray]:
        return np.split(self.hashes, np.cumsum(self.sizes)[:-1])


class Segments(NamedTuple):
    """Join keys and their set indices (``owners``), plus each set's size ``band`` and surplus key count (``spare``)."""

    keys: np.ndarray
    owners: np.ndarray
    band: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class ParitySketcher:
    """Builds sketches for a Jaccard ``threshold``. ``spread`` is the number of segments per allowed difference."""

    threshold: Fraction
    shingle_words: int
    spread: int = 3

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Return the shingle sets of ASCII-lowercased texts. A short text yields one shingle, or none if it has no words."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        shingle_size = self.shingle_words
        word_hashes = words.hashes()
        shingles = sliding_reduce(word_hashes, shingle_size)
        for length in range(1, shingle_size):
            short_text_starts = words.starts[words.counts == length]
            parts = (word_hashes[short_text_starts + k] for k in range(length))
            shingles[short_text_starts] = functools.reduce(
                chain, parts, np.full(len(short_text_starts), length, np.uint64)
            )
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        multisets = ShingleSets(shingles[concat_ranges(words.starts, counts)], counts)
        for set_hashes in multisets.each():
            set_hashes.sort()
        set_ids = multisets.owners()
        distinct_indices, _ = runs(set_ids, multisets.hashes)
        return ShingleSets(
            multisets.hashes[distinct_indices],
            np.bincount(set_ids[distinct_indices], minlength=len(counts)),
        )

    def allowed_difference(self, sum_of_sizes: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which two sets still meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sum_of_sizes * (denominator - numerator) // (denominator + numerator)

    def segments(self, sets: ShingleSets) -> Iterator[Segments]:
        """Yield the segments of non-empty sets for each size band in which they could have a match.

        A pair is joined in band b if the size of its smaller set is in [2**b, 2**(b + 1)).
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band, min_band = (
            np.frexp(n)[1] - 1
            for n in (sets.sizes, -(-sets.sizes * numerator // denominator))
        )
        for band_offset in range(np.max(own_band - min_band) + 1):
            is_eligible = own_band - band_offset >= min_band
            band = np.where(is_eligible, own_band - band_offset, 0).astype(np.int64)
            max_match_size = (
                (2 << band) - 1
                if band_offset
                else sets.sizes * denominator // numerator
            )
            n_required = np.where(
                is_eligible, self.allowed_difference(sets.sizes + max_match_size) + 1, 0
            )
            n_segments = self.spread * (
                (2 << band) * (denominator - numerator) // numerator + 8
            )
            yield _split_into_segments(sets, band, n_segments, n_required)

    def unite(self, sets: ShingleSets, labels: np.ndarray) -> np.ndarray:
        """Assign each connected component of similar sets its minimum label.

        Sets that already share a label are not compared, so a cluster of near-duplicates takes linear work.
        """
        labels = labels.copy()
        set_hashes = sets.each()
        sketches = _build_bit_sketches(sets)
        for i in range(len(labels) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            max_differences = self.allowed_difference(
                sets.sizes[candidates] + sets.sizes[i]
            )
            passes_filter = (
                np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                    axis=1, dtype=np.int64
                )
                <= max_differences
            )
            for j, max_difference in zip(
                candidates[passes_filter], max_differences[passes_filter], strict=True
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                if (
                    min_label != max_label
                    and len(
                        np.setxor1d(set_hashes[i], set_hashes[j], assume_unique=True)
                    )
                    <= max_difference
                ):
                    labels[labels == max_label] = min_label
        return labels

    def count_links(
        self, sets: ShingleSets, sides: np.ndarray, exclusion_keys: ShingleSets
    ) -> np.ndarray:
        """Count each set's matches among sets with a different ``sides`` value. Every match is verified exactly.

        Pairs whose ``exclusion_keys`` overlap are skipped.
        """
        counts = np.zeros(len(sides), np.int64)
        sketches = _build_bit_sketches(sets)
        shingle_overlap = _IntersectionCounter(sets)
        exclusion_overlap = _IntersectionCounter(exclusion_keys)
        for i in np.flatnonzero(sides < sides.max()):
            candidates = np.flatnonzero(sides > sides[i])
            candidates = candidates[exclusion_overlap.between(i, candidates) == 0]
            size_sums = sets.sizes[candidates] + sets.sizes[i]
            hamming_distances = np.bitwise_count(
                sketches[candidates] ^ sketches[i]
            ).sum(axis=1, dtype=np.int64)
            passes_filter = hamming_distances <= self.allowed_difference(size_sums)
            candidates = candidates[passes_filter]
            size_sums = size_sums[passes_filter]
            matches = candidates[
                size_sums - 2 * shingle_overlap.between(i, candidates)
                <= self.allowed_difference(size_sums)
            ]
            counts[matches] += 1
            counts[i] += len(matches)
        return counts


class _IntersectionCounter:
    """Computes intersection sizes between one set and many others."""

    def __init__(self, sets: ShingleSets) -> None:
        distinct_hashes, self._members = np.unique(sets.hashes, return_inverse=True)
        self._sizes = sets.sizes
        self._starts = np.cumsum(sets.sizes) - sets.sizes
        self._is_own = np.zeros(len(distinct_hashes), bool)

    def between(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        query_members = self._members[self._starts[query_index] :][
            : self._sizes[query_index]
        ]
        sizes = self._sizes[candidates]
        self._is_own[query_members] = True
        cumulative_overlap = np.append(
            0,
            np.cumsum(
                self._is_own[
                    self._members[concat_ranges(self._starts[candidates], sizes)]
                ]
            ),
        )
        self._is_own[query_members] = False
        return np.diff(cumulative_overlap[np.cumsum(sizes)], prepend=0)


def _split_into_segments(
    sets: ShingleSets, band: np.ndarray, n_segments: np.ndarray, n_required: np.ndarray
) -> Segments:
    """Partition each set with ``n_required > 0`` into ``n_segments`` segments and return the non-empty ones.

    Empty segments would effectively cause a cross join. They are emitted only for the very rare set with too few
    non-empty segments, and only a pair of such sets can depend on an empty segment to match.
    """
    is_included = np.repeat(n_required > 0, sets.sizes)
    set_ids = sets.owners()[is_included]
    hashes = sets.hashes[is_included]
    segment_ids = (hashes >> 32) * n_segments.astype(np.uint64)[set_ids] >> 32
    run_starts, _ = runs(set_ids, segment_ids)
    set_ids = set_ids[run_starts]
    segment_ids = segment_ids[run_starts]
    parities = np.bitwise_xor.reduceat(hashes, run_starts)
    surplus = np.bincount(set_ids, minlength=len(n_required)) - n_required
    for set_id in np.flatnonzero(surplus < 0):
        empty_segments = np.setdiff1d(
            np.arange(n_required[set_id], dtype=np.uint64),
            segment_ids[set_ids == set_id],
        )[: -surplus[set_id]]
        set_ids = np.append(set_ids, np.full(len(empty_segments), set_id))
        segment_ids = np.append(segment_ids, empty_segments)
        parities = np.append(parities, np.zeros_like(empty_segments))
    join_keys = chain(parities, band.astype(np.uint64)[set_ids] << 32 | segment_ids)
    return Segments(join_keys, set_ids, band, np.maximum(surplus, 0))


def _build_bit_sketches(sets: ShingleSets) -> np.ndarray:
    words_per_sketch = int(_BITS_PER_SHINGLE * sets.sizes.mean()) // 64 + 2
    sketches = np.zeros(len(sets.sizes) * words_per_sketch, np.uint64)
    word_index, bit_index = np.divmod(sets.hashes % (64 * words_per_sketch), 64)
    np.bitwise_xor.at(
        sketches,
        sets.owners() * words_per_sketch + word_index.astype(np.int64),
        np.uint64(1) << bit_index,
    )
    return sketches.reshape(-1, words_per_sketch)
