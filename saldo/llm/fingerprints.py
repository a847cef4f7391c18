"""Document fingerprints: bottom-k sketches of shingle hashes (Broder, 1997; Beyer et al., 2007).

A sketch is the ascending array of a text's ``k`` smallest distinct shingle hashes. It is a uniform,
consistent sample of the shingles, so sketches can be merged and compared. Estimates have a standard
error of about ``1 / sqrt(k)``, and are exact when the sets have fewer than ``k`` shingles.

All operations use built-in expressions, and only ``merge_groups`` shuffles. A text without words has an
empty sketch, and a null sketch is treated as empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.expressions import SHINGLE_WORDS, let, shingle_set

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds, merges and compares sketches. Only sketches built with the same parameters are compatible."""

    k: int = 128
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs k of 2 or more, and a shingle at least one word"
            )

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", sketch_col: str = "sketch"
    ) -> DataFrame:
        """Add ``sketch_col`` to ``docs``, holding the sketch of the full text in ``text_col``."""
        return docs.withColumn(sketch_col, self.sketch(text_col))

    def sketch(self, text: Column | str) -> Column:
        return F.slice(shingle_set(text, self.shingle_words), 1, self.k)

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Return the sketch of the union of both shingle sets.

        Merging the sketches of chunks that overlap by ``shingle_words - 1`` words gives the sketch of the whole text.
        """
        return F.slice(
            F.sort_array(
                F.array_union(_hashes_or_empty(left), _hashes_or_empty(right))
            ),
            1,
            self.k,
        )

    def merge_groups(
        self, df: DataFrame, group_cols: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Return one merged sketch per group of ``df``, such as the pages of a book or a whole source.

        Hashes are deduplicated first, and each task then emits only its ``k`` smallest per group, so this
        scales to groups of any size.
        """
        hashes = df.select(
            F.struct(*group_cols).alias("group"),
            F.explode_outer(sketch_col).alias("hash"),
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("rank", rank).where(F.col("rank") <= self.k)
        merged = bottom_k.groupBy("group").agg(
            F.sort_array(F.collect_list("hash")).alias("hashes")
        )
        return merged.select("group.*", F.col("hashes").alias(sketch_col))

    def distinct_count(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles from the fraction of the hash range that the sketch covers."""
        size = F.size(_hashes_or_empty(sketch))
        covered_fraction = self._reach(sketch) / 2.0**64 + 0.5
        return F.when(size < self.k, size.cast("double")).otherwise(
            (self.k - 1) / covered_fraction
        )

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity. Returns 1 if both sketches are empty."""

        def jaccard(pair: Column) -> Column:
            overlap = F.size(F.array_intersect(pair.one, pair.other))
            return F.coalesce(
                F.try_divide(overlap, F.size(F.array_union(pair.one, pair.other))),
                F.lit(1.0),
            )

        return let(self._comparable(left, right), jaccard)

    def containment(self, part: Column | str, whole: Column | str) -> Column:
        """Estimate the fraction of the shingles of ``part`` that also occur in ``whole``.

        Returns 1 if ``part`` is empty, and null if it is so much smaller than ``whole`` that none of its
        hashes fall in the range covered by the sketch of ``whole``.
        """

        def overlap_ratio(pair: Column) -> Column:
            return F.try_divide(
                F.size(F.array_intersect(pair.one, pair.other)), F.size(pair.one)
            )

        return F.when(F.size(_hashes_or_empty(part)) == 0, 1.0).otherwise(
            let(self._comparable(part, whole), overlap_ratio)
        )

    def _reach(self, sketch: Column | str) -> Column:
        """Return the hash threshold up to which the sketch contains every shingle of its set."""
        return F.coalesce(F.get(_hashes_or_empty(sketch), self.k - 1), F.lit(_MAX_HASH))

    def _comparable(self, left: Column | str, right: Column | str) -> Column:
        """Truncate both sketches to the hash range in which membership is known for both sets."""

        def truncate(threshold: Column) -> Column:
            truncated = [
                F.filter(_hashes_or_empty(sketch), lambda x: x <= threshold)
                for sketch in (left, right)
            ]
            return F.struct(truncated[0].alias("one"), truncated[1].alias("other"))

        return let(F.least(self._reach(left), self._reach(right)), truncate)


def to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(
                _hashes_or_empty(sketch), lambda value: F.lpad(F.hex(value), 16, "0")
            ),
            "",
        )
    )


def from_hex(fingerprint: Column | str) -> Column:
    """Parse a hex string produced by ``to_hex`` back into a sketch."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("long"))


def _hashes_or_empty(sketch: Column | str) -> Column:
    return F.coalesce(sketch, F.array().cast("array<long>"))
