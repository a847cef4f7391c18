"""Near-duplicate line removal using an exact set-similarity join built from native Spark operations.

The join is PPJoin (Xiao et al., 2008). Given a global token order, two similar lines share a token among their
first few tokens, called their *prefixes*. Tokens are sorted by frequency, rarest first. Lines are joined on prefix
tokens, pruned by the length and positional filters, and verified on their full token sets. Multi-word tokens first
go through a prefilter: the same prefix filter with an order that needs no counts, which eliminates most lines.

One earlier match is enough to remove a line, so a cluster of near-duplicates never has all its pairs enumerated.
A semi join, which stops at a line's first partner, finds the *candidates*. Each candidate is compared with growing
batches of partners per token until its first match. Only lines that are kept are compared with all their partners.

Tokens take far more disk space than their text, so the filters use short hashes, whose collisions can only add
false positives. Tokens are sorted within each line's row, the prefix join runs in several passes, and full token
sets are built only for candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.corpus import (
    DOC_KEY,
    DocumentAnnotations,
    GroupAggregates,
    select_keyed_rows,
    select_keyed_texts,
    text_update_columns,
    stage_and_free_shuffle,
    unpack_row,
)
from saldo.llm.expressions import (
    SHINGLE_WORDS,
    distinct_words,
    let,
    shingle_set,
    word_hashes,
)
from saldo.operators import skew
from saldo.operators.schema import union_all
from saldo.session import default_settings
from saldo.sources.scratch import Staged

# Number of 64-bit words in a line's bitmap. Each token flips one bit; differing bits give an upper bound on overlap.
_BITMAP_WORDS = 4

# Number of high bits of a token's hash replaced by its log frequency, so that tokens sort rarest first.
_RARITY_BITS = 6
_HASH_BITS = 32 - _RARITY_BITS

# Capacity of the token frequency table. Colliding tokens get the same rank; the join is exact under any order.
_RANKED_TOKENS = 500_000

# Approximate number of partners tried per token in the first round, and the growth factor for later rounds.
_FIRST_PARTNERS = 3
_WIDENING = 16

# Above this many partners per token, they are filtered by (size, position) bucket rather than individually.
_CROWD = 1000

# Tokens per prefix join pass, and the maximum number of passes. At the maximum, each shuffles about the text's size.
_TOKENS_PER_WAVE = 1_000_000
_MOST_WAVES = 3

# Rows sampled per task to detect hot tokens. The sample affects only how work is distributed.
_SAMPLED_ROWS = 50

# In the prefilter each token is shuffled with one packed integer, its tag. From high to low bits, the tag holds
# the line's ``code``, the line's required token overlap, and the low bits of the token's start offset.
_NEEDED_BITS = 6
_START_BITS = 10

# No join here needs sorted rows. AQE uses a shuffled hash join if every partition of one side is within this size.
_HASH_JOINS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Staged tables hold mostly hashes, for which Parquet would build a dictionary and then fall back to plain encoding.
_PLAIN_TABLES = {"parquet.enable.dictionary": "false"}

# Spark's fast aggregation hash map holds 2^16 groups by default. Groups beyond that need a second lookup.
_QUICK_GROUP_BITS = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"

_PLACE = [*DOC_KEY, "number"]
_BITMAP = [f"bits{k}" for k in range(_BITMAP_WORDS)]
_OUTLINE = ["line", "size", *_BITMAP]


@dataclass(frozen=True)
class LineDedup:
    """Deduplicates lines. Two lines match if their token sets have Jaccard similarity >= ``threshold``.

    Tokens are shingles of ``shingle_words`` words, compared by hash; use 1 for single words.
    A line shorter than one shingle is a single token, so it matches only lines with the same words.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be over 0 and at most 1, and a token needs a word"
            )

    def remove_later_matches(self, docs: DataFrame) -> DataFrame:
        """Remove lines that match an earlier line from every row of ``docs``, and add ``n_removed_lines``.

        Lines are split on line feeds and ordered by document, then position. Matching runs on the original input,
        so a removed line can still cause later ones to be removed. Lines with no words are kept; null text stays null.
        """
        removals_df = _collect_line_numbers(
            self.later_matches(docs), "removed-lines"
        ).rows
        removed_numbers = F.col("numbers")

        def join_kept_lines(lines: Column) -> Column:
            kept_numbers = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed_numbers
            )
            return F.array_join(
                F.transform(kept_numbers, lambda number: lines[number]), "\n"
            )

        text = F.when(removed_numbers.isNull(), F.col("row.text")).otherwise(
            let(F.split("row.text", "\n"), join_kept_lines)
        )
        n_removed = (
            F.when(removed_numbers.isNull(), 0)
            .otherwise(F.size(removed_numbers))
            .cast("long")
        )
        deduped_df = (
            select_keyed_rows(docs)
            .join(removals_df, DOC_KEY, "left")
            .select("row", text.alias("text"), n_removed.alias("count"))
        )
        return unpack_row(
            deduped_df,
            **text_update_columns(docs, F.col("text")),
            n_removed_lines=F.col("count"),
        )

    def later_matches(self, docs: DataFrame) -> DataFrame:
        """Return the ``DOC_KEY`` and zero-based line ``number`` of each line that matches an earlier one."""
        with default_settings(docs.sparkSession, _HASH_JOINS | _PLAIN_TABLES):
            texts_df = select_keyed_texts(docs)
            signatures, exact_duplicates = self._outlines_and_copies(texts_df)
            candidates = self._suspects(signatures)
            signatures.discard()
            near_duplicates = self._matched(candidates.rows, texts_df)
            candidates.discard()
        return exact_duplicates.rows.union(near_duplicates.rows)

    def _outlines_and_copies(self, texts_df: DataFrame) -> tuple[Staged, Staged]:
        """Return signatures for first occurrences and the locations of exact duplicates, which match the same lines."""
        lines_df = _explode_lines(texts_df).withColumn("code", _line_hash())
        is_candidate = F.lit(True)
        prefiltered = None
        # Skip the prefilter for single-word tokens: nearly every line shares words with others, so it prunes little.
        if self.shingle_words > 1:
            prefiltered = DocumentAnnotations(self._screen(texts_df), "noted-lines")
            hot_codes = skew.hot_keys_by_count(
                prefiltered.rows,
                "code",
                "copies",
                prefiltered.rows.agg(F.sum("copies")).first()[0],
            )
            lines_df = skew.salted_join(lines_df, prefiltered.rows, ["code"], hot_codes)
            is_candidate = F.col("is_suspect")

        # ``code`` and ``digest`` together identify a line's text.
        digest = F.xxhash64("code", "line")
        tokens = F.when(is_candidate, self._short_hashes())
        hashed_df = lines_df.select(
            *_PLACE, "code", digest.alias("digest"), tokens.alias("tokens")
        )
        hashed_df.persist(StorageLevel.DISK_ONLY)
        try:
            signatures = self._outlines(hashed_df)
            return signatures, stage_and_free_shuffle(
                hashed_df.select(_PLACE)
                .join(signatures.rows, _PLACE, "left_anti")
                .distinct(),
                "copies",
            )
        finally:
            hashed_df.unpersist(blocking=True)
            if prefiltered:
                prefiltered.discard()

    def _screen(self, texts_df: DataFrame) -> DataFrame:
        """Return ``code``, ``copies`` and ``is_suspect`` for lines that are duplicated or pass the prefilter."""
        lines_df = _count_distinct_lines(texts_df)
        is_hot = _is_hot_token(
            self._long_word_prefixes(
                _count_distinct_lines(
                    _sample(texts_df.select("text"), texts_df.count())
                )
            )
        )
        # Hot tokens are assumed to be shared. To avoid skew they get a salted odd key, which may match itself.
        join_key = F.when(is_hot, F.xxhash64("tag").bitwiseOR(1)).otherwise(
            F.col("token").bitwiseAND(-2)
        )

        # Every consumer of the lines and their tokens reads all columns, so Spark shuffles each only once.
        postings_df = self._long_word_prefixes(lines_df.where("copies > 0")).withColumn(
            "token", join_key
        )
        join_condition = F.expr(
            "a.token = b.token AND (a.tag <> b.tag OR a.token & b.token & 1 = 1)"
        )
        shared_df = postings_df.alias("a").join(
            postings_df.hint("shuffle_hash").alias("b"), join_condition, "left_semi"
        )
        required_overlap = F.shiftright("tag", _START_BITS).bitwiseAND(
            2**_NEEDED_BITS - 1
        )
        by_line = shared_df.groupBy(
            F.shiftright("tag", _NEEDED_BITS + _START_BITS).alias("code")
        )
        flagged_df = by_line.agg(
            (F.count("*") >= F.min(required_overlap)).alias("is_suspect")
        )

        candidates_df = flagged_df.where("is_suspect").select(
            "code", F.lit(1), "is_suspect"
        )
        duplicates_df = lines_df.where("copies > 1").select(
            _line_hash(), "copies", F.lit(False)
        )
        combined_df = candidates_df.union(duplicates_df).toDF(
            "code", "copies", "is_suspect"
        )
        return combined_df.groupBy("code").agg(
            *(F.max(name).alias(name) for name in ("copies", "is_suspect"))
        )

    def _long_word_prefixes(self, lines_df: DataFrame) -> DataFrame:
        """Return one row per prefix ``token`` of each line, with its ``tag``.

        Tokens are ranked by their first word, so only prefix tokens need hashing. A line's token count is at least
        its number of distinct first words and at most its number of start offsets. Using the conservative bound
        can only lengthen the prefix or lower the required overlap. A line with too few distinct words to fill
        a prefix (flagged by ``loops``) emits all its distinct tokens instead.

        Extending prefixes by k tokens raises the required overlap by k (Wang, Li and Feng, 2012). A few extra
        tokens therefore stop a coincidental phrase or short quotation from making a long line a candidate.
        """
        numerator, denominator = self._ratio()

        def prefix_extension(size: Column) -> Column:
            return (2 + size / 16).cast("int")

        n_starts = self._starts()
        min_overlap = F.ceil(F.size("order") * numerator / denominator)
        required_overlap = F.least(
            prefix_extension(min_overlap) + 1, min_overlap, F.lit(2**_NEEDED_BITS - 1)
        )
        prefix_length = F.least(
            self._prefix_length(n_starts) + prefix_extension(n_starts), F.size("order")
        )
        is_repetitive = F.col("loops")
        ranked_df = (
            lines_df.select(
                _line_hash().alias("code"),
                word_hashes("line", _word_rank).alias("words"),
            )
            .withColumn("ranks", F.slice("words", 1, n_starts))
            .withColumn("order", F.array_distinct(F.sort_array("ranks")))
            .withColumn("head", F.shiftleft("code", _NEEDED_BITS) + required_overlap)
            # Keep this non-nullable, or Spark would recompute all of the above just for a null filter.
            .withColumn("last", F.coalesce(F.get("order", prefix_length - 1), F.lit(0)))
            .withColumn("loops", F.size("order") < self._prefix_length(n_starts))
            .withColumn(
                "ranks",
                F.when(is_repetitive, self._token_set()).otherwise(F.col("ranks")),
            )
            .select(
                "head",
                "words",
                "last",
                "loops",
                F.posexplode_outer("ranks").alias("start", "rank"),
            )
        )
        token = F.when(is_repetitive, F.col("rank")).otherwise(
            self._token(F.col("start"))
        )
        tag = F.shiftleft("head", _START_BITS) + F.col("start") % 2**_START_BITS
        return ranked_df.where("loops OR rank <= last").select(
            token.alias("token"), tag.alias("tag")
        )

    def _outlines(self, hashed_df: DataFrame) -> Staged:
        """Return each distinct line's first location, signature (``_OUTLINE``) and ``prefix``, rarest token first."""
        by_text = hashed_df.groupBy("code", "digest")
        distinct_df = by_text.agg(
            F.min(F.struct(*_PLACE)).alias("place"), F.first("tokens").alias("tokens")
        )
        signatures_df = _rank_tokens_by_frequency(
            _with_bitmap(distinct_df), hashed_df
        ).select(
            "place.*",
            F.monotonically_increasing_id().alias("line"),
            "size",
            *_BITMAP,
            F.slice("ranked", 1, self._prefix_length(F.col("size"))).alias("prefix"),
        )
        return stage_and_free_shuffle(
            signatures_df, "outlines", postings=F.sum(F.array_size("prefix"))
        )

    def _suspects(self, signatures: Staged) -> Staged:
        """Return the signatures that pass all filters against another line, with new ``line`` ids in location order.

        Each prefix is truncated after the last token at which the line passes the filters.
        """
        # With this column order, both sides of the self-join have the same plan and share one shuffle.
        postings_df = _prefix_postings(signatures.rows).select("own.*", "token")
        n_postings = signatures.metrics["postings"] or 0
        counts_df = (
            postings_df.where(
                F.col("token") >= int(_frequency_rank(_CROWD)) << _HASH_BITS
            )
            .groupBy("token")
            .count()
        )
        # A hot token would overload one task. All its lines become candidates and go through a salted join later.
        is_hot = F.col("token").isin(
            list(skew.hot_keys_by_count(counts_df, "token", "count", n_postings))
        )
        left, right = (
            F.struct(*(f"{side}.{name}" for name in postings_df.columns))
            for side in "ab"
        )
        join_condition = (
            F.expr("a.token = b.token")
            & self._are_near(left, right)
            & self._may_match(left, right)
        )

        def run_join_pass(batch_df: DataFrame) -> Staged:
            right_df = batch_df.hint("merge").alias("b")
            batch_hits_df = batch_df.alias("a").join(
                right_df, join_condition & (left.line != right.line), "left_semi"
            )
            return stage_and_free_shuffle(
                batch_hits_df.select("line", "position"), "wave"
            )

        n_passes = min(n_postings // _TOKENS_PER_WAVE + 1, _MOST_WAVES)
        pass_results = [
            run_join_pass(
                postings_df.where(~is_hot & (F.pmod("token", F.lit(n_passes)) == k))
            )
            for k in range(n_passes)
        ]
        hits_df = union_all(
            [
                postings_df.where(is_hot).select("line", "position"),
                *(table.rows for table in pass_results),
            ]
        )
        prefix_lengths = DocumentAnnotations(
            hits_df.groupBy("line").agg((F.max("position") + 1).alias("length")),
            "met-lines",
        )
        candidates_df = signatures.rows.join(prefix_lengths.rows, "line").withColumn(
            "prefix", F.slice("prefix", 1, "length")
        )
        candidates = stage_and_free_shuffle(
            candidates_df.sort(_PLACE).withColumn(
                "line", F.monotonically_increasing_id()
            ),
            "suspects",
        )
        for table in (prefix_lengths, *pass_results):
            table.discard()
        return candidates

    def _matched(self, candidates_df: DataFrame, texts_df: DataFrame) -> Staged:
        """Return the locations of candidates that match an earlier candidate.

        For each token, every line gets a ``turn`` in [0, number of lines) that sets when it is tried as a partner.
        The earliest line goes first and the rest are pseudorandom, so lines with more matches find one sooner.
        """
        token_sets = self._sets(candidates_df, texts_df)
        postings_df = _prefix_postings(candidates_df)
        line_id = F.col("own.line")
        token_stats = GroupAggregates(
            postings_df, ["token"], min_members=2, first=F.min(line_id)
        )
        random_turn = F.shiftright(
            F.shiftrightunsigned(F.xxhash64(line_id), 40) * F.col("members"), 24
        )
        turn = F.when(line_id == F.col("first"), 0).otherwise(random_turn).alias("turn")
        queue = stage_and_free_shuffle(
            token_stats.join(postings_df).select("token", "own", "members", turn),
            "turns",
            most=F.max("members"),
        )

        matches: list[Staged] = []
        matched_ids_df = candidates_df.select("line").limit(0)
        for start, end in _growing_ranges(queue.metrics["most"] or 0):
            probe_df = queue.rows.where(F.col("members") > start).select("token", "own")
            probe_df = probe_df.join(
                matched_ids_df.toDF("settled"), line_id == F.col("settled"), "left_anti"
            )
            partners_df = queue.rows.where(
                F.col("turn").between(start, end - 1)
            ).select("token", "own")
            if end - start > _CROWD:
                pairs_df = self._partners(probe_df, partners_df, token_stats.hot_keys)
            else:
                pairs_df = skew.salted_join(
                    probe_df,
                    partners_df.toDF("token", "other"),
                    ["token"],
                    token_stats.hot_keys,
                )
            matches.append(self._verified(pairs_df, token_sets.rows))
            matched_ids_df = union_all(table.rows for table in matches)
        result = stage_and_free_shuffle(
            candidates_df.join(matched_ids_df, "line", "left_semi").select(_PLACE),
            "matched",
        )
        for table in (token_sets, token_stats, queue, *matches):
            table.discard()
        return result

    def _partners(
        self, probe_df: DataFrame, postings: DataFrame, hot_keys: skew.HotKeys
    ) -> DataFrame:
        """Pair each signature ``own`` in ``probe_df`` with every ``other`` that it may match on the same token.

        The filters depend only on size and position, so whole buckets of partners are pruned before being expanded.
        """
        is_hot = F.col("token").isin(list(hot_keys))
        bucket_keys = ["token", "size", "position"]
        passes_filters = self._may_match(
            F.col("own"), F.struct("size", "position")
        ) & F.expr("line < own.line")
        members_df = postings.select(
            "token", "own.size", "own.position", F.col("own").alias("other")
        )
        first_line = F.min("other.line").alias("line")

        # Pairs far outnumber postings, so collect each bucket's members into an array to avoid shuffling pairs.
        buckets_df = members_df.where(~is_hot).repartition("token").groupBy(bucket_keys)
        buckets_df = buckets_df.agg(first_line, F.collect_list("other").alias("others"))
        bucket_hits_df = (
            probe_df.where(~is_hot)
            .join(buckets_df.hint("merge"), "token")
            .where(passes_filters)
        )

        # Collecting a hot token's bucket could overload one task, so use salted joins instead.
        hot_buckets_df = members_df.where(is_hot).groupBy(bucket_keys).agg(first_line)
        hot_hits_df = skew.salted_join(
            probe_df.where(is_hot), hot_buckets_df, ["token"], hot_keys
        ).where(passes_filters)
        hot_pairs_df = skew.salted_join(
            members_df.where(is_hot), hot_hits_df, bucket_keys, hot_keys
        )
        return bucket_hits_df.select("own", F.explode("others").alias("other")).union(
            hot_pairs_df.select("own", "other")
        )

    def _verified(self, pairs_df: DataFrame, token_sets_df: DataFrame) -> Staged:
        """Verify ``own``/``other`` pairs on their full token sets and return each ``line`` with an earlier match."""
        left, right = F.col("own"), F.col("other")
        filtered_df = pairs_df.where(
            self._are_near(left, right)
            & self._may_match(left, right)
            & (right.line < left.line)
        )
        line_pairs = _LinePairs(
            filtered_df.select(left.line.alias("line"), right.line.alias("partner"))
        )
        overlap = F.size(F.array_intersect(left, right))
        total_size = F.size(left) + F.size(right)
        matches_df = line_pairs.with_values(token_sets_df).where(
            self._is_enough(overlap, total_size)
        )
        verified = stage_and_free_shuffle(
            matches_df.select("line").distinct(), "matches"
        )
        line_pairs.discard()
        return verified

    def _sets(self, candidates_df: DataFrame, texts_df: DataFrame) -> Staged:
        """Return the full set of ``tokens`` for each candidate ``line``."""
        locations = DocumentAnnotations(
            candidates_df.select(*_PLACE, "line"), "suspect-places"
        )
        lines_df = (
            _explode_lines(texts_df)
            .withColumnRenamed("line", "text")
            .join(locations.rows, _PLACE)
            .dropDuplicates(_PLACE)
        )
        hashed_df = lines_df.select("line", word_hashes("text").alias("words"))
        token_sets = stage_and_free_shuffle(
            hashed_df.select("line", self._token_set().alias("tokens")), "sets"
        )
        locations.discard()
        return token_sets

    def _short_hashes(self) -> Column:
        """Return a 32-bit hash per distinct token of ``line``. Colliding hashes are kept, so set sizes stay exact."""
        if self.shingle_words == 1:
            return F.transform(distinct_words("line"), lambda word: F.hash(word))
        return F.transform(
            shingle_set("line", self.shingle_words), lambda token: F.hash(token)
        )

    def _token_set(self) -> Column:
        """Return the distinct tokens built from the ``words`` column."""
        if self.shingle_words == 1:
            return F.array_distinct("words")
        return F.array_distinct(
            F.transform(
                F.sequence(F.lit(0), self._starts() - 1),
                lambda start: self._token(start),
            )
        )

    def _starts(self) -> Column:
        """Return the number of token start offsets in the ``words`` column."""
        return F.greatest(F.size("words") - self.shingle_words + 1, F.lit(1))

    def _token(self, start: Column) -> Column:
        return F.xxhash64(
            *(F.get("words", start + k) for k in range(self.shingle_words))
        )

    def _are_near(self, left: Column, right: Column) -> Column:
        """Check whether two signatures pass the bitmap filter. Each differing bit implies a token only one line has."""
        numerator, denominator = self._ratio()
        # This runs for every pair. Doubles represent these values exactly and avoid Spark's slow overflow checks.
        hamming_distance = sum(
            F.bit_count(left[name].bitwiseXOR(right[name])).cast("double")
            for name in _BITMAP
        )
        total_size = left.size.cast("double") + right.size
        return hamming_distance * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def _may_match(self, left: Column, right: Column) -> Column:
        """Check whether two lines pass the length and positional filters at their first common token."""
        total_size = left.size + right.size
        length_filter = self._is_enough(F.least(left.size, right.size), total_size)
        positional_filter = self._is_enough(
            F.least(left.size - left.position, right.size - right.position), total_size
        )
        return length_filter & positional_filter

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self._ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def _prefix_length(self, size: Column) -> Column:
        """Return the prefix length: the maximum number of tokens a matching line can be missing, plus one."""
        numerator, denominator = self._ratio()
        return (F.floor(size * (denominator - numerator) / denominator) + 1).cast("int")

    def _ratio(self) -> list[Column]:
        fraction = Fraction(self.threshold).limit_denominator(10_000)
        return [F.lit(part).cast("long") for part in fraction.as_integer_ratio()]


class _LinePairs:
    """Staged, deduplicated (``line``, ``partner``) pairs. The ``partner`` key can be heavily skewed."""

    def __init__(self, pairs_df: DataFrame) -> None:
        self._table = stage_and_free_shuffle(
            pairs_df.distinct(),
            "pairs",
            count=F.count("*"),
            often=skew.frequent_keys(pairs_df, "partner"),
        )
        self._popular = skew.pick_hot_keys(
            pairs_df, self._table.metrics["often"], self._table.metrics["count"]
        )
        self.rows = self._table.rows

    def with_values(self, values_df: DataFrame) -> DataFrame:
        """Join a (line id, value) table, adding the line's value as ``own`` and the partner's as ``other``."""
        joined_df = skew.salted_join(
            self.rows, values_df.toDF("partner", "other"), ["partner"], self._popular
        )
        return joined_df.join(values_df.toDF("line", "own"), "line")

    def discard(self) -> None:
        self._table.discard()


def _explode_lines(texts_df: DataFrame) -> DataFrame:
    """Explode ``text`` into a ``number`` and ``line`` row per non-blank line, keeping the other columns."""
    lines_df = texts_df.select(
        "*", F.posexplode_outer(F.split("text", "\n")).alias("number", "line")
    ).drop("text")
    return lines_df.where(F.ltrim("line", F.lit(" \t\v\f\r")) != "")


def _count_distinct_lines(texts_df: DataFrame) -> DataFrame:
    return _explode_lines(texts_df).groupBy("line").agg(F.count("*").alias("copies"))


def _collect_line_numbers(places: DataFrame, label: str) -> DocumentAnnotations:
    return DocumentAnnotations(
        places.groupBy(*DOC_KEY).agg(F.collect_set("number").alias("numbers")),
        label,
        "numbers",
    )


def _line_hash() -> Column:
    return F.shiftright(F.xxhash64("line"), _NEEDED_BITS + _START_BITS)


def _word_rank(word: Column) -> Column:
    """Hash a word, shifted right by its byte length modulo 32, so that long (usually rare) words tend to sort first."""
    return F.call_function(
        "shiftrightunsigned", F.xxhash64(word), F.octet_length(word).bitwiseAND(31)
    )


def _with_bitmap(lines_df: DataFrame) -> DataFrame:
    """Add the ``size`` of ``tokens`` and the ``_BITMAP`` columns, one 64-bit word per hash range.

    Range boundaries are sorted in with the tokens as sentinels. They flip the same bits in every line and cancel out.
    """
    bounds = [
        F.lit(2**32 * k // _BITMAP_WORDS - 2**31) for k in range(1, _BITMAP_WORDS)
    ]
    offsets = [
        F.lit(1),
        *(F.array_position("marked", bound).cast("int") for bound in bounds),
        F.size("marked") + 1,
    ]

    def flip_bit(bits: Column, token: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.expr("1L"), token))

    with_bounds_df = lines_df.withColumn(
        "marked", F.sort_array(F.concat("tokens", F.array(*bounds)))
    )
    slices = {
        name: F.slice("marked", start, end - start)
        for name, (start, end) in zip(_BITMAP, pairwise(offsets))
    }
    # Each slice is used twice, so it is computed by generated code and not inlined into the slow, interpreted fold.
    size = sum(map(F.size, _BITMAP)) - len(bounds)
    bitmap = {name: F.aggregate(name, F.expr("0L"), flip_bit) for name in _BITMAP}
    return (
        with_bounds_df.withColumns(slices)
        .withColumns(bitmap | {"size": size})
        .drop("marked")
    )


def _frequency_rank(count: np.ndarray | int) -> np.ndarray:
    """Return the high bits for a token found in ``count`` lines, as a signed byte that increases with the count."""
    level = np.minimum(2 * np.log2(count), 2**_RARITY_BITS - 1).astype(np.int8)
    return level - 2 ** (_RARITY_BITS - 1)


def _rank_tokens_by_frequency(lines_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Add ``ranked``: each line's ``tokens`` prefixed with their frequency rank in ``corpus_df``, rarest first."""
    mask = 2 ** (2 * _RANKED_TOKENS).bit_length() - 1
    by_slot = corpus_df.select(F.explode("tokens").alias("token")).groupBy(
        F.col("token").bitwiseAND(mask).alias("slot")
    )
    with default_settings(
        lines_df.sparkSession, {_QUICK_GROUP_BITS: str(max(mask.bit_length(), 16))}
    ):
        slot_counts = by_slot.count().where("count > 1").toArrow()
        counts = np.ones(mask + 1)
    counts[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
    lookup_df = lines_df.sparkSession.createDataFrame(
        pa.table({"rarities": [_frequency_rank(counts)]})
    )

    def rank_tokens(frequency_ranks: Column) -> Column:
        # Spark sorts an array much faster when its elements are non-nullable.
        def rank_token(token: Column) -> Column:
            rank_bits = F.shiftleft(
                F.coalesce(frequency_ranks[token.bitwiseAND(mask)], F.lit(0)),
                _HASH_BITS,
            )
            return rank_bits.bitwiseOR(F.shiftrightunsigned(token, _RARITY_BITS))

        return F.transform("tokens", rank_token)

    with_lookup_df = lines_df.withColumn("rarities", lookup_df.scalar())
    return with_lookup_df.withColumn(
        "ranked", F.sort_array(let(with_lookup_df.rarities, rank_tokens))
    ).drop("rarities")


def _prefix_postings(signatures_df: DataFrame) -> DataFrame:
    """Return one row per prefix ``token``, with the line's signature and the token's ``position`` in ``own``."""
    # Spark treats all stored columns as nullable and would otherwise run null checks for every pair.
    signature_cols = (F.zeroifnull(name).alias(name) for name in _OUTLINE)
    exploded_df = signatures_df.select(
        *signature_cols, F.posexplode("prefix").alias("position", "token")
    )
    return exploded_df.select("token", F.struct(*_OUTLINE, "position").alias("own"))


def _growing_ranges(count: int) -> Iterator[tuple[int, int]]:
    """Yield exponentially growing half-open ranges that together cover ``range(count)``."""
    start, end = 0, _FIRST_PARTNERS
    while start < count:
        yield start, min(end, count)
        start, end = end, end * _WIDENING


def _sample(rows: DataFrame, count: int) -> DataFrame:
    return rows.sample(
        min(1.0, _SAMPLED_ROWS * skew.salt_count(rows) / max(count, 1)), seed=0
    )


def _is_hot_token(sample_df: DataFrame) -> Column:
    """Check whether ``token`` is frequent enough in ``sample_df`` to overload a task."""
    hot_tokens = skew.pick_hot_keys(
        sample_df,
        *sample_df.agg(skew.frequent_keys(sample_df, "token"), F.count("*")).first(),
    )
    return F.col("token").isin(list(hot_tokens))
