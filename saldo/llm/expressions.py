"""Column expressions for text and arrays. They run in the JVM and need no shuffle."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def _split_on_whitespace(text: Column | str) -> Column:
    """Normalize ASCII whitespace to spaces and split. Splitting on a single character avoids regex matching."""
    text = empty_if_null(text)
    separators = [F.lit(char) for char in "\n\t\v\f\r"]
    normalized = functools.reduce(
        lambda acc, sep: F.replace(acc, sep, F.lit(" ")), separators, text
    )
    # Searching for a character is much faster than replacing it, and most lines contain none of these.
    needs_normalizing = F.array_contains(F.array(*map(text.contains, separators)), True)
    return F.split(F.when(needs_normalizing, normalized).otherwise(text), " ")


def words(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    return F.array_remove(_split_on_whitespace(text), "")


def distinct_words(text: Column | str) -> Column:
    """Return the deduplicated ``words`` of ``text``."""
    return F.array_except(_split_on_whitespace(text), F.array(F.lit("")))


def word_hashes(
    text: Column | str, hash_fn: Callable[[Column], Column] = F.xxhash64
) -> Column:
    """Hash each of the ``words`` of ``text``. Empty strings are dropped after hashing, which is faster."""
    return F.array_remove(
        F.transform(_split_on_whitespace(text), lambda word: hash_fn(word)),
        hash_fn(F.lit("")),
    )


def shingle_set(text: Column | str, size: int = SHINGLE_WORDS) -> Column:
    """Return the distinct 64-bit hashes of all shingles of ``size`` consecutive words, in ascending order.

    A text with fewer words yields one shingle, and a text without words yields none.
    """

    def hash_shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - size, F.lit(0)))
        shingles = F.transform(
            starts,
            lambda start: F.xxhash64(*(F.get(hashes, start + k) for k in range(size))),
        )
        return F.when(F.size(hashes) > 0, shingles).otherwise(hashes)

    return F.array_distinct(
        F.sort_array(
            let(F.transform(words(text), lambda word: F.xxhash64(word)), hash_shingles)
        )
    )


def running_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an array in log(n) passes. Appending to an array n times would be quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def prefix_scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))), values, scan_step
        )

    return let(numbers, prefix_scan)
