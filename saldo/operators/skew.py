"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from saldo.session import get_shuffle_partitions

SALT = "_salt"
PLACE = "_place"

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]

# A lookup is broadcast if its file size or, failing that, its row count is within these thresholds.
BROADCAST_BYTES = 16 * 2**20
BROADCAST_ROWS = 1_000_000

_MIN_SALTS = 32
_PIECES_PER_TASK = 4

# The top-k sketch tracks this many keys for each one it reports, up to Spark's limit.
_TRACKED_PER_KEY = 16
_MOST_TRACKED = 1_000_000


def salt_count(rows: DataFrame) -> int:
    """Return enough salt buckets to cover every shuffle partition."""
    return max(get_shuffle_partitions(rows.sparkSession), _MIN_SALTS)


def deterministic_salt(rows: DataFrame, *columns: str) -> Column:
    """Return a salt that depends only on ``columns``, so it is stable across task retries."""
    return F.pmod(F.hash(*columns), F.lit(salt_count(rows)))


def _total_salt_buckets(rows: DataFrame) -> int:
    """Return a whole table's bucket count. A hot key fills more than one bucket, so this also bounds their number."""
    return _PIECES_PER_TASK * salt_count(rows)


def frequent_keys(rows: DataFrame, key: str) -> Column:
    """Return a bounded-memory aggregate that lists all candidate hot keys with their estimated counts."""
    max_tracked = min(_TRACKED_PER_KEY * _total_salt_buckets(rows), _MOST_TRACKED)
    return F.expr(
        f"approx_top_k({key}, {min(_total_salt_buckets(rows), max_tracked)}, {max_tracked})"
    )


def pick_hot_keys(rows: DataFrame, key_counts: Sequence[Row], total: int) -> HotKeys:
    """Select the hot keys from the ``frequent_keys`` of ``total`` rows and assign their salt bucket counts.

    Each bucket holds at most a quarter of a task's rows. Buckets are allocated in proportion to a key's
    share of the rows, so their total is only a small multiple of the number of tasks.
    """
    total_buckets = _total_salt_buckets(rows)
    buckets_by_key = {
        key: math.ceil(total_buckets * count / total)
        for key, count in sorted(key_counts)
    }
    return {
        key: 1 << (count - 1).bit_length()
        for key, count in buckets_by_key.items()
        if count > 1
    }


def hot_keys_by_count(counts: DataFrame, key: str, count: str, total: int) -> HotKeys:
    """Like ``pick_hot_keys``, but for precomputed key counts. Only hot keys are collected to the driver."""
    hot_counts = counts.where(
        F.col(count) > (total or 0) // _total_salt_buckets(counts)
    )
    return pick_hot_keys(counts, hot_counts.select(key, count).collect(), total)


def salt_buckets_for_key(key: str, hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    if not hot_keys:
        return F.lit(1)
    # Bucket counts are powers of two, so each row needs only a few hash lookups however many keys are hot.
    keys_by_bucket_count = defaultdict(list)
    for hot_key, num_buckets in hot_keys.items():
        keys_by_bucket_count[num_buckets].append(f"{hot_key:d}L")
    cases = " ".join(
        f"WHEN {key} IN ({', '.join(keys)}) THEN {num_buckets:d}"
        for num_buckets, keys in keys_by_bucket_count.items()
    )
    return F.expr(f"CASE {cases} ELSE 1 END")


def with_row_position(df: DataFrame) -> DataFrame:
    """Add the row position column ``PLACE`` if it is missing, so that salting also spreads duplicate rows.

    Call this before any shuffle, while row order is still deterministic, so that retries assign the same positions.
    """
    return (
        df
        if PLACE in df.columns
        else df.withColumn(PLACE, F.monotonically_increasing_id())
    )


def salt_hot_keys(facts: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    """Add the ``SALT`` column, which splits the rows of ``hot_keys`` into buckets and is 0 for other keys."""
    num_buckets = salt_buckets_for_key(key, hot_keys)
    return facts.withColumn(
        SALT,
        F.when(num_buckets > 1, F.pmod(F.hash(*facts.columns), num_buckets)).otherwise(
            0
        ),
    )


def replicate_hot_keys(lookup: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    """Replicate the rows of ``hot_keys`` once per salt bucket, to join with the output of ``salt_hot_keys``."""
    return lookup.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), salt_buckets_for_key(key, hot_keys) - 1))
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the ``hot_keys`` of the first join key to spread them over many tasks."""
    if not hot_keys:
        return facts.join(lookup, list(on), how)
    salted = salt_hot_keys(facts, on[0], hot_keys)
    replicated = replicate_hot_keys(lookup, on[0], hot_keys)
    return salted.join(replicated, [*on, SALT], how).drop(SALT)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is based on compressed file sizes and does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    repeats: int = 1,
) -> DataFrame:
    """Inner or left join to a narrow lookup with few, skewed keys, such as currencies or ledger accounts.

    The lookup is broadcast if it is small. Spark's estimate from file sizes usually confirms that without
    a job, but does not account for ``lookup`` holding up to ``repeats`` rows per source row. A large
    lookup falls back to a salted sort-merge join, after a pass over the facts to detect hot keys.
    """
    if (
        estimated_bytes(lookup) * repeats <= BROADCAST_BYTES
        or lookup.count() <= BROADCAST_ROWS
    ):
        return facts.join(F.broadcast(lookup), list(on), how)
    hashed_facts, hashed_lookup = (
        df.withColumn("_key", F.xxhash64(F.concat_ws(" ", *on)))
        for df in (facts, lookup)
    )
    hot_keys = pick_hot_keys(
        facts, *hashed_facts.agg(frequent_keys(facts, "_key"), F.count("*")).first()
    )
    return salted_join(
        hashed_facts, hashed_lookup.hint("merge"), ["_key", *on], hot_keys, how
    ).drop("_key")
