"""A blocked Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

All bits for a value fall in one 64-bit word. Building the filter is therefore one ``bit_or`` aggregation and
probing it is one equi-join, which Spark runs as a broadcast join when the filter is small.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# These settings give a false positive rate of about 0.8% and use at most 3.2 bytes per stored value.
_VALUES_PER_WORD = 5
_BITS_PER_VALUE = 5

# Size limit for broadcast filters. Beyond it, the false positive rate increases instead of the size.
_MAX_BROADCAST_WORDS = 2**20


class BloomFilter(NamedTuple):
    """A sparse Bloom filter of ``word_count`` words; ``words`` (``word``, ``bits``) holds the non-zero ones."""

    words: DataFrame
    word_count: int


def build_bloom_filter(
    df: DataFrame, column: str, max_words: float = math.inf
) -> BloomFilter:
    """Build a Bloom filter from the values in ``column``."""
    word_count = max(1, min(max_words, math.ceil(df.count() / _VALUES_PER_WORD)))
    words = df.groupBy(_word_index(column, word_count)).agg(
        bit_or(_bits(column)).alias("bits")
    )
    return BloomFilter(words, word_count)


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: BloomFilter, flag_column: str
) -> DataFrame:
    """Add the boolean ``flag_column``, which is false if the row's value is definitely not in the filter."""
    probed = df.select("*", _word_index(column, bloom_filter.word_count)).join(
        bloom_filter.words, "word", "left"
    )
    bitmask = _bits(column)
    return probed.select(
        *df.columns,
        col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias(flag_column),
    )


def mark_candidates(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Run ``probe_bloom_filter`` with a broadcast filter built from ``keys``, to avoid shuffling ``df``.

    ``keys`` must have a single column that also exists in ``df``.
    """
    (column,) = keys.columns
    words, word_count = build_bloom_filter(keys, column, _MAX_BROADCAST_WORDS)
    return probe_bloom_filter(
        df, column, BloomFilter(broadcast(words), word_count), flag_column
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match one of the ``keys``, plus a few false positives."""
    return (
        mark_candidates(df, keys, "_candidate").filter("_candidate").drop("_candidate")
    )


def _word_index(column: str, word_count: int) -> Column:
    return expr(f"pmod(xxhash64({column}), {word_count}) AS word")


def _bits(column: str) -> Column:
    bit_positions = (
        f"int(shiftright(xxhash64('bits', {column}), {6 * i}) & 63)"
        for i in range(_BITS_PER_VALUE)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
