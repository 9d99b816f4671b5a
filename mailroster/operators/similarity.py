"""Near-duplicate text detection using MinHash LSH, avoiding an all-pairs comparison.

Similarity is the Jaccard index of the texts' character trigrams. Two texts become a candidate pair
only if an entire band of their MinHash signatures matches, and the band length grows with the number
of texts to keep buckets small. Buckets that are still large, because many texts share a long
substring, are compared in tiles of bounded size, so bucket size never affects which pairs are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mailroster.operators.joins import lookup
from mailroster.session import (
    materialize,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

_TILE_ROWS = 200

# Probability of missing a pair exactly at the threshold. It is much lower for more similar pairs.
_MAX_FALSE_NEGATIVE_RATE = 0.01

# Each text has a sketch of one bit from each of 128 additional MinHash values. Two texts differ in each
# bit with probability (1 - similarity) / 2, which lets the join filter out most false positives.
_SKETCH_COLUMNS = ("sketch_0", "sketch_1")
_SKETCH_BITS = 64 * len(_SKETCH_COLUMNS)


def find_similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``id_a < id_b`` of ``(id, text)`` rows whose exact ``similarity`` is at least ``threshold``.

    Exact duplicates are always paired. For other pairs, the false negative rate is at most about 1%.
    Texts must have at least three characters.
    """
    texts = materialize(texts)
    distinct_texts = materialize(
        texts.groupBy("text").agg(F.min("id").alias("id"), expr("count(*) AS members"))
    )
    members = lookup(
        texts, distinct_texts.withColumnRenamed("id", "text_id"), "text", "inner"
    ).drop("text")
    exact_pairs = _tiled_self_join(members.filter("members > 1"), "text_id").selectExpr(
        "a.id", "b.id", "1D"
    )

    fuzzy_pairs = _find_candidate_pairs(distinct_texts.select("id", "text"), threshold)
    for side in "ab":
        fuzzy_pairs = lookup(
            fuzzy_pairs,
            distinct_texts.selectExpr(f"id AS {side}", f"text AS text_{side}"),
            side,
            "inner",
        )
    fuzzy_pairs = _with_similarity(fuzzy_pairs).filter(col("similarity") >= threshold)
    for side in "ab":
        fuzzy_pairs = lookup(
            members.selectExpr(f"text_id AS {side}", f"id AS id_{side}"),
            fuzzy_pairs,
            side,
            "inner",
        )
    fuzzy_pairs = fuzzy_pairs.selectExpr(
        "least(id_a, id_b)", "greatest(id_a, id_b)", "similarity"
    )
    return exact_pairs.union(fuzzy_pairs).toDF("id_a", "id_b", "similarity")


def _with_similarity(pairs: DataFrame) -> DataFrame:
    """Return ``a``, ``b`` and the exact Jaccard ``similarity`` of ``text_a`` and ``text_b``."""
    trigrams_template = "array_distinct(transform(sequence(1, length({0}) - 2), i -> substring({0}, i, 3)))"
    trigrams_expr = f"struct({trigrams_template.format('text_a')} AS grams_a, {trigrams_template.format('text_b')} AS grams_b)"
    # Wrap each step in a single-row generator so a downstream filter doesn't re-evaluate it for every reference.
    counts_expr = "struct(size(array_intersect(grams_a, grams_b)) AS shared, size(grams_a) + size(grams_b) AS total)"
    return (
        pairs.repartition(get_shuffle_partitions(pairs.sparkSession), "a", "b")
        .selectExpr("a", "b", f"inline(array({trigrams_expr}))")
        .selectExpr("a", "b", f"inline(array({counts_expr}))")
        .selectExpr("a", "b", "shared / (total - shared) AS similarity")
    )


def _find_candidate_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return distinct id pairs ``a < b`` that share a bucket and whose sketches are close in Hamming distance."""
    mismatch_prob = (1 - threshold) / 2
    max_distance = _SKETCH_BITS * mismatch_prob + 4 * math.sqrt(
        _SKETCH_BITS * mismatch_prob * (1 - mismatch_prob)
    )
    distance_expr = " + ".join(
        f"bit_count(a.{column} ^ b.{column})" for column in _SKETCH_COLUMNS
    )
    band_length = max(4, math.ceil(math.log10(texts.count() + 1)))
    pairs = _tiled_self_join(
        _find_shared_buckets(texts, band_length, threshold), "bucket"
    )
    return (
        pairs.filter(f"{distance_expr} <= {max_distance:.0f}")
        .selectExpr("a.id AS a", "b.id AS b")
        .distinct()
    )


def _find_shared_buckets(
    texts: DataFrame, band_length: int, threshold: float
) -> DataFrame:
    """Return one row per text and ``bucket``, with the bucket size as ``members``, excluding singleton buckets."""
    bands = math.ceil(-math.log(_MAX_FALSE_NEGATIVE_RATE) / threshold**band_length)
    schema = ", ".join(
        [
            "id bigint",
            "buckets array<bigint>",
            *(f"{column} bigint" for column in _SKETCH_COLUMNS),
        ]
    )
    repartitioned = texts.repartition(get_shuffle_partitions(texts.sparkSession), "id")
    signatures = materialize(
        repartitioned.mapInArrow(
            partial(_compute_signatures, bands=bands, band_length=band_length), schema
        )
    )
    assignments = signatures.selectExpr("id", "explode(buckets) AS bucket")
    bucket_sizes = (
        assignments.groupBy("bucket")
        .agg(expr("count(*) AS members"))
        .filter("members > 1")
    )
    return materialize(
        lookup(assignments, bucket_sizes, "bucket", "inner").join(
            signatures.drop("buckets"), "id"
        )
    )


def _tiled_self_join(df: DataFrame, join_key: str) -> DataFrame:
    """Self-join on ``join_key`` as ``a`` and ``b`` with ``a.id < b.id``, tiling large groups to limit skew."""
    tile_count_expr = f"ceil(members / {_get_tile_size(df)})"
    hash_tile_expr = f"pmod(xxhash64(id), {tile_count_expr})"
    all_tiles_expr = f"explode(sequence(0, {tile_count_expr} - 1))"
    left = df.selectExpr(
        "*", f"{hash_tile_expr} AS tile_row", f"{all_tiles_expr} AS tile_column"
    )
    right = df.selectExpr(
        "*", f"{all_tiles_expr} AS tile_row", f"{hash_tile_expr} AS tile_column"
    )
    return (
        left.alias("a")
        .join(right.alias("b"), [join_key, "tile_row", "tile_column"])
        .filter("a.id < b.id")
    )


def _get_tile_size(df: DataFrame) -> int:
    return min(_TILE_ROWS, get_hot_key_threshold(df.sparkSession))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], bands: int, band_length: int
) -> Iterator[pa.RecordBatch]:
    """Compute each text's LSH bucket per band and its 1-bit MinHash sketch."""
    hash_count = bands * band_length + _SKETCH_BITS
    multipliers = np.random.default_rng(seed=band_length).integers(
        2**64, size=hash_count, dtype="u8"
    )
    for batch in batches:
        trigram_hashes, text_offsets = _hash_trigrams(batch["text"].to_pylist())
        minhashes = (
            _mix64(np.minimum.reduceat(trigram_hashes * (factor | 1), text_offsets))
            for factor in multipliers
        )
        buckets = np.repeat(np.arange(bands, dtype="u8")[:, None], len(batch), axis=1)
        for band in np.repeat(np.arange(bands), band_length):
            buckets[band] = _mix64(buckets[band] + next(minhashes))
        sketch = np.zeros((len(_SKETCH_COLUMNS), len(batch)), "u8")
        for bit, values in enumerate(minhashes):
            sketch[bit // 64] |= (values & 1) << (bit % 64)
        bucket_offsets = np.arange(len(batch) + 1, dtype="i4") * bands
        columns = [
            batch["id"],
            pa.ListArray.from_arrays(bucket_offsets, buckets.T.ravel().view("i8")),
            *sketch.view("i8"),
        ]
        yield pa.record_batch(columns, names=["id", "buckets", *_SKETCH_COLUMNS])


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all trigram hashes and each text's start offset in it."""
    lengths = np.array([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype("u8")
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    trigrams = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    return _mix64(trigrams[text_indices[:-2] == text_indices[2:]]), np.cumsum(
        lengths - 2
    ) - (lengths - 2)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
